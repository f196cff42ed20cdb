"""Scalar column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and behave the same whether ANSI mode is on or off: every cast that
could fail goes through ``try_cast`` behind a pattern guard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, surrounding blanks allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Text that reads as a whole number.
WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# An ISO calendar date, exactly YYYY-MM-DD.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Airport types in order of preference, with their rank (smaller wins).
AIRPORT_TYPE_RANKS = {
    "large_airport": 1,
    "medium_airport": 2,
    "small_airport": 3,
    "heliport": 4,
    "seaplane_base": 5,
    "closed": 6,
}

# Delay causes considered for the main delay reason, in tie-break order:
# label and raw column.
DELAY_CAUSES = (
    ("carrier", "carrier_delay"),
    ("weather", "weather_delay"),
    ("nas", "nas_delay"),
    ("security", "security_delay"),
)

EARTH_RADIUS_MILES = 3958.8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric_text(c: Column | str) -> Column:
    """True when the text reads as a decimal number."""
    return _col(c).rlike(NUMERIC_TEXT)


def to_int(c: Column | str) -> Column:
    """Lenient integer: the text read as a number, truncated toward zero.

    '7.9' gives 7, '-7.9' gives -7, ' 340' gives 340; junk ('1,200', '123A',
    'NaN') and values beyond the int range give NULL.
    """
    c = _col(c)
    return F.when(is_numeric_text(c), c.try_cast("double").try_cast("int"))


def to_ints(columns: Sequence[str]) -> Column:
    """Array with ``to_int`` of every column.

    A row whose texts hold only digits, points and minus signs is cast as one
    array: such text is a number exactly when it casts.  Other rows take the
    pattern of ``to_int``, text by text.
    """
    texts = F.array(*columns)
    plain = ~F.concat_ws("", *columns).rlike("[^0-9.-]")
    return F.when(plain, texts.try_cast("array<double>").try_cast("array<int>")).otherwise(F.transform(texts, to_int))


def whole_number(c: Column | str) -> Column:
    """Integer of text that is a whole number (no fraction); NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_TEXT), F.trim(c).try_cast("bigint"))


def to_float(c: Column | str) -> Column:
    """Lenient 32-bit float; surrounding blanks ignored, junk gives NULL."""
    c = _col(c)
    return F.when(is_numeric_text(c), F.trim(c).try_cast("float"))


def to_iso_date(c: Column | str) -> Column:
    """Date of text in exact YYYY-MM-DD form; anything else (07/14/2023,
    2021-02-30) gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def clock_text(c: Column | str) -> Column:
    """'hh:mm' text of an integer clock: padded to 4 digits, ':' after two.

    5 gives '00:05', 2400 gives '24:00', 2575 gives '25:75'; NULL stays NULL.
    """
    c = _col(c)
    # Clocks 0 to 9999 (all real ones) are built from integer parts; other
    # values take the general, slower text formatting.
    general = F.regexp_replace(F.format_string("%04d", c), "^(..)", "$1:")
    return F.when((c >= 0) & (c <= 9999), _four_digit_clock(c)).when(c.isNotNull(), general)


def clock_texts(clocks: Sequence[Column]) -> Column:
    """Array with ``clock_text`` of every integer clock."""
    numbers = F.array(*clocks)
    usual = F.coalesce((F.array_min(numbers) >= 0) & (F.array_max(numbers) <= 9999), F.lit(True))
    return F.when(usual, F.array(*[_four_digit_clock(c) for c in clocks])).otherwise(F.transform(numbers, clock_text))


def _four_digit_clock(c: Column) -> Column:
    """'hh:mm' text of a clock from 0 to 9999."""
    digits = (c + 10000).cast("string")
    return F.concat(F.substring(digits, 2, 2), F.lit(":"), F.substring(digits, 4, 2))


def clock_minutes(c: Column | str) -> Column:
    """Minutes after midnight of 'hh:mm' text: 60 * hh + mm."""
    c = _col(c)
    parts = F.split(c, ":")
    return F.get(parts, 0).try_cast("int") * 60 + F.get(parts, 1).try_cast("int")


def text_flag(c: Column | str, true_text: str = "Y") -> Column:
    """True for the exact text, false for other text, NULL for NULL."""
    return _col(c) == F.lit(true_text)


def numeric_flag(c: Column | str) -> Column:
    """True when the text reads as the number 1 ('1', '1.0'); NULL stays NULL."""
    return to_int(c) == F.lit(1)


def positive_flag(c: Column | str) -> Column:
    """True when the truncated number is above 0; NULL and junk give false."""
    return F.coalesce(to_int(c) > F.lit(0), F.lit(False))


def type_rank(c: Column | str) -> Column:
    """Preference rank of an airport type; whole-number text ranks as itself,
    anything else has no rank (NULL)."""
    c = _col(c)
    ranks = F.create_map(*[x for k, v in AIRPORT_TYPE_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(ranks, c).cast("bigint"), whole_number(c))


def main_cause(causes: dict[str, Column] | None = None) -> Column:
    """Label of the largest cause value.

    NULL values are skipped; ties go to the first label in order; a largest
    value of 0, or no value at all, gives NULL.  ``causes`` maps label to an
    integer column, in tie-break order.
    """
    if causes is None:
        causes = {label: to_int(raw) for label, raw in DELAY_CAUSES}
    return cause_label(causes, F.greatest(*causes.values()))


def cause_label(causes: dict[str, Column], largest: Column) -> Column:
    """Label of the first cause equal to ``largest``; NULL when ``largest``
    is NULL or 0.  Pass ``largest`` as a column already computed so it is
    evaluated once per row."""
    out = F.when(largest.isNull() | (largest == 0), F.lit(None).cast("string"))
    for label, value in causes.items():
        out = out.when(value == largest, F.lit(label))
    return out


def composite_key(*parts: Column | str) -> Column:
    """Text of the parts joined without a separator, NULL parts written '-'."""
    return F.concat(*[F.coalesce(_col(p).cast("string"), F.lit("-")) for p in parts])


def semester(quarter: Column | str) -> Column:
    """1 for quarters 1 and 2, otherwise 2 (a NULL quarter included)."""
    return F.when(_col(quarter) <= 2, F.lit(1)).otherwise(F.lit(2))


def haversine_miles(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
