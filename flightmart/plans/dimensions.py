"""Dimension builders: airlines, airports and the calendar.

Each builder is DataFrame -> DataFrame; storing is left to ``plans.loads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import semester, text_flag, to_float, to_int, to_iso_date, type_rank, whole_number
from flightmart.operators import best_per_key
from flightmart.sources.schemas import DIM_AIRLINES, DIM_AIRPORTS, DIM_DATE

# Registry codes that are placeholders, not carrier codes (matched exactly).
JUNK_AIRLINE_CODES = ("&T", "++", "-+", "--", "..", "-")
# Airport codes that are placeholders (matched exactly).
JUNK_AIRPORT_CODES = ("-", "0")

# Columns that decide between airport records sharing a code, after the type
# rank; the record id settles rows equal in all of them.
AIRPORT_TIEBREAK = ("name", "elevation", "gps_code", "iso_country", "iso_region",
                    "municipality", "type", "longitude", "latitude", "ident")


def dim_airlines(registry: DataFrame, numeric_ids: bool = False,
                 junk_codes: tuple[str, ...] = JUNK_AIRLINE_CODES) -> DataFrame:
    """One row per usable carrier code, from the best registry row.

    Rows with a NULL or placeholder code are dropped; codes are not trimmed or
    case-folded.  The winner is active first ('Y' exactly), then inactive,
    then unknown; then the smallest airline id, as text by default ('10'
    before '9') or as an integer with ``numeric_ids``.
    """
    rows = registry.where(F.col("iata").isNotNull() & ~F.col("iata").isin(*junk_codes)).select(
        "airline_id",
        F.col("iata").alias("iata_code"),
        F.col("icao").alias("icao_code"),
        "name", "callsign", "country",
        text_flag("active").alias("active"),
    )
    ids = ([whole_number("airline_id").asc_nulls_last(), F.col("airline_id").asc()] if numeric_ids
           else [F.col("airline_id").asc()])
    best = best_per_key(rows, ["iata_code"], [F.col("active").desc_nulls_last(), *ids])
    return best.select(*DIM_AIRLINES.fieldNames())


def airport_candidates(codes: DataFrame, junk_codes: tuple[str, ...] = JUNK_AIRPORT_CODES) -> DataFrame:
    """Airport records with a usable code, typed, with their type rank and id."""
    parts = F.split(F.col("coordinates"), ",", 2)
    return codes.where(F.col("iata_code").isNotNull() & ~F.col("iata_code").isin(*junk_codes)).select(
        "iata_code", "name",
        to_int("elevation_ft").alias("elevation"),
        "gps_code", "iso_country", "iso_region", "municipality", "type",
        to_float(F.get(parts, 0)).alias("longitude"),
        to_float(F.get(parts, 1)).alias("latitude"),
        "ident",
        type_rank("type").alias("type_rank"),
    )


def airport_order(unknown_last: bool = False) -> list:
    """Preference order among records sharing a code: type rank, then the
    remaining columns ascending with NULL first."""
    rank = F.col("type_rank").asc_nulls_last() if unknown_last else F.col("type_rank").asc_nulls_first()
    return [rank, *[F.col(c).asc_nulls_first() for c in AIRPORT_TIEBREAK]]


def dim_airports(codes: DataFrame, unknown_last: bool = False) -> DataFrame:
    """One row per usable airport code, preferring the largest airport type.

    An unknown or missing type sorts before every ranked type by default (it
    wins); with ``unknown_last`` it loses to every ranked type.
    """
    best = best_per_key(airport_candidates(codes), ["iata_code"], airport_order(unknown_last))
    return best.select(*DIM_AIRPORTS.fieldNames())


def airport_code_conflicts(codes: DataFrame) -> DataFrame:
    """Codes held by several usable airport records: how many compete, how
    many distinct types they carry and which record the dimension keeps."""
    cands = airport_candidates(codes)
    counts = cands.groupBy("iata_code").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("type").alias("types")
    ).where(F.col("records") >= 2)
    kept = best_per_key(cands, ["iata_code"], airport_order()).select(
        "iata_code", F.col("ident").alias("kept_ident"), F.col("type").alias("kept_type"))
    return counts.join(kept, "iata_code").select("iata_code", "records", "types", "kept_ident", "kept_type")


def dim_date_from(dates: DataFrame) -> DataFrame:
    """Calendar rows for the distinct values of a ``dt`` column (NULL kept)."""
    d = F.col("dt")
    return dates.select("dt").distinct().select(
        "dt",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        semester(F.quarter(d)).alias("semester"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in DIM_DATE.fields])


def dim_date(flights: DataFrame) -> DataFrame:
    """Date dimension from the flight dates seen in raw flight rows."""
    return dim_date_from(flights.select(to_iso_date("fl_date").alias("dt")))
