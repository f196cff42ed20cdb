"""Property checks with generated inputs."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.functions import to_int
from flightmart.plans import dimensions
from tests.helpers import airlines

NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")


def python_int(text):
    """Plain-Python statement of the lenient integer parse."""
    if text is None or NUMBER.fullmatch(text) is None:
        return None
    value = float(text)
    if math.isinf(value) or math.isnan(value):
        return None
    value = math.trunc(value)
    return value if -2**31 <= value < 2**31 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+eE ,dAx", max_size=8),
    st.integers(-10**10, 10**10).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_to_int_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(to_int("x")).collect()]
    assert got == [python_int(v) for v in values]


codes = st.sampled_from(["AA", "BB", " AA", "aa", "\\N", "-", "&T", None, ""])
flags = st.sampled_from(["Y", "N", "y", None])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(codes, flags), min_size=1, max_size=30))
def test_airline_dimension_keys_are_unique(spark, rows):
    reg = airlines(spark, [{"airline_id": str(i), "name": f"Airline {i}", "iata": c or None, "active": a}
                           for i, (c, a) in enumerate(rows)])
    keys = [r.iata_code for r in dimensions.dim_airlines(reg).collect()]
    assert len(keys) == len(set(keys))
    usable = {c for c, _ in rows if c and c not in dimensions.JUNK_AIRLINE_CODES}
    assert set(keys) == usable
