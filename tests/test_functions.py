import pytest
from pyspark.sql import functions as F

from flightmart.functions import (
    clock_minutes,
    clock_text,
    clock_texts,
    composite_key,
    main_cause,
    numeric_flag,
    positive_flag,
    to_float,
    to_int,
    to_ints,
    to_iso_date,
    type_rank,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def values(spark, expr, inputs, kind="string"):
    df = spark.createDataFrame([(x,) for x in inputs], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_int_truncates_and_rejects_junk(spark, ansi):
    got = values(spark, to_int, ["7.9", "-7.9", "123.0", " 340", "12.5", "1,200", "123A", "unknown", None,
                                 "9999999999", "12d", "NaN", "1e3", ".5"])
    assert got == [7, -7, 123, 340, 12, None, None, None, None, None, None, None, 1000, 0]


def test_rows_of_numbers_equal_single_ones(spark, ansi):
    """Plain rows, cast as one array, and odd ones give what each text gives alone."""
    texts = ["7.9", "-7.9", " 340", "1,200", "5d", "1e3", "--5", "5-5", ".", ".5", "5.", "1.2.3", "99999999999", "0012", None]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    assert df.where(~to_ints(["a", "b"]).eqNullSafe(F.array(to_int("a"), to_int("b")))).count() == 0
    clocks = [0, 59, 2400, 9999, 10000, -5, None]
    df = spark.createDataFrame([(a, b) for a in clocks for b in clocks], "a int, b int")
    assert df.where(~clock_texts([F.col("a"), F.col("b")]).eqNullSafe(F.array(clock_text("a"), clock_text("b")))).count() == 0


def test_to_float_and_dates(spark, ansi):
    assert values(spark, to_float, [" -73.5", "40.25 ", "x", None]) == [-73.5, 40.25, None, None]
    import datetime
    assert values(spark, to_iso_date, ["2018-06-30", "12/31/2018", "2021-02-30", "2021-1-5", None]) == [
        datetime.date(2018, 6, 30), None, None, None, None]


def test_clock_text(spark, ansi):
    got = values(spark, lambda c: clock_text(to_int(c)), ["5", "2400.0", "930", "2575", None, "x", "0", "999",
                                                         "12345", "-5"])
    assert got == ["00:05", "24:00", "09:30", "25:75", None, None, "00:00", "09:99", "12:345", "-0:05"]
    assert values(spark, clock_minutes, ["00:05", "24:00", "09:30", None]) == [5, 1440, 570, None]


def test_flags(spark, ansi):
    assert values(spark, numeric_flag, ["1.0", "1", "0.0", None]) == [True, True, False, None]
    assert values(spark, positive_flag, ["0.5", "1.0", "-3", None, "x"]) == [False, True, False, False, False]


def test_type_rank(spark, ansi):
    got = values(spark, type_rank, ["large_airport", "closed", "balloonport", "7", None, "7.5"])
    assert got == [1, 6, None, 7, None, None]


def test_main_cause_ties_zero_and_nulls(spark, ansi):
    rows = [("20", "20", "0", "0"), ("5", None, "25", "0"), ("0", "0", "0", "0"), (None, None, None, None),
            ("-5", None, None, None), ("0", "0", "0", "3")]
    df = spark.createDataFrame(rows, "carrier_delay string, weather_delay string, nas_delay string, security_delay string")
    got = [r[0] for r in df.select(main_cause()).collect()]
    assert got == ["carrier", "nas", None, None, "carrier", "security"]


def test_composite_key(spark, ansi):
    import datetime
    df = spark.createDataFrame([(datetime.date(2018, 6, 30), "09:30", "AA", 2), (None, "08:00", None, 6)],
                               "dt date, t string, c string, n int")
    got = [r[0] for r in df.select(composite_key("dt", "t", "c", "n")).collect()]
    assert got == ["2018-06-3009:30AA2", "-08:00-6"]
