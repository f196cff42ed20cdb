"""Expected departures, on made-up flights with a known pattern."""

import datetime as dt

import numpy as np

from flightmart.plans.forecasts import forecast_departures

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def _flights(spark, counts):
    """One row per flight for (airport, date, flights)."""
    rows = spark.createDataFrame(counts, "origin_airport string, dt date, n int")
    return rows.selectExpr("origin_airport", "dt", "explode(sequence(1, n)) as k").drop("k")


def _mean(airport, day):
    """Twice as many flights in July, half as many on Sundays; BBB has a tenth of AAA's."""
    return (40 if airport == "AAA" else 4) * (2 if day.month == 7 else 1) * (0.5 if day.weekday() == 6 else 1)


def test_forecast_follows_season_weekday_and_level(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=k) for k in range(1095)]
    counts = [(a, d, int(_mean(a, d))) for a in ("AAA", "BBB") for d in days]
    counts += [("OLD", dt.date(2015, 5, 5), 3), ("NEW", dt.date(2024, 2, 2), 9), (None, days[0], 2), ("AAA", None, 2)]
    got = {(r.origin_airport, r.dt): r.expected_departures for r in forecast_departures(_flights(spark, counts), FIRST, LAST).collect()}
    assert {a for a, _ in got} == {"AAA", "BBB", "OLD"} and len(got) == 3 * 366
    for airport in ("AAA", "BBB"):
        error = [got[airport, d] / _mean(airport, d) - 1 for a, d in got if a == airport]
        assert np.abs(error).max() < 0.05
    assert {v for (a, _), v in got.items() if a == "OLD"} == {0.0}


def test_no_flights(spark):
    assert forecast_departures(_flights(spark, []), FIRST, LAST).collect() == []
