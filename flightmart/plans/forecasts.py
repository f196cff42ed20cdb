"""Daily departures expected at every airport.

An airport's expected departures on a date are its recent level, times the
network's profile of that date (season, weekday and yearly growth), times how
far the airport's own months and weekdays have differed from that profile.  The
fewer flights an airport has, the closer it stays to the network's profile.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.sources.writers import materialize

HISTORY_YEARS = 3
#: A flight counts half as much towards the level as one a year later.
YEARLY_WEIGHT = 0.5
#: Flights as expected by the network's profile that are added to an airport's own.
PRIOR_FLIGHTS = 500.0


@dataclass(frozen=True)
class Profile:
    """The network's departures by date, 1 being an average day at ``start``."""
    start: dt.date
    growth: float
    months: list[float]
    weekdays: list[float]

    def of_days(self, days: list[dt.date]) -> np.ndarray:
        years = np.array([(d - self.start).days for d in days]) / 365.25
        return (self.growth ** years * np.array(self.months)[[d.month - 1 for d in days]]
                * np.array(self.weekdays)[[d.weekday() for d in days]])

    def column(self, day: Column) -> Column:
        years = F.date_diff(day, F.lit(self.start)) / F.lit(365.25)
        return F.pow(F.lit(self.growth), years) * _at(self.months, F.month(day)) * _at(self.weekdays, F.weekday(day) + 1)


def _at(values, place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), place)


def _relative(values: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """The mean of each group over the mean of all; 1 where either is missing."""
    days = np.bincount(group, minlength=size)
    mean = np.bincount(group, weights=values, minlength=size) / np.maximum(days, 1)
    return np.where(days > 0, mean / values.mean(), 1.0) if values.sum() > 0 else np.ones(size)


def fit_profile(days: list[dt.date], totals: np.ndarray, start: dt.date) -> Profile:
    """Growth, months and weekdays of daily totals that end before ``start``.

    Growth compares the last 365 days with the 365 before; it is 1 unless both
    were flown from beginning to end.
    """
    recent, before = totals[-365:].sum(), totals[-730:-365].sum()
    whole = len(totals) >= 730 and totals[-730:-700].sum() > 0 and recent > 0
    growth = float(recent / before) if whole else 1.0
    years = np.array([(d - start).days for d in days]) / 365.25
    level = totals / growth ** years
    month, weekday = np.array([d.month - 1 for d in days]), np.array([d.weekday() for d in days])
    months = _relative(level, month, 12)
    weekdays = _relative(level / np.where(months > 0, months, 1.0)[month], weekday, 7)
    return Profile(start, growth, months.tolist(), weekdays.tolist())


def forecast_departures(current: DataFrame, first: dt.date, last: dt.date,
                        history_years: int = HISTORY_YEARS) -> DataFrame:
    """(origin_airport, dt, expected_departures) from ``first`` to ``last`` for
    every airport with a flight before ``first``.

    Learns from the ``history_years`` before ``first``; later flights are never
    read.  Only the network's total of each of these days goes to the driver.
    An airport without flights in that time is expected to have none.
    """
    begin = first - dt.timedelta(days=round(365.25 * history_years))
    days = [begin + dt.timedelta(days=k) for k in range((first - begin).days)]
    flown = materialize(current.where((F.col("dt") < F.lit(first)) & F.col("origin_airport").isNotNull())
                        .groupBy("origin_airport", "dt").agg(F.count(F.lit(1)).alias("n")))
    known = {r["dt"]: r["n"] for r in flown.where(F.col("dt") >= F.lit(begin)).groupBy("dt").agg(F.sum("n").alias("n")).collect()}
    profile = fit_profile(days, np.array([known.get(d, 0) for d in days], dtype=float), first)

    expected = profile.of_days(days)
    age = np.array([(first - d).days for d in days]) / 365.25
    month = np.bincount([d.month - 1 for d in days], weights=expected, minlength=12) / max(expected.sum(), 1e-9)
    weekday = np.bincount([d.weekday() for d in days], weights=expected, minlength=7) / max(expected.sum(), 1e-9)
    exposure = max(float((YEARLY_WEIGHT ** age * expected).sum()), 1e-9)

    n = F.when(F.col("dt") >= F.lit(begin), F.col("n")).otherwise(0)
    weight = F.pow(F.lit(YEARLY_WEIGHT), F.date_diff(F.lit(first), "dt") / F.lit(365.25))
    part = lambda place, value: F.sum(F.when(place == value, n).otherwise(0))
    airports = flown.groupBy("origin_airport").agg(
        F.sum(n).alias("flights"), (F.sum(n * weight) / F.lit(exposure)).alias("level"),
        F.array(*[part(F.month("dt"), m) for m in range(1, 13)]).alias("by_month"),
        F.array(*[part(F.weekday("dt"), w) for w in range(7)]).alias("by_weekday"))
    own = lambda counts, place, shares: F.coalesce(F.try_divide(
        F.element_at(counts, place) + PRIOR_FLIGHTS * _at(shares, place),
        (F.col("flights") + PRIOR_FLIGHTS) * _at(shares, place)), F.lit(1.0))
    day = F.col("dt")
    differs = own("by_month", F.month(day), month) * own("by_weekday", F.weekday(day) + 1, weekday)
    return (airports.withColumn("dt", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .select("origin_airport", "dt", (F.col("level") * profile.column(day) * differs).alias("expected_departures")))
