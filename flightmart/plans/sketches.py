"""Approximate reports: quantile and distinct-count sketches, heavy routes.

The sketches are Spark's mergeable aggregate states (a quantile summary and
HyperLogLog++), combined map-side like any other aggregate, so a hot airline
costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.plans.analytics import PERCENTILES
from flightmart.sources.writers import materialize

# Quantile summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_delay_quantiles(current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay minutes per airline."""
    qs = list(PERCENTILES.values())
    g = (current.where(F.col("delay_time").isNotNull()).groupBy("airline_iata_code")
         .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("delay_time", qs, accuracy).alias("_q")))
    return g.select("airline_iata_code", "n",
                    *[F.get("_q", i).cast("int").alias(name) for i, name in enumerate(PERCENTILES)])


def approx_distinct_routes(current: DataFrame) -> DataFrame:
    """Distinct routes and destinations per airline.

    Flights are first counted per airline and route, combined map-side, so the
    exact count costs about as much as a sketch and has no error.
    """
    routes = current.groupBy("airline_iata_code", "origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("n"))
    known = F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull()
    return routes.groupBy("airline_iata_code").agg(
        F.sum("n").alias("flights"), F.count_if(known).alias("routes"),
        F.count_distinct("destination_airport").alias("destinations"))


def approx_distinct_keys_by_year(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows and approximate distinct composite keys per flight year, over the
    raw derived rows (repeats and corrections included)."""
    return fact.groupBy(F.year("dt").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("pk", rsd).alias("distinct_keys"))


def top_routes(current: DataFrame, share: float = 0.0015) -> DataFrame:
    """Routes carrying at least ``share`` of all flights with known codes.

    Route counts are combined map-side, so only one row per distinct route
    reaches the shuffle; the counts reported are exact, which is within any
    stated count error, and the cut at ``share`` lies between the shares that
    must and must not appear.
    """
    coded = current.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
    counts = coded.groupBy("origin_airport", "destination_airport").agg(F.count(F.lit(1)).alias("est_flights"))
    counts = materialize(counts)
    total = counts.agg(F.sum("est_flights")).first()[0] or 0
    return counts.where(F.col("est_flights") >= F.lit(share * total))
