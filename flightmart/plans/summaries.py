"""A stored summary of delays per departure airport and day, kept current as
deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.operators import MEASURE_ORDER, measure_columns, with_rates
from flightmart.plans.facts import derive_fact
from flightmart.plans.loads import CURRENT, merge_versions, touched_partitions
from flightmart.sources.versions import publish_partitions, read_published
from flightmart.sources.writers import materialize

AIRPORT_DAYS = "airport_days"
AIRPORT_DAYS_SCHEMA = T.StructType([
    T.StructField("origin_airport", T.StringType()), T.StructField("dt", T.DateType()),
    T.StructField("flights", T.LongType()), T.StructField("delayed", T.LongType()),
    T.StructField("cancelled", T.LongType()), T.StructField("delay_rate", T.DoubleType()),
    T.StructField("cancel_rate", T.DoubleType()), T.StructField("mean_delay", T.DoubleType()),
    T.StructField("last_received_at", T.TimestampNTZType()), T.StructField("month", T.DateType())])


def summarise_airport_days(current: DataFrame) -> DataFrame:
    """Performance measures and the latest delivery per departure airport and day."""
    grouped = current.groupBy("origin_airport", "dt").agg(
        *measure_columns(), F.max("received_at").alias("last_received_at"))
    return with_rates(grouped).select("origin_airport", "dt", *MEASURE_ORDER, "last_received_at",
                                      F.trunc("dt", "month").alias("month"))


def _matching(rows: DataFrame, groups: DataFrame, how: str) -> DataFrame:
    """Rows whose airport and day are (``left_semi``) or aren't (``left_anti``)
    among ``groups``; NULLs are values."""
    return rows.join(groups, rows["origin_airport"].eqNullSafe(groups["origin_airport"])
                     & rows["dt"].eqNullSafe(groups["dt"]), how)


def refresh_airport_days(spark: SparkSession, deliveries: DataFrame, root: str) -> None:
    """Take a batch of raw flight rows into the stored current flights and the
    stored summary.

    Only groups that hold a version of a delivered flight, the one before the
    batch included, are summed up anew; so a flight that moves to another
    airport leaves its old group, and a group without flights disappears.  The
    other groups keep their rows.  The summary is stored before the flights: a
    run stopped in between finds the old versions again and repeats both.
    """
    incoming, old, merged = merge_versions(spark, derive_fact(deliveries, keep=("received_at",)), root)
    replaced = old.join(incoming.select("pk"), "pk", "left_semi")
    touched = materialize(incoming.select("origin_airport", "dt").union(replaced.select("origin_airport", "dt")).distinct())
    before = touched_partitions(read_published(spark, root, AIRPORT_DAYS, AIRPORT_DAYS_SCHEMA, "month"), incoming, "month")
    fresh = summarise_airport_days(_matching(merged, touched, "left_semi"))
    publish_partitions(materialize(_matching(before, touched, "left_anti").union(fresh)), root, AIRPORT_DAYS, "month")
    publish_partitions(merged, root, CURRENT, "month")


def read_airport_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary."""
    return read_published(spark, root, AIRPORT_DAYS, AIRPORT_DAYS_SCHEMA, "month").drop("month")
