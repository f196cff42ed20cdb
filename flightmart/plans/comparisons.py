"""Reports that compare: airlines with their peers, and a month's figures with
those published before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import clock_minutes
from flightmart.operators import with_rates
from flightmart.plans.facts import latest_versions


def airline_delays_against_peers(current: DataFrame) -> DataFrame:
    """Late departures per airline against those expected from the other
    airlines at the same airports and scheduled hours."""
    timed = current.where("delay_time is not null and origin_airport is not null and crs_departure_time is not null")
    cells = (timed.groupBy("origin_airport", F.floor(clock_minutes("crs_departure_time") / 60).alias("hour"),
                           "airline_iata_code")
             .agg(F.count("*").alias("flights"), F.count_if("is_delayed").alias("late")))
    here = Window.partitionBy("origin_airport", "hour")
    cells = cells.withColumns({"peers": F.sum("flights").over(here) - F.col("flights"),
                               "late_peers": F.sum("late").over(here) - F.col("late")})
    compared = lambda x: F.sum(F.when(F.col("peers") > 0, x).otherwise(F.lit(0)))
    return cells.groupBy("airline_iata_code").agg(
        F.sum("flights").alias("flights"), compared(F.col("flights")).alias("compared"),
        compared(F.col("late")).alias("delayed"),
        compared(F.try_divide(F.col("flights") * F.col("late_peers"), "peers")).alias("expected_delayed"),
    ).withColumn("ratio", F.try_divide("delayed", "expected_delayed"))


def monthly_rate_revisions(versions: DataFrame) -> DataFrame:
    """Rates of each flight month as known at the end of each delivery month.

    ``versions`` holds all delivered fact rows with received_at.  Of each
    flight, the last version of every delivery month replaces the one before,
    so a delivery month changes the counts by the difference; running sums
    give the counts, and no month is computed again from its flights.
    """
    rows = versions.where("dt is not null").withColumns({
        "flight_month": F.trunc("dt", "month"), "delivery_month": F.trunc(F.to_date("received_at"), "month")})
    last = latest_versions(rows, ("wheels_off_time", "wheels_on_time"), keys=("pk", "delivery_month"))
    of_flight = Window.partitionBy("pk").orderBy("delivery_month")
    counts = {"flights": F.lit(1), "delayed": F.coalesce("is_delayed", F.lit(False)).cast("int"),
              "cancelled": F.coalesce("is_cancelled", F.lit(False)).cast("int")}
    changes = last.select("flight_month", "delivery_month", *[
        (x - F.lag(x, 1, 0).over(of_flight)).alias(name) for name, x in counts.items()])
    of_month = Window.partitionBy("flight_month").orderBy("delivery_month")
    known = (changes.groupBy("flight_month", "delivery_month").agg(*[F.sum(c).alias(c) for c in counts])
             .select("flight_month", "delivery_month", *[F.sum(c).over(of_month).alias(c) for c in counts]))
    change = lambda rate: (F.col(rate) - F.lag(rate).over(of_month)).alias(f"{rate}_change")
    return with_rates(known).select("*", change("delay_rate"), change("cancel_rate"))
