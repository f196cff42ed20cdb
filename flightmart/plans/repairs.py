"""Flights whose key was spoiled in delivery, repaired and merged with the other
versions of the same flight."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.plans.facts import derive_fact
from flightmart.plans.loads import merge_current, read_current

#: A date written MM/DD/YYYY.
SLASHED_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def repaired_date(c: Column) -> Column:
    """A real date written MM/DD/YYYY as YYYY-MM-DD; other text unchanged."""
    iso = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))
    return F.when(c.rlike(SLASHED_DATE_TEXT) & iso.try_cast("date").isNotNull(), iso).otherwise(c)


def repaired_carrier(c: Column) -> Column:
    """A carrier code without surrounding spaces, in capitals; NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(c), ascii_lowercase, ascii_uppercase), F.lit(""))


def repair_keys(raw: DataFrame) -> DataFrame:
    """Raw flight rows with date and carrier repaired, and ``repaired``: whether
    that changed either."""
    date, carrier = repaired_date(F.col("fl_date")), repaired_carrier(F.col("op_carrier"))
    same = F.col("fl_date").eqNullSafe(date) & F.col("op_carrier").eqNullSafe(carrier)
    return raw.withColumns({"fl_date": date, "op_carrier": carrier, "repaired": ~same})


def merge_repaired(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Merge repaired rows into the stored current flights.

    Returns each flight delivered in ``raw`` as it is stored now, with the number
    of rows that delivered it (``versions``) and of those that needed a repair
    (``repaired``).  The rows are counted per key before the shuffle, however
    often one key repeats.
    """
    rows = derive_fact(repair_keys(raw), keep=("received_at", "repaired"))
    merge_current(spark, rows, root)
    counts = rows.groupBy("pk").agg(F.count(F.lit(1)).alias("versions"), F.count_if("repaired").alias("repaired"))
    return read_current(spark, root).join(counts, "pk").select(
        "pk", "dt", "airline_iata_code", "flight_number", "origin_airport", "destination_airport",
        "crs_departure_time", "delay_time", "is_cancelled", "received_at", "versions", "repaired")
