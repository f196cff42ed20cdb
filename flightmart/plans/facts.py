"""The flight fact: derivation from raw rows, the key gate, current flights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import DELAY_CAUSES, cause_label, clock_text, clock_texts, composite_key, to_ints, to_iso_date
from flightmart.operators import best_per_key, key_counts
from flightmart.sources.schemas import FACT_COLUMNS

# Output columns of the current-flights table, in order; later versions of a
# key win, and among versions delivered at the same time the greatest by these
# columns wins.
CURRENT_COLUMNS = (
    "pk", "dt", "airline_iata_code", "flight_number", "origin_airport", "destination_airport",
    "crs_departure_time", "departure_time", "crs_arrival_time", "arrival_time", "air_time",
    "crs_elapsed_time", "actual_elapsed_time", "delay_time", "is_delayed", "delay_is_carrier",
    "is_cancelled", "cancellation_code", "main_delay_reason", "received_at",
)


class FactKeyError(ValueError):
    """The fact's composite key repeats or is NULL."""


# Raw numeric columns of a flight row, read once each (see ``to_ints``): those
# that the key holds, and the others.
KEY_NUMBERS = ("op_carrier_fl_num", "crs_dep_time")
OTHER_NUMBERS = ("dep_time", "crs_arr_time", "arr_time", "wheels_off", "wheels_on", "air_time", "crs_elapsed_time",
                 "actual_elapsed_time", "dep_delay", "cancelled", "carrier_delay", "weather_delay", "nas_delay",
                 "security_delay")
# Clocks outside the key.
CLOCKS = (("departure_time", "dep_time"), ("crs_arrival_time", "crs_arr_time"), ("arrival_time", "arr_time"),
          ("wheels_off_time", "wheels_off"), ("wheels_on_time", "wheels_on"))


def derive_fact(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fact rows of raw flight rows: one per input row, none filtered.

    Typed columns, 'hh:mm' clocks, delay flags, the main delay cause and the
    composite key ``pk``; raw columns named in ``keep`` ride along.  Each raw
    number is parsed once, in a first projection; clocks and flags read the
    parsed columns, so the parse is never repeated inside conditional
    branches (where Spark would not share it).  Numbers and clocks are derived as
    arrays: written out column by column, the generated code is too long for the
    JVM to compile and runs much slower.
    """
    n = {c: F.get(array, F.lit(i)) for array, names in (("_key", KEY_NUMBERS), ("_n", OTHER_NUMBERS))
         for i, c in enumerate(names)}
    parsed = raw.select(
        to_iso_date("fl_date").alias("dt"), "op_carrier", "origin", "dest", "cancellation_code",
        to_ints(KEY_NUMBERS).alias("_key"), to_ints(OTHER_NUMBERS).alias("_n"), *keep)
    causes = {label: n[col] for label, col in DELAY_CAUSES}
    staged = parsed.withColumns({"_largest": F.greatest(*causes.values()),
                                 "_clocks": clock_texts([n[src] for _, src in CLOCKS])})
    typed = staged.select(
        "dt",
        F.col("op_carrier").alias("airline_iata_code"),
        n["op_carrier_fl_num"].alias("flight_number"),
        F.col("origin").alias("origin_airport"),
        F.col("dest").alias("destination_airport"),
        clock_text(n["crs_dep_time"]).alias("crs_departure_time"),
        *[F.get("_clocks", F.lit(i)).alias(name) for i, (name, _) in enumerate(CLOCKS)],
        n["air_time"].alias("air_time"),
        n["crs_elapsed_time"].alias("crs_elapsed_time"),
        n["actual_elapsed_time"].alias("actual_elapsed_time"),
        n["dep_delay"].alias("delay_time"),
        F.coalesce(n["dep_delay"] > 0, F.lit(False)).alias("is_delayed"),
        F.coalesce(n["carrier_delay"] > 0, F.lit(False)).alias("delay_is_carrier"),
        (n["cancelled"] == 1).alias("is_cancelled"),
        "cancellation_code",
        cause_label(causes, F.col("_largest")).alias("main_delay_reason"),
        *keep,
    )
    pk = composite_key("dt", "crs_departure_time", "airline_iata_code", "flight_number")
    return typed.withColumn("pk", pk).select(*FACT_COLUMNS, *keep)


def fact_key_report(fact: DataFrame) -> DataFrame:
    """One-row check of the fact key: rows, distinct keys (NULL counting as a
    value), NULL keys, and whether a load may proceed.  One pass, combined
    map-side per key."""
    per_key = key_counts(fact, "pk")
    return per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col("pk").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("n_null"),
    ).withColumn("passed", (F.col("n_rows") == F.col("n_keys")) & (F.col("n_null") == 0))


def check_fact_keys(fact: DataFrame) -> dict:
    """Raise ``FactKeyError`` unless pk is unique and never NULL."""
    report = fact_key_report(fact).first().asDict()
    if report["n_rows"] != report["n_keys"]:
        raise FactKeyError(f"fact key check failed: pk repeats ({report['n_rows']} rows, "
                           f"{report['n_keys']} distinct keys)")
    if report["n_null"]:
        raise FactKeyError(f"fact key check failed: pk is NULL on {report['n_null']} rows")
    return report


def fact_preview(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows by key, date and scheduled departure."""
    return (fact.select("pk", "dt", "crs_departure_time")
            .orderBy(F.col("pk").asc_nulls_first(), F.col("dt").asc_nulls_first(),
                     F.col("crs_departure_time").asc_nulls_first())
            .limit(n))


def latest_versions(rows: DataFrame, extra_order: Sequence[str] = (), keys: Sequence[str] = ("pk",)) -> DataFrame:
    """One row per pk (or other ``keys``): the version delivered last.

    Versions delivered at the same time are decided by the current-flights
    columns in order, greatest first with NULL lowest, then by ``extra_order``
    columns the same way, so the choice never depends on row order.
    """
    order = [F.col("received_at").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in CURRENT_COLUMNS if c not in ("pk", "received_at")]
    order += [F.col(c).desc_nulls_last() for c in extra_order]
    return best_per_key(rows, keys, order)


def fact_to_store(raw: DataFrame) -> DataFrame:
    """The fact rows that a load stores: one per flight, its latest version."""
    rows = latest_versions(derive_fact(raw, keep=("received_at",)), ("wheels_off_time", "wheels_on_time"))
    return rows.select(*FACT_COLUMNS)


# Raw columns some reports read from the flight row behind each current flight.
RAW_EXTRAS = ("dep_delay", "arr_delay", "taxi_out", "taxi_in", "distance", "diverted", "carrier_delay",
              "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")


def current_flights(raw: DataFrame, extras: Sequence[str] = ()) -> DataFrame:
    """The current-flights table of raw flight rows: per composite key, the
    latest delivered version.  ``extras`` keeps raw columns of that version."""
    extras = tuple(extras)
    derived = derive_fact(raw, keep=("received_at",) + extras)
    tie = ("wheels_off_time", "wheels_on_time") + extras
    latest = latest_versions(derived, extra_order=tie)
    return latest.select(*CURRENT_COLUMNS, *extras)
