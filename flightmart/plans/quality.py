"""Checks on the raw flight feed: validation, repeats, key conflicts,
unknown codes, column profile and delivery lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.functions import to_int, to_iso_date
from flightmart.operators import join_dimension
from flightmart.plans.facts import derive_fact
from flightmart.sources.schemas import FACT_COLUMNS
from flightmart.sources.writers import stored

# Validation rules in name order: rule name and the failing condition.
RULES = (
    ("bad_date", lambda: to_iso_date("fl_date").isNull()),
    ("bad_flight_number", lambda: to_int("op_carrier_fl_num").isNull()),
    ("missing_carrier", lambda: F.col("op_carrier").isNull() | (F.col("op_carrier") == "")),
)


def with_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``: the names of the rules they fail, sorted."""
    reasons = F.filter(F.array(*[F.when(cond(), F.lit(name)) for name, cond in RULES]), lambda x: x.isNotNull())
    return raw.withColumn("reasons", reasons)


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, failing rows with their reasons)."""
    checked = with_reasons(raw)
    ok = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0)
    return ok, bad


def validate_flight_rows(raw: DataFrame) -> DataFrame:
    """Failing raw rows with the key fields and their reasons."""
    _, bad = split_valid(raw)
    return bad.select("source_file", "fl_date", "op_carrier", "op_carrier_fl_num", "reasons")


#: Up to so many repeated lines, their hashes are sent to every executor.
BROADCAST_LINES = 5_000_000


def _possible_repeats(raw: DataFrame, line: list[str]) -> DataFrame:
    """The rows whose line has a hash that another row has too.

    Only hashes are shuffled for this; whole rows are when repeats abound.
    """
    hashed = raw.withColumn("_line", F.xxhash64(*line))
    repeated = stored(hashed.groupBy("_line").agg(F.count(F.lit(1)).alias("_c")).where("_c > 1").select("_line"),
                      "repeated-lines")
    how = "broadcast" if repeated.count() <= BROADCAST_LINES else "shuffle_hash"
    return hashed.join(repeated.hint(how), "_line", "left_semi").drop("_line")


def duplicate_flight_rows(raw: DataFrame) -> DataFrame:
    """Raw lines delivered more than once, in one file or again later.

    Lines are compared in full, but only those whose hash repeats.  Two
    aggregations, both combined map-side: first per (line, file), then per
    line, which also yields the number of distinct files without a distinct
    aggregate.
    """
    line = [c for c in raw.columns if c not in ("source_file", "received_at")]
    raw = _possible_repeats(raw, line)
    per_file = raw.groupBy(*line, "source_file").agg(
        F.count(F.lit(1)).alias("_c"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    per_line = per_file.groupBy(*line).agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("files"),
        F.min("_first").alias("first_received_at"), F.max("_last").alias("last_received_at"))
    return per_line.where(F.col("copies") >= 2).select(
        "fl_date", "op_carrier", "op_carrier_fl_num", "crs_dep_time", "copies", "files",
        "first_received_at", "last_received_at")


def conflicting_flight_keys(raw: DataFrame) -> DataFrame:
    """Composite keys carried by two or more differing derived rows."""
    fact = derive_fact(raw, keep=("received_at",))
    versions = fact.groupBy(*FACT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_c"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last"))
    per_key = versions.groupBy("pk").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_c").alias("rows"),
        F.min("_first").alias("first_received_at"), F.max("_last").alias("last_received_at"))
    return per_key.where(F.col("versions") >= 2)


def unknown_dimension_codes(fact: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes used by flights but missing from the
    dimensions, with flight counts.  Codes are counted first (map-side), so
    the anti-joins run over distinct codes only."""
    def unknown(role: str, column: str, dim: DataFrame) -> DataFrame:
        counts = fact.groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("flights"))
        keys = dim.select(F.col("iata_code").alias("code")).distinct()
        return join_dimension(counts, keys, "code", "left_anti").select(F.lit(role).alias("role"), "code", "flights")

    return (unknown("carrier", "airline_iata_code", airlines)
            .union(unknown("origin", "origin_airport", airports))
            .union(unknown("destination", "destination_airport", airports)))


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Nulls, empty text, distinct values and longest value of every column.

    ``raw`` is the table as stored (empty text not yet turned into NULL).  The
    columns are unpivoted into (column, value) pairs and counted per distinct
    pair, map-side, so one scan serves every column and no distinct aggregate
    has to hold a whole column.
    """
    text = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in text).alias("is_text"))
        for c in raw.columns])).alias("p")).select("p.*")
    per_value = pairs.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("c"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("c"))), F.lit(0)).alias("empty_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.char_length("value"))).alias("max_length"),
    )
    return prof.select("column_name", F.col("rows").cast("bigint"), F.col("null_rows").cast("bigint"),
                       F.col("empty_rows").cast("bigint"), F.col("distinct_values").cast("bigint"),
                       F.col("max_length").cast("int"))


def late_delivery_report(raw: DataFrame) -> DataFrame:
    """Per delivery date: rows, rows more than a day late, rows without a
    valid date and the longest lag in days."""
    delivery = F.to_date("received_at")
    dt = to_iso_date("fl_date")
    df = raw.select(delivery.alias("delivery_date"), dt.alias("dt"), F.date_diff(delivery, dt).alias("lag"))
    return df.groupBy("delivery_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag") > 1).alias("late_rows"),
        F.count_if(F.col("dt").isNull()).alias("bad_date_rows"), F.max("lag").cast("int").alias("max_lag_days"))
