"""Structured Streaming jobs over arriving flight rows.

Sources are streaming DataFrames of raw flight rows (for instance a file
source over the folder deliveries land in).  Append-style outputs go to
Parquet file sinks, which commit each micro-batch exactly once through their
metadata log; upserts and running totals go through ``foreachBatch`` into
keyed tables whose merge is idempotent, so a replayed micro-batch after a
restart leaves them unchanged.  Progress and state live in the checkpoint
folder passed in, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flightmart.functions import clock_minutes, to_iso_date
from flightmart.operators import join_dimension
from flightmart.plans.facts import derive_fact
from flightmart.plans.loads import CURRENT_SCHEMA, merge_current, touched_partitions
from flightmart.sources.readers import as_declared
from flightmart.sources.versions import publish_partitions, read_published
from flightmart.sources.writers import materialize, path_exists

AVAILABLE_NOW = {"availableNow": True}

# Columns that readers of the streamed fact usually want; the store has them all.
STREAM_FACT_COLUMNS = ("pk", "dt", "airline_iata_code", "flight_number", "origin_airport",
                       "destination_airport", "departure_time", "delay_time", "is_delayed",
                       "is_cancelled", "main_delay_reason", "received_at")


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def ingest_fact(source: DataFrame, fact_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Derive fact rows as flight rows arrive and append them, partitioned by
    dt, to a file sink; restarts resume from the checkpoint without loss or
    duplicates."""
    rows = derive_fact(source, keep=("received_at",))
    writer = (rows.writeStream.format("parquet").option("path", fact_path)
              .option("checkpointLocation", checkpoint).partitionBy("dt").outputMode("append"))
    return _start(writer, trigger)


def late_row_condition(max_days: int = 3) -> F.Column:
    """True for rows received later than their flight date plus ``max_days``
    days at 00:00 (rows without a valid date are never late here)."""
    dt = derive_dt()
    return dt.isNotNull() & (F.col("received_at") > F.date_add(dt, max_days).cast("timestamp_ntz"))


def derive_dt() -> F.Column:
    return to_iso_date("fl_date")


def quarantine_late_rows(source: DataFrame, quarantine_path: str, fact_path: str, checkpoint: str,
                         max_days: int = 3, trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Split arriving rows: late ones to a quarantine table, the rest to the
    fact stream.  Two queries over the same source, each with its own
    checkpoint and exactly-once file sink."""
    late = source.where(late_row_condition(max_days)).select(
        "source_file", "fl_date", "op_carrier", "op_carrier_fl_num", "received_at",
        F.date_diff(F.to_date("received_at"), derive_dt()).alias("lag_days"))
    q1 = _start(late.writeStream.format("parquet").option("path", quarantine_path)
                .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"), trigger)
    on_time = as_declared(source.where(~late_row_condition(max_days)), source.schema)
    q2 = ingest_fact(on_time, fact_path, f"{checkpoint}/fact", trigger)
    return q1, q2


def enrich_airlines(source: DataFrame, airlines: DataFrame, out_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Attach airline name and status from the (static) airline dimension to
    each arriving row; rows without a match keep NULL attributes."""
    rows = derive_fact(source, keep=("received_at",)).select("pk", "airline_iata_code", "received_at")
    dim = airlines.select(F.col("iata_code").alias("airline_iata_code"), F.col("name").alias("airline_name"),
                          F.col("active").alias("airline_active"))
    out = join_dimension(rows, dim, "airline_iata_code", "left")
    writer = (out.select("pk", "airline_iata_code", "received_at", "airline_name", "airline_active")
              .writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _start(writer, trigger)


def upsert_current(source: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the stored current-flights table up to date: each micro-batch is
    merged by pk (latest received_at wins).  The merge is idempotent, so a
    micro-batch replayed after a restart changes nothing."""
    rows = derive_fact(source, keep=("received_at",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current(batch.sparkSession, batch, root)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def replace_keys(spark: SparkSession, batch: DataFrame, root: str, name: str, schema: T.StructType,
                 keys: list[str], partition: str) -> None:
    """Store ``batch`` rows in a keyed table: rows of the batch replace stored
    rows with the same key.  Only the partitions the batch touches are read
    and published anew; applying the same batch twice gives the same table, and
    a stop at any point leaves it as it was."""
    cols = schema.fieldNames()
    batch = materialize(batch.select(*cols))
    old = touched_partitions(read_published(spark, root, name, schema, partition), batch, partition)
    same = None
    bkeys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    for k in keys:
        cond = old[k].eqNullSafe(bkeys[f"_k_{k}"])
        same = cond if same is None else same & cond
    kept = old.join(bkeys, same, "left_anti")
    merged = materialize(kept.select(*cols).union(batch))
    publish_partitions(merged, root, name, partition)


DAILY_COUNTS = T.StructType([
    T.StructField("airline_iata_code", T.StringType()),
    T.StructField("dt", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("cancelled", T.LongType()),
    T.StructField("last_received_at", T.TimestampNTZType()),
    T.StructField("month", T.DateType()),
])


def daily_airline_counts(source: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                         name: str = "daily_airline_counts") -> StreamingQuery:
    """Running totals of delivered and cancelled flights per (airline, dt).

    A stateful streaming aggregation in update mode; each micro-batch's
    updated totals replace the stored rows of their keys in a table
    partitioned by month.  No watermark: late
    rows count whenever they arrive, and the state holds one row per airline
    and day.
    """
    rows = derive_fact(source, keep=("received_at",))
    totals = rows.groupBy("airline_iata_code", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_cancelled").alias("cancelled"),
        F.max("received_at").alias("last_received_at")).withColumn("month", F.trunc("dt", "month"))

    def store(batch: DataFrame, batch_id: int) -> None:
        replace_keys(batch.sparkSession, batch, root, name, DAILY_COUNTS, ["airline_iata_code", "dt"], "month")

    writer = (totals.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


HOURLY_DELAYS = T.StructType([
    T.StructField("origin_airport", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("flights", T.LongType()),
    T.StructField("delayed", T.LongType()),
    T.StructField("delay_rate", T.DoubleType()),
])
OPEN_HOURS = T.StructType(HOURLY_DELAYS.fields[:4] + [T.StructField("received_at", T.TimestampNTZType())])


def scheduled_departure(dt: F.Column, clock: F.Column) -> F.Column:
    """Timestamp (no time zone) of a scheduled 'hh:mm' departure on date
    ``dt``; '24:00' is the next midnight."""
    return F.timestamp_add("MINUTE", clock_minutes(clock), dt.cast("timestamp_ntz"))


def _hours_of(batch: DataFrame, lateness_days: int, read_until) -> DataFrame:
    """Counts per airport and hour, with the latest delivery.  Rows that do not
    count meet in one group without airport or hour."""
    next_hour = F.floor(clock_minutes("crs_departure_time") / 60) + 1
    hour_end = F.timestamp_add("HOUR", next_hour, F.col("dt").cast("timestamp_ntz"))
    closes = F.timestamp_add("DAY", F.lit(lateness_days), hour_end)
    counts = F.col("origin_airport").isNotNull() & (F.col("received_at") <= closes)
    if read_until is not None:
        counts &= closes >= F.lit(read_until).cast("timestamp_ntz")
    start = F.timestamp_add("HOUR", F.lit(-1), hour_end)
    return (batch.select(F.when(counts, F.col("origin_airport")).alias("origin_airport"),
                         F.when(counts, start).alias("window_start"), "is_delayed", "received_at")
            .groupBy("origin_airport", "window_start")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if("is_delayed").alias("delayed"),
                 F.max("received_at").alias("received_at")))


def airport_hourly_delays(source: DataFrame, root: str, checkpoint: str, lateness_days: int = 3,
                          trigger: dict | None = None) -> StreamingQuery:
    """Departures and delayed departures per airport per scheduled clock hour.

    A row counts unless it is received more than ``lateness_days`` after the end
    of its hour.  Deliveries are read in the order in which they were received,
    so an hour can no longer change once one has arrived after that time: it is
    then published, once.  Flight dates play no part in this, so a flight dated
    far ahead closes nothing.

    Hours still open are the stream's state.  Every micro-batch reads those that
    the one before it left, and writes its own folders of closed and of open
    hours; a batch replayed after a stop writes the same folders again.
    """
    rows = derive_fact(source, keep=("received_at",))

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _hours(spark, f"{root}/open_hours/batch={batch_id - 1}", OPEN_HOURS)
        read_until = before.agg(F.max("received_at")).first()[0]
        hours = materialize(before.unionByName(_hours_of(batch, lateness_days, read_until))
                            .groupBy("origin_airport", "window_start")
                            .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
                                 F.max("received_at").alias("received_at")))
        now = F.lit(hours.agg(F.max("received_at")).first()[0]).cast("timestamp_ntz")
        closes = F.timestamp_add("DAY", F.lit(lateness_days), F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
        closed = F.coalesce(closes < now, F.lit(False))
        _with_rate(hours.where(closed)).write.mode("overwrite").parquet(f"{root}/closed_hours/batch={batch_id}")
        # One row without an hour carries the time up to which deliveries were read.
        clock = hours.agg(F.max("received_at").alias("received_at")).select(
            F.lit(None).cast("string").alias("origin_airport"), F.lit(None).cast("timestamp_ntz").alias("window_start"),
            F.lit(0).cast("bigint").alias("flights"), F.lit(0).cast("bigint").alias("delayed"), "received_at")
        left = hours.where(~closed & F.col("window_start").isNotNull())
        left.unionByName(clock).write.mode("overwrite").parquet(f"{root}/open_hours/batch={batch_id}")

    return _start(rows.writeStream.foreachBatch(close).option("checkpointLocation", checkpoint), trigger)


def _hours(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _with_rate(hours: DataFrame) -> DataFrame:
    return hours.select("origin_airport", "window_start", "flights", "delayed",
                        (F.col("delayed") / F.col("flights")).alias("delay_rate"))


def read_closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours published by ``airport_hourly_delays``."""
    return _hours(spark, f"{root}/closed_hours", HOURLY_DELAYS).select(*HOURLY_DELAYS.fieldNames())


def read_open_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hours that the last micro-batch left open, as counted so far."""
    states = _hours(spark, f"{root}/open_hours", T.StructType(OPEN_HOURS.fields + [T.StructField("batch", T.LongType())]))
    last = states.agg(F.max("batch")).first()[0]
    return _with_rate(states.where((F.col("batch") == F.lit(last)) & F.col("window_start").isNotNull()))


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed to a file sink, under a declared schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


__all__ = [
    "CURRENT_SCHEMA",
    "DAILY_COUNTS",
    "HOURLY_DELAYS",
    "STREAM_FACT_COLUMNS",
    "airport_hourly_delays",
    "daily_airline_counts",
    "enrich_airlines",
    "ingest_fact",
    "late_row_condition",
    "quarantine_late_rows",
    "read_closed_hours",
    "read_open_hours",
    "read_sink",
    "replace_keys",
    "scheduled_departure",
    "upsert_current",
]
