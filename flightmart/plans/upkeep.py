"""Upkeep of the stored fact: its files, and flights that daily loads lost.

Compaction rewrites the date partitions that daily appends leave in many small
files.  The new content is first written in full to the shared scratch folder
and a log entry names it; only then are the partitions replaced, and a second
entry closes the compaction.  After a stop the next run finds the open entry and
replaces the partitions again from the same copy, so no row is lost or doubled.
Nothing may append to the fact while a compaction is open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from flightmart.operators import best_per_key
from flightmart.plans.loads import FACT, read_stored, touched_partitions
from flightmart.sources.readers import table_path
from flightmart.sources.schemas import FCT_FLIGHTS
from flightmart.sources.writers import append_partitioned, materialize, scratch_path

#: The log of compactions: per entry a date's files and bytes once it is closed.
COMPACTIONS = "fct_flights_compactions"
COMPACTION_LOG = T.StructType([
    T.StructField("number", T.LongType()), T.StructField("copy", T.StringType()), T.StructField("open", T.BooleanType()),
    T.StructField("dt", T.DateType()), T.StructField("files", T.LongType()), T.StructField("bytes", T.LongType())])
TARGET_BYTES = 128 << 20


def fact_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and data files per date partition of the stored fact."""
    fact = spark.read.schema(FCT_FLIGHTS).parquet(table_path(root, FACT))
    return (fact.groupBy("dt", F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
            .groupBy("dt").agg(F.sum("rows").alias("rows"), F.count("*").alias("files")))


def restore_lost_flights(spark: SparkSession, current: DataFrame, root: str) -> DataFrame:
    """Put flights back that a daily load dropped when a late delivery replaced
    their whole date.

    ``current`` holds one fact row per flight.  Those whose key is on no stored
    row are appended; stored rows stay as they are, so a second run restores
    nothing.  Returns rows before, restored and after, per date.
    """
    stored = read_stored(spark, root, FACT, FCT_FLIGHTS).select("dt", "pk")
    lost = materialize(current.join(stored.select("pk"), "pk", "left_anti").select(*FCT_FLIGHTS.fieldNames()))
    # A key contains its date: each date of the current flights is stored or lost.
    both = stored.select("dt", F.lit(0).alias("lost")).union(lost.select("dt", F.lit(1)))
    report = materialize(both.groupBy("dt").agg(
        F.count_if(F.col("lost") == 0).alias("rows_before"), F.count_if(F.col("lost") == 1).alias("restored"),
        F.count("*").alias("rows_after")))
    append_partitioned(lost, table_path(root, FACT), "dt")
    return report


def _partition_files(spark: SparkSession, root: str) -> DataFrame:
    """(dt, rows, files, bytes) per date partition of the stored fact."""
    fact = spark.read.schema(FCT_FLIGHTS).parquet(table_path(root, FACT))
    per_file = fact.groupBy("dt", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.max("_metadata.file_size").alias("size"))
    return materialize(per_file.groupBy("dt").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes")))


def _log(spark: SparkSession, root: str, entries: DataFrame, number: int, copy: str, open_: bool) -> None:
    (entries.select(F.lit(number).cast("long").alias("number"), F.lit(copy).alias("copy"), F.lit(open_).alias("open"),
                    "dt", "files", "bytes")
     .coalesce(1).write.mode("append").parquet(table_path(root, COMPACTIONS)))


def plan_compaction(sizes: DataFrame, log: DataFrame, target_bytes: int) -> DataFrame:
    """(dt, parts): the dates to rewrite and the files that each gets.

    Dates that still have the files their last compaction left are not planned
    again, so rounding can't make a second run rewrite them.
    """
    last = best_per_key(log.where("not open"), ["dt"], [F.col("number").desc()])
    parts = F.greatest(F.lit(1), F.round(F.col("bytes") / target_bytes)).cast("int")
    same = (sizes["dt"].eqNullSafe(last["dt"]) & (sizes["files"] == last["files"]) & (sizes["bytes"] == last["bytes"]))
    return sizes.join(last, same, "left_anti").select("dt", parts.alias("parts"), "files").where("parts < files").drop("files")


def _copy_partitions(spark: SparkSession, root: str, plan: DataFrame, copy: str) -> None:
    """Write the planned dates to ``copy``, each row with the file it goes to."""
    fact = touched_partitions(read_stored(spark, root, FACT, FCT_FLIGHTS), plan, "dt")
    rows = fact.join(plan.withColumnRenamed("dt", "day"), fact["dt"].eqNullSafe(F.col("day"))).drop("day")
    part = F.pmod(F.xxhash64(*FCT_FLIGHTS.fieldNames()), F.col("parts")).cast("int")
    rows.withColumn("part", part).write.parquet(copy)


def _switch(spark: SparkSession, root: str, number: int, copy: str) -> None:
    """Replace the partitions that a complete copy holds, then close its entry.

    A date's files are written by different tasks, one each.
    """
    rows = spark.read.parquet(copy)
    most = rows.agg(F.max("parts")).first()[0]
    if most is not None:
        width = max(most, int(spark.conf.get("spark.sql.shuffle.partitions")))
        task = F.pmod(F.hash("dt") + F.col("part"), F.lit(width)).cast("int")
        (rows.repartitionById(width, task).select(*FCT_FLIGHTS.fieldNames()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(table_path(root, FACT)))
    spark.catalog.refreshByPath(table_path(root, FACT))
    _log(spark, root, _partition_files(spark, root), number, copy, open_=False)


def compact_fact_partitions(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite small files of the stored fact, date by date.

    A date below ``target_bytes`` ends as one file, a larger one as files of
    about that size; dates of one file, and dates unchanged since the last
    compaction, keep their files.  Returns dt, rows, files_before, files_after.
    """
    log = materialize(read_stored(spark, root, COMPACTIONS, COMPACTION_LOG))
    last = log.groupBy("number", "copy").agg(F.min("open").alias("open")).orderBy(F.desc("number")).first()
    if last and last["open"]:  # a run stopped before its partitions were replaced for certain
        _switch(spark, root, last["number"], last["copy"])
        log = materialize(read_stored(spark, root, COMPACTIONS, COMPACTION_LOG))
    before = _partition_files(spark, root)
    plan = materialize(plan_compaction(before, log, target_bytes))
    if not plan.isEmpty():
        number, copy = (last["number"] if last else 0) + 1, scratch_path(spark, "compaction")
        _copy_partitions(spark, root, plan, copy)
        _log(spark, root, spark.range(1).selectExpr("cast(null as date) dt", "0L files", "0L bytes"), number, copy, open_=True)
        _switch(spark, root, number, copy)
    after = _partition_files(spark, root)
    return before.join(after.select(F.col("dt").alias("day"), F.col("files").alias("files_after")),
                       before["dt"].eqNullSafe(F.col("day"))).select(
        "dt", "rows", F.col("files").alias("files_before"), "files_after")
