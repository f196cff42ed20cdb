"""Sinks for the star tables.

Overwrite and partition modes are set per write, never on the session, so the
caller's session settings cannot change what a job stores.  Partitioned
writes first rebalance rows by the partition columns: rows of one partition
value meet in few tasks (few files per partition), while AQE splits a value
too large for one task (a heavy day) and merges small ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def overwrite_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Replace the whole table, one directory per value of ``by``."""
    (df.hint("rebalance", by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(by).parquet(path))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a small unpartitioned table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def append_partitioned(df: DataFrame, path: str, by: str | list[str]) -> None:
    """Add rows to the table's partitions without looking at stored rows."""
    by = [by] if isinstance(by, str) else list(by)
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str | list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay.

    Uses dynamic partition overwrite.  ``df`` must not be a plan that reads
    ``path`` itself: materialise it first (see ``materialize``).
    """
    by = [by] if isinstance(by, str) else list(by)
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    try:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath))
    except AttributeError:
        try:
            spark.read.parquet(path).schema
            return True
        except Exception:
            return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must materialise intermediate results or keep state put them
    here, never in a machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark)}/flightmart/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written rows, so a lost executor costs only the
    tasks it was running, and each step reads only the columns it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared folder.

    The reliable checkpoint survives the loss of executors, unlike a local
    checkpoint, and lets a job overwrite a path that ``df`` was read from.
    """
    spark = spark or df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)
