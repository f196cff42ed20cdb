"""Tables whose partitions are replaced as a whole.

New content is written beside the old one under a version of its own; a small
log then names it as the content of its partitions.  Readers follow the log, so
a run that stops at any point leaves the table as it was before or as it is
after, never between.  Old versions stay in storage, but nothing lists them.
One writer at a time.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.operators import best_per_key
from flightmart.sources.readers import table_path
from flightmart.sources.writers import append_partitioned, path_exists


def _log(spark: SparkSession, root: str, name: str, by: T.StructField) -> DataFrame:
    path = table_path(root, f"{name}_versions")
    schema = T.StructType([T.StructField("number", T.LongType()), T.StructField("version", T.StringType()), by])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def publish_partitions(df: DataFrame, root: str, name: str, by: str) -> None:
    """Make ``df`` the content of the partitions that it has rows for."""
    version = f"v{uuid.uuid4().hex}"
    append_partitioned(df.withColumn("version", F.lit(version)), table_path(root, name), ["version", by])
    last = _log(df.sparkSession, root, name, df.schema[by]).agg(F.max("number")).first()[0]
    (df.select(F.lit((last or 0) + 1).cast("long").alias("number"), F.lit(version).alias("version"), by).distinct()
     .coalesce(1).write.mode("append").parquet(table_path(root, f"{name}_versions")))


def read_published(spark: SparkSession, root: str, name: str, schema: T.StructType, by: str) -> DataFrame:
    """The current rows of a published table; empty when there is none yet.

    The log has one current entry per partition.  These become a literal filter
    on the partition columns, so only current folders are listed and read.
    """
    live = (best_per_key(_log(spark, root, name, schema[by]), [by], [F.col("number").desc()])
            .groupBy("version").agg(F.collect_set(by).alias("held"), F.count_if(F.col(by).isNull()).alias("nulls"))
            .collect())
    if not live:
        return spark.createDataFrame([], schema)
    current = [(F.col("version") == r["version"])
               & (F.col(by).isin(r["held"]) | (F.col(by).isNull() if r["nulls"] else F.lit(False))) for r in live]
    base = table_path(root, name)
    return (spark.read.schema(T.StructType(schema.fields + [T.StructField("version", T.StringType())]))
            .option("basePath", base).parquet(*[f"{base}/version={r['version']}" for r in live])
            .where(reduce(or_, current)).select(*schema.fieldNames()))
