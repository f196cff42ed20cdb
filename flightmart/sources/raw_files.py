"""Delivered CSV and JSON files, each read by its own header or keys.

Spark binds the columns of a CSV file by position.  Deliveries change their
column order now and then, so the files are first grouped by header and every
group is read under its own; Spark then checks each file against it again.
"""

from __future__ import annotations

import csv
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Quotes are doubled inside quoted values, which may hold line breaks.
CSV_FORMAT = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'}

FILE_PATH, MODIFIED = "_file_path", "_file_modified"


class MissingColumnsError(ValueError):
    """An input lacks columns that the jobs read."""


def plain_name(header: str) -> str:
    """The column name that a file's header stands for."""
    return header.strip("﻿ \t").lower().replace(" ", "_")


def check_columns(found, needed, what: str) -> None:
    """Raise ``MissingColumnsError`` unless every needed column is there."""
    known = {plain_name(c) for c in found}
    missing = [name for name in needed if name not in known]
    if missing:
        raise MissingColumnsError(f"{what} lacks expected columns: {', '.join(missing)}")


def _text_fields(names) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def read_csv_files(spark: SparkSession, path: str, needed, what: str, **options) -> DataFrame:
    """The rows of all CSV files under ``path`` (a file, folder or glob) as text,
    columns named as by ``plain_name``, with each file's path and time of change.

    The header of a file is its line that names all ``needed`` columns.  A file
    without one raises ``MissingColumnsError``.  Values are kept as they stand:
    outer blanks, quotes and line breaks included.
    """
    line = F.translate(F.lower("value"), " ", "_")
    names_all = reduce(and_, [F.contains(line, F.lit(name)) for name in sorted(needed, key=len, reverse=True)])
    headers = (spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("file"))
               .agg(F.max(F.when(names_all, F.col("value"))).alias("header")))
    layouts = headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    parts = []
    for layout in layouts:
        files = [unquote(f) for f in layout["files"]]
        if layout["header"] is None:
            check_columns(spark.read.options(**CSV_FORMAT | options).csv(files[0]).columns, needed, f"{what} ({files[0]})")
            raise MissingColumnsError(f"{what}: {files[0]} has no header in one line")
        header = next(csv.reader([layout["header"]], delimiter=options.get("sep", ",")))
        check_columns(header, needed, what)
        rows = spark.read.options(**CSV_FORMAT | options).schema(_text_fields(header)).csv(files)
        parts.append(rows.select(*[F.col(f"`{c}`").alias(plain_name(c)) for c in header],
                                 F.col("_metadata.file_path").alias(FILE_PATH),
                                 F.col("_metadata.file_modification_time").alias(MODIFIED)))
    if not parts:
        raise MissingColumnsError(f"{what}: no header found under {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_json_records(spark: SparkSession, path: str, needed, known, what: str, **options) -> DataFrame:
    """JSON records, one per line, as text.

    The keys come from the first record that has all ``needed`` ones, so there
    is no pass over the data to infer a schema; only files without such a record,
    such as arrays of records, take one.
    """
    keys = spark.read.text(path).select(F.json_object_keys("value").alias("keys"))
    plain = F.transform("keys", lambda k: F.translate(F.lower(F.trim(k)), " ", "_"))
    complete = keys.where(F.size(F.array_except(F.array(*map(F.lit, needed)), plain)) == 0).first()
    if complete is None or options:
        rows = spark.read.options(**options).option("primitivesAsString", True).json(path)
        check_columns(rows.columns, needed, what)
    else:
        own = {plain_name(k): k for k in complete["keys"]}
        rows = spark.read.schema(_text_fields([*own.values(), *(c for c in known if c not in own)])).json(path)
    return rows.select(*[F.col(f"`{c}`").alias(plain_name(c)) for c in rows.columns])
