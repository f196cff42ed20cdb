"""Readers for the raw inputs.

Every reader binds columns by name under a declared all-text schema (the
delivery timestamp excepted) and fails when an expected column is missing, so
a file with reordered or dropped columns is never misread.
Names match without regard to case, and blanks stand for underscores.  Columns
that no job reads may be absent.  Empty text is turned into NULL at this edge,
but for airport records, where an empty code is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.sources import schemas
from flightmart.sources.raw_files import (
    FILE_PATH,
    MODIFIED,
    MissingColumnsError,
    check_columns,
    plain_name,
    read_csv_files,
    read_json_records,
)

#: Columns that no job reads; NULL when an input lacks them.
OPTIONAL = frozenset({"alias", "continent", "local_code"})


def _needed(schema: T.StructType, optional=OPTIONAL) -> list[str]:
    return [name for name in schema.fieldNames() if name not in optional]


def as_declared(df: DataFrame, schema: T.StructType, keep_empty: bool = False) -> DataFrame:
    """Select the schema's columns by name; empty text becomes NULL unless
    ``keep_empty``."""
    found = {plain_name(c): c for c in df.columns}
    cols = []
    for f in schema.fields:
        c = F.col(f"`{found[f.name]}`") if f.name in found else F.lit(None)
        if isinstance(f.dataType, T.StringType) and not keep_empty:
            c = F.when(c != F.lit(""), c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  what: str | None = None, keep_empty: bool = False, **options) -> DataFrame:
    """Read ``path`` in ``fmt`` under ``schema``, binding columns by name.

    Parquet binds by name natively; CSV files are bound by their own headers and
    JSON records by their keys (see ``raw_files``).
    """
    what = what or path
    needed = _needed(schema)
    if fmt == "parquet":
        check_columns(spark.read.parquet(path).columns, needed, what)
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = read_csv_files(spark, path, needed, what, **options)
    elif fmt == "json":
        df = read_json_records(spark, path, needed, schema.fieldNames(), what, **options)
    else:
        raise ValueError(f"unsupported input format {fmt!r}")
    return as_declared(df, schema, keep_empty)


def table_path(root: str, name: str) -> str:
    """Address of a table stored under a root directory (any Hadoop URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_flight_records(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Raw flight rows; every business field is text, received_at a timestamp.

    Parquet tables carry source_file and received_at.  Delivered CSV files
    (``path`` may be a glob over many files, read as one table, repeats kept)
    may have them as columns; otherwise they come from the file itself: its
    path, and its modification time as the arrival time (wall clock in UTC).
    """
    if fmt == "csv":
        delivery = {"source_file": F.col(FILE_PATH),
                    "received_at": F.to_utc_timestamp(F.col(MODIFIED), F.current_timezone()).cast("timestamp_ntz")}
        df = read_csv_files(spark, path, _needed(schemas.RAW_FLIGHTS, delivery), "flight rows", **options)
        if "received_at" in df.columns:
            delivery["received_at"] = F.coalesce(F.col("received_at").try_cast("timestamp_ntz"), delivery["received_at"])
        if "source_file" in df.columns:
            delivery["source_file"] = F.coalesce("source_file", FILE_PATH)
        return as_declared(df.withColumns(delivery), schemas.RAW_FLIGHTS)
    return read_declared(spark, path, schemas.RAW_FLIGHTS, fmt, what="flight rows", **options)


def read_airline_registry(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Airline registry rows, all text."""
    return read_declared(spark, path, schemas.RAW_AIRLINES, fmt, what="airline registry", **options)


def read_airport_codes(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Airport code records, all text (JSON records are read in line mode)."""
    return read_declared(spark, path, schemas.RAW_AIRPORTS, fmt, what="airport codes", keep_empty=True, **options)


class RawTables:
    """The three raw inputs stored as Parquet tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def flights(self) -> DataFrame:
        return read_flight_records(self.spark, table_path(self.root, "flight_records"))

    def flights_as_stored(self) -> DataFrame:
        """The flight table exactly as stored: empty text is kept."""
        path = table_path(self.root, "flight_records")
        check_columns(self.spark.read.parquet(path).columns, _needed(schemas.RAW_FLIGHTS), "flight rows")
        return self.spark.read.schema(schemas.RAW_FLIGHTS).parquet(path)

    def airlines(self) -> DataFrame:
        return read_airline_registry(self.spark, table_path(self.root, "airline_registry"))

    def airports(self) -> DataFrame:
        return read_airport_codes(self.spark, table_path(self.root, "airport_codes"))

    def flights_stream(self, max_files_per_trigger: int | None = None, keep_empty: bool = False) -> DataFrame:
        """The flight rows read as a stream from the files of the table."""
        path = table_path(self.root, "flight_records")
        check_columns(self.spark.read.parquet(path).columns, _needed(schemas.RAW_FLIGHTS), "flight rows")
        reader = self.spark.readStream.schema(schemas.RAW_FLIGHTS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        source = path if is_directory(self.spark, path) else f"{path[:-1]}[{path[-1]}]"  # a pattern for this one file
        return as_declared(reader.parquet(source), schemas.RAW_FLIGHTS, keep_empty)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a directory on its (Hadoop) file system."""
    try:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(jpath).isDirectory())
    except AttributeError:
        return not path.endswith(".parquet")
