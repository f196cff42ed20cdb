"""Loading the star tables into storage.

Tables live as Parquet directories under an output root (any Hadoop URI):
``dim_airlines`` partitioned by country, ``dim_airports`` by iso_country,
``dim_date`` unpartitioned and ``fct_flights`` partitioned by dt.  Overwrite
modes are chosen per write.  Stored tables are always read back under their
declared schema, so partition values are never re-inferred ('NA' stays text,
an empty partition reads as NULL).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightmart.functions import to_iso_date
from flightmart.operators import join_dimension
from flightmart.plans.dimensions import dim_airlines, dim_airports, dim_date_from
from flightmart.plans.facts import (
    CURRENT_COLUMNS,
    FactKeyError,
    check_fact_keys,
    derive_fact,
    fact_to_store,
    latest_versions,
)
from flightmart.plans.quality import split_valid
from flightmart.sources.readers import as_declared, table_path
from flightmart.sources.schemas import DIM_AIRLINES, DIM_AIRPORTS, DIM_DATE, FCT_FLIGHTS, RAW_FLIGHTS
from flightmart.sources.versions import publish_partitions, read_published
from flightmart.sources.writers import (
    append_partitioned,
    materialize,
    overwrite_partitioned,
    overwrite_table,
    path_exists,
    replace_partitions,
    scratch_path,
    stored,
)

FACT = "fct_flights"
CURRENT = "current_flights"
LEDGER = "fact_ledger"


def read_stored(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """A stored table under its declared schema, in declared column order;
    empty when the table does not exist yet."""
    path = table_path(root, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def touched_partitions(stored: DataFrame, incoming: DataFrame, column: str) -> DataFrame:
    """Stored rows of the partitions that ``incoming`` touches.

    The touched values are few (one per partition in the batch), so they are
    collected and applied as a literal filter on the partition column, which
    Spark prunes at planning time: only those partition folders are listed
    and read, however large the stored table is.
    """
    values = [r[0] for r in incoming.select(column).distinct().collect()]
    known = [v for v in values if v is not None]
    cond = F.col(column).isin(known) if known else F.lit(False)
    if len(known) < len(values):
        cond = cond | F.col(column).isNull()
    return stored.where(cond)


def store_dim_airlines(df: DataFrame, root: str) -> None:
    """Replace the stored airline dimension, partitioned by country."""
    overwrite_partitioned(df, table_path(root, "dim_airlines"), "country")


def store_dim_airports(df: DataFrame, root: str) -> None:
    """Replace the stored airport dimension, partitioned by iso_country."""
    overwrite_partitioned(df, table_path(root, "dim_airports"), "iso_country")


def store_dim_date(df: DataFrame, root: str) -> None:
    """Replace the stored date dimension."""
    overwrite_table(df, table_path(root, "dim_date"))


def store_dim_date_if_sound(dates: DataFrame, fact: DataFrame, root: str) -> bool:
    """Replace the stored date dimension unless the fact key check fails."""
    try:
        check_fact_keys(fact)
    except FactKeyError:
        return False
    store_dim_date(dates, root)
    return True


def load_valid_rows(raw: DataFrame, root: str) -> None:
    """Append the rows that satisfy every rule to the fact, and the others with
    their reasons to the quarantine table."""
    valid, failing = split_valid(raw)
    failing.write.mode("append").parquet(table_path(root, "quarantine"))
    append_partitioned(derive_fact(as_declared(valid, RAW_FLIGHTS)), table_path(root, FACT), "dt")


def load_flights(raw: DataFrame, root: str, replace: bool = False) -> dict:
    """Load the latest version of each flight in a set of raw rows."""
    return store_fact(fact_to_store(raw), root, replace)


def store_fact(fact: DataFrame, root: str, replace: bool = False) -> dict:
    """Check fact rows, then append them by dt, or let them replace the stored
    fact, and rebuild the date dimension from all stored rows.

    The rows are written once for the check and the load, each of which reads
    only the columns it needs.  Nothing is stored when a key repeats or is NULL
    (``FactKeyError``).
    """
    spark = fact.sparkSession
    staged = scratch_path(spark, "fact")
    fact.write.parquet(staged)
    fact = spark.read.schema(fact.schema).parquet(staged)
    report = check_fact_keys(fact)
    store = overwrite_partitioned if replace else append_partitioned
    store(fact, table_path(root, FACT), "dt")
    rebuild_dim_date(spark, root)
    return report


def build_warehouse(spark: SparkSession, flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                    root: str) -> DataFrame:
    """Build and store all four star tables; return their row counts.

    The airline and airport groups are independent of the flights: they are
    stored first, and a failed fact key check (raised as ``FactKeyError``)
    leaves them as built while storing neither dim_date nor the fact.  All
    tables are replaced, so building again from the same inputs changes nothing.
    """
    al = materialize(dim_airlines(airlines))
    store_dim_airlines(al, root)
    ap = materialize(dim_airports(airports))
    store_dim_airports(ap, root)
    report = load_flights(flights, root, replace=True)
    dates = read_stored(spark, root, "dim_date", DIM_DATE).count()
    counts = [("dim_airlines", al.count()), ("dim_airports", ap.count()), ("dim_date", dates),
              ("fct_flights", report["n_rows"])]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rebuild_dim_date(spark: SparkSession, root: str) -> None:
    """Rebuild the date dimension from the distinct dt of the stored fact."""
    fact = read_stored(spark, root, FACT, FCT_FLIGHTS)
    store_dim_date(materialize(dim_date_from(fact.select("dt"))), root)


def load_daily(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Daily load that is safe to repeat.

    ``batch`` holds the raw rows of whole delivery days.  Taking the days in
    order, each dt keeps the rows of the last day that delivered it, which in
    one pass means: per dt, the rows of its latest delivery date.  Those dt
    partitions of the stored fact are replaced (dynamic overwrite), every
    other partition stays, and the date dimension is rebuilt from the stored
    fact.  Loading the same batch again stores the same rows.
    """
    rows = derive_fact(batch, keep=("received_at",)).withColumn("_day", F.to_date("received_at"))
    # One row per date, stored so that Spark joins it without a shuffle of the flights.
    last = stored(batch.select(to_iso_date("fl_date").alias("dt"), F.to_date("received_at").alias("_day"))
                  .groupBy("dt").agg(F.max("_day").alias("_last")), "last-days")
    keep = join_dimension(rows, last, rows["dt"].eqNullSafe(last["dt"]), "inner").drop(last["dt"])
    keep = keep.where(F.col("_day") == F.col("_last")).select(*FCT_FLIGHTS.fieldNames())
    replace_partitions(keep, table_path(root, FACT), "dt")
    rebuild_dim_date(spark, root)


def append_deliveries(deliveries: DataFrame, root: str) -> None:
    """Append delivered raw rows to the stored fact by dt, with no key check
    and no look at stored rows; appending twice stores the rows twice."""
    append_partitioned(derive_fact(deliveries), table_path(root, FACT), "dt")


LEDGER_SCHEMA = T.StructType([T.StructField("load_id", T.StringType()),
                              T.StructField("source_file", T.StringType()),
                              T.StructField("received_at", T.TimestampNTZType())])

RESUMED_FACT = T.StructType(FCT_FLIGHTS.fields + [T.StructField("source_file", T.StringType()),
                                                  T.StructField("load_id", T.StringType())])


def resume_fact_appends(spark: SparkSession, raw: DataFrame, root: str, days_per_run: int | None = None) -> int:
    """Append every delivery not yet recorded as loaded, then record it.

    Each group of pending deliveries (taken in received_at order,
    ``days_per_run`` delivery days at a time, all at once by default) gets a
    fresh load id: its fact rows are appended by dt carrying that id, and only
    then are the deliveries recorded in the ledger under the id.  Readers see
    only rows of recorded loads (``read_resumed_fact``).  A stop at any point,
    during the append included, leaves at worst rows of an unrecorded load,
    which stay invisible; the next run appends those deliveries again under a
    new id.  So no delivery is lost or doubled, and nothing is ever deleted.
    Returns the number of deliveries loaded by this call.
    """
    ledger = read_stored(spark, root, LEDGER, LEDGER_SCHEMA)
    files = raw.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    # Stored, so that Spark knows how few they are and picks their rows without a shuffle of the flights.
    pending = stored(join_dimension(files, ledger.select("source_file"), "source_file", "left_anti")
                     .withColumn("_day", F.to_date("received_at")), "pending")
    span = pending.agg(F.count(F.lit(1)).alias("n"), F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
    if span["n"] == 0:
        return 0
    groups = [None] if days_per_run is None else list(range(0, (span["hi"] - span["lo"]).days + 1, days_per_run))
    for offset in groups:
        group = pending
        if offset is not None:
            start = F.date_add(F.lit(span["lo"]), offset)
            group = pending.where((F.col("_day") >= start) & (F.col("_day") < F.date_add(start, days_per_run)))
        load_id = uuid.uuid4().hex
        rows = raw.join(group.select("source_file"), "source_file", "left_semi")
        fact = derive_fact(rows, keep=("source_file",)).withColumn("load_id", F.lit(load_id))
        append_partitioned(fact, table_path(root, FACT), "dt")
        (group.select(F.lit(load_id).alias("load_id"), "source_file", "received_at").coalesce(1)
         .write.mode("append").parquet(table_path(root, LEDGER)))
    return span["n"]


def read_resumed_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact stored by ``resume_fact_appends``: rows of recorded loads only."""
    fact = read_stored(spark, root, FACT, RESUMED_FACT)
    done = read_stored(spark, root, LEDGER, LEDGER_SCHEMA).select("load_id").distinct()
    return join_dimension(fact, done, "load_id", "left_semi").drop("load_id")


CURRENT_SCHEMA = T.StructType(
    [f for f in FCT_FLIGHTS.fields if f.name in CURRENT_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType()), T.StructField("month", T.DateType())])


def merge_versions(spark: SparkSession, rows: DataFrame, root: str,
                   extras: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge derived flight rows with the stored current flights by pk, without
    storing anything: (latest version per delivered key, stored rows of the
    months they touch, these months merged)."""
    cols = [c for c in CURRENT_SCHEMA.fieldNames() if c != "month"]
    incoming = (latest_versions(rows.select(*cols, *extras), extra_order=extras).select(*cols)
                .withColumn("month", F.trunc("dt", "month")))
    incoming = stored(incoming, "incoming")
    old = touched_partitions(read_published(spark, root, CURRENT, CURRENT_SCHEMA, "month"), incoming, "month")
    if old.isEmpty():
        # Nothing stored in these months yet: the batch's latest versions are
        # the merged rows.
        return incoming, old, incoming
    return incoming, old, stored(latest_versions(old.union(incoming)).select(*cols, "month"), "merged")


def merge_current(spark: SparkSession, rows: DataFrame, root: str, extras: tuple[str, ...] = ()) -> None:
    """Merge derived flight rows (with received_at) into the stored
    current-flights table by pk.

    The table is partitioned by the month of dt; pk embeds dt, so all versions
    of a key share a partition.  Only the months the rows touch are read,
    merged (latest received_at wins, same tie rule as ``latest_versions``),
    materialised and published; merging the same rows again changes nothing,
    and a stop at any point leaves the table as it was.
    Late deliveries spread over weeks, so a day's merge rewrites about the
    same share of the table whether partitions are days or months, and months
    keep the file count small.
    """
    publish_partitions(merge_versions(spark, rows, root, extras)[2], root, CURRENT, "month")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The stored current-flights table, in its declared column order."""
    df = read_published(spark, root, CURRENT, CURRENT_SCHEMA, "month")
    return df.select(*CURRENT_COLUMNS)
