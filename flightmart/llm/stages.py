"""Stages of the corpus pipeline: functions of (spark, docs, tables folder).

All but the last return the columns they were given.  Documents with NULL ids,
texts or sources pass like any other; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.contamination import benchmark_blocks, remove_contaminated
from flightmart.llm.mixture import mix_documents, word_count
from flightmart.llm.near_duplicates import near_duplicates
from flightmart.llm.secrets import fit_ratio, labelled_samples, redact
from flightmart.llm.storage import stored
from flightmart.llm.toxicity import fit_on_labels, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that are likelier not toxic."""
    model = fit_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity(model, "text")["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word
    shingles.  Rows are numbered first, so that repeated ids stay apart."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows, doc_id="_row")
    surplus = stored(found.where("doc_id != component_id").select(F.col("doc_id").alias("_row")), "surplus")
    return rows.join(surplus, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that repeat no ten words of a benchmark item."""
    return remove_contaminated(docs, benchmark_blocks(spark.read.parquet(f"{root}/benchmark.parquet")))


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    clean = redact(rows, "text", fit_ratio(labelled_samples(docs)))
    changed = {"text": F.col("text"), "n_chars": F.when(
        F.col("text") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("text"))} if "n_chars" in docs.columns else {
        "text": F.col("text")}
    return clean.select(*[changed.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``, the words to take of
    each: above its own length, it is read more than once."""
    taken = mix_documents(docs, word_count("text")).where("taken > 0")
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "taken"], "taken")
