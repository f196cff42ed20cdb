"""The corpus jobs over stored tables: each takes a Spark session and the
folder that holds the tables, applies one operator to a whole table and returns
its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.contamination import benchmark_report
from flightmart.llm.language_model import language_model_report
from flightmart.llm.licenses import license_report
from flightmart.llm.mixture import mixture_report
from flightmart.llm.near_duplicates import near_duplicate_report
from flightmart.llm.secrets import secret_report
from flightmart.llm.simhash import simhash_report
from flightmart.llm.toxicity import toxicity_report
from flightmart.llm.url_rules import judge_urls


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document."""
    return license_report(_table(spark, root, "documents"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """The crawl rules applied to every page."""
    return judge_urls(_table(spark, root, "pages"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, with components."""
    return near_duplicate_report(_table(spark, root, "documents"), shingle_words=3, percent=85)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the benchmark passages of ten words that they repeat."""
    return benchmark_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix weighted by source takes of every document."""
    return mixture_report(_table(spark, root, "documents"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    return toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from six of seven documents."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return language_model_report(_table(spark, root, "documents"), fold != 2)


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, known forms and random strings."""
    return secret_report(_table(spark, root, "documents"))


def group_by_simhash(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in at most two bits, with components."""
    return simhash_report(_table(spark, root, "documents"), shingle_words=3, radius=2)
