"""Clean a document corpus and mix it for training.

Five stages, each a function of (spark, docs, tables folder): toxic documents
go, one document of each group of near copies stays, documents that repeat
benchmark passages go, secrets are blanked out, and the rest is mixed to the
sources' target weights.  ``run`` stores every stage's result, so a stage starts
from written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.llm import stages
from flightmart.llm.storage import stored

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("benchmark_passages", stages.drop_contaminated),
    ("secrets", stages.blank_secrets),
    ("source_mix", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
