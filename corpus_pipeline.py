"""From raw documents to packed training sequences.

Five stages in a row: reject low quality, reject toxic texts, keep one of each group of
near-duplicates, cut out passages repeated across documents, pack what is left into sequences.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rendezvous.llm import stages
from rendezvous.session import work_dir

STAGES = [
    ("quality", stages.keep_good),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each),
    ("repeated_passages", stages.cut_repeated_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
