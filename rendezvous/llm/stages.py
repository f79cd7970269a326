"""Stages of the corpus pipeline: (spark, docs, tables_dir) -> DataFrame.

All but the last return the columns of `docs`. The classifiers learn from the tables `labels` and
`documents` in `tables_dir`; everything else works on `docs` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import near_duplicates, packing, passages, quality, toxicity
from .queries import THRESHOLD, read, tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of good quality."""
    model = quality.fit_model(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), F.lit(True))
    return docs.where(quality.score(docs, model) >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    model = toxicity.fit_model(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), F.lit(True))
    return docs.where(toxicity.score(docs, model) < THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates."""
    first = near_duplicates.group(docs).where("doc_id = group_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that another one holds already; n_chars follows the text."""
    done = passages.remove_repeats(docs).drop("removed_words")
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences of 4096."""
    return packing.pack(packing.cut_windows(docs, tokenizer("word_bpe_49k.json")), docs.count())
