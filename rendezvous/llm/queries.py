"""Ready-made runs over a folder of tables (documents, labels, embeddings, ... as Parquet).

Each takes (spark, tables_dir), reads whole tables and returns a DataFrame. Tokenizer files are
taken from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, learned_partitions, licences, main_text, near_duplicates, packing, passages, pivot_index, quality, token_counts, toxicity
from .labelled import remainder

THRESHOLD = 0.3  # a score from here on counts as label 1
LONGEST = 4096  # tokens


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids joined by commas, digest of the text decoded from them."""
    coded = bpe.round_trip(read(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: toxicity score and decision, learned from three quarters of the labelled rows."""
    docs, held_out = read(spark, tables_dir, "documents"), remainder("doc_id", 4) == 2
    model = toxicity.fit_model(docs, read(spark, tables_dir, "labels"), ~held_out)
    return _decided(docs.select("doc_id", toxicity.score(docs, model).alias("score")), held_out)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: quality score and decision, learned from four fifths of the labelled rows."""
    docs, held_out = read(spark, tables_dir, "documents"), remainder("doc_id", 5) == 0
    model = quality.fit_model(docs, read(spark, tables_dir, "labels"), ~held_out)
    return _decided(docs.select("doc_id", quality.score(docs, model).alias("score")), held_out)


def _decided(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: where it lies in the document and in which sequence, with a checksum of its ids."""
    docs = read(spark, tables_dir, "documents")
    pieces = packing.cut_windows(docs, tokenizer("word_bpe_49k.json"))
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(summed, docs.count())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a context of 4096 tokens."""
    counted = token_counts.count_tokens(read(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONGEST)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the least document id of its group of near-duplicates (its own, if it has none)."""
    return near_duplicates.group(read(spark, tables_dir, "documents"))


def repeated_passages_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that another document holds already."""
    return passages.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 20th vector, the 20 nearest found by inner product."""
    return learned_partitions.search(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every 50th vector, the 5 largest inner products of vectors in whole 256ths."""
    return pivot_index.search(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per licence notice in a document: its paragraph, family and probability."""
    docs = read(spark, tables_dir, "documents")
    return licences.scan(docs, licences.fit_model(docs))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its main text and how many characters that has."""
    return main_text.extract(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
