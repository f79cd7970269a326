"""Bounded samples of labelled documents, and the split that holds some out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str | Column, divisor: int) -> Column:
    """Checksum of a document's id modulo `divisor`: a split that never changes."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % divisor


def sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, rows: int) -> DataFrame:
    """At most `rows` labelled documents: doc_id, text, label. Which ones depends on their ids alone."""
    chosen = (
        labels.where(keep & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(chosen, "doc_id")
