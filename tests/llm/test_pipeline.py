"""The whole corpus pipeline on the smallest tables."""

import os

import corpus_pipeline
from rendezvous.llm import stages


def test_documents_become_packed_sequences(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in rows} < {r.doc_id for r in docs.select("doc_id").collect()}
    filled = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 4096


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    copies = docs.unionByName(docs.withColumn("doc_id", docs["doc_id"] + 1_000_000)).where("text is not null and text <> ''")
    kept = stages.keep_one_of_each(spark, copies, tables)
    assert kept.columns == docs.columns and kept.where("doc_id >= 1000000").isEmpty()
    cut = stages.cut_repeated_passages(spark, kept, tables)
    assert cut.columns == docs.columns and cut.where("n_chars <> length(text)").isEmpty()
