"""Token counts of whole texts under a sentencepiece model, without a shuffle of pre-tokens.

No piece of the model spans a space or a line break after other text, so a text's count is the sum
over its words. Two tiers look the words up: a broadcast table of the corpus's most frequent words,
at most `table_size` of them, and behind it a cache in each worker that encodes a word on first sight.
The frequent words come from a mergeable sketch over all texts, of which only a fixed number of
counters leaves each task; the table decides speed alone, never a count.

Null and empty texts have no tokens. Strings such as "<s>" inside a text are ordinary text.
"""

from __future__ import annotations

import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .worker import WordCache, once, read_bytes, slices, texts, words_between_blanks

SPACE = "▁"  # the model's own sign for a space
_RUNS = re.compile(" +[^ ]*")


class PieceCounter:
    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words = WordCache(self.word_length)
        self.frequent = frequent or {}

    def word_length(self, word: str) -> int:
        # The model puts a space sign before every text it encodes; a word after a line break has none.
        n = len(self.model.encode(word))
        return n - 1 if word[:1] == "\n" else n

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        words = None if text[0] in " \n" or text[-1] == " " else words_between_blanks(text)
        if words is None:  # runs of spaces can join into longer pieces, so each run stays with its word
            return sum(len(self.model.encode(run[1:])) if len(run) > 1 else 1 for run in _RUNS.findall(" " + text))
        total, known, rest = 0, self.frequent.get, self.words
        for word in words:
            n = known(word)
            total += rest[word] if n is None else n
        return total


def frequent_words(docs: DataFrame, table_size: int = 4_000, counters: int = 16_384) -> list[str]:
    """The about `table_size` most frequent words of all texts, from sketches of `counters` counters
    that are merged in two steps, so that no task reads the sketches of all others."""
    words = F.explode(F.split(F.regexp_replace("text", "\n", " \n"), " ")).alias("word")
    parts = docs.select(words, F.pmod(F.spark_partition_id(), F.lit(256)).alias("part")).where("length(word) between 1 and 48")
    sketches = parts.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {counters})").alias("sketch"))
    merged = sketches.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))  # no row without texts
    tops = merged.select(F.expr(f"approx_top_k_estimate(sketch, {table_size})").alias("top")).collect()
    return [r["item"] for row in tops for r in row["top"]]


def count_tokens(docs: DataFrame, model_path: str, table_size: int = 4_000) -> DataFrame:
    """(doc_id, text) -> (doc_id, n_bytes, n_tokens). Other columns are not carried."""
    context = docs.sparkSession.sparkContext
    proto = read_bytes(model_path)
    counter = PieceCounter(proto)
    table = context.broadcast({w: counter.word_length(w) for w in frequent_words(docs, table_size)})
    model = context.broadcast(proto)

    def count(batches):
        kept = once("pieces", model_path, lambda: PieceCounter(model.value))
        kept.frequent = table.value
        for batch in slices(batches):
            found = texts(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in found], pa.int64()), pa.array(map(kept.count, found), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
