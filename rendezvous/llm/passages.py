"""Removal of passages that repeat across documents, by content-defined chunking.

A gear hash rolls over each text's words, and a chunk ends where the hash is the smallest of its
neighbourhood. Ends depend on a few words around them alone, so the same passage is cut the same
way wherever it stands, whatever was inserted before it. A chunk belongs to the document with the
least id that holds it. In other documents, neighbouring chunks that belong elsewhere are a match,
which is then extended word by word against the documents that its outermost chunks belong to.
Matches of at least `shortest` words are removed.

A match starts from `ANCHOR` words in whole chunks. Chunks have about six words, so longer passages are
as good as always found. Words are compared without case. Repeats within one document stay. Texts without
such passages stay as they are, to the character; null and empty texts and rows without an id too. Rows
that share an id are cut each by their own text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .shingles import mix, word_hashes
from .worker import slices, texts

SHORTEST = 50
ANCHOR = 12  # words in whole chunks from which a match is extended
AROUND = 4  # chunks beyond a match in which its passage can end: up to two differ at its edge, others can belong elsewhere
REACH = 3  # words on either side among which a chunk's end has the smallest hash
_WORD = re.compile(r"\S+")


def chunk_starts(words: np.ndarray) -> np.ndarray:
    """Indices of the words that begin a chunk."""
    if not len(words):
        return np.empty(0, np.int64)
    gear, rolling = mix(words), mix(words)
    for k in range(1, min(4, len(words))):  # each step shifts by 16 bits, so four words take part
        rolling[k:] += gear[:-k] << np.uint64(16 * k)
    spread = mix(rolling)
    least = np.ones(len(words), bool)
    for k in range(1, min(REACH + 1, len(words))):
        least[k:] &= spread[k:] < spread[:-k]
        least[:-k] &= spread[:-k] <= spread[k:]
    ends = np.flatnonzero(least[:-1]) + 1
    return np.concatenate([[0], ends])


def digests(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each chunk, of its words in order."""
    if not len(starts):
        return np.empty(0, np.int64)
    place = np.arange(len(words)) - np.repeat(starts, np.diff([*starts, len(words)]))
    return np.add.reduceat(mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), starts).view(np.int64)


def chunks(docs: DataFrame) -> DataFrame:
    """(keys, text) -> one row per chunk: the keys, digest, start and words (counted in words)."""
    keys = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in slices(batches, 128):
            row, digest, start, length = [], [], [], []
            for i, text in enumerate(texts(batch)):
                words = word_hashes(text)
                at = chunk_starts(words)
                row.append(np.full(len(at), i))
                digest.append(digests(words, at))
                start.append(at)
                length.append(np.diff([*at, len(words)]))
            row, digest, start, length = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (row, digest, start, length))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row, pa.int32())) for c in keys), pa.array(digest, pa.int64()), pa.array(start, pa.int32()), pa.array(length, pa.int32())],
                [*keys, "digest", "start", "words"],
            )

    return docs.mapInArrow(run, f"{_fields(docs, keys)}, digest long, start int, words int")


def _fields(table: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in names)


def match_edges(chunks: list[dict]) -> list[tuple]:
    """Chunks of one text that belong elsewhere -> (start, end, owner, digest, at, forward) for each way to extend a match.

    The match is words start to end. From word `at` it goes on, forwards or backwards, as far as the text
    of `owner` does beside the chunk `digest`. The outermost chunks of a match can have different owners.
    """
    matches: list[list[dict]] = []
    for c in sorted(chunks, key=lambda c: c["start"]):
        if matches and matches[-1][-1]["start"] + matches[-1][-1]["words"] == c["start"]:
            matches[-1].append(c)
        else:
            matches.append([c])
    edges = []
    for match in matches:
        start, end = match[0]["start"], match[-1]["start"] + match[-1]["words"]
        if end - start >= ANCHOR:
            first = {c["owner"]: c for c in reversed(match[:AROUND])}
            last = {c["owner"]: c for c in match[-AROUND:]}
            edges += [(start, end, owner, c["digest"], c["start"], False) for owner, c in first.items()]
            edges += [(start, end, owner, c["digest"], c["start"] + c["words"], True) for owner, c in last.items()]
    return edges


def neighbourhoods(text: str, wanted: list[int]) -> list[tuple[int, bytes, bytes]]:
    """Word hashes before and after each wanted chunk of a text, nearest first. Of equal chunks, the first counts."""
    words = word_hashes(text)
    starts = chunk_starts(words)
    bounds, place = [*starts.tolist(), len(words)], {}
    for k, digest in enumerate(digests(words, starts).tolist()):
        place.setdefault(digest, k)
    found = []
    for digest in wanted:
        if (k := place.get(digest)) is not None:
            before = words[bounds[max(k - AROUND, 0)] : bounds[k]][::-1]
            after = words[bounds[k + 1] : bounds[min(k + 1 + AROUND, len(starts))]]
            found.append((digest, before.tobytes(), after.tobytes()))
    return found


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words both begin with."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def extended(text: str, edges: list[dict], shortest: int) -> list[tuple[int, int]]:
    """Matches (start, end) extended at their edges; those that then meet are joined, and the long ones returned."""
    words, spans = word_hashes(text), []
    for e in edges:
        start, end, at, beside = e["start"], e["end"], e["at"], np.frombuffer(e["beside"] or b"", np.uint64)
        if e["forward"]:
            end = max(end, at + _equal_words(words[at:], beside))
        else:
            start = min(start, at - _equal_words(words[:at][::-1], beside))
        spans.append((start, end))
    joined: list[list[int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return [(a, b) for a, b in joined if b - a >= shortest]


def cut(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without the words from start to end of each run, nor the blanks behind them."""
    at = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, behind = [], 0
    for start, end in runs:
        kept.append(text[behind : at[start]])
        behind = at[end]
    return "".join([*kept, text[behind:]])


def _edges(foreign: DataFrame) -> DataFrame:
    """Chunks that belong elsewhere -> one row per edge of a match, see match_edges."""
    names = ["start", "end", "owner", "digest", "at", "forward"]
    types = [pa.int32(), pa.int32(), None, pa.int64(), pa.int32(), pa.bool_()]
    by_text = foreign.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "words", "owner", "digest")).alias("chunks"), F.sum("words").alias("n"))

    def run(batches):
        for batch in slices(batches):
            row, edges = [], []
            for i, held in enumerate(batch.column("chunks").to_pylist()):
                found = match_edges(held)
                row += [i] * len(found)
                edges += found
            keys = [batch.column(c).take(pa.array(row, pa.int32())) for c in ("doc_id", "version")]
            values = [pa.array(list(x), t or keys[0].type) for x, t in zip(zip(*edges) if edges else [()] * 6, types)]
            yield pa.RecordBatch.from_arrays([*keys, *values], ["doc_id", "version", *names])

    kind = foreign.schema["doc_id"].dataType.simpleString()
    return by_text.where(F.col("n") >= ANCHOR).drop("n").mapInArrow(run, f"doc_id {kind}, version int, start int, end int, owner {kind}, digest long, at int, forward boolean")


def _beside(docs: DataFrame, edges: DataFrame, held: str) -> DataFrame:
    """What stands before and after the chunks at which matches can be extended: owner, digest, before, after.

    All columns of `docs` are kept up to the function, so that its shuffle is the one of the last join as well."""
    wanted = edges.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_set("digest").alias(held))
    asked = docs.join(wanted, "doc_id")

    def run(batches):
        for batch in slices(batches):
            row, found = [], []
            for i, (text, digests) in enumerate(zip(texts(batch), batch.column(held).to_pylist())):
                here = neighbourhoods(text, digests)
                row += [i] * len(here)
                found += here
            digest, before, after = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(digest, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["owner", "digest", "before", "after"]
            )

    found = asked.mapInArrow(run, f"owner {docs.schema['doc_id'].dataType.simpleString()}, digest long, before binary, after binary")
    return found.groupBy("owner", "digest").agg(F.min("before").alias("before"), F.min("after").alias("after"))  # one row, if rows share an id


def remove_repeats(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Documents with repeated passages cut from `text`, and removed_words int beside their columns. A column
    of that name, as an earlier run leaves it, is replaced."""
    docs = docs.drop("removed_words")
    unused = "_" * max(map(len, docs.columns))  # begins names that no column has
    held, version = f"{unused}edges", f"{unused}version"
    named = docs.where("doc_id is not null").withColumn(version, F.hash("text"))
    spark, made = docs.sparkSession, chunks(named.select("doc_id", F.col(version).alias("version"), "text"))
    folder = work_dir(spark, "chunks")
    made.write.parquet(folder)  # read twice below
    found = spark.read.schema(made.schema).parquet(folder)
    owners = found.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner <> last").select("digest", "owner").checkpoint()
    edges = _edges(found.join(owners, "digest").where("doc_id <> owner")).checkpoint()
    beside = edges.join(_beside(named, edges, held), ["owner", "digest"], "left").withColumn("beside", F.when(F.col("forward"), F.col("after")).otherwise(F.col("before")))
    by_id = beside.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end", "at", "forward", "beside")).alias(held))
    kept = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in slices(batches):
            out, removed = [], []
            for text, own, edges in zip(*(batch.column(c).to_pylist() for c in ("text", version, held))):
                edges = [e for e in edges or [] if e["version"] == own]
                runs = extended(text, edges, shortest) if edges else []
                out.append(cut(text, runs) if runs else text)
                removed.append(sum(b - a for a, b in runs))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(out, pa.string()), pa.array(removed, pa.int32())], [*kept, "text", "removed_words"])

    done = named.join(by_id, "doc_id", "left").mapInArrow(run, f"{_fields(docs, kept)}, text string, removed_words int")
    return done.select(*docs.columns, "removed_words").union(docs.where("doc_id is null").withColumn("removed_words", F.lit(0)))
