"""Stretches of a text that repeat with a period, such as one line pasted again and again.

A run is a stretch of words that are equal at a distance of its smallest period, that neither
neighbouring word continues, and that holds at least `times` periods and `shortest` words.

1. Periods are handled by octave: from P to 2P - 1. For each octave, a text is laid out in overlapping
   tiles of about 16 P words, 3 P apart, so that every run has a tile's middle in it.
2. In every tile, the words after and before the middle are compared with those one period on: how far
   they agree is the Z-function of the tile at its middle, read in both directions. Long agreements are
   found by doubling over hashes of prefixes.
3. A tile sees a fragment of a long run. Fragments of neighbouring tiles are joined in the task, and what
   is left is dealt by document and period and stitched together.
4. A run with period p also shows up at 2 p, 3 p, ...; of runs with the same ends the smallest period stays.

Words are what stands between ASCII blanks. Null and empty texts have no runs; rows that repeat each get
their result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .shingles import mix
from .worker import slices, texts

TIMES, SHORTEST = 4, 6
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = 1 << 20  # word pairs compared at a time


class Words:
    """The words of several texts in a row, with a word of its own kind after each text."""

    def __init__(self, split: list[list[bytes]]):
        self.lengths = np.array([len(w) for w in split], np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.words = mix(np.arange(self.lengths.sum() + len(split) + 2, dtype=np.uint64) + _BASE)
        for start, words in zip(self.starts.tolist(), split):
            self.words[start : start + len(words)] = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(self.words), _BASE)]))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.words) * self.powers[:-1])])

    def agree(self, a: np.ndarray, period: np.ndarray, limit: int, ahead: bool) -> np.ndarray:
        """How many words from a on (or before a) equal those one period later, up to about `limit`."""
        found, step = np.zeros(len(a), np.int64), 1 << (limit - 1).bit_length()
        while step:
            more = found + step
            low, high = (a + found, a + more) if ahead else (a - more, a - found)
            inside = (low >= 0) & (high + period < len(self.sums))
            low, high = np.where(inside, low, 0), np.where(inside, high, 0)
            same = (self.sums[high] - self.sums[low]) * self.powers[np.where(inside, period, 0)] == self.sums[high + period * inside] - self.sums[low + period * inside]
            found = np.where(inside & same, more, found)
            step //= 2
        return found

    def fragments(self, times: int, shortest: int):
        """Arrays (text, period, start, end) of fragments, for some tiles of one octave at a time."""
        low = 1
        while times * low <= max(self.lengths, default=0):
            middles = np.arange(1, len(self.words) - 1, (times - 1) * low)
            text = np.searchsorted(self.starts, middles, "right") - 1
            middles = middles[self.lengths[text] >= max(times * low, shortest)]
            some = max(1, _PAIRS // low)
            for k in range(0, len(middles), some):
                yield self._solve(middles[k : k + some], low, times, shortest)
            low *= 2

    def _solve(self, middles: np.ndarray, low: int, times: int, shortest: int):
        periods, w = np.arange(low, 2 * low), self.words
        later = np.minimum(middles[:, None] + periods, len(w) - 2)
        tile, which = np.nonzero(w[middles][:, None] == w[later])
        at, period, after = middles[tile], periods[which], later[tile, which]
        kept = (w[at + 1] == w[after + 1]) | (w[at - 1] == w[after - 1])
        at, period = at[kept], period[kept]
        reach = max(2 * times * low, shortest)
        start = at - self.agree(at, period, reach, False)
        end = at + period + self.agree(at, period, reach, True)
        kept = end - start >= np.maximum(times * period, shortest)
        return self._joined(start[kept], end[kept], period[kept])

    def _joined(self, start: np.ndarray, end: np.ndarray, period: np.ndarray):
        """Fragments of one period that share at least a period are one."""
        order = np.lexsort((end, start, period))
        start, end, period = start[order], end[order], period[order]
        if len(start):
            # Ends rise with starts, as fragments of one period are cut from runs that share less than a period.
            new = np.concatenate([[True], (period[1:] != period[:-1]) | (start[1:] > end[:-1] - period[1:])])
            start, period, end = start[new], period[new], np.maximum.reduceat(end, np.flatnonzero(new))
        text = np.searchsorted(self.starts, start, "right") - 1
        return text, period, start - self.starts[text], end - self.starts[text]


def _scan(docs: DataFrame, times: int, shortest: int) -> DataFrame:
    """(doc_id, text) -> doc_id, fragments, and words (joined by blanks) or, without fragments, their digest."""

    def run(batches):
        for batch in slices(batches, 256):
            split = [t.encode().split() for t in texts(batch)]
            found = [np.concatenate(x) for x in zip(*Words(split).fragments(times, shortest))] or [np.empty(0, np.int64)] * 4
            order = np.argsort(found[0], kind="stable")
            text, period, start, end = (x[order] for x in found)
            ends = np.searchsorted(text, np.arange(len(split) + 1)).astype(np.int32)
            joined = [b" ".join(w) for w in split]
            has = np.diff(ends) > 0
            fragments = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (period, start, end)], ["period", "start", "end"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends), fragments),
                    pa.array([w.decode() if x else None for w, x in zip(joined, has)], pa.string()),
                    pa.array([None if x else hashlib.sha256(w).hexdigest() for w, x in zip(joined, has)], pa.string()),
                ],
                ["doc_id", "fragments", "words", "digest"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fragments array<struct<period:long,start:long,end:long>>, words string, digest string")


def stitch(fragments: DataFrame) -> DataFrame:
    """(row, period, start, end) -> runs (row, start, end, period) with their smallest period."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("long")
    numbered = fragments.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
    whole = numbered.groupBy("row", "period", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return whole.groupBy("row", "start", "end").agg(F.min("period").alias("period"))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """Words that no run (start, end, period) holds after its first period."""
    open_runs = np.zeros(len(words) + 1, np.int64)
    for start, end, period in runs:
        open_runs[start + period] += 1
        open_runs[end] -= 1
    return [w for w, held in zip(words, np.cumsum(open_runs).tolist()) if not held]


def find_runs(docs: DataFrame, times: int = TIMES, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, text) -> (doc_id, runs, text_sha256).

    runs: array of (start, period, length), counted in words, in order. text_sha256: digest of
    the text's words joined by single blanks, with only the first period of each run.
    """
    if times < 2:
        raise ValueError("a run has at least two periods")
    spark, folder, scanned = docs.sparkSession, work_dir(docs.sparkSession, "runs"), _scan(docs, times, shortest)
    scanned.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)  # numbered once, read twice
    rows = spark.read.schema(f"row long, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in scanned.schema)}").parquet(folder)
    runs = stitch(rows.select("row", F.inline("fragments")))
    listed = runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", (F.col("end") - F.col("start")).alias("length")))).alias("runs"))

    def collapse(batches):
        for batch in slices(batches, 256):
            digests = []
            for words, found in zip(batch.column("words").to_pylist(), batch.column("runs").to_pylist()):
                kept = without_repeats(words.split(" "), [(r["start"], r["start"] + r["length"], r["period"]) for r in found])
                digests.append(hashlib.sha256(" ".join(kept).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(digests, pa.string())], ["doc_id", "runs", "text_sha256"])

    kind, of_runs = docs.schema["doc_id"].dataType.simpleString(), "array<struct<start:long,period:long,length:long>>"
    repeated = rows.where("words is not null").select("row", "doc_id", "words").join(listed, "row").select("doc_id", "words", "runs")
    plain = rows.where("words is null").select("doc_id", F.array().cast(of_runs).alias("runs"), F.col("digest").alias("text_sha256"))
    return repeated.mapInArrow(collapse, f"doc_id {kind}, runs {of_runs}, text_sha256 string").unionByName(plain)
