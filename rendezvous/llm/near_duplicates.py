"""Groups of near-duplicate texts by weighted MinHash.

Two texts are linked if the probability Jaccard similarity of their shingles (runs of five words,
weighted by 1 + ln of how often they occur) is at least 0.8; a group is what links connect.

1. Texts with equal words form one class, and only its first document goes on.
2. ProbMinHash: every shingle arrives at random registers as a Poisson process with its weight as
   rate, and a register keeps whoever came first. A text is done when no later arrival can win, so
   the work per shingle is small. Two texts agree on a register with the probability that is their
   similarity.
3. Banding: 25 bands of 5 registers; at a similarity of 0.8, one pair in 20,000 shares no band.
4. The texts of a bucket meet in one task, or in several if there are many, and are compared on their full
   shingles. Texts that links already join there aren't compared again, and a pair is compared in the first
   bucket it shares alone. So a group of copies costs few comparisons, no pair is lost, and only links leave
   the task.

Texts just under the similarity all have to be compared with each other, which takes time with the square
of their number in a bucket, but neither disk nor memory.

Texts without words (null, empty, blank) are never linked. Repeated rows share one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ..operators.components import connected_components
from ..session import ensure_checkpoint_dir
from .shingles import mix, shingles, word_hashes
from .worker import slices, texts

SIMILARITY = 0.8
BANDS, ROWS = 25, 5


def weigh(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in order, and their weights."""
    distinct, times = np.unique(found, return_counts=True)
    return distinct, 1 + np.log(times)


def signatures(weighed: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """ProbMinHash registers, a row for each set of weighted shingles; none may be empty."""
    if not weighed:
        return np.empty((0, registers), np.uint64)
    row = np.repeat(np.arange(len(weighed)), [len(w) for _, w in weighed])
    shingle, weight = np.concatenate([s for s, _ in weighed]), np.concatenate([w for _, w in weighed])
    first, winner = np.full(len(weighed) * registers, np.inf), np.zeros(len(weighed) * registers, np.uint64)
    time, state = np.zeros(len(row)), shingle.copy()
    while len(row):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        at = row * registers + (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = shingle[won]
        going = time < first.reshape(-1, registers).max(1)[row]  # later arrivals of the others can't win
        row, shingle, weight, time, state = row[going], shingle[going], weight[going], time[going], state[going]
    return winner.reshape(-1, registers)


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    parts = signed.reshape(len(signed), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(31) + parts[:, :, k])
    return keys.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets: the sum, over common elements i, of
    1 / sum over all j of max(a_j / a_i, b_j / b_i). With equal weights this is the Jaccard index."""
    if a[1].max(initial=1) == b[1].max(initial=1) == 1:
        common = len(np.intersect1d(a[0], b[0], assume_unique=True))
        return common / max(1, len(a[0]) + len(b[0]) - common)
    every = np.union1d(a[0], b[0])
    x, y = np.zeros(len(every)), np.zeros(len(every))
    x[np.searchsorted(every, a[0])], y[np.searchsorted(every, b[0])] = a[1], b[1]
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(-ratio, kind="stable")
    x, y = x[order], y[order]
    rest = np.cumsum(y[::-1])[::-1] - y
    common = (x > 0) & (y > 0)
    return float((1 / (np.cumsum(x)[common] / x[common] + rest[common] / y[common])).sum())


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text) -> (doc_id, digest of the words, bands array<long>); texts without words are left out."""

    def run(batches):
        for batch in slices(batches):
            kept, digests, weighed = [], [], []
            for i, text in enumerate(texts(batch)):
                words = word_hashes(text)
                if len(words):
                    kept.append(i)
                    digests.append(xxhash.xxh3_128_digest(words.tobytes()))
                    weighed.append(weigh(shingles(words)))
            keys = band_keys(signatures(weighed, BANDS * ROWS))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(kept, pa.int32())), pa.array(digests, pa.binary()), bands], ["doc_id", "digest", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, digest binary, bands array<bigint>")


def hashed(docs: DataFrame) -> DataFrame:
    """(doc_id, text) -> (doc_id, shingles binary): the sorted shingles, shortened to 32 bits."""

    def run(batches):
        for batch in slices(batches):
            found = [np.sort(shingles(word_hashes(t)).astype(np.uint32)).tobytes() for t in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, shingles binary")


def linked(bands: np.ndarray, bucket: int, side: np.ndarray, weighed: list, least: float) -> list[tuple[int, int]]:
    """Links (x, y) that join the similar ones among the texts of a bucket.

    side: texts are compared with those of the other side, or with all if there is only one side.
    """
    before = bands[:, : np.flatnonzero(bands[0] == bucket)[0]]
    two, label, found = side.min() != side.max(), np.arange(len(side)), []
    for y in range(1, len(side)):
        open_to = ~(before[:y] == before[y]).any(1) & (label[:y] != label[y])
        if two:
            open_to &= side[:y] != side[y]
        waiting = np.flatnonzero(open_to)
        while len(waiting):
            x, waiting = waiting[0], waiting[1:]
            if similarity(weighed[x], weighed[y]) >= least:
                found.append((int(x), y))
                label[label == label[y]] = label[x]
                waiting = waiting[label[waiting] != label[y]]
    return found


def links(classes: DataFrame, docs: DataFrame, least: float, block: int = 1024) -> DataFrame:
    """(first, bands) -> links (src, dst) between similar texts that share a bucket.

    A bucket of more than `block` texts is cut into blocks, and each two blocks meet in a task of their own.
    """
    entries = classes.select("first", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    entries = entries.join(shared, "bucket").checkpoint()
    wanted = entries.select("first").distinct().join(classes, "first").select(F.col("first").alias("doc_id"), "bands")
    full = hashed(docs.join(wanted, "doc_id", "left_semi")).join(wanted, "doc_id").withColumnRenamed("doc_id", "first")
    blocks = F.ceil(F.col("size") / F.lit(block))
    placed = entries.withColumn("side", F.pmod(F.xxhash64("first"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    placed = placed.withColumn("cell", F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")))
    met = placed.select("cell", "bucket", "side", "first").join(full, "first").select("cell", "bucket", "side", "first", "bands", "shingles")

    def compare(batches):
        cell, rows = None, []
        for batch in slices(batches):
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:2] != cell:
                    found += decide(rows)
                    cell, rows = row[:2], []
                rows.append(row)
            yield linked_batch(found)
        yield linked_batch(decide(rows))

    def decide(rows):
        if len(rows) < 2:
            return []
        bands, side = np.array([r[4] for r in rows], np.int64), np.array([r[2] for r in rows])
        found = linked(bands, rows[0][1], side, [weigh(np.frombuffer(r[5], np.uint32)) for r in rows], least)
        return [(rows[x][3], rows[y][3]) for x, y in found]

    of_id = met.schema["first"].dataType
    arrow = to_arrow_type(of_id)

    def linked_batch(found):
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], arrow) for k in (0, 1)], ["src", "dst"])

    return met.repartition("cell").sortWithinPartitions("cell", "bucket", "first").mapInArrow(compare, f"src {of_id.simpleString()}, dst {of_id.simpleString()}")


def group(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, text) -> (doc_id, group_id): every document with the least doc_id of its group."""
    ensure_checkpoint_dir(docs.sparkSession)
    printed = fingerprints(docs).checkpoint()
    classes = printed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")).checkpoint()
    labels = connected_components(links(classes, docs, least).distinct().checkpoint())
    first = printed.select("doc_id", "digest").join(classes.select("digest", "first"), "digest").select("doc_id", "first")
    first = first.join(labels.withColumnRenamed("v", "first"), "first", "left").select("doc_id", F.coalesce("label", "first").alias("first"))
    return docs.select("doc_id").join(first, "doc_id", "left").select("doc_id", F.coalesce("first", "doc_id").alias("group_id"))
