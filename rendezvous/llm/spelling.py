"""Spelling variants: words one edit apart, and the common word that a rare one likely stands for.

All words form a trie, held as a table of edges (node, label, child). Its levels lie at 8, 16, 32, ...
characters, so a word of n characters has about log2(n / 8) of them. A search is a frontier of states
(word, node, position, edits) that is joined with the edge table, one level at a time:

* A word reaches its own nodes without an edit, so states begin where the edit is made. Leaving out a
  character gives the label of an ordinary edge. For replacing one, each edge is also stored with any
  one of its characters left open.
* From there on a state has to follow edges with the word's own characters.
* A state that reaches the end of a word makes the two neighbours. An inserted character is a left-out
  one seen from the other word.

Nodes and labels are 64-bit hashes, so a long word costs as many rows as it has characters, and no text
is copied. Null and empty texts have no words; repeated rows count each time. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .shingles import mix
from .worker import slices, texts

FIRST = 8  # characters on the first level; each further one doubles the length
_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_END = np.uint64(0x5851F42D4C957F2D)

# Latin letters up to ÿ stand for themselves, A-Z in lower case, all else is a blank.
LETTERS = bytes(b if chr(b).islower() and b < 128 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def count_words(docs: DataFrame, shortest: int = 7, hold: int = 200_000) -> DataFrame:
    """(text) -> (word, n): words of at least `shortest` letters and how often they occur.

    Each task sums up to about `hold` distinct words before it sends them on.
    """

    def run(batches):
        held: defaultdict[bytes, int] = defaultdict(int)
        for batch in slices(batches):
            for text in texts(batch):
                for word, n in Counter([w for w in text.encode("latin-1", "replace").translate(LETTERS).split() if len(w) >= shortest]).items():
                    held[word] += n
            if len(held) >= hold:
                yield _counted(held)
                held.clear()
        yield _counted(held)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: dict[bytes, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])


class Paths:
    """Places of some words in the trie. Arrays have one entry for each character of each word."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.start = (np.cumsum(self.lengths) - self.lengths)[self.word]
        self.length = self.lengths[self.word]
        self.at = np.arange(len(self.codes)) - self.start
        powers = np.cumprod(np.full(max(self.lengths, default=0) + 1, _BASE, np.uint64))
        self.values = mix(self.codes + _END) * powers[self.at]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values)])
        self.high = np.full(len(self.at), FIRST)
        while (beyond := self.at >= self.high).any():
            self.high[beyond] *= 2
        self.low = np.where(self.high == FIRST, 0, self.high // 2)

    def part(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Hash of the characters from low to high of each entry's word."""
        return self.sums[self.start + np.minimum(high, self.length)] - self.sums[self.start + np.minimum(low, self.length)]

    def node(self, depth: np.ndarray) -> np.ndarray:
        """The node at a depth; the one at the end of a word is its own."""
        return _sealed(self.part(np.zeros_like(depth), depth), depth >= self.length)

    def inner(self, depth: np.ndarray) -> np.ndarray:
        return _sealed(self.part(np.zeros_like(depth), depth), np.zeros(len(depth), bool))


def _sealed(parts: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(parts + np.where(last, _END, np.uint64(0)))


def word_ids(words: list[str]) -> np.ndarray:
    """The node at the end of each word."""
    paths = Paths(words)
    ends = np.flatnonzero(paths.at == paths.length - 1)
    return paths.node(paths.length)[ends].view(np.int64)


def edges(words: list[str], opened: bool) -> dict[str, np.ndarray]:
    """Edges (node, label, child, last) on the way to each word; opened: with one character left open."""
    p = Paths(words)
    last = p.high >= p.length
    label = p.part(p.low, p.high)
    if opened:
        label = label - p.values + mix(p.at.astype(np.uint64) + np.uint64(1))
    chosen = slice(None) if opened else p.at == p.low
    found = {"node": p.inner(p.low), "label": _sealed(label, last), "child": p.node(p.high)}
    return {k: v[chosen].view(np.int64) for k, v in found.items()} | {"last": last[chosen]}


def states(words: list[str], opened: bool) -> dict:
    """States after one edit: (word, node, label, own, rest). rest: labels of the levels below.

    opened: replace the character, otherwise leave it out. own: the edge's child on the word's own way.
    """
    p = Paths(words)
    low, high, after = p.low, p.high, p.at + 1
    if opened:
        chosen, length, shift, back = np.ones(len(p.at), bool), p.length, 0, np.uint64(1)
        label = p.part(low, high) - p.values + mix(p.at.astype(np.uint64) + np.uint64(1))
    else:
        # Of equal letters in a row, leaving out any gives the same word. If the last letter begins a
        # level, the shorter word ends on the level above.
        chosen = np.concatenate([[True], p.codes[1:] != p.codes[:-1]])[: len(p.at)] | (p.at == 0)
        length, shift, back = p.length - 1, 1, _BACK
        above = (p.at == length) & (p.at == low) & (low > 0)
        high = np.where(above, low, high)
        low = np.where(above, np.where(low == FIRST, 0, low // 2), low)
        label = p.part(low, p.at) + p.part(after, high + 1) * back
    rest, more = [], []
    top = high
    while (top < length).any():
        more.append(top < length)
        rest.append(_sealed(p.part(top + shift, 2 * top + shift) * back, 2 * top >= length))
        top = 2 * top
    own = p.node(high).view(np.int64)[chosen]
    more = np.array(more, bool).reshape(-1, len(p.at)).T[chosen]
    rest = np.array(rest, np.uint64).reshape(-1, len(p.at)).T[chosen]
    ends = np.concatenate([[0], np.cumsum(more.sum(1))]).astype(np.int32)
    return {
        "word": word_ids(words)[p.word[chosen]],
        "node": p.inner(low)[chosen].view(np.int64),
        "label": _sealed(label, high >= length)[chosen].view(np.int64),
        "own": pa.array(own, pa.int64(), mask=None if opened else np.ones(len(own), bool)),
        "rest": pa.ListArray.from_arrays(pa.array(ends), pa.array(rest[more].view(np.int64))),
    }


def _of_words(vocabulary: DataFrame, build, schema: str) -> DataFrame:
    def run(batches):
        for batch in slices(batches, 2048):
            if batch.num_rows:
                made = build(batch.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in made.values()], list(made))

    return vocabulary.select("word").mapInArrow(run, schema)


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """(word) -> (id, near): ids of all pairs of words that are one edit apart, in both directions.

    The words have to be distinct and not empty.
    """
    spark, folder = vocabulary.sparkSession, work_dir(vocabulary.sparkSession, "spelling")
    edge, state = "node long, label long, child long, last boolean", "word long, node long, label long, own long, rest array<long>"
    whole = _of_words(vocabulary, lambda w: edges(w, False), edge).distinct()
    opened = _of_words(vocabulary, lambda w: edges(w, True), edge).distinct()
    cut = _of_words(vocabulary, lambda w: states(w, False), state).join(whole, ["node", "label"])
    replaced = _of_words(vocabulary, lambda w: states(w, True), state).join(opened, ["node", "label"]).where("child <> own")
    reached = cut.withColumn("shorter", F.lit(True)).unionByName(replaced.withColumn("shorter", F.lit(False)))
    levels = []
    while True:
        path = f"{folder}/level-{len(levels)}"
        reached.select("word", "child", "last", "rest", "shorter").write.parquet(path)
        levels.append(spark.read.parquet(path))
        going = levels[-1].where("not last and size(rest) > 0")
        if going.isEmpty():
            break
        going = going.select("word", F.col("child").alias("node"), F.col("rest")[0].alias("label"), F.expr("slice(rest, 2, size(rest))").alias("rest"), "shorter")
        reached = going.join(whole, ["node", "label"])
    ended = reduce(DataFrame.unionByName, levels).where("last")
    pairs = ended.select(F.col("word").alias("id"), F.col("child").alias("near"))
    return pairs.unionByName(ended.where("shorter").select(F.col("child").alias("id"), F.col("word").alias("near")))


def variants(counts: DataFrame, least: int = 2, times: int = 10) -> DataFrame:
    """(word, n) -> (word, form, root, n, n_near, form_n) for words that occur at least `least` times.

    n_near: how many words are one edit away. form: the commonest of them (the first in order, if
    several are), if it is at least `times` as common as the word; form_n: how often it occurs. root:
    where following forms ends; the word itself, if it has no form.
    """
    if times < 2:
        raise ValueError("forms must be commoner than their words")
    spark, folder = counts.sparkSession, work_dir(counts.sparkSession, "vocabulary")

    def identified(batches):
        for batch in slices(batches, 8192):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(word_ids(batch.column("word").to_pylist()))], ["word", "n", "id"])

    counts.where((F.col("n") >= least) & (F.col("word") != "")).select("word", "n").mapInArrow(identified, "word string, n long, id long").write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long, id long").parquet(f"{folder}/words")
    of_near = words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form")).alias("by"))
    best = neighbours(words).join(of_near, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("by").alias("by"))
    formed = F.expr(f"-by.less >= {times} * n")
    words.join(best, "id", "left").select(
        "word",
        F.when(formed, F.col("by.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, -F.col("by.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    found = spark.read.schema("word string, form string, n long, n_near long, form_n long").parquet(f"{folder}/forms")
    # Each form is much commoner than its word, so the ways are short. Every turn doubles the steps taken.
    roots, turn = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(f"{folder}/roots-{turn}")
        moved = spark.read.schema("word string, root string, moved boolean").parquet(f"{folder}/roots-{turn}")
        roots, turn = moved.drop("moved"), turn + 1
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
