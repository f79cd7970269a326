"""Packing of tokenised documents into sequences of a fixed window.

A document longer than the window is cut into full windows, each a sequence of its own; what is
left over goes into shared sequences by best fit decreasing: longest first, each into the open
sequence with the least room that still holds it. A segment tree indexed by remaining room finds
that sequence. Pieces are dealt by hash into partitions of about `block_documents`, packed
independently; each leaves at most a few part-filled sequences.

A null or empty text is the end token alone. Repeated rows are packed once each.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .word_tokenizer import WordTokenizer
from .worker import once, read_bytes, slices, texts

WINDOW = 4096
END = 2


def cut_windows(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END) -> DataFrame:
    """(doc_id, text) -> one row per piece: doc_id, start, length, doc_tokens, ids (binary, little-endian 32-bit)."""
    model = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))
    end = array("i", [end_id]).tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        coder = once("words", tokenizer_path, lambda: WordTokenizer(model.value))
        for batch in slices(batches):
            row, start, total, ids = [], [], [], []
            for i, text in enumerate(texts(batch)):
                coded = coder.encode(text) + end
                for at in range(0, len(coded), 4 * window):
                    row.append(i)
                    start.append(at // 4)
                    total.append(len(coded) // 4)
                    ids.append(coded[at : at + 4 * window])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    width = 1 << window.bit_length()
    rooms = [0] * (2 * width)  # by remaining room: how many open sequences have it, summed upwards
    open_by_room: list[list[int]] = [[] for _ in range(window + 1)]
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def add(room: int, n: int) -> None:
        k = width + room
        while k:
            rooms[k] += n
            k >>= 1

    def tightest(least: int) -> int:
        """The smallest room of at least `least` that some sequence has, or -1."""
        k = width + least
        if rooms[k]:
            return least
        while k > 1 and (k & 1 or not rooms[k + 1]):
            k >>= 1
        if k <= 1:
            return -1
        k += 1
        while k < width:
            k = 2 * k if rooms[2 * k] else 2 * k + 1
        return k - width

    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room = tightest(length)
        if room < 0:
            chosen, room, made = made, window, made + 1
        else:
            chosen = open_by_room[room].pop()
            add(room, -1)
        sequence[i], offset[i] = chosen, window - room
        if room > length:
            open_by_room[room - length].append(chosen)
            add(room - length, 1)
    return sequence, offset


def pack(pieces: DataFrame, documents: int, window: int = WINDOW, block_documents: int = 8192) -> DataFrame:
    """Add sequence_id, offset and padded_length to pieces that have doc_id, start and length.

    documents: how many documents the pieces come from, which sets the number of partitions.
    padded_length: the window, or the tokens in the sequence where these are a power of two.
    A task holds `block_documents` left-over pieces at most.
    """
    added = [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset", "padded_length")]

    def place(batches):
        made = TaskContext.get().partitionId() << 32
        waiting, held = [], 0
        for batch in batches:
            length = batch.column("length").to_numpy()
            full = batch.filter(pa.array(length >= window))
            yield _placed(full, made + np.arange(full.num_rows), np.zeros(full.num_rows, np.int64), np.full(full.num_rows, window))
            made += full.num_rows
            waiting.append(batch.filter(pa.array(length < window)))
            held += waiting[-1].num_rows
            if held >= block_documents:
                made = yield from _packed(waiting, window, made)
                waiting, held = [], 0
        if held:
            yield from _packed(waiting, window, made)

    # Sorted, so that a task run again after a lost executor packs alike.
    dealt = pieces.repartition(max(1, -(-documents // block_documents)), "doc_id", "start").sortWithinPartitions("doc_id", "start")
    return dealt.mapInArrow(place, T.StructType([*pieces.schema.fields, *added]))


def _placed(pieces: pa.RecordBatch, sequence: np.ndarray, offset: np.ndarray, padded: np.ndarray) -> pa.RecordBatch:
    added = {"sequence_id": sequence, "offset": offset, "padded_length": padded}
    return pa.RecordBatch.from_arrays([*pieces.columns, *(pa.array(x, pa.int64()) for x in added.values())], [*pieces.schema.names, *added])


def _packed(waiting: list[pa.RecordBatch], window: int, made: int):
    """Yield the pieces with their places in new sequences, numbered from `made`; return the next free number.

    Token ids stay in the batches they came in, so no second copy of them is made."""
    number, offset = best_fit_decreasing(np.concatenate([b.column("length").to_numpy() for b in waiting]), window)
    filled = np.bincount(number, weights=np.concatenate([b.column("length").to_numpy() for b in waiting])).astype(np.int64)
    padded = np.where(filled & (filled - 1), window, filled)[number]
    at = 0
    for batch in waiting:
        to = at + batch.num_rows
        yield _placed(batch, made + number[at:to], offset[at:to], padded[at:to])
        at = to
    return made + len(filled)
