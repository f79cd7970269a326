"""Byte-level BPE encoding and decoding.

A pre-token's symbols are merged through a segment tree over its adjacent pairs: every leaf
holds the merge rank of one pair, the root yields the leftmost pair of lowest rank, and a merge
changes three leaves, each in logarithmic time. A pre-token of n bytes costs O(n log n), however
long it is. The pre-tokens that some texts bring up for the first time are merged together, a step for
all of their trees at a time. Encoded pre-tokens are kept in a bounded cache per worker.

Null and empty texts have no tokens and decode to the empty text. Strings of special tokens
inside a text become that special token.
"""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .worker import WordCache, once, read_bytes, slices, texts, words_between_blanks

# The published split pattern of this vocabulary.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NONE = 1 << 62
_AT = (1 << 32) - 1


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def merge(ids: list[int], pairs: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Apply merges to `ids` until no adjacent pair has one.

    pairs: (left, right) -> (rank shifted left by 32 bits, merged id).
    """
    n = len(ids)
    if n < 2:
        return ids
    ids, width, find = list(ids), 1 << (n - 2).bit_length(), pairs.get
    keys = [found[0] | i if (found := find(pair)) else _NONE for i, pair in enumerate(zip(ids, ids[1:]))]
    tree = [_NONE] * width + keys + [_NONE] * (width - n + 1)
    for k in range(width - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    if tree[1] == _NONE:
        return ids
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    while (least := tree[1]) != _NONE:
        i = least & _AT
        gone = after[i]
        ids[i] = merged = find((ids[i], ids[gone]))[1]
        ids[gone] = -1
        after[i] = right = after[gone]
        found = None
        if right < n:
            before[right] = i
            found = find((merged, ids[right]))
        x, y, z = width + i, width + gone, width + i
        tree[x] = found[0] | i if found else _NONE
        if gone < n - 1:
            tree[y] = _NONE
        else:  # the last symbol begins no pair
            y = x
        left = before[i]
        if left >= 0:
            found = find((ids[left], merged))
            z = width + left
            tree[z] = found[0] | left if found else _NONE
        while x > 1:  # the three paths to the root soon meet
            x, y, z = x >> 1, y >> 1, z >> 1
            a, b = tree[2 * x], tree[2 * x + 1]
            tree[x] = a if a < b else b
            if y != x:
                a, b = tree[2 * y], tree[2 * y + 1]
                tree[y] = a if a < b else b
            if z != x:
                a, b = tree[2 * z], tree[2 * z + 1]
                tree[z] = a if a < b else b
    return [x for x in ids if x >= 0]


class Forest:
    """Merges many short sequences at once, each through a segment tree of its own.

    Trees of one width lie behind each other in one array, so that a merge step is done for all of them
    with a few operations on whole arrays.
    """

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]):
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, found = keys[order], np.array(list(pairs.values()), np.int64).reshape(-1, 2)
        self.ranks = found[order, 0]
        self.merged = np.zeros(len(pairs) + 1, np.int64)
        self.merged[found[:, 0] >> 32] = found[:, 1]

    def rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Leaves for pairs that begin at some positions; ids below 0 are no symbols."""
        if not len(self.keys):
            return np.full(len(left), _NONE)
        wanted = left << 32 | right & _AT
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[place] == wanted) & (left >= 0) & (right >= 0), self.ranks[place] | at, _NONE)

    def merge(self, ids: np.ndarray) -> np.ndarray:
        """Rows of ids, filled up with -1 to a width that is a power of two and more than any row's length.
        Merged-away symbols become -1."""
        rows, width = ids.shape
        ids, column = ids.ravel().copy(), np.tile(np.arange(width), rows)
        tree = np.full((rows, 2 * width), _NONE)
        after = np.append(ids[1:], -1)
        tree[:, width:] = np.where(column < width - 1, self.rank(ids, after, column), _NONE).reshape(rows, width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        tree, following, before = tree.ravel(), column + 1, column - 1
        row = np.arange(rows)
        while len(row := row[tree[row * 2 * width + 1] != _NONE]):
            root, base = row * 2 * width, row * width
            least = tree[root + 1]
            i, new = least & _AT, self.merged[least >> 32]
            gone = following[base + i]
            right, left = following[base + gone], before[base + i]
            ids[base + i], ids[base + gone] = new, -1
            following[base + i] = right
            inside = right < width
            before[(base + right)[inside]] = i[inside]
            next_id = np.where(inside, ids[base + np.minimum(right, width - 1)], -1)
            tree[root + width + i] = self.rank(new, next_id, i)
            tree[root + width + gone] = _NONE
            first = left < 0
            left = np.where(first, i, left)
            changed = self.rank(ids[base + left], new, left)
            tree[root + width + left] = np.where(first, tree[root + width + left], changed)
            paths = [width + i, width + gone, width + left]
            for _ in range(width.bit_length() - 1):
                paths = [x >> 1 for x in paths]
                for x in paths:
                    tree[root + x] = np.minimum(tree[root + 2 * x], tree[root + 2 * x + 1])
        return ids.reshape(rows, width)


class ByteBpe:
    """Encoder and decoder of one vocabulary file (the JSON form of public tokenizers)."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.pairs = {(vocab[a], vocab[b]): (rank << 32, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.of_byte = [vocab[s] for s in symbols]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.bytes_of = {i: bytes(byte_of[c] for c in piece) for piece, i in vocab.items() if all(c in byte_of for c in piece)}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.forest, self.byte_ids = Forest(self.pairs), np.array(self.of_byte, np.int64)
        self.pre_tokens = WordCache(self.encode_pre_token)
        self.words = WordCache(self._word, 600_000)

    def encode_pre_token(self, piece: str) -> bytes:
        """Its ids as 32-bit integers."""
        return array("i", merge([self.of_byte[b] for b in piece.encode()], self.pairs)).tobytes()

    def learn(self, words: set[str]) -> None:
        """Put words that follow a blank into the cache, with their pre-tokens merged together."""
        new = [w for w in words.difference(self.words) if len(w) <= self.words.longest]
        plain = [w for w in new if w.isalpha()]  # with its space, one pre-token
        others = [w for w in new if not w.isalpha()]
        split = [SPLIT.findall(w if w[:1] == "\n" else " " + w) for w in others]
        pieces = [f" {w}".encode() for w in plain] + [p.encode() for ps in split for p in ps]
        ends = self._merge_all(pieces, flat := bytearray())
        last = np.cumsum([1] * len(plain) + [len(ps) for ps in split], dtype=np.int64)
        at, held = ends[last].tolist(), bytes(flat)
        self.words.add(zip(plain + others, [held[a:b] for a, b in zip([0, *at], at)]))

    def _merge_all(self, pieces: list[bytes], out: bytearray) -> np.ndarray:
        """Append the ids of all pieces to `out`, and return where each begins and the last ends."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        start, symbols = np.cumsum(length) - length, self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        # Merged ids stay where the first of their bytes was; the others turn into -1.
        ids = np.full(len(symbols), -1, np.int64)
        low = 0
        while low <= max(length, default=-1):
            width = max(8, 2 * low)
            some = np.flatnonzero((length >= low) & (length < width))
            for k in range(0, len(some), max(1, (1 << 20) // width)):
                few = some[k : k + max(1, (1 << 20) // width)]
                inside = np.arange(width) < length[few, None]
                place = (start[few, None] + np.arange(width))[inside]
                rows = np.full(inside.shape, -1, np.int64)
                rows[inside] = symbols[place]
                ids[place] = self.forest.merge(rows)[inside]
            low = width
        kept = ids >= 0
        out += ids[kept].astype(np.int32).tobytes()
        return 4 * np.concatenate([[0], np.cumsum(kept)])[np.append(start, len(ids))]

    def encode_all(self, batch: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        split = [None if any(s in text for s in self.special) else words_between_blanks(text) for text in batch]
        self.learn(set().union(*(words[1:] for words in split if words)))
        return [self._split(words[0]) + b"".join(map(self.words.__getitem__, words[1:])) if words else self.encode(text) for text, words in zip(batch, split)]

    def encode(self, text: str) -> bytes:
        if self.special_split and any(s in text for s in self.special):
            return b"".join(
                array("i", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
                for part in self.special_split.split(text)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        words = words_between_blanks(text)
        if words is None:
            return self._split(text)
        return self._split(words[0]) + b"".join(map(self.words.__getitem__, words[1:]))

    def _word(self, word: str) -> bytes:
        if word.isalpha():  # with its space, one pre-token
            return self.pre_tokens[" " + word]
        return self._split(word if word[:1] == "\n" else " " + word)

    def _split(self, text: str) -> bytes:
        return b"".join(map(self.pre_tokens.__getitem__, SPLIT.findall(text)))

    def decode(self, ids: list[int]) -> str:
        """Bytes that are no valid UTF-8 become the replacement character."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def _coder(model, path: str) -> ByteBpe:
    return once("byte_bpe", path, lambda: ByteBpe(model.value))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, text) -> (doc_id, ids array<int>). Other columns are not carried."""
    model = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def encode(batches):
        coder = _coder(model, tokenizer_path)
        for batch in slices(batches):
            coded = coder.encode_all(texts(batch))
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids) -> (doc_id, ids, text)."""
    model = encoded.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def decode(batches):
        coder = _coder(model, tokenizer_path)
        for batch in slices(batches):
            held = batch.column("ids")
            ends, ids = held.offsets.to_pylist(), held.values.to_numpy(zero_copy_only=False)
            out = pa.array([coder.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), out], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, text) -> (doc_id, ids array<int>, text): the ids, and what they decode to."""
    model = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer_path))

    def run(batches):
        coder = _coder(model, tokenizer_path)
        for batch in slices(batches):
            coded = [np.frombuffer(c, np.int32) for c in coder.encode_all(texts(batch))]
            ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded) if coded else np.empty(0, np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array([coder.decode(c.tolist()) for c in coded], pa.string())], ["doc_id", "ids", "text"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
