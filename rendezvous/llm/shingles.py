"""Hashed words and shingles of texts. Words are what stands between blanks, in lower case."""

from __future__ import annotations

import numpy as np
import xxhash

from .worker import WordCache, once

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    known = once("word_hashes", None, lambda: WordCache(lambda w: xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace"))))
    return np.fromiter(map(known.__getitem__, text.lower().split()), np.uint64)


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """One hash for each run of `size` words; a shorter text is one shingle, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = out * _ODD + words[k : len(words) - size + 1 + k]
    return mix(out)
