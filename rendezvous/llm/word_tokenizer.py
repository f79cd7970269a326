"""Fast whole-text encoding for BPE vocabularies whose last symbol of a word carries an end mark.

Such a vocabulary is rewritten as byte ranks, with a blank after each word as its end mark, so that
a compiled encoder takes whole texts. Texts on whose normal form libraries could differ are left to
the tokenizers library itself.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .bpe import byte_symbols

# Characters that compose with their neighbours, or on whose being a blank libraries differ.
_UNSURE = re.compile("[^\x00-\x1b\x20-\xff]")
_END = "</w>"
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_NUMBERS = "".join(c for c in map(chr, range(256)) if c.isnumeric())
# The vocabulary's published split pattern for characters up to ÿ. Letters stand first, as most words
# are letters alone and no other branch begins with one.
WORDS = re.compile(rf"[{_LETTERS}]+|'s|'t|'re|'ve|'m|'ll|'d|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")


def end_marked_ranks(vocab: dict[str, int], merges: list) -> tuple[dict[bytes, int], np.ndarray]:
    """Ranks of byte strings in merge order, and the vocabulary's id of each rank.

    Bytes that end a word come before all merges, as they are symbols of their own.
    """
    symbols = byte_symbols()
    byte_of = {s: bytes([b]) for b, s in enumerate(symbols)}
    ranks = {bytes([b]): b for b in range(256)}
    ids = [vocab[s] for s in symbols]

    def add(token: str) -> None:
        word = token.removesuffix(_END)
        form = b"".join(byte_of[s] for s in word) + (b" " if word != token else b"")
        if form in ranks:
            raise ValueError(f"two merges give {token!r}")
        ranks[form] = len(ids)
        ids.append(vocab[token])

    for b, s in enumerate(symbols):
        if b != ord(" "):  # never within a word
            add(s + _END)
    for pair in merges:
        add("".join(pair.split(" ") if isinstance(pair, str) else pair))
    return ranks, np.array(ids, "<i4")


class WordTokenizer:
    """Ids of whole texts, as the tokenizers library gives them without added special tokens."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        self.library = Tokenizer.from_str(model.decode())
        self.library.no_truncation()
        self.library.no_padding()
        ranks, self.ids = end_marked_ranks(spec["model"]["vocab"], spec["model"]["merges"])
        self.ranked = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        if "<|" in text or _UNSURE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<i4").tobytes()
        words = WORDS.findall(text.lower())
        return self.ids[self.ranked.encode_to_numpy(" ".join(words) + " ", disallowed_special=())].tobytes() if words else b""
