"""What Python workers keep between batches and tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_BUILT: dict[str, tuple[Any, Any]] = {}


def once(name: str, version: Any, build: Callable[[], Any]) -> Any:
    """Build a value on first use in this worker process and keep it for later tasks. Only the latest
    version of a name and the two names used last are kept, so a worker that serves one job after
    another doesn't gather their models and caches."""
    held = _BUILT.pop(name, None)
    if held is None or held[0] != version:
        held = None
        while len(_BUILT) > 1:
            del _BUILT[next(iter(_BUILT))]
        held = version, build()
    _BUILT[name] = held
    return held[1]


class WordCache(dict):
    """Word -> encoded form, computed on first sight. Emptied at `limit` entries, and words
    over `longest` characters are never kept, so its memory is bounded on any text."""

    def __init__(self, encode: Callable[[str], Any], limit: int = 300_000, longest: int = 48):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def __missing__(self, word: str) -> Any:
        value = self.encode(word)
        if len(word) <= self.longest:
            self.add([(word, value)])
        return value

    def add(self, encoded) -> None:
        """Keep pairs (word, encoded form) that were made elsewhere."""
        if len(self) >= self.limit:
            self.clear()
        self.update(encoded)


_BLANK_RUNS = ("  ", "\n\n", " \n", "\n ")


def words_between_blanks(text: str) -> list[str] | None:
    """Words of a text, each standing for itself with the blank before it: a line break is kept in
    front of its word, a space is left out, and the first word has none. None if blanks follow
    each other, since tokenizers join such runs across words."""
    if any(run in text for run in _BLANK_RUNS):
        return None
    return text.replace("\n", " \n").split(" ")


def slices(batches, rows: int = 512):
    """Arrow batches cut into short ones, so what is built from one stays small for long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null reads as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def read_bytes(path: str) -> bytes:
    """A small model file, read where the job starts and sent to the workers."""
    with open(path, "rb") as f:
        return f.read()
