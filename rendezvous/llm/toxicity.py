"""Toxicity of whole texts, without holding the mention of a group against a text.

A sparse logistic model reads each distinct word of a text and the beginnings of that word. In
training, every labelled text that mentions a group (by an identity term) is paired with the same
text naming another group or just "people", and differences between the two scores are penalised.
So a model can't learn that a group's name marks an insult, though names occur in insults.

Fitted on at most `sample_rows` labelled rows; then every text is scored. Null and empty texts get
the score of a text without known words. Ties and repeated rows score alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import sample
from .linear import Rows, fit, sigmoid, slot
from .worker import WordCache, once

SLOTS = 1 << 18
# Identity terms that can stand for each other, in kinds. "people" is the neutral wording of each.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young", "elderly"),
)
NEUTRAL = "people"
_KIND = {term: kind for kind in IDENTITY_TERMS for term in kind}
_WORDS = re.compile(r"[^\W\d_]+")


def word_slots(word: str) -> list[int]:
    """A word, and its first letters, which inflected forms share."""
    return [slot(f, SLOTS) for f in (word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n))]


def distinct_words(text: str) -> set[str]:
    return set(_WORDS.findall(text.lower()))


def swaps(words: set[str]) -> list[set[str]]:
    """The same words with one identity term replaced: by the next of its kind, and by the neutral one."""
    out = []
    for term in sorted(words & _KIND.keys()):
        kind = _KIND[term]
        for other in (kind[(kind.index(term) + 1) % len(kind)], NEUTRAL):
            out.append(words - {term} | {other})
    return out


@dataclass
class Model:
    weights: np.ndarray
    intercept: float

    def word_weight(self, word: str) -> float:
        return float(self.weights[word_slots(word)].sum())


def train(sampled: list[tuple[str, int]], agreement: float = 1.0, sparsity: float = 1e-4) -> Model:
    """sampled: (text, label). agreement: weight of the penalty on scores that change with the group named."""
    encode = WordCache(word_slots)

    def flat(words: set[str]) -> np.ndarray:
        return np.array([s for w in words for s in encode[w]], np.int32)

    rows, told, retold = [], [], []
    for text, _ in sampled:
        words = distinct_words(text)
        rows.append(flat(words))
        for other in swaps(words):  # only what differs counts
            told.append(flat(words - other))
            retold.append(flat(other - words))
    labels = np.array([label for _, label in sampled], float)
    return Model(*fit(Rows.of(rows), labels, SLOTS, sparsity, (Rows.of(told), Rows.of(retold)), agreement))


def fit_model(docs: DataFrame, labels: DataFrame, keep: Column, sample_rows: int = 8_000) -> Model:
    """Learn from at most `sample_rows` rows of labels(doc_id, toxic) for which `keep` holds."""
    words = F.concat_ws(" ", F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))
    rows = sample(docs, labels, "toxic", keep, sample_rows).select(words.alias("words"), "label").collect()
    return train([(r["words"], r["label"]) for r in rows])


def score(docs: DataFrame, model: Model) -> Column:
    """The score of column `text` of `docs`, to select or filter by."""
    sent, key = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex

    @F.arrow_udf("double")
    def scored(found: pa.Array) -> pa.Array:
        known = once("toxicity", key, lambda: WordCache(sent.value.word_weight))
        sums = [sum(map(known.__getitem__, distinct_words(t.as_py() or ""))) for t in found]
        return pa.array(sigmoid(np.array(sums, float) + sent.value.intercept), pa.float64())

    return scored("text")
