"""Quality of whole texts by a generalised additive model with pairwise interactions.

Every text is measured by a few plain figures. Each figure has a lookup table from its bins to a
contribution, and so have the most telling pairs of figures; a score is the sum of the entries,
put through the logistic function, so it can be read and explained entry by entry. The tables are
learned by cyclic boosting: in turn, each figure gets a tree of three leaves on what is still
unexplained, at a small rate.

Fitted on at most `sample_rows` labelled rows; then every text is scored. Null and empty texts have
figures of zero. Ties and repeated rows score alike.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import sample
from .linear import sigmoid
from .worker import slices, texts

FIGURES = (
    "log_words", "word_length", "upper_share", "digit_share", "mark_share", "bar_share", "exclamation_share", "full_stop_share",
    "distinct_share", "stutter_share", "words_per_line", "distinct_line_share", "commonest_share", "bytes_per_character",
)
_BYTES = {name: np.isin(np.arange(256), list(values)) for name, values in {
    "upper": range(65, 91), "digit": range(48, 58), "mark": [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)],
}.items()}


def measure(text: str) -> tuple[float, ...]:
    """The figures of one text, in the order of FIGURES."""
    words = text.split()
    if not words:
        return (0.0,) * len(FIGURES)
    coded = text.encode()
    count = np.bincount(np.frombuffer(coded, np.uint8), minlength=256)
    n, size, lines = len(words), len(coded), [x for x in text.split("\n") if x]
    times = Counter(words)
    return (
        np.log1p(n), len(text) / n, *(count[_BYTES[k]].sum() / size for k in ("upper", "digit", "mark")),
        count[124] / n, count[33] / n, count[46] / n,
        len(times) / n**0.8, sum(map(eq, words, words[1:])) / n, np.log1p(n / len(lines)), len(set(lines)) / len(lines),
        max(times.values()) / n, size / len(text),
    )


def _split(sums: np.ndarray, weights: np.ndarray) -> tuple[int, float]:
    """The cut of a bin range that explains most, and what it gains; 0 is no cut."""
    a, b = np.cumsum(sums)[:-1], np.cumsum(weights)[:-1]
    if not len(a):
        return 0, 0.0
    gain = a**2 / (b + 1) + (sums.sum() - a) ** 2 / (weights.sum() - b + 1) - sums.sum() ** 2 / (weights.sum() + 1)
    k = int(gain.argmax())
    return k + 1, float(gain[k])


def tree(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Values per bin of a tree with at most three leaves, from the bins' gradient sums and weights."""
    cut, _ = _split(sums, weights)
    (left, gain_left), (right, gain_right) = _split(sums[:cut], weights[:cut]), _split(sums[cut:], weights[cut:])
    more = left if gain_left > gain_right else cut + right
    out = np.zeros(len(sums))
    for part in np.split(np.arange(len(sums)), sorted({cut, more})):
        if len(part):
            out[part] = sums[part].sum() / (weights[part].sum() + 1)
    return out


@dataclass
class Model:
    edges: list[np.ndarray]  # per figure, the inner bounds of its bins
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    intercept: float

    def bins(self, figures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, figures[:, i], "right") for i, e in enumerate(self.edges)], 1)

    def score(self, figures: np.ndarray) -> np.ndarray:
        at = self.bins(figures)
        total = self.intercept + sum(t[at[:, i]] for i, t in enumerate(self.tables))
        return sigmoid(total + sum(t[at[:, i], at[:, j]] for (i, j), t in self.pairs.items()))


def train(figures: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6, rate: float = 0.1) -> Model:
    """figures: a row per text; labels: 0 or 1."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in figures.T] if len(figures) else [np.empty(0)] * len(FIGURES)
    base = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    model = Model(edges, [np.zeros(len(e) + 1) for e in edges], {}, float(np.log(base / (1 - base))))
    if not len(figures):
        return model
    at, total = model.bins(figures), np.full(len(labels), model.intercept)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            p = sigmoid(total)
            step = rate * tree(np.bincount(at[:, i], labels - p, len(table)), np.bincount(at[:, i], p * (1 - p), len(table)))
            table += step
            total += step[at[:, i]]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape, p = (len(model.tables[i]), len(model.tables[j])), sigmoid(total)
        cell = at[:, i] * shape[1] + at[:, j]
        return np.bincount(cell, labels - p, shape[0] * shape[1]).reshape(shape), np.bincount(cell, p * (1 - p), shape[0] * shape[1]).reshape(shape)

    def quarters(sums: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """A tree that cuts one figure, then the other on either side: four leaves, and what they gain."""
        out, gain = np.zeros(sums.shape), 0.0
        cut, _ = _split(sums.sum(1), weights.sum(1))
        for rows in (slice(0, cut), slice(cut, None)):
            across, _ = _split(sums[rows].sum(0), weights[rows].sum(0))
            for columns in (slice(0, across), slice(across, None)):
                s, w = sums[rows, columns].sum(), weights[rows, columns].sum()
                out[rows, columns] = s / (w + 1)
                gain += s**2 / (w + 1)
        return out, gain

    gains = {pair: quarters(*cells(*pair))[1] for pair in combinations(range(len(edges)), 2)}
    model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * quarters(*cells(i, j))[0]
            table += step
            total += step[at[:, i], at[:, j]]
    return model


def measure_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) and any columns beside them -> the same without text, and figures array<double>."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches):
        for batch in slices(batches):
            found = pa.array([measure(t) for t in texts(batch)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), found], [*kept, "figures"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(run, f"{fields}, figures array<double>")


def fit_model(docs: DataFrame, labels: DataFrame, keep: Column, sample_rows: int = 20_000) -> Model:
    """Learn from at most `sample_rows` rows of labels(doc_id, quality) for which `keep` holds."""
    rows = measure_texts(sample(docs, labels, "quality", keep, sample_rows)).select("figures", "label").collect()
    return train(np.array([r["figures"] for r in rows]).reshape(-1, len(FIGURES)), np.array([r["label"] for r in rows], float))


def score(docs: DataFrame, model: Model) -> Column:
    """The score of column `text` of `docs`, to select or filter by."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(found: pa.Array) -> pa.Array:
        figures = np.array([measure(t.as_py() or "") for t in found], float).reshape(-1, len(FIGURES))
        return pa.array(sent.value.score(figures), pa.float64())

    return scored("text")
