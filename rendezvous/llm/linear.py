"""Sparse logistic regression over hashed text features, fitted with numpy on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np


def slot(feature: str, slots: int) -> int:
    """Place of a feature among `slots` weights; the same in every process."""
    return crc32(feature.encode("utf-8", "replace")) % slots


@dataclass
class Rows:
    """Sparse rows: row i has value 1 at slots[starts[i]:starts[i + 1]], repeated slots add up."""

    starts: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, rows) -> Rows:
        rows = [np.asarray(r, np.int32) for r in rows]
        return cls(np.cumsum([0, *map(len, rows)]), np.concatenate([np.empty(0, np.int32), *rows]))

    def only(self, keep: np.ndarray) -> Rows:
        """The same rows without the slots for which `keep` is false."""
        kept = keep[self.slots]
        return Rows(np.concatenate([[0], np.cumsum(kept)])[self.starts], self.slots[kept])

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.slots])])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def transposed_times(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.slots, np.repeat(values, np.diff(self.starts)), size)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: Rows, labels: np.ndarray, size: int, sparsity: float, pairs: tuple[Rows, Rows] | None = None, pair_weight: float = 0.0, rarest: int = 5, steps: int = 100, rate: float = 0.15) -> tuple[np.ndarray, float]:
    """Weights and intercept of the mean log loss plus `sparsity` times the sum of absolute weights.

    pairs: the same texts in two wordings whose scores should agree; `pair_weight` times the mean
    squared score difference is added to the loss. Steps are Adam's, each followed by soft
    thresholding, so weights without evidence end at exactly zero. Slots seen fewer than `rarest`
    times get no weight.
    """
    n, common = max(1, len(labels)), np.bincount(rows.slots, minlength=size) >= rarest
    rows, pairs = rows.only(common), pairs and tuple(p.only(common) for p in pairs)
    base = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    weights, intercept = np.zeros(size), float(np.log(base / (1 - base)))
    mean, square, mean_0, square_0 = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(1, steps + 1):
        miss = (sigmoid(rows.times(weights) + intercept) - labels) / n
        slope, slope_0 = rows.transposed_times(miss, size), miss.sum()
        if pairs and len(pairs[0].starts) > 1:
            apart = (pairs[0].times(weights) - pairs[1].times(weights)) * 2 * pair_weight / (len(pairs[0].starts) - 1)
            slope += pairs[0].transposed_times(apart, size) - pairs[1].transposed_times(apart, size)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        mean_0, square_0 = 0.9 * mean_0 + 0.1 * slope_0, 0.99 * square_0 + 0.01 * slope_0**2
        pace = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        weights -= pace * mean / (1 - 0.9**step)
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - pace * sparsity)
        intercept -= rate * (mean_0 / (1 - 0.9**step)) / (np.sqrt(square_0 / (1 - 0.99**step)) + 1e-5)
    return weights, intercept
