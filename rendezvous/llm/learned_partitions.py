"""Approximate nearest neighbours by learned partitions.

On a bounded sample, a graph of nearest neighbours is cut into partitions of equal size so that few
neighbours are separated, and a small classifier learns which partitions hold a vector's
neighbours. It then places every row of the table, and sends each query to its most probable
partitions, where all rows are scored exactly. How many partitions a query visits is set on the
sample: as few as give the wanted recall there.

Vectors that are null, zero, or hold a null or a number that isn't finite take no part. Equal
vectors are all found, in the order of their ids. Vectors must have one length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .vectors import finite, first_copies, nearest, ranked


def neighbours(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each row, the k others of largest inner product, nearest first."""
    k, out = min(k, len(vectors) - 1), []
    for start in range(0, len(vectors), 512):
        score = vectors[start : start + 512] @ vectors.T
        score[np.arange(len(score)), start + np.arange(len(score))] = -np.inf
        top = np.argpartition(-score, k - 1, axis=1)[:, :k]
        out.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(score, top, 1), axis=1, kind="stable"), 1))
    return np.concatenate(out)


def balanced_parts(near: np.ndarray, parts: int, steps: int = 60) -> np.ndarray:
    """Halve the graph again and again, each time at the median of its slowest-varying function."""
    part, half = np.zeros(len(near), int), 1
    chance = np.random.default_rng(7)
    while half < parts:
        value = chance.standard_normal(len(near))
        same = part[near] == part[:, None]
        for _ in range(steps):
            # Average over neighbours in both directions, within the present part.
            pulled = np.bincount(near.ravel(), (value[:, None] * same).ravel(), len(near)) + (value[near] * same).sum(1)
            value = value + pulled / np.maximum(1, np.bincount(near.ravel(), same.ravel(), len(near)) + same.sum(1))
            value -= (np.bincount(part, value) / np.maximum(1, np.bincount(part)))[part]
            value /= np.abs(value).max() + 1e-12
        order = np.lexsort((value, part))
        place = np.empty(len(near), int)
        place[order] = np.arange(len(near)) - np.searchsorted(part[order], part[order])
        part = 2 * part + (place >= np.bincount(part)[part] / 2)
        half *= 2
    return part


@dataclass
class Router:
    weights: np.ndarray  # (length + 1) x partitions
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def train(vectors: np.ndarray, parts: int = 16, k: int = 20, recall: float = 0.97, steps: int = 200) -> Router:
    if len(vectors) < 20 * parts:
        return Router(np.zeros((vectors.shape[1] + 1 if vectors.ndim == 2 and len(vectors) else 2, 1)), 1)
    near = neighbours(vectors, k)
    part = balanced_parts(near[:, :10], parts)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.arange(len(vectors))[:, None], part[near]), 1 / near.shape[1])
    inputs = np.column_stack([vectors, np.ones(len(vectors))])
    weights, mean, square = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        logits = inputs @ weights
        p = np.exp(logits - logits.max(1, keepdims=True))
        slope = inputs.T @ (p / p.sum(1, keepdims=True) - wanted) / len(vectors) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    router = Router(weights, parts)
    order = router.order(vectors)
    placed = order[:, 0]
    turn = np.argsort(order, axis=1)  # how early a vector's search visits each partition
    visited = turn[np.arange(len(vectors))[:, None], placed[near]]
    router.probes = next(n for n in range(1, parts + 1) if (visited < n).mean() >= recall)
    return router


def search(embeddings: DataFrame, is_query: Column, k: int = 20, sample_rows: int = 8192, parts: int = 16) -> DataFrame:
    """(vec_id, embedding) -> query_id, rank, vec_id, score: the k nearest found of each query row, itself excluded.

    The router learns from at most `sample_rows` rows; every row is indexed.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    usable = embeddings.where(finite("embedding") & F.exists("embedding", lambda x: x != 0)).select("vec_id", F.col("embedding").alias("vector"))
    # Equal vectors can't be told apart, so the router sees one of each.
    sampled = first_copies(usable, "vector", 1).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    router = spark.sparkContext.broadcast(train(np.array([r["vector"] for r in sampled], float), parts, k))

    @F.arrow_udf("array<int>")
    def route(vectors: pa.Array) -> pa.Array:
        order = router.value.order(np.array(vectors.to_pylist(), float))[:, : router.value.probes]
        return pa.array(order.astype(np.int32).tolist(), pa.list_(pa.int32()))

    routed = usable.withColumn("cells", route("vector")).checkpoint()
    rows = first_copies(routed.select("vec_id", F.col("cells")[0].alias("cell"), "vector"), "vector", k + 1).checkpoint()
    queries = routed.where(is_query).select(F.col("vec_id").alias("query_id"), F.explode("cells").alias("cell"), "vector")
    return ranked(nearest(queries, rows, k), k).select("query_id", "rank", "vec_id", "score")
