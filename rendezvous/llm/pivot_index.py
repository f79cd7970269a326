"""Exact search for the largest inner products by a pivot-distance index.

Components are scaled and rounded down to whole numbers. One more component gives all rows the
same length, and then the largest inner product is the smallest distance. Every row is keyed by its
nearest pivot and its distance from it, in rings. By the triangle inequality, no row of a ring is
nearer to a query than the query's distance from the pivot differs from the ring's. A query first
searches the rings that may lie nearest, until they hold enough rows; the distance of the k-th row
found there then rules out every ring that can't hold a nearer one, and the rest are searched.

Pivots and ring bounds come from at most `sample_rows` rows and affect speed alone. Vectors that are
null, empty, or hold a null or a number that isn't finite take no part; a zero vector does. Equal
vectors are all found, in the order of their ids. Vectors must have one length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .vectors import finite, first_copies, nearest, ranked


def far_pivots(points: np.ndarray, pivots: int) -> np.ndarray:
    """Points far from each other: each the farthest from those chosen before."""
    chosen, away = [points[0]], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < min(pivots, len(points)) and away.max() > 0:
        chosen.append(points[away.argmax()])
        away = np.minimum(away, ((points - chosen[-1]) ** 2).sum(1))
    return np.array(chosen)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T))


def search(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256, sample_rows: int = 4096, pivots: int = 16, rings: int = 8) -> DataFrame:
    """(vec_id, embedding) -> query_id, rank, vec_id, score long: the k best of each query row, itself excluded."""
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.where(finite("embedding")).select("vec_id", whole.alias("vector")).checkpoint()
    longest = usable.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def lengthened(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(1)))])

    sampled = lengthened(np.array([r["vector"] for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()], float))
    pivot = far_pivots(sampled, pivots)
    apart = distances(sampled, pivot)
    bounds = np.quantile(apart.min(1), np.linspace(0, 1, rings + 1)[1:-1])

    @F.arrow_udf("struct<cell: int, distance: double>")
    def key(vectors: pa.Array) -> pa.Array:
        away = distances(lengthened(np.array(vectors.to_pylist(), float)), pivot)
        near = away.min(1)
        cell = away.argmin(1) * rings + np.searchsorted(bounds, near, "right")
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(near)], ["cell", "distance"])

    keyed = first_copies(usable, "vector", k + 1).withColumn("key", key("vector")).select("vec_id", "vector", "key.*").checkpoint()
    # At most pivots x rings rows.
    cells = keyed.groupBy("cell").agg(F.min("distance"), F.max("distance"), F.count("*")).orderBy("cell").collect()
    number, inner, outer, held = (np.array(x) for x in zip(*cells))
    slack = 1e-6 * (1 + float(longest) ** 0.5)  # distances are rounded, whole-number scores are not

    def least_distances(vectors: np.ndarray) -> np.ndarray:
        """How near to each query a row of each cell can be."""
        away = distances(np.column_stack([vectors, np.zeros(len(vectors))]), pivot)[:, number // rings]
        return np.maximum(0, np.maximum(inner - away, away - outer)) - slack

    @F.arrow_udf("array<int>")
    def first_cells(vectors: pa.Array) -> pa.Array:
        order = np.argsort(least_distances(np.array(vectors.to_pylist(), float)), axis=1, kind="stable")
        enough = (np.cumsum(held[order], axis=1) > k).argmax(1)  # one more, as a query may be among them
        enough = np.where(held.sum() > k, enough, len(number) - 1)
        return pa.array([number[o[: n + 1]].tolist() for o, n in zip(order, enough)], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def cells_within(vectors: pa.Array, score: pa.Array) -> pa.Array:
        wanted = np.array(vectors.to_pylist(), float)
        reach = np.sqrt(np.maximum(0, (wanted**2).sum(1) + longest - 2 * score.to_numpy(zero_copy_only=False)))
        return pa.array([number[row <= r].tolist() for row, r in zip(least_distances(wanted), reach)], pa.list_(pa.int32()))

    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "vector").withColumn("seen", first_cells("vector")).checkpoint()
    rows = keyed.select("vec_id", "cell", "vector")
    found = nearest(queries.select("query_id", F.explode("seen").alias("cell"), "vector"), rows, k).checkpoint()
    worst = found.groupBy("query_id").agg(F.min("score").alias("worst"))
    more = queries.join(worst, "query_id").withColumn("cell", F.explode(F.array_except(cells_within("vector", "worst"), "seen")))
    every = found.unionByName(nearest(more.select("query_id", "cell", "vector"), rows, k))
    return ranked(every, k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
