"""Search of query vectors against all vectors of the cells they probe, in blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192  # vectors of one side that a task holds at once


def finite(vector: str) -> Column:
    """Whether a vector is there, has components, and all of them are numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def first_copies(rows: DataFrame, vector: str, copies: int) -> DataFrame:
    """Of equal vectors, the `copies` with the least vec_id. As equal vectors score alike and ties go
    to the lesser id, no other copy can be among the nearest copies - 1 of another row."""
    order = Window.partitionBy(vector).orderBy("vec_id")
    return rows.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") <= copies).drop("_copy")


def nearest(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """queries(query_id, cell, vector) x rows(vec_id, cell, vector) -> query_id, vec_id, score.

    For each query the k rows of largest inner product among all cells it is listed with, itself
    excluded; ties go to the lesser vec_id. Large cells are split on both sides, so a task holds at
    most about BLOCK rows and BLOCK queries whatever a cell's size.
    """
    largest = [max(1, -(-(side.groupBy("cell").count().agg(F.max("count")).first()[0] or 0) // BLOCK)) for side in (rows, queries)]
    row_blocks, query_blocks = map(F.lit, largest)

    def every(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n - 1))

    left = queries.withColumn("_q", F.pmod(F.hash("query_id"), query_blocks)).withColumn("_r", every(row_blocks))
    # Both sides may stem from one table, so the columns of this one get names of their own.
    rows = rows.select("vec_id", F.col("cell").alias("held_cell"), F.col("vector").alias("held"))
    right = rows.withColumn("_r", F.pmod(F.hash("vec_id"), row_blocks)).withColumn("_q", every(query_blocks))

    def best(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id", kind="stable")
        ids, vectors, found = held["vec_id"].to_numpy(), matrix(held["held"]), []
        for start in range(0, len(asked), 256):
            part = asked.iloc[start : start + 256]
            wanted, own = matrix(part["vector"]), part["query_id"].to_numpy()
            rough = wanted @ vectors.T
            rough[own[:, None] == ids[None, :]] = -np.inf
            least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(part), -np.inf)
            # Products of a matrix can differ in the last digits; candidates near the cut are scored anew, alike for all.
            q, r = np.nonzero((rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & np.isfinite(rough) if len(ids) > k else np.isfinite(rough))
            found.append(pd.DataFrame({"query_id": own[q], "vec_id": ids[r], "score": (wanted[q] * vectors[r]).sum(1)}))
        found = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    scored = left.groupBy("cell", "_q", "_r").cogroup(right.groupBy("held_cell", "_q", "_r")).applyInPandas(best, "query_id long, vec_id long, score double")
    return ranked(scored, k).drop("rank")


def ranked(scored: DataFrame, k: int) -> DataFrame:
    """The k best of each query, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
