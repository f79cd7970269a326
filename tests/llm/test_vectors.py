"""Vector searches against brute force, on made-up vectors with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rendezvous.llm import learned_partitions, pivot_index


@pytest.fixture(scope="module")
def table(spark):
    chance = np.random.default_rng(1)
    centres = chance.standard_normal((20, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 20] + 0.4 * chance.standard_normal(16)]) for i in range(1500)]
    rows += [(2000 + i, rows[40][1]) for i in range(60)]  # many equal vectors
    odd = [(3000, None), (3020, [float("nan")] * 16), (3040, [None] + [1.0] * 15), (3060, [float("inf")] * 16), (3100, [0.0] * 16)]
    return rows, spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, vector string")


def brute(rows, step, k):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for n in np.flatnonzero(ids % step == 0):
        score = (vectors * vectors[n]).sum(1)
        score[n] = -np.inf
        out[int(ids[n])] = [int(ids[j]) for j in np.lexsort((ids, -score))[:k]]
    return out


def by_query(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_pivot_index_is_exact(table):
    rows, embeddings = table
    whole = [(i, np.floor(256 * np.array(v))) for i, v in rows] + [(3100, np.zeros(16))]
    assert by_query(pivot_index.search(embeddings, F.col("vec_id") % 50 == 0)) == brute(whole, 50, 5)


def test_learned_partitions_find_nearly_all(table):
    rows, embeddings = table
    found, wanted = by_query(learned_partitions.search(embeddings, F.col("vec_id") % 20 == 0)), brute(rows, 20, 20)
    assert found.keys() == wanted.keys()
    assert np.mean([len({*found[q]} & {*wanted[q]}) / 20 for q in wanted]) >= 0.9


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert pivot_index.search(none, F.lit(True)).count() == 0
    assert learned_partitions.search(none, F.lit(True)).count() == 0
