"""Approximate queries stay within their stated error bounds."""

import os

from rendezvous.plans import runs

from .oracle_compare import duckdb_result


def test_distinct_vessels_per_cell_within_bound(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    got = {(r.day, r.cell_lat, r.cell_lon): r.approx_vessels
           for r in runs.approx_distinct_vessels_per_cell(spark, sf_dir).collect()}
    exact = duckdb_result(
        """SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day, floor(lat)::INTEGER AS cell_lat,
               floor(lon)::INTEGER AS cell_lon, count(DISTINCT ssvid) AS n
           FROM positions WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
             AND timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'
           GROUP BY ALL""",
        sf_dir,
    )
    want = {(r.day.date(), r.cell_lat, r.cell_lon): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    assert all(abs(got[k] - n) <= 0.05 * n + 1 for k, n in want.items())


def _rank_ok(values, q, v):
    s = sorted(values)
    n = len(s)
    lo = s.index(v) + 1
    hi = n - s[::-1].index(v)
    tol = 0.01 * n + 1
    return lo - tol <= q * n <= hi + tol


def test_neighbor_count_quantiles_within_rank_bound(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.001")
    counts = {}
    for r in runs.neighbor_counts(spark, sf_dir).collect():
        counts.setdefault(r.timestamp.date(), []).append(r.neighbor_count)
    rows = runs.approx_neighbor_count_quantiles(spark, sf_dir).collect()
    assert {(r.day, r.q) for r in rows} == {(d, q) for d in counts for q in (0.5, 0.9, 0.99)}
    for r in rows:
        assert r.value in counts[r.day] and _rank_ok(counts[r.day], r.q, r.value)
