"""Vessel networks and contact chains against brute force on made-up encounters."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from rendezvous.operators import networks

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 3, 1, tzinfo=UTC)


def _merged(spark, edges):
    rows = [(a, b, BASE + dt.timedelta(hours=h), BASE + dt.timedelta(hours=h + 2)) for a, b, h in edges]
    return spark.createDataFrame(rows, "vessel_1_id string, vessel_2_id string, start_time timestamp, end_time timestamp")


def _random_edges(seed, n_nodes=14, n_edges=18):
    rnd = random.Random(seed)
    nodes = [f"v{i:02d}" for i in range(n_nodes)]
    edges = []
    for _ in range(n_edges):
        a, b = sorted(rnd.sample(nodes, 2))
        edges.append((a, b, rnd.randrange(0, 100)))
    edges.append(("v03", "v03", 5))  # a vessel meeting itself
    return edges


def test_encounter_groups_match_union_find(spark):
    edges = _random_edges(3)
    got = {r.vessel_id: (r.group_id, r.group_size, r.n_encounters)
           for r in networks.encounter_groups(spark, _merged(spark, edges)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for a, b, _ in edges for x in (a, b)}
    comp = {v: min(u for u in nodes if find(u) == find(v)) for v in nodes}
    want = {}
    for v in nodes:
        members = [u for u in nodes if comp[u] == comp[v]]
        n_enc = sum(1 for a, b, _ in edges if comp[a] == comp[v])
        want[v] = (comp[v], len(members), n_enc)
    assert got == want


def test_contact_chains_match_exhaustive_search(spark):
    edges = _random_edges(5)
    merged = _merged(spark, edges)
    sources = spark.createDataFrame([("v00",), ("v05",)], "source string")
    got = {(r.source, r.vessel_id): (r.first_reach, r.hops) for r in networks.contact_chains(spark, merged, sources).collect()}
    links = [(a, b, BASE + dt.timedelta(hours=h + 2)) for a, b, h in edges if a != b]
    links += [(b, a, t) for a, b, t in links]
    want = {}
    for s in ("v00", "v05"):
        # Breadth-first over (vessel, arrival) states: every chain of non-decreasing end times.
        best = {}
        frontier = {(s, None)}
        for hops in itertools.count(1):
            nxt = set()
            for v, t in frontier:
                for a, b, e in links:
                    if a == v and (t is None or e >= t):
                        nxt.add((b, e))
            nxt = {x for x in nxt if x[0] != s}
            for v, e in nxt:
                if v not in best or e < best[v][0]:
                    best[v] = (e, hops)
            if not nxt or hops > 20:
                break
            frontier = nxt
        for v, (e, h) in best.items():
            want[(s, v)] = (e.replace(tzinfo=None), h)
    assert got == want
