"""Medians of large groups, identities by date, moments within periods, table versions and growing networks.
All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rendezvous import schemas
from rendezvous.operators import merging, networks
from rendezvous.operators.medians import exact_medians


def test_medians_of_large_groups(spark):
    chance = random.Random(2)
    rows = [("hot", chance.choice([0.5, chance.random(), chance.random() * 1e6]), float(i % 3)) for i in range(30_000)]
    rows += [("two", 1.0, -5.0), ("two", 2.0, None), ("null", None, None), ("one", -0.0, 7.5)] + [("same", 3.25, 1.0)] * 999
    df = spark.createDataFrame(rows, "k string, x double, y double")
    found = {r.k: (r.x, r.y) for r in exact_medians(df, ["k"], ["x", "y"]).collect()}
    assert found == {r.k: (r.x, r.y) for r in df.groupBy("k").agg(F.median("x").alias("x"), F.median("y").alias("y")).collect()}


def prepared(spark, n):
    """Raw encounters of one pair that follow each other without a break, and of another pair."""
    start, chance = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc), random.Random(3)
    rows = []
    for i in range(n):
        t = start + dt.timedelta(minutes=30 * (i // 2))
        pair = ("v", "w") if i % 7 else ("x", "y")
        rows.append((t, t + dt.timedelta(hours=2), 10.0, 20.0, chance.random(), chance.random() * 9, 10.0, 20.0, 10.0, 20.0, f"s{i % 3}", 5, f"t{i % 5}", 6, *(pair if i % 2 else pair[::-1])))
    return spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_ENCOUNTERS if f.name in merging.RAW_VALUE_COLUMNS[:10]) + ", vessel_1_seg_id string, vessel_1_point_count bigint, vessel_2_seg_id string, vessel_2_point_count bigint, vessel_1_id string, vessel_2_id string")


def test_a_session_over_many_tasks_equals_one_task(spark):
    rows = prepared(spark, 3000).cache()
    one, many = (sorted(map(tuple, merging.merge_raw_intervals(rows, 4.0, large).collect())) for large in (10_000, 100))
    assert len(one) == 2 and [[round(v, 9) if isinstance(v, float) else v for v in r] for r in one] == [[round(v, 9) if isinstance(v, float) else v for v in r] for r in many]


def test_networks_grow_by_day(spark):
    chance = random.Random(8)
    met = [(f"v{chance.randrange(40):02}", f"v{chance.randrange(40):02}", day) for day in (1, 2, 3, 5) for _ in range(9)]
    merged = spark.createDataFrame([(min(a, b), max(a, b), dt.datetime(2024, 3, d, 12, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, d, 15, tzinfo=dt.timezone.utc)) for a, b, d in met], "vessel_1_id string, vessel_2_id string, start_time timestamp, end_time timestamp")

    def group_of(links):
        label = {v: v for link in links for v in link}
        for _ in label:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    expected = set()
    for day in (1, 2, 3, 5):
        today, so_far = (group_of([(a, b) for a, b, d in met if when(d)]) for when in (lambda d: d == day, lambda d: d <= day))
        expected |= {(day, v, g, list(today.values()).count(g), so_far[v], list(so_far.values()).count(so_far[v])) for v, g in today.items()}
    found = [(r.day.day, *tuple(r)[1:]) for r in networks.networks_by_day(merged).collect()]
    assert len(found) == len(expected) and set(found) == expected
    groups = {r.vessel_id: r.group_id for r in networks.encounter_groups(spark, merged).collect()}
    assert all(groups[v] == n for d, v, _, _, n, _ in found if d == 5)
