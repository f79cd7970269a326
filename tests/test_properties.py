"""Properties and edge cases of the operators, on small made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from rendezvous import schemas
from rendezvous.functions.geo import gridcode_normalized, gridcode_raw, haversine_km
from rendezvous.operators import masks, merging, proximity, tracks
from rendezvous.operators.proximity import proximity_pairs
from rendezvous.operators.validation import SchemaMismatch, validate_schema
from rendezvous.sources import raw_store

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=UTC)


def _hav(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


@pytest.mark.parametrize("centre", [(89.999, 10.0), (-89.9995, -170.0), (0.0, 179.999), (0.0, 0.0), (45.0, -180.0)])
def test_blocked_join_equals_brute_force(spark, centre):
    # Made-up points scattered within ~1.5 km of a pole, the dateline and the origin.
    rnd = random.Random(hash(centre) & 0xFFFF)
    pts = []
    for i in range(60):
        lat = max(-90.0, min(90.0, centre[0] + rnd.uniform(-0.012, 0.012)))
        lon = centre[1] + rnd.uniform(-0.015, 0.015)
        lon = (lon + 180) % 360 - 180
        pts.append((f"s{i:02d}", T0, lat, lon, 1.0, 1.0))
    df = spark.createDataFrame(pts, "id string, timestamp timestamp, lat double, lon double, speed double, point_density double")
    got = {(r.id_1, r.id_2) for r in proximity_pairs(df, 0.5).collect()}
    want = {(a[0], b[0]) for a in pts for b in pts if a[0] != b[0] and _hav(a[2:4], b[2:4]) <= 0.5}
    assert got == want
    assert all((b, a) in got for a, b in got)


def test_few_copies_of_a_row_enter_the_neighbour_join(spark, monkeypatch):
    # Made-up vessels: 300 far apart, and 30 at one anchor, whose cube counts as crowded here.
    rnd = random.Random(5)
    spread = [(f"s{i}", T0, rnd.uniform(-80, 80), rnd.uniform(-180, 180)) for i in range(300)]
    anchored = [(f"a{i}", T0, 10.0 + rnd.uniform(0, 0.006), 20.0 + rnd.uniform(0, 0.006)) for i in range(30)]
    df = spark.createDataFrame(spread + anchored, "id string, timestamp timestamp, lat double, lon double")
    monkeypatch.setattr(proximity, "CROWDED", 10)
    pairs = proximity_pairs(df, 0.5)
    got = [(r.id_1, r.id_2) for r in pairs.collect()]
    assert sorted(got) == sorted((a[0], b[0]) for a in anchored for b in anchored if a[0] != b[0] and _hav(a[2:4], b[2:4]) <= 0.5)
    join = pairs._jdf.queryExecution().optimizedPlan()
    while "Join" not in join.nodeName():
        join = join.children().head()
    sides = [spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, join.children().apply(i)).count() for i in (0, 1)]
    assert sum(sides) < 6 * len(spread) + 16 * len(anchored)


def test_haversine_symmetric(spark):
    df = spark.createDataFrame([(10.0, 179.9, 10.001, -179.9)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).first()
    assert r.x == r.y and r.x < 25


def _fixes(spark, rows):
    return spark.createDataFrame(rows, "id string, timestamp timestamp, lat double, lon double, speed double, course double")


def test_dedupe_medians_and_course(spark):
    # Made-up reports of five segments at one instant.
    t = T0
    rows = [
        ("a", t, 1.0, 2.0, 1.0, 359.0), ("a", t, 3.0, 4.0, 3.0, 1.0),  # even count, courses around north
        ("b", t, 1.0, 1.0, 1.0, None), ("b", t, 2.0, 2.0, 2.0, None), ("b", t, 9.0, 9.0, 9.0, 10.0),  # odd count
        ("c", t, 0.0, 0.0, 0.35, None), ("d", t, 0.0, 0.0, 0.36, None), ("e", t, 0.0, 0.0, None, 5.0),
    ]
    got = {r.id: r for r in tracks.clean_fixes(_fixes(spark, rows)).collect()}
    assert got["a"].lat == 2.0 and got["a"].speed == 2.0
    assert abs(got["a"].course) < 1e-9  # atan2 of medians: due north, in radians
    assert got["b"].lat == 2.0 and got["b"].course == pytest.approx(math.radians(10.0))
    assert got["c"].course == 0.0
    assert "d" not in got and "e" not in got


def test_resample_gap_edges(spark):
    # Made-up track: a gap of exactly one hour emits nothing; 960 s rounds half to even.
    t = lambda m: T0 + dt.timedelta(minutes=m)
    rows = [("g", t(0), 0.0, 0.0, 1.0, 0.0), ("g", t(60), 0.0, 1.0, 1.0, 0.0), ("g", t(76), 0.0, 2.0, 1.0, 0.0)]
    rs = tracks.interpolate_tracks(tracks.with_day(_fixes(spark, rows))).orderBy("timestamp").collect()
    assert [r.timestamp.minute for r in rs] == [10]  # only (60, 76] holds a tick: 13:10
    assert rs[0].point_density == 0.62  # 600/960 = 0.625 -> 0.62


def test_lone_fix_on_tick_extrapolates_only(spark):
    rows = [("z", T0, 10.0, 10.0, 6.0, 90.0)]
    out = tracks.resample(tracks.with_day(_fixes(spark, rows))).collect()
    ticks = sorted(r.timestamp for r in out)
    assert T0.replace(tzinfo=None) not in ticks and len(ticks) == 12


def test_validate_schema_rejects(spark):
    good = spark.createDataFrame([], schemas.RAW_ENCOUNTERS)
    with pytest.raises(SchemaMismatch):
        validate_schema(good.drop("encounter_id"), schemas.RAW_ENCOUNTERS)
    with pytest.raises(SchemaMismatch):
        validate_schema(good.withColumn("extra", F.lit(1)), schemas.RAW_ENCOUNTERS)
    with pytest.raises(SchemaMismatch):
        validate_schema(good.withColumn("vessel_1_point_count", F.col("vessel_1_point_count").cast("double")),
                        schemas.RAW_ENCOUNTERS)
    nulls = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_ENCOUNTERS.fields])
    with pytest.raises(Exception):
        validate_schema(nulls, schemas.RAW_ENCOUNTERS).collect()


def _raw_row(seg1, seg2, start, minutes=90, lat=10.0, lon=20.0):
    """A made-up raw encounter row for the tests."""
    end = start + dt.timedelta(minutes=minutes)
    return (f"id-{seg1}-{seg2}-{start:%d%H%M}", start, end, lat, lon, 0.1, 1.0, lat, lon, lat, lon, seg1, 5, seg2, 6)


def test_replace_date_range_idempotent(spark):
    d = lambda day, h=6: dt.datetime(2024, 3, day, h, tzinfo=UTC)
    table = raw_store.scratch_table(spark, "raw")
    first = spark.createDataFrame([_raw_row("a", "b", d(1)), _raw_row("a", "b", d(2)), _raw_row("c", "d", d(3))],
                                  schemas.RAW_ENCOUNTERS)
    raw_store.replace_date_range(spark, first, table, "2024-03-01", "2024-03-31")
    rerun = spark.createDataFrame([_raw_row("x", "y", d(2, 9))], schemas.RAW_ENCOUNTERS)
    for _ in range(2):
        raw_store.replace_date_range(spark, rerun, table, "2024-03-02", "2024-03-02")
        got = sorted((r.vessel_1_seg_id, r.start_time.day) for r in raw_store.read_table(spark, table).collect())
        assert got == [("a", 1), ("c", 3), ("x", 2)]
    empty = spark.createDataFrame([], schemas.RAW_ENCOUNTERS)
    raw_store.replace_date_range(spark, empty, table, "2024-03-01", "2024-03-31")
    assert raw_store.read_table(spark, table).count() == 0


def test_scan_range_by_start_date(spark):
    d = lambda day, h: dt.datetime(2024, 3, day, h, tzinfo=UTC)
    rows = [_raw_row("a", "b", d(1, 23), minutes=120), _raw_row("c", "d", d(2, 1))]
    table = raw_store.scratch_table(spark, "raw")
    raw_store.append(spark.createDataFrame(rows, schemas.RAW_ENCOUNTERS), table)
    got = raw_store.scan_raw_encounters(spark, table, "2024-03-02", "2024-03-02").collect()
    assert [r.vessel_1_seg_id for r in got] == ["c"]


def test_sessions_split_at_exactly_the_gap(spark):
    d = lambda h: dt.datetime(2024, 3, 1, h, tzinfo=UTC)
    rows = [_raw_row("a", "b", d(0), 60), _raw_row("a", "b", d(5), 60), _raw_row("a", "b", d(8), 60)]
    raw = spark.createDataFrame(rows, schemas.RAW_ENCOUNTERS).drop("encounter_id")
    raw = raw.withColumn("vessel_1_id", F.lit("v1")).withColumn("vessel_2_id", F.lit("v2"))
    # 01:00 -> 05:00 is exactly 4 hours: a new session; 06:00 -> 08:00 joins it.
    merged = merging.merge_raw_intervals(raw, 4.0).orderBy("start_time").collect()
    assert [(m.start_time.hour, m.end_time.hour) for m in merged] == [(0, 1), (5, 9)]
    assert merged[1].vessel_1_point_count == 10


def test_self_encounter_swaps_sides(spark):
    d = dt.datetime(2024, 3, 1, 0, tzinfo=UTC)
    raw = spark.createDataFrame([_raw_row("s1", "s2", d)], schemas.RAW_ENCOUNTERS).drop("encounter_id")
    raw = raw.withColumn("vessel_1_id", F.lit("v")).withColumn("vessel_2_id", F.lit("v"))
    r = merging.order_vessel_pair(raw).first()
    assert r.swapped and r.vessel_1_seg_id == "s2" and r.vessel_1_point_count == 6


def test_bad_segment_null_removes_nothing(spark):
    d = dt.datetime(2024, 3, 1, 0, tzinfo=UTC)
    raw = spark.createDataFrame([_raw_row("a", "b", d), _raw_row("c", "d", d)], schemas.RAW_ENCOUNTERS)
    bad = spark.createDataFrame([(None, None), ("c", "x")], "seg_id string, reason string")
    assert [r.vessel_1_seg_id for r in merging.exclude_bad_segments(raw, bad).collect()] == ["a"]


def test_port_shore_edges(spark):
    d = dt.datetime(2024, 3, 1, 0, tzinfo=UTC)
    base = spark.createDataFrame([_raw_row("a", "b", d)], schemas.RAW_ENCOUNTERS)
    cases = [(10000.0, 5.0, True), (9999.9, 5.0, False), (20000.0, 0.0, False), (20000.0, None, False), (None, 5.0, False)]
    for port, shore, keep in cases:
        df = base.withColumn("distance_from_port_m", F.lit(port).cast("double")).withColumn(
            "distance_from_shore_m", F.lit(shore).cast("double"))
        assert (merging.filter_port_shore(df).count() == 1) == keep
        assert (merging.near_port_encounters(df.withColumn("vessel_1_id", F.lit("x")).withColumn(
            "vessel_2_id", F.lit("y"))).count() == 1) != keep


def test_gridcodes(spark):
    df = spark.createDataFrame([(-0.001, 179.999), (12.345678, -12.345678), (89.999, 0.0)], "lat double, lon double")
    got = [r[0] for r in df.select(gridcode_raw(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["lon:+180.00_lat:-000.00", "lon:-012.35_lat:+012.35", "lon:+000.00_lat:+090.00"]
    norm = [r[0] for r in df.select(gridcode_normalized(F.col("lat"), F.col("lon"))).collect()]
    assert norm == ["lon:-180.00_lat:+000.00", "lon:-012.35_lat:+012.35", "lon:+000.00_lat:+089.99"]


def test_sparse_mask_equals_dense(spark):
    # Made-up 6 x 12 raster with land stripes.
    cells = [(r, c, float((r + c // 3) % 2)) for r in range(6) for c in range(12)]
    cdf = spark.createDataFrame(cells, "row int, col int, value double")
    sparse = masks.sparsify_land_mask(masks.threshold_land_mask(cdf))
    rnd = random.Random(7)
    pts = [(f"m{i}", rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for i in range(300)]
    pts += [("edge1", -90.0, 0.0), ("edge2", 0.0, 180.0), ("na", 91.0, 181.0)]
    p = spark.createDataFrame(pts, "msg_id string, lat double, lon double")
    s = {r.msg_id: r.on_land for r in masks.sparse_mask_lookup(p, sparse, 6, 12).collect()}
    dn = {r.msg_id: r.on_land for r in masks.dense_mask_lookup(p, cdf, 6, 12).collect()}
    assert s == dn
    assert s["edge1"] is None and s["edge2"] is None and s["na"] is None


def test_two_level_sessions_match_a_sequential_scan(spark):
    # Made-up intervals of one vessel pair over several days, overlapping and apart.
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for i in range(120):
        start = base + dt.timedelta(minutes=rnd.randrange(0, 20 * 24 * 60, 10))
        rows.append(_raw_row(f"s{i % 7}", f"t{i % 5}", start, minutes=rnd.choice([60, 120, 300, 600])))
    raw = spark.createDataFrame(rows, schemas.RAW_ENCOUNTERS).drop("encounter_id")
    raw = raw.withColumn("vessel_1_id", F.lit("p")).withColumn("vessel_2_id", F.lit("q"))
    got = merging.sessionize_encounters(raw, 4.0).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[2], "p", r[11], "q", r[13]))
    want, latest, start = {}, None, None
    for r in ordered:
        if latest is None or (r[1] - latest) >= dt.timedelta(hours=4):
            start = r[1]
        want[(r[11], r[13], r[1])] = start
        latest = r[2] if latest is None else max(latest, r[2])
    have = {(g.vessel_1_seg_id, g.vessel_2_seg_id, g.start_time): g.session_start for g in got}
    assert {(a, b, c.replace(tzinfo=None)): v.replace(tzinfo=None) for (a, b, c), v in want.items()} == have
    assert len(set(have.values())) > 5
