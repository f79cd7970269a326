"""Known answers for resampling, raw encounters, merging and ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rendezvous.functions.ids import encounter_id
from rendezvous.operators import encounters, merging, tracks
from rendezvous.params import CreateParams, ResampleParams

from .fixture_tracks import FIX_DDL, dateline_rows, simple_rows

UTC = dt.timezone.utc
# Test settings: 70-minute gap, no extrapolation, neighbours within 1 km, encounters 0.5 km, 30 minutes.
TEST_PARAMS = CreateParams(
    max_encounter_dist_km=0.5,
    min_encounter_time_minutes=30,
    adjacency_dist_km=1.0,
    resample=ResampleParams(max_gap_s=4200, extrapolate=False),
)


def approx_row(actual: dict, expected: dict):
    for k, v in expected.items():
        a = actual[k]
        if isinstance(v, float):
            assert a == pytest.approx(v, rel=1e-5, abs=1e-8), k
        else:
            assert a == v, k


def naive(d: dt.datetime) -> dt.datetime:
    return d.astimezone(UTC).replace(tzinfo=None)


def raw_of(spark, rows):
    fixes = spark.createDataFrame(rows, FIX_DDL)
    rs = tracks.resample(tracks.clean_fixes(fixes), TEST_PARAMS.resample)
    return encounters.raw_encounters(rs, TEST_PARAMS)


def test_resample_known_track(spark):
    # Track and answers from the same published test data: irregular reports, a 72-minute gap and a final report at 10 knots.
    t = lambda h, m: dt.datetime(2011, 7, 1, h, m, tzinfo=UTC)
    inp = [
        (t(0, 0), 10.3, 10.0, 0.0), (t(0, 2), 10.0, 10.0, 0.0), (t(0, 4), 10.0, 10.0, 0.0),
        (t(0, 6), 10.0, 10.0, 0.0), (t(0, 8), 10.0, 10.0, 0.0), (t(0, 12), 10.0, 10.0, 0.0),
        (t(0, 18), 10.0, 10.0, 0.0), (t(0, 26), 10.0, 11.0, 0.0), (t(1, 38), 10.0, 11.0, 0.0),
        (t(1, 42), 11.0, 11.0, 0.0), (t(2, 22), 11.0, 11.0, 10.0),
    ]
    df = spark.createDataFrame([("0", a, b, c, s, 45.0) for a, b, c, s in inp], FIX_DDL)
    out = tracks.resample(tracks.with_day(df), ResampleParams(max_gap_s=3600)).orderBy("timestamp").collect()
    expected = [
        ((0, 0), 10.3, 10.0, 0.0, 1.0), ((0, 10), 10.0, 10.0, 0.0, 1.0), ((0, 20), 10.0, 10.25, 0.0, 1.0),
        ((1, 40), 10.5, 11.0, 0.0, 1.0), ((1, 50), 11.0, 11.0, 2.0, 0.25), ((2, 0), 11.0, 11.0, 4.5, 0.25),
        ((2, 10), 11.0, 11.0, 7.0, 0.25), ((2, 20), 11.0, 11.0, 9.5, 0.25),
        ((2, 30), 11.015713484026367, 11.01600758851356, 10.0, 1.0),
        ((2, 40), 11.035355339059327, 11.036017074155552, 10.0, 0.56),
        ((2, 50), 11.054997194092287, 11.056026559797516, 10.0, 0.36),
        ((3, 0), 11.074639049125247, 11.07603604543948, 10.0, 0.26),
        ((3, 10), 11.094280904158206, 11.096045531081444, 10.0, 0.21),
        ((3, 20), 11.113922759191166, 11.116055016723408, 10.0, 0.17),
    ]
    assert len(out) == len(expected)
    for r, (hm, lat, lon, speed, dens) in zip(out, expected):
        assert r.timestamp == naive(t(*hm))
        approx_row(r.asDict(), {"lat": lat, "lon": lon, "speed": speed, "point_density": dens})


def test_simple_raw_encounters(spark):
    got = {(r.vessel_1_seg_id, r.vessel_2_seg_id): r.asDict() for r in raw_of(spark, simple_rows()).collect()}
    assert set(got) == {("1", "2"), ("2", "1")}
    approx_row(got[("1", "2")], dict(
        start_time=dt.datetime(2011, 1, 1, 16, 10), end_time=dt.datetime(2011, 1, 1, 17, 0),
        mean_latitude=-1.4719963, mean_longitude=55.21973783333268, median_distance_km=0.20333088100150815,
        median_speed_knots=0.6467305031568592, vessel_1_point_count=6, vessel_2_point_count=5,
        start_lat=-1.4719963, start_lon=55.2251069, end_lat=-1.4725113, end_lon=55.2156088))
    approx_row(got[("2", "1")], dict(
        start_time=dt.datetime(2011, 1, 1, 16, 10), end_time=dt.datetime(2011, 1, 1, 17, 0),
        mean_latitude=-1.4710235833333334, mean_longitude=55.219337766666875,
        median_distance_km=0.20333088100150815, median_speed_knots=1.1175558891689739,
        vessel_1_point_count=5, vessel_2_point_count=6, start_lat=-1.471138, start_lon=55.2267713,
        end_lat=-1.4728546, end_lon=55.2116913))


def test_dateline_raw_encounters(spark):
    got = {(r.vessel_1_seg_id, r.vessel_2_seg_id): r.asDict() for r in raw_of(spark, dateline_rows()).collect()}
    assert set(got) == {("1", "2"), ("2", "1")}
    approx_row(got[("1", "2")], dict(
        start_time=dt.datetime(2011, 1, 1, 16, 10), end_time=dt.datetime(2011, 1, 1, 17, 10),
        mean_latitude=-1.472143442857143, mean_longitude=179.999, median_distance_km=0.21170220169329662,
        median_speed_knots=0.12370707201347748, vessel_1_point_count=7, vessel_2_point_count=6,
        start_lat=-1.4719963, start_lon=179.999, end_lat=-1.4730263, end_lon=179.999))
    approx_row(got[("2", "1")], dict(
        mean_latitude=-1.4711380142857142, mean_longitude=-179.9993, median_distance_km=0.21170220169329662,
        median_speed_knots=0.24416289971953248, vessel_1_point_count=6, vessel_2_point_count=7,
        start_lat=-1.471138, start_lon=-179.9993, end_lat=-1.4718246, end_lon=-179.999))


def test_dateline_merge(spark):
    raw = raw_of(spark, dateline_rows())
    # Vessel id equal to segment id; sessions 24 hours apart.
    with_ids = raw.withColumn("vessel_1_id", F.col("vessel_1_seg_id")).withColumn("vessel_2_id", F.col("vessel_2_seg_id"))
    merged = merging.merge_raw_intervals(with_ids, 24).collect()
    assert len(merged) == 1
    m = merged[0].asDict()
    approx_row(m, dict(
        vessel_1_id="1", vessel_2_id="2", vessel_1_seg_ids=["1"], vessel_2_seg_ids=["2"],
        start_time=dt.datetime(2011, 1, 1, 16, 10), end_time=dt.datetime(2011, 1, 1, 17, 10),
        mean_latitude=-1.4716407285714286, mean_longitude=179.99984999999998,
        median_distance_km=0.21170220169329662, median_speed_knots=0.18393498586650497,
        vessel_1_point_count=14, vessel_2_point_count=12, start_lat=-1.4719963, start_lon=179.999,
        end_lat=-1.4730263, end_lon=179.999))


def test_merged_id_known_hash(spark):
    df = spark.createDataFrame(
        [(["a", "b", "c"], ["d", "e", "f"], dt.datetime(2020, 3, 24, 5, 0, tzinfo=UTC))],
        "s1 array<string>, s2 array<string>, start timestamp",
    )
    got = df.select(encounter_id(F.element_at("s1", 1), F.element_at("s2", 1), F.col("start"))).first()[0]
    assert got == "93b461788df324d3d63f81a2baeb15a8"
