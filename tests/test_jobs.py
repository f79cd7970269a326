"""The create, merge, backfill and nightly jobs on a few anchored vessels, with results worked out by hand."""

import datetime as dt

import pytest

from rendezvous import schemas
from rendezvous.operators import encounters, tracks
from rendezvous.params import CreateParams, ResampleParams
from rendezvous.plans import create_raw, nightly
from rendezvous.sources import raw_store

from .fixture_tracks import FIX_DDL

DAYS = ("2024-03-01", "2024-03-02")


def at(day, time):
    return dt.datetime.fromisoformat(f"{day}T{time}:00+00:00")


def anchored(segment, lon, day, arrives=0):
    """Made-up messages of a vessel at anchor: every ten minutes from 06:00 to 08:00, each received some days later."""
    times = [at(day, "06:00") + dt.timedelta(minutes=10 * k) for k in range(13)]
    return [(f"{segment}-{t:%d%H%M}", segment, f"ssvid-{segment}", t, 10.001, lon, 0.0, 90.0, t + dt.timedelta(days=arrives)) for t in times]


@pytest.fixture(scope="module")
def source(spark):
    """Named tables: a and b lie 110 m apart, c on the other side of b is a bad segment, d is far away."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    names = {}

    def save(name, rows, schema):
        names[name] = f"{name}_of_jobs"
        spark.createDataFrame(rows, schema).createOrReplaceTempView(names[name])

    positions = [m for day in DAYS for s, lon in (("a", 20.001), ("b", 20.002), ("c", 20.003), ("d", 21.0)) for m in anchored(s, lon, day)]
    save("positions", positions + anchored("e", 21.001, DAYS[0], arrives=1), schemas.POSITIONS)
    save("segment_map", [(s, f"vessel-{s}", f"ssvid-{s}") for s in "abcde"], schemas.SEGMENT_MAP)
    save("bad_segments", [("c", "noise"), (None, None)], schemas.BAD_SEGMENTS)
    save("spatial_measures", [("lon:+020.00_lat:+010.00", 5000.0, 20000.0), ("lon:+021.00_lat:+010.00", 5000.0, 20000.0)], schemas.SPATIAL_MEASURES)
    return names


def raw_rows(spark, table):
    return sorted((r.vessel_1_seg_id, r.vessel_2_seg_id, r.start_time, r.end_time, r.vessel_1_point_count) for r in raw_store.read_table(spark, table).collect())


def expected_raw(pairs):
    # Dead reckoning adds an hour at both ends. Points: 6 before, 13 between, and 1 + 0.5 + 0.33 + 0.25 + 0.2 + 0.17 after.
    return sorted((a, b, at(day, "05:00").replace(tzinfo=None), at(day, "09:00").replace(tzinfo=None), 21) for x, y, day in pairs for a, b in ((x, y), (y, x)))


ALL = [(x, y, day) for day in DAYS for x, y in ("ab", "ac", "bc")]


def merged_rows(spark, table):
    return sorted((r.vessel_1_id, r.vessel_2_id, r.start_time.day, (r.end_time - r.start_time).seconds // 3600, r.vessel_1_point_count) for r in raw_store.read_table(spark, table).collect())


def test_backfill_goes_on_where_it_stopped(spark, source):
    raw = raw_store.scratch_table(spark, "jobs_backfill")
    run = lambda **stop: [d.day for d in create_raw.run_backfill(spark, [source["positions"]], raw, "2024-02-29", "2024-03-03", **stop)]
    assert run(stop_after=2) == [29, 1]
    assert raw_rows(spark, raw) == expected_raw([p for p in ALL if p[2] == DAYS[0]] + [("d", "e", DAYS[0])])
    assert run() == [2, 3] and run() == []
    assert raw_rows(spark, raw) == expected_raw([*ALL, ("d", "e", DAYS[0])])


def test_nights(spark, source):
    raw, merged = raw_store.scratch_table(spark, "jobs_nightly"), raw_store.scratch_table(spark, "jobs_nightly_merged", schemas.ENCOUNTERS)
    for day in (*DAYS, DAYS[1], "2024-03-03"):  # one night twice, and one without messages
        nightly.run_night(spark, day, [source["positions"]], raw, [source["segment_map"]], source["spatial_measures"], merged, DAYS[0], source["bad_segments"])
    # The messages of e came a day late, so its meeting with d is in neither table.
    assert raw_rows(spark, raw) == expected_raw(ALL)
    assert merged_rows(spark, merged) == [("vessel-a", "vessel-b", 1, 4, 42), ("vessel-a", "vessel-b", 2, 4, 42)]


def three(spark, k, lons, jump=None):
    """Pairs found among vessels at anchor; one of them may be far away every second time."""
    rows = []
    for segment, lon in lons.items():
        for _, _, _, t, lat, lon, speed, course, _ in anchored(segment, lon, DAYS[0]):
            away = 10 if segment == jump and t.minute // 10 % 2 else 0
            rows.append((segment, t, lat + away, lon, speed, course))
    p = CreateParams(max_encounter_dist_km=0.5, min_encounter_time_minutes=30, max_tracked_distances=k, adjacency_dist_km=1.0, resample=ResampleParams(extrapolate=False))
    found = encounters.raw_encounters(tracks.resample(tracks.clean_fixes(spark.createDataFrame(rows, FIX_DDL)), p.resample), p)
    return sorted(r.vessel_1_seg_id + r.vessel_2_seg_id for r in found.collect())


def test_three_vessels_at_once(spark):
    # a to b 110 m, b to c 330 m, a to c 440 m.
    row = {"a": 20.001, "b": 20.002, "c": 20.005}
    assert three(spark, 100, row) == ["ab", "ac", "ba", "bc", "ca", "cb"]
    assert three(spark, 1, row) == ["ab", "ba", "cb"]
    assert three(spark, 1, {"a": 20.001, "b": 20.001, "c": 20.001}) == ["ab", "ba", "ca"]  # equally near: the lesser id


def test_vessels_that_part_fast_have_no_encounter(spark):
    assert three(spark, 100, {"a": 20.001, "b": 20.002}, jump="b") == []
