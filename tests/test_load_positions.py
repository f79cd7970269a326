"""Loading both feeds: usable messages in one table, all others in quarantine."""

import datetime as dt

from rendezvous import schemas
from rendezvous.plans import load_positions, reference_sql, runs
from tests.oracle_compare import compare


def test_usable_positions_equal_reference(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert compare(runs.load_usable_positions(spark, tables), reference_sql.LOAD_USABLE_POSITIONS, tables) == []


def test_each_message_is_in_one_table_and_reloading_changes_nothing(spark, scratch):
    """Made-up messages: a good one received twice, a stopped one without course, and bad ones."""
    noon = dt.datetime(2024, 3, 2, 12, tzinfo=dt.timezone.utc)

    def row(msg, lat=1.0, speed=5.0, course=90.0, at=noon):
        return {"msg_id": msg, "seg_id": "s", "ssvid": "1", "timestamp": at, "lat": lat, "lon": 2.0, "speed": speed, "course": course, "ingest_time": noon}

    rows = [row("good"), row("good"), row("stopped", speed=0.3, course=None), row("nan", lat=float("nan")),
            row("bare", lat=None, speed=None), row("old", at=noon.replace(year=2023))]
    spark.createDataFrame(rows, schemas.POSITIONS).write.parquet(f"{scratch}/feed")
    for _ in range(2):
        load_positions.load_usable_positions(spark, {"a": f"{scratch}/feed"}, f"{scratch}/usable", f"{scratch}/bad", "2024-03-01", "2024-03-31")
        assert sorted(r.msg_id for r in spark.read.parquet(f"{scratch}/usable").collect()) == ["good", "stopped"]
        assert sorted((r.msg_id, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()) == [
            ("bare", "no_position"), ("bare", "no_speed"), ("nan", "bad_coordinates"), ("old", "outside_dates")]
