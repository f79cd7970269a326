"""Continuous jobs against reference SQL, and lateness against a row-by-row rule."""

import datetime as dt

import duckdb
import pytest
from rendezvous.schemas import POSITIONS
from rendezvous.streaming.day_close import DayClosingStream
from rendezvous.streaming.lateness import flag_late


@pytest.fixture
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_lateness_equals_a_row_by_row_rule(spark, tables):
    """Row by row: the watermark is the greatest timestamp of rows with a strictly smaller ingest_time,
    minus two hours; a row is late once it reaches its day's end."""
    path = f"{tables}/positions.parquet"
    rows = duckdb.sql(f"SELECT msg_id, epoch_us(timestamp), epoch_us(ingest_time) FROM '{path}' ORDER BY 3").fetchall()
    late, before, best, at = set(), None, None, None
    for msg, event, arrived in rows:
        if arrived != at:
            before, at = best, arrived
        if before is not None and before - 7_200_000_000 >= (event // 86_400_000_000 + 1) * 86_400_000_000:
            late.add(msg)
        best = event if best is None else max(best, event)
    assert {r.msg_id for r in flag_late(spark.read.parquet(path), None).where("late").collect()} == late != set()


def test_day_closes_at_the_watermark(spark):
    """Made-up arrivals: the first row at 02:00 of the next day closes a day for rows after it only."""
    def at(day, hour, minute=0):
        return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)

    rows = [(1, at(1, 9), at(1, 9)), (2, at(2, 2), at(2, 3)), (3, at(1, 10), at(2, 3)), (4, at(1, 11), at(2, 3, 1)), (5, at(2, 0), at(2, 4))]
    batch = spark.createDataFrame(rows, "msg_id int, timestamp timestamp, ingest_time timestamp")
    assert [r.msg_id for r in flag_late(batch, None).where("late").collect()] == [4]
    prior = int(at(2, 2).timestamp() * 1_000_000)
    assert {r.msg_id for r in flag_late(batch, prior).where("late").collect()} == {1, 3, 4}
    assert flag_late(batch, prior - 1).where("late").count() == 1


def test_a_batch_takes_few_jobs(spark, scratch):
    # Made-up messages of two days; the second day's close the first.
    t = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("m", "s", "1", t + dt.timedelta(hours=h), 1.0, 1.0, 1.0, 1.0, t + dt.timedelta(hours=h)) for h in (0, 1, 20)]
    closed = []
    stream = DayClosingStream(spark, f"{scratch}/state", on_close=lambda day, found: closed.append(day))
    stream.process(spark.createDataFrame(rows, POSITIONS), 0)
    spark.sparkContext.setJobGroup("one-batch", "one batch")
    stream.process(spark.createDataFrame(rows[2:], POSITIONS), 1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert closed == [t.date()] and stream.state() == (1, int(rows[2][3].timestamp() * 1_000_000))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("one-batch")) <= 16
