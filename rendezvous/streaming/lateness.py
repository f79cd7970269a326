"""Exact per-row lateness under an event-time watermark.

At a row's arrival the watermark is the greatest event time among rows that
arrived strictly earlier (smaller ingest_time), minus the delay. A row is late
when that watermark has reached the midnight that ends its UTC day.

Put the other way round: each UTC day closes at the first arrival whose event
time lies the delay or more behind the day's end, and rows that arrive after
that moment are late. So one summary row per day decides for every row, however
many arrive at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeutil import MICROS_PER_DAY, floor_div, micros


def flag_late(batch: DataFrame, prior_max_us: int | None, delay_s: float = 7200.0,
              ts: str = "timestamp", ingest: str = "ingest_time") -> DataFrame:
    """Add `late` (boolean) to each row of a batch that follows rows whose greatest
    event time was prior_max_us (None when nothing arrived before)."""
    delay_us = int(delay_s * 1_000_000)
    day = floor_div(micros(ts), MICROS_PER_DAY)
    arrived = micros(ingest)
    marks = F.array(
        F.struct(day.alias("_day"), F.lit(None).cast("long").alias("_arrived")),
        # A row closes all days before this one.
        F.struct(floor_div(micros(ts) - F.lit(delay_us), MICROS_PER_DAY).alias("_day"), arrived.alias("_arrived")),
    )
    days = batch.select(F.inline(marks)).groupBy("_day").agg(F.min("_arrived").alias("_arrived"))
    later_days = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    closing = days.select("_day", F.min("_arrived").over(later_days).alias("_closed_at"))
    late = F.coalesce(arrived > F.col("_closed_at"), F.lit(False))
    if prior_max_us is not None:
        late = late | F.coalesce((day + 1) * F.lit(MICROS_PER_DAY) <= F.lit(prior_max_us - delay_us), F.lit(False))
    return batch.withColumn("_day", day).join(closing, "_day", "left").withColumn("late", late).drop("_day", "_closed_at")
