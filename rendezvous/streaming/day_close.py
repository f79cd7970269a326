"""A micro-batch driver that closes UTC days under the lateness rule.

Each micro-batch: flag late rows, store the on-time rows under the batch id,
advance the event-time maximum, and hand every day whose closing time has
passed to a callback once. All writes are keyed by batch id or day and
overwrite their own folder, so a batch replayed after a failure rewrites the
same files; progress (batch id, event-time maximum, closed days) is appended
to small logs that a restart reads back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeutil import MICROS_PER_DAY, micros, utc_day
from ..schemas import POSITIONS
from ..sources.raw_store import path_exists
from .lateness import flag_late

_WITH_BATCH = T.StructType(list(POSITIONS.fields) + [T.StructField("batch_id", T.LongType(), True)])

DayHandler = Callable[[dt.date, DataFrame], None]


class DayClosingStream:
    """State of one continuous job rooted at `state_dir` (a shared folder)."""

    def __init__(self, spark: SparkSession, state_dir: str, on_close: DayHandler | None = None,
                 on_batch: Callable[[DataFrame, int], None] | None = None, delay_s: float = 7200.0):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.on_close = on_close
        self.on_batch = on_batch
        self.delay_us = int(delay_s * 1_000_000)
        self.delay_s = delay_s

    # Durable state --------------------------------------------------------------------
    def _log(self, name: str, schema: str) -> DataFrame | None:
        p = f"{self.root}/{name}"
        if not path_exists(self.spark, p):
            return None
        return self.spark.read.schema(schema).json(p)

    def state(self) -> tuple[int, int | None]:
        """(last committed batch id, event-time maximum in microseconds)."""
        log = self._log("_batches", "batch_id long, max_us long")
        if log is None:
            return -1, None
        r = log.agg(F.max("batch_id"), F.max("max_us")).first()
        return (int(r[0]) if r[0] is not None else -1), (int(r[1]) if r[1] is not None else None)

    def closed_days(self) -> set[dt.date]:
        log = self._log("_closed", "day date")
        return set() if log is None else {r.day for r in log.collect()}

    def accepted(self, day: dt.date | None = None) -> DataFrame:
        """On-time rows, all or of one UTC day (reads only that day's partition)."""
        schema = T.StructType(list(_WITH_BATCH.fields) + [T.StructField("day", T.DateType(), True)])
        p = f"{self.root}/accepted"
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(p)
        return df.where(F.col("day") == F.lit(day)) if day is not None else df

    def open_days(self) -> set[dt.date]:
        log = self._log("_open", "day date")
        return set() if log is None else {r.day for r in log.collect()}

    def late_rows(self) -> DataFrame:
        schema = _WITH_BATCH
        p = f"{self.root}/late"
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(p)

    def rows_by_day(self) -> DataFrame:
        """Per UTC day: all rows received, the late ones, their segments and the last arrival among them."""
        late = self.late_rows().select(utc_day("timestamp").alias("day"), F.lit(True).alias("late"), "seg_id", "ingest_time")
        on_time = self.accepted().select("day", F.lit(False).alias("late"), "seg_id", "ingest_time")
        return late.unionByName(on_time).groupBy("day").agg(
            F.count("*").alias("n_rows"),
            F.count_if("late").alias("n_late"),
            F.count_distinct(F.when(F.col("late"), F.col("seg_id"))).alias("n_late_segments"),
            F.max(F.when(F.col("late"), F.col("ingest_time"))).alias("last_late_ingest"),
        )

    # Micro-batch processing -----------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        last_id, prior_max = self.state()
        if batch_id <= last_id:
            return  # already committed before a restart
        rows = batch.select(*[f.name for f in POSITIONS.fields])
        flagged = flag_late(rows, prior_max, self.delay_s).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # Keep flagged rows at hand for the writes below.
        stage = f"{self.root}/_flagged/batch_id={batch_id}"
        flagged.write.mode("overwrite").parquet(stage)
        flagged = self.spark.read.parquet(stage).withColumn("batch_id", F.lit(batch_id).cast("long"))
        on_time = flagged.where(~F.col("late")).drop("late").withColumn("day", utc_day("timestamp"))
        # Partitioned by (day, batch): a replayed batch rewrites only its own partitions,
        # and closing a day reads only that day.
        (on_time.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(f"{self.root}/accepted"))
        # One pass over the stored rows gives the days with on-time rows and the latest event time.
        seen = flagged.groupBy(utc_day("timestamp").alias("day")).agg(
            F.count_if(~F.col("late")).alias("on_time"), F.max(micros("timestamp")).alias("max_us")).collect()
        days = [r.day for r in seen if r.on_time]
        if days:
            self.spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("append").json(
                f"{self.root}/_open")
        (flagged.where(F.col("late")).drop("late", "batch_id").write.mode("overwrite")
         .parquet(f"{self.root}/late/batch_id={batch_id}"))
        if self.on_batch is not None:
            self.on_batch(flagged, batch_id)
        new_max = max((x for x in (prior_max, *(r.max_us for r in seen)) if x is not None), default=None)
        self._close_ready(new_max)
        self.spark.createDataFrame([(batch_id, new_max)], "batch_id long, max_us long").coalesce(1).write.mode(
            "append").json(f"{self.root}/_batches")

    def _close_ready(self, max_us: int | None, everything: bool = False) -> None:
        if max_us is None and not everything:
            return
        done = self.closed_days()
        for day in sorted(self.open_days()):
            if day in done:
                continue
            end_us = (day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY + MICROS_PER_DAY
            if everything or (max_us - self.delay_us) >= end_us:
                if self.on_close is not None:
                    self.on_close(day, self.accepted(day).drop("batch_id", "day"))
                self.spark.createDataFrame([(day,)], "day date").coalesce(1).write.mode("append").json(
                    f"{self.root}/_closed")

    def finish(self) -> None:
        """End of stream: close every remaining day."""
        self._close_ready(None, everything=True)

    def run(self, stream: DataFrame, checkpoint: str, finish: bool = True) -> None:
        """Process everything available in the stream. With finish, the stream has ended
        and every open day is closed; without it the job only pauses and a later run on
        the same checkpoint and state continues where it stopped."""
        q = (stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        if finish:
            self.finish()
