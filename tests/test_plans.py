"""The job plans stay on the JVM and never pair rows blindly."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rendezvous.operators import tracks
from rendezvous.plans import runs
from rendezvous.session import configure


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_create_and_merge_plans(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.001")
    for df in (runs._raw(spark, sf_dir), runs._merged(spark, sf_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_dates(spark, data_dir):
    df = runs.scan_positions(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "timestamp" in plan
    assert "ingest_time" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_neighbour_lists_resample_once(spark, data_dir):
    # Both sides come from the stored table of numbered rows, not from the messages again.
    sf_dir = os.path.join(data_dir, "sf0.001")
    for df in (runs.neighbor_counts(spark, sf_dir), runs.annotate_adjacency(spark, sf_dir)):
        assert "FileScan" not in _plan(df)


def test_tasks_are_small_unless_the_session_names_a_size(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    assert configure(spark.newSession()).conf.get(name) == "16m"
    named = spark.newSession()
    named.conf.set(name, "8m")
    assert configure(named).conf.get(name) == "8m"


def test_more_rows_make_more_tasks_not_larger_ones(spark):
    few = spark.newSession()
    few.conf.set("spark.sql.shuffle.partitions", "2")
    few.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    few.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    assert configure(few).conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    fixes = few.range(20_000).select(
        (F.col("id") % 500).cast("string").alias("id"), F.timestamp_seconds(1709251200 + F.col("id")).alias("timestamp"),
        *(F.rand(i).alias(c) for i, c in enumerate(("lat", "lon", "speed", "course"))),
    )
    assert tracks.clean_fixes(fixes).rdd.getNumPartitions() > 20
