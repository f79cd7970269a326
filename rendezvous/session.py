"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job needs: UTC time, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Tasks that stay small as the tables grow. A session that sets one of these keeps its value.
TASK_CONF = {
    # Shuffled tracks take five to ten times their compressed size in a task's sorters, so tasks get less than
    # Spark's 64 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Adaptive execution joins partitions up to that size but doesn't cut larger ones, so there must be enough of
    # them from the start. 2000 is the most for which Spark keeps the exact size of each.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    # A task that reads messages sorts them by partition in memory, at about ten times their size in the files.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    for k, v in TASK_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder. A session that names none gets one of its own in the warehouse
    folder, which executors share with the job; clusters should set spark.checkpoint.dir."""
    d = checkpoint_dir(spark)
    if not d:
        import uuid

        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work/{uuid.uuid4().hex}"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a run writes, under the shared checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tables/{name}-{uuid.uuid4().hex[:12]}"
