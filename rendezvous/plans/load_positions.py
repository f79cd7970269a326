"""Load job: position feeds to one table of messages the encounter jobs can use, and a quarantine
table of the others with every reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.validation import split_usable
from ..sources.positions import read_positions


def load_usable_positions(spark: SparkSession, feeds: dict[str, str], usable_table: str, quarantine_table: str, start, end) -> None:
    """Check all feeds (name -> path) and overwrite both tables. Each message of a feed is in exactly one
    of them, however often it was received, so loading again changes neither."""
    named = [read_positions(spark, path).select(F.lit(name).alias("feed"), "*") for name, path in feeds.items()]
    usable, rejected = split_usable(reduce(DataFrame.unionByName, named), start, end, ["feed", "msg_id"])
    rejected.write.mode("overwrite").parquet(quarantine_table)
    usable.write.mode("overwrite").parquet(usable_table)
