"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def exact_medians(df: DataFrame, keys: list[str], columns: list[str], parts: int = PARTS) -> DataFrame:
    """Median of each column per group, as `median` gives it; nulls are left out, and a group without a value
    has a null.

    The middle ranks are found by counting. Approximate quantiles cut each group's values into ranges, whose
    counts tell which of them hold the middle. Only the values inside a range are put in order, so a group is
    spread over as many tasks as it has ranges. Equal values are counted first and travel as one row.
    """
    return reduce(lambda a, b: a.join(b, keys), [_median(df, keys, c, parts) for c in columns])


def _median(df: DataFrame, keys: list[str], column: str, parts: int) -> DataFrame:
    steps = [k / parts for k in range(1, parts)]
    groups = df.groupBy(*keys).agg(F.percentile_approx(column, steps, 1000).alias("_cuts"), F.count(column).alias("_n"))
    values = df.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).alias("_value")).agg(F.count("*").alias("_held"))
    placed = values.join(groups, keys).withColumn("_part", F.size(F.filter("_cuts", lambda c: c < F.col("_value")))).drop("_cuts")
    ranges = placed.groupBy(*keys, "_part").agg(F.sum("_held").alias("_in_part"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*keys, "_part", F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(ranges, [*keys, "_part"]).withColumn("_last", F.col("_before") + F.sum("_held").over(inside))

    def at(rank: str):
        return F.max(F.when(F.expr(f"_last - _held < {rank} and {rank} <= _last"), F.col("_value")))

    middle = ranked.groupBy(*keys).agg((0.5 * at("(_n + 1) div 2") + 0.5 * at("_n div 2 + 1")).alias(column))
    return groups.select(*keys).join(middle, keys, "left")
