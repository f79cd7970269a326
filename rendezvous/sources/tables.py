"""Reference tables the merge and the reports join to the encounters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from .positions import parse_source, read_source


def read_segment_map(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.SEGMENT_MAP)


def read_segment_history(spark: SparkSession, path: str) -> DataFrame:
    """Segment map with the dates on which each identity holds."""
    return read_source(spark, path, schemas.SEGMENT_HISTORY)


def union_segment_maps(spark: SparkSession, sources: Iterable[str]) -> DataFrame:
    """UNION ALL of segment maps given as 'PREFIX::path'; only seg_id gets the prefix."""
    frames = []
    for spec in sources:
        prefix, path = parse_source(spec)
        m = read_segment_map(spark, path)
        frames.append(m.select(F.concat(F.lit(prefix), F.col("seg_id")).alias("seg_id"), "vessel_id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_bad_segments(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.BAD_SEGMENTS)


def read_spatial_measures(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.SPATIAL_MEASURES)


def read_elevation(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.ELEVATION_CELLS)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, schemas.WATCHLIST)
