"""Position feeds read as fixes.

A feed is a Parquet table of position messages. Reads declare the schema,
select only the columns the jobs use and express the date range as a plain
timestamp predicate so Parquet row groups are skipped at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timeutil import in_date_range, truncate_to_millis

FIX_COLUMNS = ["id", "timestamp", "lat", "lon", "speed", "course"]


def read_source(spark: SparkSession, source: str, schema) -> DataFrame:
    """A source table with its declared columns: a table of the catalogue by name, or Parquet files by
    their path, which has a slash in it."""
    if "/" in source:
        return spark.read.schema(schema).parquet(source)
    return spark.table(source).select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))


def read_positions(spark: SparkSession, source: str) -> DataFrame:
    """Raw position messages with the declared nine-column schema."""
    return read_source(spark, source, schemas.POSITIONS)


def parse_source(spec: str) -> tuple[str, str]:
    """Split a 'PREFIX::table' source spec into ('PREFIX:', table); no prefix gives ''."""
    if "::" in spec:
        prefix, table = spec.split("::", 1)
        return prefix + ":", table
    return "", spec


def positions_as_fixes(positions: DataFrame, start, end, prefix: str = "") -> DataFrame:
    """Fixes of one feed in the inclusive UTC date range: id = prefix + seg_id, time
    cut to whole milliseconds, values copied (nulls and not-available codes included)."""
    return positions.where(in_date_range("timestamp", start, end)).select(
        F.concat(F.lit(prefix), F.col("seg_id")).alias("id") if prefix else F.col("seg_id").alias("id"),
        truncate_to_millis("timestamp").alias("timestamp"),
        "lat",
        "lon",
        "speed",
        "course",
    )


def scan_positions(spark: SparkSession, path: str, start, end, prefix: str = "") -> DataFrame:
    """Read one feed's fixes for a date range."""
    return positions_as_fixes(read_positions(spark, path), start, end, prefix)


def union_sources(spark: SparkSession, sources: Iterable[str], start, end) -> DataFrame:
    """Bag union of several feeds given as 'PREFIX::path' specs; prefixes keep equal
    segment ids of different feeds apart."""
    frames = []
    for spec in sources:
        prefix, path = parse_source(spec)
        frames.append(scan_positions(spark, path, start, end, prefix))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_ssvid(positions: DataFrame, watchlist: DataFrame | Iterable[str]) -> DataFrame:
    """Keep positions of listed transmitters; exact text match, nulls match nothing.

    A DataFrame list becomes a left-semi join (each position appears once however
    many list rows match); a short Python list becomes an IN predicate.
    """
    if isinstance(watchlist, DataFrame):
        keys = watchlist.select(F.col("ssvid").alias("_ssvid")).where(F.col("_ssvid").isNotNull())
        return positions.join(keys, positions["ssvid"] == keys["_ssvid"], "left_semi")
    return positions.where(F.col("ssvid").isin(list(watchlist)))


def read_ssvid_file(spark: SparkSession, path: str) -> DataFrame:
    """A transmitter list stored as text, one ssvid per line (kept exactly as written)."""
    return spark.read.text(path).select(F.col("value").alias("ssvid")).where(F.col("ssvid") != "")


def scan_positions_filtered(
    spark: SparkSession, path: str, start, end, watchlist: DataFrame | None = None, prefix: str = ""
) -> DataFrame:
    pos = read_positions(spark, path)
    if watchlist is not None:
        pos = filter_ssvid(pos, watchlist)
    return positions_as_fixes(pos, start, end, prefix)


def to_epoch_records(fixes: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Replace a timestamp by float epoch seconds of its whole milliseconds."""
    return fixes.withColumn("epoch_s", F.unix_millis(ts_col) / F.lit(1000.0))


def from_epoch_seconds(epoch_s: Column) -> Column:
    """Timestamp whose milliseconds are epoch_s * 1000 rounded to the nearest whole number."""
    return F.timestamp_millis(F.round(epoch_s * F.lit(1000.0)).cast("long"))
