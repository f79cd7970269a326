"""Raw encounters: runs of adjacency turned into directed encounters.

For segment 1 and one UTC day, all its resampled rows are numbered in time
order before the neighbour search. A run for neighbour segment 2 is a maximal
set of consecutively numbered rows of segment 1 that list segment 2 within the
encounter radius (gaps and islands: row number minus the rank within the
(segment 1, day, segment 2) group). A missing tick of segment 1 does not break
a run; a row of segment 1 without segment 2 does, and so does midnight.

Everything is keyed by (segment 1, day, segment 2): one exchange, windows that
reuse it, and an aggregate per run. A group holds at most one segment-day of
ticks, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import MPS_TO_KNOTS, circular_mean_degrees, haversine_km
from ..functions.ids import raw_encounter_id
from ..functions.timeutil import MICROS_PER_SECOND, in_date_range, micros
from ..params import CreateParams
from ..session import ensure_checkpoint_dir
from .proximity import nearest_neighbors, proximity_pairs


def number_rows(resampled: DataFrame) -> DataFrame:
    """Number each segment-day's resampled rows in time order (column rn)."""
    w = Window.partitionBy("id", "day").orderBy("timestamp")
    return resampled.withColumn("rn", F.row_number().over(w))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a table that later steps read more than once (reliable checkpoint
    in the cluster's checkpoint folder, partitioning kept)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def numbered_table(resampled: DataFrame) -> DataFrame:
    """The resampled rows, numbered and stored once, for all steps that read them.

    They go to the cluster's checkpoint folder (keeping their (id, day) partitioning)
    instead of being resampled by each reader; this also cuts the lineage back to the
    raw positions.
    """
    return checkpointed(number_rows(resampled))


def neighbour_table(numbered: DataFrame, params: CreateParams) -> DataFrame:
    """The k nearest neighbours of every row of a numbered table, carrying what the
    runs need from both sides."""
    pairs = proximity_pairs(numbered, params.neighbour_km, carry=["rn", "speed", "point_density"])
    return nearest_neighbors(pairs, params.max_tracked_distances)


def adjacency_rows(neighbours: DataFrame, max_km: float) -> DataFrame:
    """Neighbour rows within the encounter radius, tagged with their run and the
    speed implied since the previous row of the same run (metres per second)."""
    adj = neighbours.where(F.col("distance_km") <= F.lit(max_km))
    w = Window.partitionBy("id_1", "day", "id_2").orderBy("rn_1")
    t = micros("timestamp")
    prev_rn = F.lag("rn_1").over(w)
    same_run = prev_rn == F.col("rn_1") - 1
    step_km = haversine_km(F.lag("lat_1").over(w), F.lag("lon_1").over(w), F.col("lat_1"), F.col("lon_1"))
    step_s = (t - F.lag(t).over(w)).cast("double") / F.lit(float(MICROS_PER_SECOND))
    return adj.select(
        "*",
        (F.col("rn_1") - F.row_number().over(w)).alias("island"),
        F.when(same_run, F.lit(1000.0) * step_km / step_s).alias("implied_mps"),
    )


def adjacency_runs(adjacency: DataFrame) -> DataFrame:
    return adjacency.groupBy("id_1", "day", "id_2", "island").agg(
        F.min("timestamp").alias("run_start"),
        F.max("timestamp").alias("run_end"),
        F.count("*").alias("n_rows"),
    )


def implied_speed(adjacency: DataFrame) -> DataFrame:
    return adjacency.where(F.col("implied_mps").isNotNull()).select(
        "id_1", "id_2", "timestamp", (F.col("implied_mps") * F.lit(MPS_TO_KNOTS)).alias("implied_speed_knots")
    )


def _rounded_count(density: str) -> F.Column:
    # Densities carry two decimals; summing whole hundredths makes the total independent
    # of row order, then it is rounded half to even.
    hundredths = F.sum(F.round(F.col(density) * 100).cast("long"))
    return F.bround(hundredths / F.lit(100.0), 0).cast("long")


def summarize_runs(adjacency: DataFrame, min_minutes: float) -> DataFrame:
    """One raw encounter per run with at least two rows lasting min_minutes or more,
    described from segment 1's rows."""
    rad = F.radians("lon_1")
    runs = adjacency.groupBy("id_1", "day", "id_2", "island").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count("*").alias("n_rows"),
        F.avg("lat_1").alias("mean_latitude"),
        circular_mean_degrees(F.avg(F.sin(rad)), F.avg(F.cos(rad))).alias("mean_longitude"),
        F.median("distance_km").alias("median_distance_km"),
        (F.median("implied_mps") * F.lit(MPS_TO_KNOTS)).alias("median_speed_knots"),
        _rounded_count("point_density_1").alias("vessel_1_point_count"),
        _rounded_count("point_density_2").alias("vessel_2_point_count"),
        F.min_by("lat_1", "rn_1").alias("start_lat"),
        F.min_by("lon_1", "rn_1").alias("start_lon"),
        F.max_by("lat_1", "rn_1").alias("end_lat"),
        F.max_by("lon_1", "rn_1").alias("end_lon"),
    )
    min_us = int(round(min_minutes * 60 * MICROS_PER_SECOND))
    return runs.where(
        (F.col("n_rows") >= 2) & ((micros("end_time") - micros("start_time")) >= F.lit(min_us))
    ).select(
        F.col("id_1").alias("vessel_1_seg_id"),
        F.col("id_2").alias("vessel_2_seg_id"),
        "start_time",
        "end_time",
        "mean_latitude",
        "mean_longitude",
        "median_distance_km",
        "median_speed_knots",
        "vessel_1_point_count",
        "vessel_2_point_count",
        "start_lat",
        "start_lon",
        "end_lat",
        "end_lon",
    )


def raw_encounters(resampled: DataFrame, params: CreateParams) -> DataFrame:
    """Directed raw encounters of resampled tracks (both directions of each pair)."""
    nb = neighbour_table(numbered_table(resampled), params)
    adj = adjacency_rows(nb, params.max_encounter_dist_km)
    return summarize_runs(adj, params.min_encounter_time_minutes)


def with_raw_ids(raw: DataFrame, start=None, end=None, prefix: str = "") -> DataFrame:
    """Keep raw encounters whose end_time falls in the date range and add their ids,
    in the raw table's column order."""
    from ..schemas import RAW_ENCOUNTER_COLUMNS

    if start is not None:
        raw = raw.where(in_date_range("end_time", start, end))
    return raw.withColumn("encounter_id", raw_encounter_id(prefix)).select(*RAW_ENCOUNTER_COLUMNS)
