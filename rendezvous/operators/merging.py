"""Merging raw encounters into encounters between vessels.

Raw encounters are per segment pair and day. The merge drops bad segments, maps
segments to vessel ids, drops encounters near ports or on land, and joins the
intervals of each unordered vessel pair that overlap or lie less than a minimum
gap apart into one session, summarised as one encounter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import circular_mean_degrees, gridcode_normalized, gridcode_raw
from ..functions.ids import merged_encounter_id
from ..functions.timeutil import MICROS_PER_SECOND, floor_div, micros
from ..params import MergeParams
from ..schemas import ENCOUNTER_COLUMNS
from ..session import ensure_checkpoint_dir
from .medians import exact_medians

RAW_VALUE_COLUMNS = [
    "start_time",
    "end_time",
    "mean_latitude",
    "mean_longitude",
    "median_distance_km",
    "median_speed_knots",
    "start_lat",
    "start_lon",
    "end_lat",
    "end_lon",
    "vessel_1_seg_id",
    "vessel_1_point_count",
    "vessel_2_seg_id",
    "vessel_2_point_count",
]


def exclude_bad_segments(raw: DataFrame, bad_segments: DataFrame) -> DataFrame:
    """Drop raw encounters with either segment listed as bad (exact text; a null in
    the list removes nothing). Two anti-joins; Spark broadcasts the list when its
    measured size allows."""
    bad = bad_segments.select(F.col("seg_id").alias("_bad")).where(F.col("_bad").isNotNull())
    out = raw.join(bad, raw["vessel_1_seg_id"] == bad["_bad"], "left_anti")
    return out.join(bad, out["vessel_2_seg_id"] == bad["_bad"], "left_anti")


def attach_vessel_ids(raw: DataFrame, segment_map: DataFrame) -> DataFrame:
    """Inner-join both segments to the segment map. Unmapped segments drop out; a
    segment with several map rows yields a row per combination."""
    out = raw
    for n in (1, 2):
        m = segment_map.select(F.col("seg_id").alias(f"_seg_{n}"), F.col("vessel_id").alias(f"vessel_{n}_id"))
        out = out.join(m, out[f"vessel_{n}_seg_id"] == m[f"_seg_{n}"], "inner").drop(f"_seg_{n}")
    return out


def with_gridcode(raw: DataFrame, normalized: bool = False) -> DataFrame:
    lat, lon = F.col("mean_latitude"), F.col("mean_longitude")
    return raw.withColumn("gridcode", gridcode_normalized(lat, lon) if normalized else gridcode_raw(lat, lon))


def attach_spatial_measures(raw: DataFrame, measures: DataFrame, normalized: bool = False) -> DataFrame:
    """Add shore and port distance of the 0.01-degree cell of the mean position
    (inner join; positions without a cell drop out)."""
    m = measures.select("gridcode", "distance_from_shore_m", "distance_from_port_m")
    return with_gridcode(raw, normalized).join(m, "gridcode", "inner").drop("gridcode")


def _port_shore_ok(min_port_m: float):
    return (F.col("distance_from_port_m") >= F.lit(min_port_m)) & (F.col("distance_from_shore_m") > 0)


def filter_port_shore(df: DataFrame, min_port_m: float = 10_000.0) -> DataFrame:
    """Keep encounters at least min_port_m from a port and off the coast; a null
    distance drops the row."""
    return df.where(F.coalesce(_port_shore_ok(min_port_m), F.lit(False))).drop(
        "distance_from_shore_m", "distance_from_port_m"
    )


def near_port_encounters(df: DataFrame, min_port_m: float = 10_000.0) -> DataFrame:
    """The rows filter_port_shore drops, with the reason."""
    port, shore = F.col("distance_from_port_m"), F.col("distance_from_shore_m")
    return df.where(~F.coalesce(_port_shore_ok(min_port_m), F.lit(False))).select(
        "vessel_1_id",
        "vessel_2_id",
        "vessel_1_seg_id",
        "vessel_2_seg_id",
        "start_time",
        "end_time",
        "distance_from_port_m",
        "distance_from_shore_m",
        F.when(port < min_port_m, "port").when(shore <= 0, "land").otherwise("unknown").alias("reason"),
    )


def _swap_columns(df: DataFrame) -> DataFrame:
    """Lesser vessel id first; ids equal (a vessel meeting itself) also swap."""
    sw = F.col("vessel_1_id") >= F.col("vessel_2_id")
    out = df.withColumn("swapped", sw)
    for a, b in (("vessel_1_id", "vessel_2_id"), ("vessel_1_seg_id", "vessel_2_seg_id"),
                 ("vessel_1_point_count", "vessel_2_point_count")):
        out = out.withColumn(f"_{a}", F.when(sw, F.col(b)).otherwise(F.col(a))).withColumn(
            f"_{b}", F.when(sw, F.col(a)).otherwise(F.col(b))
        )
    return out


def order_vessel_pair(df: DataFrame) -> DataFrame:
    """Swap sides so that vessel_1_id <= vessel_2_id; positions and times stay."""
    out = _swap_columns(df.where(F.col("vessel_1_id").isNotNull() & F.col("vessel_2_id").isNotNull()))
    return out.select(
        "start_time",
        "end_time",
        F.col("_vessel_1_id").alias("vessel_1_id"),
        F.col("_vessel_1_seg_id").alias("vessel_1_seg_id"),
        F.col("_vessel_1_point_count").alias("vessel_1_point_count"),
        F.col("_vessel_2_id").alias("vessel_2_id"),
        F.col("_vessel_2_seg_id").alias("vessel_2_seg_id"),
        F.col("_vessel_2_point_count").alias("vessel_2_point_count"),
        "swapped",
    )


# Width of the first-level buckets of the session scan: one hour of start time.
_BUCKET_US = 3600 * MICROS_PER_SECOND


def _sessions(df: DataFrame, min_hours: float) -> DataFrame:
    """Tag each row with its pair session.

    Rows of an unordered vessel pair are ordered by (start, end, side 1, side 2)
    using the ids as they come; a row opens a session when its start is at least
    min_hours after the latest end of all earlier rows of the pair. Adds the
    swapped side columns (prefixed with `_`), the ordering key `_ord` and `session`.

    The running maximum and the running count of session starts are prefix scans
    over the pair's rows. They are computed in two levels so that a pair with a
    long or crowded history is not one task: within each (pair, hour of start) by
    a window, and across the hours of a pair by a window over one summary row per
    hour. Hours follow the row order because start_time leads it.
    """
    df = _swap_columns(df.where(F.col("vessel_1_id").isNotNull() & F.col("vessel_2_id").isNotNull()))
    order = [
        "start_time",
        "end_time",
        "vessel_1_id",
        "vessel_1_seg_id",
        "vessel_2_id",
        "vessel_2_seg_id",
    ]
    pair = ["_vessel_1_id", "_vessel_2_id"]
    bucket = pair + ["_hour"]
    end_us, start_us = micros("end_time"), micros("start_time")
    df = df.withColumn("_hour", floor_div(start_us, _BUCKET_US)).withColumn("_ord", F.struct(*order))
    # Read three times below; the joins and filters behind it run once.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    in_hour = Window.partitionBy(*bucket).orderBy(*order)
    earlier = in_hour.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_end_in_hour", F.max(end_us).over(earlier))

    # Latest end over all earlier hours of the pair.
    hours = df.groupBy(*bucket).agg(F.max(end_us).alias("_hour_end"))
    over_hours = Window.partitionBy(*pair).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*bucket, F.max("_hour_end").over(over_hours).alias("_end_before_hour"))
    df = df.join(hours, bucket, "left")

    prior_end = F.greatest(F.col("_end_before_hour"), F.col("_end_in_hour"))
    gap_us = int(round(min_hours * 3600 * MICROS_PER_SECOND))
    opens = prior_end.isNull() | ((start_us - prior_end) >= F.lit(gap_us))
    df = df.withColumn("_opens", opens.cast("long"))
    df = df.withColumn("_opens_in_hour", F.sum("_opens").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))

    # Session starts in all earlier hours of the pair.
    counts = df.groupBy(*bucket).agg(F.sum("_opens").alias("_hour_opens"))
    counts = counts.select(*bucket, F.coalesce(F.sum("_hour_opens").over(over_hours), F.lit(0)).alias("_opens_before_hour"))
    df = df.join(counts, bucket, "left")
    df = df.withColumn("session", F.col("_opens_before_hour") + F.col("_opens_in_hour"))
    return df.drop("_end_in_hour", "_end_before_hour", "_opens_in_hour", "_opens_before_hour", "_hour")


def sessionize_encounters(df: DataFrame, min_hours: float = 4.0) -> DataFrame:
    s = _sessions(df, min_hours)
    key = ["_vessel_1_id", "_vessel_2_id", "session"]
    bounds = s.groupBy(*key).agg(F.min("start_time").alias("session_start"), F.max("end_time").alias("session_end"))
    return s.join(bounds, key).select(
        F.col("_vessel_1_id").alias("vessel_1_id"),
        F.col("_vessel_2_id").alias("vessel_2_id"),
        F.col("_vessel_1_seg_id").alias("vessel_1_seg_id"),
        F.col("_vessel_2_seg_id").alias("vessel_2_seg_id"),
        "start_time",
        "end_time",
        "session_start",
        "session_end",
    )


# Raw encounters from which on a session's medians are made by more than one task.
LARGE_SESSION = 10_000


def merge_raw_intervals(df: DataFrame, min_hours: float = 4.0, large_session: int = LARGE_SESSION) -> DataFrame:
    """One merged encounter per vessel-pair session.

    Durations weight the mean position; medians are medians of the raw medians;
    point counts are summed after swapping; the start position comes from the
    first row in order and the end position from the first row having the latest
    end; segment lists are sorted and distinct. All of these are summed where the rows
    lie but for the medians; those of sessions over `large_session` rows are found by
    counting ranks, with the same result.
    """
    s = _sessions(df, min_hours).checkpoint()  # read again for the sizes and the large medians
    key, medians = ["_vessel_1_id", "_vessel_2_id", "session"], ["median_distance_km", "median_speed_knots"]
    large = s.groupBy(*key).count().where(F.col("count") > large_session).select(*key, F.lit(True).alias("_large")).checkpoint()
    apart = not large.isEmpty()
    s = s.join(large, key, "left") if apart else s.withColumn("_large", F.lit(None).cast("boolean"))
    w = (micros("end_time") - micros("start_time")).cast("double") / F.lit(float(MICROS_PER_SECOND))
    s = s.withColumn("_w", w).withColumn("_rad", F.radians("mean_longitude"))
    total = F.greatest(F.sum("_w"), F.lit(1.0))
    # Latest end first, then the pair order: the first row having the greatest end.
    end_key = F.struct((-micros("end_time")).alias("e"), F.col("_ord").alias("o"))
    merged = s.groupBy(*key).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        (F.sum(F.col("_w") * F.col("mean_latitude")) / total).alias("mean_latitude"),
        circular_mean_degrees(
            F.sum(F.col("_w") * F.sin("_rad")) / total, F.sum(F.col("_w") * F.cos("_rad")) / total
        ).alias("mean_longitude"),
        *(F.median(F.when(F.col("_large").isNull(), F.col(c))).alias(c) for c in medians),
        F.min_by(F.struct("start_lat", "start_lon"), "_ord").alias("_start"),
        F.min_by(F.struct("end_lat", "end_lon"), end_key).alias("_end"),
        F.sum("_vessel_1_point_count").alias("vessel_1_point_count"),
        F.sum("_vessel_2_point_count").alias("vessel_2_point_count"),
        F.array_sort(F.collect_set("_vessel_1_seg_id")).alias("vessel_1_seg_ids"),
        F.array_sort(F.collect_set("_vessel_2_seg_id")).alias("vessel_2_seg_ids"),
    )
    if apart:
        found = exact_medians(s.where("_large"), key, medians).select(*key, *(F.col(c).alias(f"_{c}") for c in medians))
        merged = merged.join(found, key, "left").withColumns({c: F.coalesce(f"_{c}", c) for c in medians})
    return merged.select(
        "start_time",
        "end_time",
        "mean_latitude",
        "mean_longitude",
        "median_distance_km",
        "median_speed_knots",
        F.col("_start.start_lat").alias("start_lat"),
        F.col("_start.start_lon").alias("start_lon"),
        F.col("_end.end_lat").alias("end_lat"),
        F.col("_end.end_lon").alias("end_lon"),
        F.col("_vessel_1_id").alias("vessel_1_id"),
        "vessel_1_seg_ids",
        "vessel_1_point_count",
        F.col("_vessel_2_id").alias("vessel_2_id"),
        "vessel_2_seg_ids",
        "vessel_2_point_count",
    )


def filter_min_duration(df: DataFrame, minutes: float | None) -> DataFrame:
    if minutes is None:
        return df
    min_us = int(round(minutes * 60 * MICROS_PER_SECOND))
    return df.where((micros("end_time") - micros("start_time")) >= F.lit(min_us))


def with_merged_ids(merged: DataFrame, prefix: str = "") -> DataFrame:
    return merged.withColumn("encounter_id", merged_encounter_id(prefix)).select(*ENCOUNTER_COLUMNS)


def prepare_raw(
    raw: DataFrame,
    segment_map: DataFrame,
    spatial_measures: DataFrame,
    bad_segments: DataFrame | None = None,
    params: MergeParams = MergeParams(),
) -> DataFrame:
    """Raw encounters ready to merge: bad segments dropped, vessel ids attached,
    near-port and on-land ones dropped."""
    df = raw
    if bad_segments is not None:
        df = exclude_bad_segments(df, bad_segments)
    df = attach_vessel_ids(df, segment_map)
    df = attach_spatial_measures(df, spatial_measures, params.normalized_gridcode)
    return filter_port_shore(df, params.min_distance_from_port_m)


def merge_prepared(prepared: DataFrame, params: MergeParams = MergeParams()) -> DataFrame:
    merged = merge_raw_intervals(prepared, params.min_hours_between_encounters)
    return with_merged_ids(filter_min_duration(merged, params.min_encounter_time_minutes))


def merge_encounters(
    raw: DataFrame,
    segment_map: DataFrame,
    spatial_measures: DataFrame,
    bad_segments: DataFrame | None = None,
    params: MergeParams = MergeParams(),
) -> DataFrame:
    """The merge as one lazy plan: raw encounters (without ids) to merged encounters."""
    return merge_prepared(prepare_raw(raw, segment_map, spatial_measures, bad_segments, params), params)


def pair_keys(prepared: DataFrame) -> DataFrame:
    """Distinct unordered vessel pairs of prepared raw encounters, as (vessel_1_id, vessel_2_id)."""
    return prepared.where(F.col("vessel_1_id").isNotNull() & F.col("vessel_2_id").isNotNull()).select(
        F.least("vessel_1_id", "vessel_2_id").alias("vessel_1_id"),
        F.greatest("vessel_1_id", "vessel_2_id").alias("vessel_2_id"),
    ).distinct()


def rows_of_pairs(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """Prepared rows whose unordered vessel pair is listed."""
    keyed = prepared.withColumn("_k1", F.least("vessel_1_id", "vessel_2_id")).withColumn(
        "_k2", F.greatest("vessel_1_id", "vessel_2_id")
    )
    p = pairs.select(F.col("vessel_1_id").alias("_k1"), F.col("vessel_2_id").alias("_k2"))
    return keyed.join(p, ["_k1", "_k2"], "left_semi").drop("_k1", "_k2")
