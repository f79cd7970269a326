"""Track cleaning and resampling.

A track is the time series of one segment on one UTC day. Every operator here
keys on (id, day): the fixes are shuffled once on that key, and deduplication,
the neighbour lookups (lag / lead) and the grid generation all reuse that
partitioning, so the whole chain costs one exchange. A group holds one
segment-day of messages, bounded by how often one transmitter reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import dead_reckon, point_density, wrap_longitude
from ..functions.timeutil import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    ceil_div,
    floor_div,
    from_micros,
    micros,
    utc_day,
)
from ..params import ResampleParams

# Speed in knots at or below which a fix without course is kept, heading north.
VERY_SLOW_KNOTS = 0.35

FIX_COLUMNS = ["id", "timestamp", "lat", "lon", "speed", "course"]
RESAMPLED_COLUMNS = ["id", "timestamp", "lat", "lon", "speed", "point_density"]


def with_day(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("day", utc_day(ts))


def drop_missing_coordinates(fixes: DataFrame) -> DataFrame:
    return fixes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def dedupe_fixes(fixes: DataFrame) -> DataFrame:
    """One fix per (id, timestamp) of exact medians.

    lat, lon and speed are medians of the group (nulls ignored); the course is
    atan2 of the medians of its sine and cosine, in radians, null when no course
    was reported. The output keeps a `day` column and is hash-partitioned on
    (id, day) and in time order, so that track operators downstream neither shuffle
    nor sort again.

    One sort brings the reports of an instant together, and windows over them give the
    medians; a task holds its rows once, in a sorter that can spill. Nearly every instant
    has one or two reports, whose median is the mean of the smallest and largest value.
    Only those of instants with three or more are fed to the exact percentile.
    """
    instant = Window.partitionBy("id", "day", "timestamp")
    whole = instant.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rad = F.radians("course")
    reports = (
        with_day(fixes)
        .repartition("id", "day")
        .select("*", F.row_number().over(instant.orderBy("timestamp")).alias("_rn"), F.count("*").over(whole).alias("_n"))
        .withColumn("_sin", F.sin(rad))
        .withColumn("_cos", F.cos(rad))
    )
    many = F.col("_n") >= 3

    def median(c: str) -> F.Column:
        # Of one or two values: written as the interpolation an exact percentile uses.
        mid = F.lit(0.5) * F.min(c).over(instant) + F.lit(0.5) * F.max(c).over(instant)
        return F.when(many, F.median(F.when(many, F.col(c))).over(instant)).otherwise(mid)

    medians = reports.select(
        "id", "day", "timestamp", "_rn",
        median("lat").alias("lat"), median("lon").alias("lon"), median("speed").alias("speed"),
        median("_sin").alias("_s"), median("_cos").alias("_c"),
    )
    return (
        medians.where(F.col("_rn") == 1)
        .withColumn("course", F.when(F.col("_s").isNotNull() & F.col("_c").isNotNull(), F.atan2("_s", "_c")))
        .drop("_rn", "_s", "_c")
    )


def drop_unusable_fixes(deduped: DataFrame) -> DataFrame:
    """Drop fixes without speed; a fix without course survives, heading 0, only when
    nearly stopped."""
    return deduped.where(
        F.col("speed").isNotNull() & (F.col("course").isNotNull() | (F.col("speed") <= VERY_SLOW_KNOTS))
    ).withColumn("course", F.coalesce("course", F.lit(0.0)))


def clean_fixes(fixes: DataFrame) -> DataFrame:
    """Usable fixes: drop missing coordinates, collapse instants, drop unusable ones.
    Columns: id, day, timestamp, lat, lon, speed, course (radians)."""
    return drop_unusable_fixes(dedupe_fixes(drop_missing_coordinates(fixes)))


def group_tracks(clean: DataFrame) -> DataFrame:
    """One nested, time-ordered track per (id, UTC day)."""
    fix = F.struct("timestamp", "lat", "lon", "speed", "course")
    return (
        clean.groupBy("id", "day")
        .agg(F.array_sort(F.collect_list(fix)).alias("fixes"))
        .select("id", "day", F.size("fixes").cast("long").alias("n_fixes"), "fixes")
    )


def group_tracks_all_time(clean: DataFrame) -> DataFrame:
    """One nested, time-ordered track per segment over the whole range read."""
    fix = F.struct("timestamp", "lat", "lon", "speed", "course")
    return (
        clean.groupBy("id")
        .agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.array_sort(F.collect_list(fix)).alias("fixes"),
        )
        .select("id", "first_time", "last_time", F.size("fixes").cast("long").alias("n_fixes"), "fixes")
    )


def _grid(
    clean: DataFrame, p: ResampleParams, interpolate: bool = True, before: bool = True, after: bool = True
) -> DataFrame:
    """Generate grid ticks for every fix in one window pass and one explode.

    Per (id, day), ordered by time, each fix looks back at the previous fix:
    the pair (t0, t1) owns the ticks in (t0, t1] when t1 - t0 < max gap (the
    day's first pair also owns t0). The day's first fix owns the ticks in
    [max(midnight, t - gap), t) and its last fix the ticks in (t, min(t + gap,
    end of day)], filled by dead reckoning. All ranges are disjoint, so each
    (id, tick) appears once.
    """
    inc = p.increment_s * MICROS_PER_SECOND
    gap = p.max_gap_s * MICROS_PER_SECOND
    w = Window.partitionBy("id", "day").orderBy("timestamp")
    df = (
        clean.select("id", "day", "timestamp", micros("timestamp").alias("t"), "lat", "lon", "speed", "course")
        .withColumn("rn", F.row_number().over(w))
        .withColumn("t0", F.lag("t").over(w))
        .withColumn("lat0", F.lag("lat").over(w))
        .withColumn("lon0", F.lag("lon").over(w))
        .withColumn("speed0", F.lag("speed").over(w))
        .withColumn("is_last", F.lead("t").over(w).isNull())
    )
    t, t0, rn = F.col("t"), F.col("t0"), F.col("rn")
    midnight = floor_div(t, MICROS_PER_DAY) * MICROS_PER_DAY

    def ticks(lo, hi, cond):
        return F.when(cond & (lo <= hi), F.sequence(lo, hi, F.lit(inc)))

    empty = F.array().cast("array<bigint>")
    parts = []
    if interpolate:
        lo = F.when(rn == 2, ceil_div(t0, inc) * inc).otherwise(floor_div(t0, inc) * inc + inc)
        parts.append(ticks(lo, floor_div(t, inc) * inc, t0.isNotNull() & ((t - t0) < gap)))
    if p.extrapolate and before:
        lo = ceil_div(F.greatest(midnight, t - gap), inc) * inc
        parts.append(ticks(lo, ceil_div(t, inc) * inc - inc, rn == 1))
    if p.extrapolate and after:
        hi = floor_div(F.least(midnight + (MICROS_PER_DAY - 1), t + gap), inc) * inc
        parts.append(ticks(floor_div(t, inc) * inc + inc, hi, F.col("is_last")))
    all_ticks = F.concat(*[F.coalesce(x, empty) for x in parts]) if parts else empty
    out = df.select("*", F.explode(all_ticks).alias("tick"))
    # A tick after this fix is dead reckoned forward; before the day's first fix,
    # backward; otherwise it lies between the previous fix and this one.
    out = out.withColumn("kind", F.when(F.col("tick") > t, 2).when(rn == 1, 1).otherwise(0))

    tick, kind = F.col("tick"), F.col("kind")
    inc_s = float(p.increment_s)
    # Interpolation between the previous fix (0) and this fix (1).
    span_s = (t - t0) / F.lit(float(MICROS_PER_SECOND))
    mix = (tick - t0).cast("double") / (t - t0).cast("double")
    lon1 = F.col("lon")
    if p.wrap_longitude:
        lon1 = F.col("lon0") + (F.pmod(F.col("lon") - F.col("lon0") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0))
    i_lat = F.col("lat") * mix + F.col("lat0") * (F.lit(1.0) - mix)
    i_lon = lon1 * mix + F.col("lon0") * (F.lit(1.0) - mix)
    if p.wrap_longitude:
        i_lon = wrap_longitude(i_lon)
    i_speed = F.col("speed") * mix + F.col("speed0") * (F.lit(1.0) - mix)
    # Dead reckoning from this fix.
    dt_s = (tick - t).cast("double") / F.lit(float(MICROS_PER_SECOND))
    course = F.radians(F.degrees("course")) if p.true_course else F.radians("course")
    e_lat, e_lon = dead_reckon(F.col("lat"), F.col("lon"), F.col("speed"), course, dt_s)
    interp = kind == 0
    return out.select(
        "id",
        "day",
        from_micros(tick).alias("timestamp"),
        F.when(interp, i_lat).otherwise(e_lat).alias("lat"),
        F.when(interp, i_lon).otherwise(e_lon).alias("lon"),
        F.when(interp, i_speed).otherwise(F.col("speed")).alias("speed"),
        F.when(interp, point_density(span_s, p.increment_s))
        .otherwise(point_density(dt_s, p.increment_s))
        .alias("point_density"),
    )


def resample(clean: DataFrame, p: ResampleParams = ResampleParams()) -> DataFrame:
    """Resample clean fixes onto the epoch-aligned grid: interpolation inside short
    gaps and, when enabled, dead reckoning up to one gap beyond the day's first and
    last fixes. Columns: id, day, timestamp, lat, lon, speed, point_density."""
    return _grid(clean, p)


def interpolate_tracks(clean: DataFrame, p: ResampleParams = ResampleParams()) -> DataFrame:
    return _grid(clean, p, interpolate=True, before=False, after=False)


def extrapolate_tracks(clean: DataFrame, p: ResampleParams = ResampleParams()) -> DataFrame:
    return _grid(clean, p, interpolate=False, before=True, after=True)
