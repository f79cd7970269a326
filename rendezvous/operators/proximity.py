"""Neighbours at each grid tick, found with a blocked spatial equi-join.

Blocking: every resampled position becomes a 3-D unit vector and falls in a
cube of side at least twice the chord of the search radius. Any point within
the radius differs by at most half a side on each axis, so it lies in the
point's own cube or in the adjacent cube on the nearer side, per axis. Each
row therefore has 8 cubes to probe and is indexed in exactly one, and the join
on (tick, cube) finds every ordered pair within the radius exactly once, with no
special case at the poles or across the dateline. A residual haversine test
makes the result exact.

The join uses cubes of twice that side and skips those farther away than the
radius, so that a row probes about three. Its key (tick, cube) spreads work by
time and space; a crowded cube is dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import chord_for_km, haversine_km, unit_vector
from ..functions.timeutil import micros

# Margin on the cube side so rounding in the unit vectors can never hide a pair.
_SIDE_MARGIN = 1.0 + 1e-6

NEIGHBOUR_FIELDS = ["id", "timestamp", "lat", "lon", "speed", "point_density"]


CUBE_PARTS = 8  # tasks over which the pairs of one crowded cube are spread
CROWDED = 1000  # vessels in one cube at one tick


def cube_side(radius_km: float) -> float:
    return 2.0 * chord_for_km(radius_km) * _SIDE_MARGIN + 1e-12


def _in_cubes(resampled: DataFrame, side: float) -> DataFrame:
    """Add each row's cube (cx, cy, cz) and, per axis, the step to the nearer neighbouring cube
    (_step_x, ...) and the distance to it in sides (_gap_x, ...)."""
    df = resampled.select("*", *[(v / side).alias(f"_f{a}") for a, v in zip("xyz", unit_vector(F.col("lat"), F.col("lon")))])
    df = df.select("*", *[F.floor(f"_f{a}").cast("long").alias(f"c{a}") for a in "xyz"])
    df = df.select("*", *[(F.col(f"_f{a}") - F.col(f"c{a}")).alias(f"_in_{a}") for a in "xyz"])
    return df.select(
        *resampled.columns,
        *[f"c{a}" for a in "xyz"],
        *[F.when(F.col(f"_in_{a}") < 0.5, -1).otherwise(1).alias(f"_step_{a}") for a in "xyz"],
        *[F.least(F.col(f"_in_{a}"), 1.0 - F.col(f"_in_{a}")).alias(f"_gap_{a}") for a in "xyz"],
    )


def spatial_block_candidates(resampled: DataFrame, radius_km: float) -> DataFrame:
    """Blocking keys: per resampled row its tick, its own cube and the 8 cubes it probes.

    Columns: id, timestamp, tick, cx, cy, cz, probe_cells (array of 8 structs cx, cy, cz).
    """
    df = _in_cubes(resampled, cube_side(radius_km))
    cells = {a: (F.col(f"c{a}"), F.col(f"c{a}") + F.col(f"_step_{a}")) for a in "xyz"}
    probes = F.array(
        *[
            F.struct(cells["x"][i].alias("cx"), cells["y"][j].alias("cy"), cells["z"][k].alias("cz"))
            for i in (0, 1)
            for j in (0, 1)
            for k in (0, 1)
        ]
    )
    return df.select(*resampled.columns, micros("timestamp").alias("tick"), "cx", "cy", "cz", probes.alias("probe_cells"))


def _probes(cubes: DataFrame, reach: float) -> DataFrame:
    """One row per cube that has a point within reach (in sides) of the row's position."""
    crossed = {a: F.shiftright("_corner", i).bitwiseAND(1) for i, a in enumerate("xyz")}
    near = cubes.select("*", F.explode(F.array(*[F.lit(i) for i in range(8)])).alias("_corner")).where(
        sum(crossed[a] * F.col(f"_gap_{a}") * F.col(f"_gap_{a}") for a in "xyz") <= F.lit(reach * reach)
    )
    return near.withColumns({f"c{a}": F.col(f"c{a}") + crossed[a] * F.col(f"_step_{a}") for a in "xyz"})


def proximity_pairs(resampled: DataFrame, radius_km: float, carry: list[str] | None = None) -> DataFrame:
    """All ordered pairs of different segments within radius_km at the same tick.

    Output: timestamp, id_1, id_2, distance_km, plus `<col>_1` / `<col>_2` for each
    column in `carry` (from the probing and the indexed row) and `day` when present.
    """
    carry = [c for c in carry or [] if c not in ("lat", "lon")]
    least = cube_side(radius_km)
    cubes = _in_cubes(resampled, 2.0 * least)
    cube = ["timestamp", "cx", "cy", "cz"]

    def side(rows: DataFrame, n: int, *more: str) -> DataFrame:
        return rows.select(*cube, *more, *[F.col(c).alias(f"{c}_{n}") for c in ["id", "lat", "lon", *carry]])

    probe = side(_probes(cubes, 0.25), 1, *(["day"] if "day" in resampled.columns else []))
    build = side(cubes, 2)
    # Pairs in a cube grow with the square of its vessels while its bytes stay few, so adaptive execution
    # wouldn't split a crowded one. Its first side is dealt over several tasks, each with the second. There
    # is at most one such cube for every CROWDED rows, so their list is small enough for every task.
    crowded = F.broadcast(cubes.groupBy(*cube).count().where(F.col("count") > CROWDED).select(*cube, F.lit(CUBE_PARTS).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    probe = probe.join(crowded, cube, "left").withColumn("_part", F.pmod(F.hash("id_1"), parts))
    build = build.join(crowded, cube, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    # A digest of the key goes first, so that sorting rarely compares more than one number.
    key = [*cube, "_part"]
    probe, build = (rows.drop("_parts").withColumn("_digest", F.xxhash64(*key)) for rows in (probe, build))
    joined = probe.join(build, ["_digest", *key], "inner").where(F.col("id_1") != F.col("id_2"))
    joined = joined.withColumn("distance_km", haversine_km("lat_1", "lon_1", "lat_2", "lon_2"))
    return joined.where(F.col("distance_km") <= F.lit(radius_km)).drop("_digest", "cx", "cy", "cz", "_part")


def nearest_neighbors(pairs: DataFrame, k: int = 100) -> DataFrame:
    """Keep the k nearest neighbours per (id_1, tick), ordered by distance then id_2;
    `rank` is the 1-based position. Spark plans this as a per-group top-k that is
    applied before and after the shuffle."""
    keys = ["id_1"] + (["day"] if "day" in pairs.columns else []) + ["timestamp"]
    w = Window.partitionBy(*keys).orderBy("distance_km", "id_2")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def annotate_adjacency(resampled: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Every resampled row with its ordered neighbour rows and distances; empty arrays
    when alone. `neighbours` is nearest_neighbors output carrying speed and density."""
    nb = F.struct(
        F.col("id_2").alias("id"),
        F.col("timestamp").alias("timestamp"),
        F.col("lat_2").alias("lat"),
        F.col("lon_2").alias("lon"),
        F.col("speed_2").alias("speed"),
        F.col("point_density_2").alias("point_density"),
    )
    lists = (
        neighbours.groupBy(F.col("id_1").alias("id"), "timestamp")
        .agg(F.array_sort(F.collect_list(F.struct("rank", nb.alias("n"), "distance_km"))).alias("_l"))
        .select(
            "id",
            "timestamp",
            F.transform("_l", lambda e: e["n"]).alias("closest_neighbors"),
            F.transform("_l", lambda e: e["distance_km"]).alias("closest_distances"),
        )
    )
    empty_nb = F.array().cast(lists.schema["closest_neighbors"].dataType)
    empty_d = F.array().cast("array<double>")
    return resampled.join(lists, ["id", "timestamp"], "left").select(
        "id",
        "timestamp",
        "lat",
        "lon",
        "speed",
        "point_density",
        F.coalesce("closest_neighbors", empty_nb).alias("closest_neighbors"),
        F.coalesce("closest_distances", empty_d).alias("closest_distances"),
    )


def neighbor_counts(resampled: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Number of kept neighbours of every resampled row (0 when alone)."""
    counts = neighbours.groupBy(F.col("id_1").alias("id"), "timestamp").agg(F.count("*").cast("int").alias("n"))
    return resampled.select("id", "timestamp").join(counts, ["id", "timestamp"], "left").select(
        "id", "timestamp", F.coalesce("n", F.lit(0)).alias("neighbor_count")
    )
