"""Land masks from an elevation raster held as a table of (row, col, value) cells.

Row 0 is the northmost band and col 0 starts at -180 degrees; n_lat = max(row)
+ 1 and n_lon = max(col) + 1. The compressed form keeps, per raster row, the
columns where land and sea alternate, which is small enough to join to every
position by raster row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def threshold_land_mask(cells: DataFrame, threshold: float = 0.5, invert: bool = False) -> DataFrame:
    land = F.col("value") > F.lit(threshold)
    return cells.select("row", "col", (~land if invert else land).alias("land"))


def sparsify_land_mask(mask: DataFrame) -> DataFrame:
    """Per raster row, the ascending columns where the mask flips, starting from sea."""
    w = Window.partitionBy("row").orderBy("col")
    flips = mask.withColumn("_flip", F.col("land") != F.lag("land", 1, False).over(w))
    return flips.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("_flip"), F.col("col")))).alias("toggles")
    )


def raster_shape(cells: DataFrame) -> tuple[int, int]:
    """(n_lat, n_lon) of a raster table: one tiny aggregate."""
    r = cells.agg(F.max("row"), F.max("col")).first()
    return int(r[0]) + 1, int(r[1]) + 1


def raster_cell(lat: Column, lon: Column, n_lat: int, n_lon: int) -> tuple[Column, Column]:
    """Raster (row, col) of a position; both null outside the raster."""
    row = F.floor((F.lit(90.0) - lat) / F.lit(180.0 / n_lat)).cast("long")
    col = F.floor((lon + F.lit(180.0)) / F.lit(360.0 / n_lon)).cast("long")
    inside = row.between(0, n_lat - 1) & col.between(0, n_lon - 1)
    return F.when(inside, row).cast("int"), F.when(inside, col).cast("int")


def odd_toggles_at(toggles: Column, col: Column) -> Column:
    """Land when an odd number of flips lie at or before the column."""
    return (F.size(F.filter(toggles, lambda t: t <= col)) % 2) == 1


def sparse_mask_lookup(points: DataFrame, sparse: DataFrame, n_lat: int, n_lon: int, lat="lat", lon="lon") -> DataFrame:
    """Add `on_land` to each point from the compressed mask (null outside the raster).
    The mask has one row per raster row, bounded by the raster, not by the data."""
    r, c = raster_cell(F.col(lat), F.col(lon), n_lat, n_lon)
    pts = points.withColumn("_row", r).withColumn("_col", c)
    s = sparse.select(F.col("row").alias("_row"), "toggles")
    out = pts.join(s, "_row", "left")
    return out.withColumn(
        "on_land", F.when(F.col("_col").isNotNull() & F.col("toggles").isNotNull(), odd_toggles_at(F.col("toggles"), F.col("_col")))
    ).drop("_row", "_col", "toggles")


def dense_mask_lookup(points: DataFrame, cells: DataFrame, n_lat: int, n_lon: int, threshold: float = 0.5,
                      lat="lat", lon="lon") -> DataFrame:
    """Add `elevation_m` and `on_land` by direct cell lookup (null outside the raster)."""
    r, c = raster_cell(F.col(lat), F.col(lon), n_lat, n_lon)
    pts = points.withColumn("_row", r).withColumn("_col", c)
    cl = cells.select(F.col("row").alias("_row"), F.col("col").alias("_col"), F.col("value").alias("elevation_m"))
    out = pts.join(cl, ["_row", "_col"], "left")
    return out.withColumn("on_land", F.col("elevation_m") > F.lit(threshold)).drop("_row", "_col")


def sample_grid(spark: SparkSession, n_lat: int = 1000, n_lon: int = 2000, inset: float = 0.001) -> DataFrame:
    """Even grid of n_lat x n_lon sample points inset from the edges (endpoints included)."""
    lat0, lat1 = 90.0 - inset, -(90.0 - inset)
    lon0, lon1 = -(180.0 - inset), 180.0 - inset
    g = spark.range(n_lat * n_lon).select(
        (F.col("id") / n_lon).cast("int").alias("i"), (F.col("id") % n_lon).cast("int").alias("j")
    )
    lat = F.when(F.col("i") == n_lat - 1, F.lit(lat1)).otherwise(F.lit(lat0) + F.col("i") * F.lit((lat1 - lat0) / (n_lat - 1)))
    lon = F.when(F.col("j") == n_lon - 1, F.lit(lon1)).otherwise(F.lit(lon0) + F.col("j") * F.lit((lon1 - lon0) / (n_lon - 1)))
    return g.select("i", "j", lat.alias("lat"), lon.alias("lon"))


def rasterize_sparse_mask(spark: SparkSession, sparse: DataFrame, n_lat: int, n_lon: int,
                          resolution: tuple[int, int] = (1000, 2000)) -> DataFrame:
    """Sample the compressed mask on an even grid; value 1.0 on land, else 0.0."""
    grid = sample_grid(spark, *resolution)
    looked = sparse_mask_lookup(grid, sparse, n_lat, n_lon)
    return looked.select("i", "j", "lat", "lon", F.when(F.col("on_land"), 1.0).otherwise(0.0).alias("value"))
