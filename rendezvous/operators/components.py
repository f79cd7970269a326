"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(src, dst) -> (v, label): every linked node with the least node of its component.

    Alternates two star operations until the links stop changing. Both replace a node's links by
    links to the least node near it: first for its larger neighbours, then for its smaller ones and
    itself. Chains fold up on the way, so rounds grow with the logarithm of a component's size, not
    with its diameter. Links never multiply, and each round is checkpointed. Self-links, repeated
    links and links with a null are fine; a node linked only to itself is its own component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col("src").alias("u"), F.col("dst").alias("v")).where("u is not null and v is not null")
    alone = links.where("u = v").select("u").distinct()
    stars = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while (now := _state(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    linked = stars.select(F.col("u").alias("v"), F.col("v").alias("label"))
    roots = linked.select(F.col("label").alias("v"), "label").distinct()
    found = linked.unionByName(roots)
    rest = alone.select(F.col("u").alias("v"), F.col("u").alias("label")).join(found, "v", "left_anti")
    return found.unionByName(rest)


def _state(stars: DataFrame) -> tuple:
    """Number and checksum of the links; equal only when a round changed nothing."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of the node and its neighbours."""
    both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them. Every link has u > v."""
    least = stars.groupBy("u").agg(F.min("v").alias("m"))
    moved = stars.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
