"""Graphs of vessels linked by merged encounters.

Both iterate over DataFrames until a round changes nothing, and checkpoint their
state to the cluster's checkpoint folder every round so the lineage stays short.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import micros, utc_day
from ..session import ensure_checkpoint_dir
from .components import connected_components

_BEGINNING = -(2**62)


def _links(merged: DataFrame) -> DataFrame:
    """Undirected links between different vessels, both directions."""
    e = merged.where(F.col("vessel_1_id") != F.col("vessel_2_id")).select(
        F.col("vessel_1_id").alias("src"), F.col("vessel_2_id").alias("dst"), "end_time"
    )
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "end_time"))


def encounter_groups(spark: SparkSession, merged: DataFrame) -> DataFrame:
    """Per vessel: its group (least vessel id of its component), the group size and
    the merged encounters inside the group."""
    nodes = merged.select(F.explode(F.array("vessel_1_id", "vessel_2_id")).alias("v"))
    # A link from every vessel to itself keeps those that only met their own segments.
    labels = connected_components(_links(merged).select("src", "dst").unionByName(nodes.select(F.col("v").alias("src"), F.col("v").alias("dst")))).checkpoint()
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    enc = (
        merged.join(labels, merged["vessel_1_id"] == labels["v"])
        .groupBy("label")
        .agg(F.count("*").alias("n_encounters"))
    )
    return (
        labels.join(sizes, "label")
        .join(enc, "label", "left")
        .select(
            F.col("v").alias("vessel_id"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce("n_encounters", F.lit(0)).alias("n_encounters"),
        )
    )


def contact_chains(spark: SparkSession, merged: DataFrame, sources: DataFrame) -> DataFrame:
    """Earliest time each vessel can be reached from each source through chains of
    encounters whose end times never decrease, and the fewest hops doing so.

    Round h relaxes the earliest arrival using at most h encounters: an encounter
    (u, v) ending at t extends a chain that reached u at or before t. Only vessels
    improved in the previous round can improve others, so each round joins just
    that frontier to the links.
    """
    ensure_checkpoint_dir(spark)
    links = _links(merged).select("src", "dst", micros("end_time").alias("t")).checkpoint()
    best = sources.select(
        F.col("source"), F.col("source").alias("vessel"), F.lit(_BEGINNING).alias("arrival"), F.lit(0).alias("hops")
    ).distinct().checkpoint()
    frontier = best
    for h in count(1):
        cand = (
            frontier.join(links, frontier["vessel"] == links["src"])
            .where(F.col("t") >= F.col("arrival"))
            .groupBy("source", F.col("dst").alias("vessel"))
            .agg(F.min("t").alias("arrival"))
        )
        old = best.select("source", "vessel", F.col("arrival").alias("_old"))
        improved = (
            cand.join(old, ["source", "vessel"], "left")
            .where(F.col("_old").isNull() | (F.col("arrival") < F.col("_old")))
            .select("source", "vessel", "arrival", F.lit(h).alias("hops"))
            .checkpoint()
        )
        if improved.count() == 0:
            break
        best = best.join(improved.select("source", "vessel"), ["source", "vessel"], "left_anti").unionByName(improved).checkpoint()
        frontier = improved
    return best.where(F.col("vessel") != F.col("source")).select(
        "source",
        F.col("vessel").alias("vessel_id"),
        F.timestamp_micros("arrival").alias("first_reach"),
        F.col("hops").cast("int").alias("hops"),
    )


def networks_by_day(merged: DataFrame) -> DataFrame:
    """Per UTC day of encounter start and vessel in one of that day's encounters: its group under the day's
    links alone, and its network under the links of all days so far. Either is named by its least vessel.

    A day starts from the networks of the day before, each held as links to its least vessel, and adds its
    own links. Work per day so depends on the number of vessels, not on the encounters of earlier days.
    """
    ensure_checkpoint_dir(merged.sparkSession)
    links = merged.select(utc_day("start_time").alias("day"), F.col("vessel_1_id").alias("src"), F.col("vessel_2_id").alias("dst")).distinct()
    # A link from every vessel to itself keeps those that only met their own segments.
    ends = [links.select("day", F.col(c).alias("src"), F.col(c).alias("dst")) for c in ("src", "dst")]
    links = links.unionByName(ends[0]).unionByName(ends[1]).distinct().checkpoint()
    groups = connected_components(links.select(F.struct("day", "src").alias("src"), F.struct("day", F.col("dst").alias("src")).alias("dst")))
    groups = groups.select("v.day", F.col("v.src").alias("vessel_id"), F.col("label.src").alias("group_id")).checkpoint()
    sizes = groups.groupBy("day", "group_id").agg(F.count("*").alias("group_size"))
    known, found = None, []
    for day in sorted(r.day for r in links.select("day").distinct().collect()):
        today = links.where(F.col("day") == F.lit(day)).select("src", "dst")
        known = connected_components(today.unionByName(known.select(F.col("v").alias("src"), F.col("label").alias("dst"))) if known else today).checkpoint()
        size = known.groupBy("label").agg(F.count("*").alias("network_size"))
        met = today.select(F.col("src").alias("v")).distinct()
        found.append(known.join(met, "v").join(size, "label").select(F.lit(day).alias("day"), F.col("v").alias("vessel_id"), F.col("label").alias("network_id"), "network_size"))
    schema = f"day date, vessel_id {merged.schema['vessel_1_id'].dataType.simpleString()}, network_id {merged.schema['vessel_1_id'].dataType.simpleString()}, network_size bigint"
    networks = reduce(DataFrame.unionByName, found) if found else merged.sparkSession.createDataFrame([], schema)
    return groups.join(sizes, ["day", "group_id"]).join(networks, ["day", "vessel_id"]).select("day", "vessel_id", "group_id", "group_size", "network_id", "network_size")
