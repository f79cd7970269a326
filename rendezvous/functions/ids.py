"""Reproducible encounter ids.

An id is the lower-case hex MD5 of the Latin-1 bytes of
``{prefix}encounter|{segment 1}|{segment 2}|{start as YYYY-MM-DD HH:MM:SS UTC}``,
so reruns over any date range or partitioning give the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timeutil import MICROS_PER_SECOND, floor_div, micros


def _start_second_text(start_time: Column) -> Column:
    # Whole seconds, UTC, independent of the session time zone.
    secs = floor_div(micros(start_time), MICROS_PER_SECOND)
    return F.date_format(F.to_utc_timestamp(F.timestamp_seconds(secs), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def encounter_id(seg_1: Column, seg_2: Column, start_time: Column, prefix: str = "") -> Column:
    text = F.concat(F.lit(f"{prefix}encounter|"), seg_1, F.lit("|"), seg_2, F.lit("|"), _start_second_text(start_time))
    return F.md5(F.encode(text, "ISO-8859-1"))


def raw_encounter_id(prefix: str = "") -> Column:
    """Id of a raw encounter from its two segment ids and start second."""
    return encounter_id(F.col("vessel_1_seg_id"), F.col("vessel_2_seg_id"), F.col("start_time"), prefix)


def merged_encounter_id(prefix: str = "") -> Column:
    """Id of a merged encounter from the first segment id of each side and its start second."""
    return encounter_id(
        F.element_at("vessel_1_seg_ids", 1), F.element_at("vessel_2_seg_ids", 1), F.col("start_time"), prefix
    )
