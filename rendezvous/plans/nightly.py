"""The nightly run: add the day just ended to the raw table and rebuild the merged table.

All tables are read and written by name. Either table is switched to its new version only when that is
whole, so a night that fails can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import SparkSession

from ..functions.timeutil import as_date, utc_start
from ..params import CreateParams, MergeParams
from . import create_raw, merge


def run_night(
    spark: SparkSession,
    day: str | dt.date,
    sources: Iterable[str],
    raw_table: str,
    vessel_id_tables: Iterable[str],
    spatial_measures: str,
    merged_table: str,
    first_day: str | dt.date,
    bad_segments: str | None = None,
    create: CreateParams = CreateParams(),
    merging: MergeParams = MergeParams(),
    labels: dict | None = None,
) -> None:
    """The run at the midnight that ends `day`.

    Only messages that had arrived by then take part, whenever the run is made or repeated; what comes later
    changes nothing until its day is run again. The merged table covers first_day to `day`.
    """
    midnight = utc_start(as_date(day) + dt.timedelta(days=1))
    create_raw.run_create_raw(spark, sources, raw_table, day, day, create, labels=labels, arrived_before=midnight)
    merge.run_merge(spark, raw_table, vessel_id_tables, spatial_measures, merged_table, first_day, day, bad_segments, merging, labels)
