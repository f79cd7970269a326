"""Create job: position messages to directed raw encounters, one date range at a time.

    fixes -> clean (dedupe per instant) -> resample to the grid -> neighbours per
    tick -> runs of adjacency -> raw encounters -> ids -> replace the date range

Days are independent: tracks are cut at UTC midnight, so a rerun of some days
reads only those days and replaces only their rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timeutil import days_between
from ..operators import encounters, tracks
from ..operators.validation import validate_schema
from ..params import CreateParams
from ..sources import raw_store
from ..sources.positions import filter_ssvid, parse_source, positions_as_fixes, read_positions

DESCRIPTION = (
    "Raw encounters: directed runs in which two track segments stay within the encounter "
    "distance on the resampled grid, per segment pair and UTC day."
)


def fixes_for_sources(
    spark: SparkSession, sources: Iterable[str], start, end, watchlist: DataFrame | None = None, arrived_before: dt.datetime | None = None
) -> DataFrame:
    """Fixes of all feeds ('PREFIX::path' or a bare path) for the date range,
    optionally restricted to listed transmitters and to what had arrived by some time,
    before anything else runs."""
    frames = []
    for spec in sources:
        prefix, path = parse_source(spec)
        pos = read_positions(spark, path)
        if arrived_before is not None:
            pos = pos.where(F.col("ingest_time") < F.lit(arrived_before))
        if watchlist is not None:
            pos = filter_ssvid(pos, watchlist)
        frames.append(positions_as_fixes(pos, start, end, prefix))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def raw_encounters_from_fixes(fixes: DataFrame, start, end, params: CreateParams = CreateParams()) -> DataFrame:
    """The create job's rows, as one lazy plan, in the raw table's columns."""
    clean = tracks.clean_fixes(fixes)
    resampled = tracks.resample(clean, params.resample)
    raw = encounters.raw_encounters(resampled, params)
    return encounters.with_raw_ids(raw, start, end)


def build_raw_encounters(
    spark: SparkSession,
    sources: Iterable[str],
    start,
    end,
    params: CreateParams = CreateParams(),
    watchlist: DataFrame | None = None,
    arrived_before: dt.datetime | None = None,
) -> DataFrame:
    fixes = fixes_for_sources(spark, sources, start, end, watchlist, arrived_before)
    return raw_encounters_from_fixes(fixes, start, end, params)


def _parameters(sources, start, end, params: CreateParams) -> dict:
    return {
        "sources": list(sources),
        "start_date": str(start),
        "end_date": str(end),
        "max_encounter_dist_km": params.max_encounter_dist_km,
        "min_encounter_time_minutes": params.min_encounter_time_minutes,
        "max_tracked_distances": params.max_tracked_distances,
        "increment_s": params.resample.increment_s,
        "max_gap_s": params.resample.max_gap_s,
        "extrapolate": params.resample.extrapolate,
    }


def run_create_raw(
    spark: SparkSession,
    sources: Iterable[str],
    raw_table: str,
    start,
    end,
    params: CreateParams = CreateParams(),
    watchlist: DataFrame | None = None,
    labels: dict | None = None,
    record_metadata: bool = True,
    arrived_before: dt.datetime | None = None,
) -> None:
    """Compute raw encounters for start..end, validate them, replace that date range
    in the raw table, then record the table metadata. Sources are named tables or paths, with an optional
    'PREFIX::'; the raw table is created when missing."""
    sources = list(sources)
    raw_store.create_table(spark, raw_table, schemas.RAW_ENCOUNTERS)
    fixes = fixes_for_sources(spark, sources, start, end, watchlist, arrived_before)
    # Without messages and stored rows there is nothing to find and nothing to replace.
    if not (fixes.isEmpty() and raw_store.scan_range(spark, raw_table, start, end).isEmpty()):
        rows = validate_schema(raw_encounters_from_fixes(fixes, start, end, params), schemas.RAW_ENCOUNTERS)
        raw_store.replace_date_range(spark, rows, raw_table, start, end)
    if record_metadata:
        raw_store.set_table_metadata(spark, raw_table, DESCRIPTION, _parameters(sources, start, end, params), labels)


def _days_with_rows(spark: SparkSession, sources: list[str], raw_table: str, start, end) -> set:
    """UTC days in start..end with position rows in any feed or rows in the raw table
    (a small distinct over the day column)."""
    from ..functions.timeutil import in_date_range, utc_day

    days = None
    for spec in sources:
        _, path = parse_source(spec)
        d = read_positions(spark, path).where(in_date_range("timestamp", start, end)).select(
            utc_day("timestamp").alias("day")
        )
        days = d if days is None else days.unionByName(d)
    days = days.unionByName(raw_store.scan_range(spark, raw_table, start, end).select(utc_day("start_time").alias("day")))
    return {r.day for r in days.distinct().collect()}


def run_backfill(
    spark: SparkSession,
    sources: Iterable[str],
    raw_table: str,
    start,
    end,
    params: CreateParams = CreateParams(),
    labels: dict | None = None,
    stop_after: int | None = None,
) -> list:
    """Backfill day by day, resumable.

    Each completed day is appended to a durable log beside the table; a restart
    skips logged days and reruns any interrupted day whole (a day's replacement is
    idempotent). Metadata is recorded once, after the last day. `stop_after` ends
    the run early after that many days, as an interruption would. Returns the days
    processed by this call.
    """
    sources = list(sources)
    raw_store.create_table(spark, raw_table, schemas.RAW_ENCOUNTERS)
    done = raw_store.completed_days(spark, raw_table)
    run_id = uuid.uuid4().hex
    processed = []
    # One pass finds the days that have input or stored rows; a day with neither has
    # nothing to compute or remove and is only logged.
    busy = _days_with_rows(spark, sources, raw_table, start, end)
    for day in days_between(start, end):
        if day in done:
            continue
        if stop_after is not None and len(processed) >= stop_after:
            return processed
        if day in busy:
            run_create_raw(spark, sources, raw_table, day, day, params, record_metadata=False)
        raw_store.record_completed_day(spark, raw_table, day, run_id)
        processed.append(day)
    complete = set(days_between(start, end)) <= raw_store.completed_days(spark, raw_table)
    if complete and (processed or not raw_store.read_table_metadata(spark, raw_table)):
        raw_store.set_table_metadata(spark, raw_table, DESCRIPTION, _parameters(sources, start, end, params), labels)
    return processed
