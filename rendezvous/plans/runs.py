"""Ready-made runs over a folder of input tables, one function per result.

Each function takes a SparkSession and a folder holding the standard Parquet
tables (positions, positions_alt, segment_map, segment_map_alt, bad_segments,
spatial_measures, elevation_cells, ssvid_watchlist) and returns a DataFrame
over the whole tables with the jobs' default parameters: study period March
2024, encounter radius 0.5 km, 60 minutes for raw encounters, k = 100, a
10-minute grid with a one-hour maximum gap, and for the merge 4 hours between
sessions, 120 minutes minimum and 10 km from port.

Runs that write tables (the jobs, sinks and backfills) write under the
session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..functions.geo import gridcode_normalized, gridcode_raw
from ..functions.timeutil import days_between, in_date_range
from ..operators import encounters as enc
from ..operators import masks, merging, networks, periods, reports, track_stats, tracks
from ..operators.changes import table_changes
from ..operators.proximity import annotate_adjacency as _annotate
from ..operators.proximity import neighbor_counts as _neighbor_counts
from ..operators.proximity import proximity_pairs as _pairs
from ..operators.proximity import spatial_block_candidates as _blocks
from ..operators.validation import quarantine_bad_positions as _quarantine
from ..operators.validation import validate_schema
from ..params import CreateParams, MergeParams, ResampleParams
from ..schemas import ENCOUNTERS, RAW_ENCOUNTERS, RESAMPLED
from ..session import configure, work_dir
from ..sources import raw_store
from ..sources.positions import (
    from_epoch_seconds,
    positions_as_fixes,
    read_positions,
    scan_positions_filtered,
    to_epoch_records,
)
from ..sources.tables import (
    read_bad_segments,
    read_elevation,
    read_segment_history,
    read_segment_map,
    read_spatial_measures,
    read_watchlist,
    union_segment_maps as _union_maps,
)
from . import create_raw, load_positions, merge, nightly

START, END = "2024-03-01", "2024-03-31"
CREATE = CreateParams()
MERGE = MergeParams()
# Cut-off of the earlier run when late data is replayed.
RERUN_CUTOFF = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
# What had arrived when the merged table was first built.
FIRST_BUILD = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def table(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def _spark(spark: SparkSession) -> SparkSession:
    return configure(spark)


# Positions and tracks ----------------------------------------------------------------

def _fixes(spark, sf_dir, name="positions", prefix=""):
    return positions_as_fixes(read_positions(_spark(spark), table(sf_dir, name)), START, END, prefix)


def _clean(spark, sf_dir):
    return tracks.clean_fixes(_fixes(spark, sf_dir))


def _resampled(spark, sf_dir, p: ResampleParams = CREATE.resample):
    return tracks.resample(_clean(spark, sf_dir), p)


def scan_positions(spark, sf_dir):
    return _fixes(spark, sf_dir)


def union_position_feeds(spark, sf_dir):
    return _fixes(spark, sf_dir, "positions", "main:").unionByName(_fixes(spark, sf_dir, "positions_alt", "alt:"))


def union_segment_maps(spark, sf_dir):
    return _union_maps(_spark(spark), [f"main::{table(sf_dir, 'segment_map')}", f"alt::{table(sf_dir, 'segment_map_alt')}"])


def filter_ssvid_watchlist(spark, sf_dir):
    wl = read_watchlist(_spark(spark), table(sf_dir, "ssvid_watchlist"))
    return scan_positions_filtered(spark, table(sf_dir, "positions"), START, END, watchlist=wl)


def dedupe_fixes(spark, sf_dir):
    return tracks.dedupe_fixes(tracks.drop_missing_coordinates(_fixes(spark, sf_dir))).drop("day")


def drop_unusable_fixes(spark, sf_dir):
    return _clean(spark, sf_dir).drop("day")


def clean_fixes(spark, sf_dir):
    return _clean(spark, sf_dir).drop("day")


def convert_epoch_records(spark, sf_dir):
    pos = read_positions(_spark(spark), table(sf_dir, "positions")).where(in_date_range("timestamp", START, END))
    rec = to_epoch_records(pos)
    return rec.select(
        "msg_id",
        F.col("seg_id").alias("id"),
        "epoch_s",
        from_epoch_seconds(F.col("epoch_s")).alias("back"),
        "lat",
        "lon",
        "speed",
        "course",
    )


def group_tracks(spark, sf_dir):
    return tracks.group_tracks(_clean(spark, sf_dir))


def group_tracks_all_time(spark, sf_dir):
    return tracks.group_tracks_all_time(_clean(spark, sf_dir))


def interpolate_tracks(spark, sf_dir):
    return tracks.interpolate_tracks(_clean(spark, sf_dir), CREATE.resample).drop("day")


def extrapolate_tracks(spark, sf_dir):
    p = ResampleParams(true_course=True)
    return tracks.extrapolate_tracks(_clean(spark, sf_dir), p).drop("day")


def resample_tracks(spark, sf_dir):
    return _resampled(spark, sf_dir).drop("day")


def resample_tracks_true_course(spark, sf_dir):
    return _resampled(spark, sf_dir, ResampleParams(true_course=True)).drop("day")


def resample_tracks_wrap_longitude(spark, sf_dir):
    return _resampled(spark, sf_dir, ResampleParams(wrap_longitude=True)).drop("day")


def dead_reckon_positions(spark, sf_dir):
    return track_stats.dead_reckon_positions(_clean(spark, sf_dir))


def circular_mean_longitude(spark, sf_dir):
    return track_stats.circular_mean_position(_clean(spark, sf_dir))


def weighted_mean_position(spark, sf_dir):
    return track_stats.weighted_mean_position(_clean(spark, sf_dir))


def exact_median_speed(spark, sf_dir):
    return track_stats.exact_median_speed(_clean(spark, sf_dir))


def track_distance(spark, sf_dir):
    return track_stats.track_distance(_clean(spark, sf_dir))


def track_gaps(spark, sf_dir):
    return track_stats.track_gaps(_clean(spark, sf_dir))


def segment_day_coverage(spark, sf_dir):
    scanned = _fixes(spark, sf_dir)
    clean = tracks.clean_fixes(scanned)
    return track_stats.segment_day_coverage(scanned, clean, tracks.resample(clean, CREATE.resample))


# Neighbours ----------------------------------------------------------------------------

def _numbered(spark, sf_dir):
    return enc.numbered_table(_resampled(spark, sf_dir))


def _neighbours(spark, sf_dir):
    return enc.neighbour_table(_numbered(spark, sf_dir), CREATE)


def spatial_block_candidates(spark, sf_dir):
    return _blocks(_resampled(spark, sf_dir).drop("day"), CREATE.neighbour_km)


def proximity_pairs(spark, sf_dir):
    rs = enc.checkpointed(_resampled(spark, sf_dir))
    return _pairs(rs, CREATE.neighbour_km).select("timestamp", "id_1", "id_2", "distance_km")


def nearest_neighbors(spark, sf_dir):
    return _neighbours(spark, sf_dir).select(
        "timestamp", "id_1", F.col("rank").cast("int").alias("rank"), "id_2", "distance_km"
    )


def annotate_adjacency(spark, sf_dir):
    rs = _numbered(spark, sf_dir)
    return _annotate(rs, enc.neighbour_table(rs, CREATE))


def _counts(spark, sf_dir):
    rs = _numbered(spark, sf_dir)
    return _neighbor_counts(rs.where(in_date_range("timestamp", START, END)), enc.neighbour_table(rs, CREATE))


def neighbor_counts(spark, sf_dir):
    return _counts(spark, sf_dir)


def _adjacency(spark, sf_dir):
    return enc.adjacency_rows(_neighbours(spark, sf_dir), CREATE.max_encounter_dist_km)


def adjacency_runs(spark, sf_dir):
    return enc.adjacency_runs(_adjacency(spark, sf_dir)).select("id_1", "id_2", "run_start", "run_end", "n_rows")


def implied_speed(spark, sf_dir):
    return enc.implied_speed(_adjacency(spark, sf_dir))


def raw_encounters_from_adjacency(spark, sf_dir):
    return enc.summarize_runs(_adjacency(spark, sf_dir), CREATE.min_encounter_time_minutes)


def _raw(spark, sf_dir):
    """The create job's rows for the study period (not written)."""
    return create_raw.raw_encounters_from_fixes(_fixes(spark, sf_dir), START, END, CREATE)


def raw_encounter_ids(spark, sf_dir):
    return _raw(spark, sf_dir).select("vessel_1_seg_id", "vessel_2_seg_id", "start_time", "encounter_id")


def validate_raw_encounters(spark, sf_dir):
    return validate_schema(_raw(spark, sf_dir), RAW_ENCOUNTERS)


# Jobs and sinks ----------------------------------------------------------------------------

def _read_raw(spark, path):
    return raw_store.read_table(spark, path).drop("month")


def _create_into(spark, sf_dir, path, sources=None, watchlist=None, start=START, end=END):
    sources = sources or [table(sf_dir, "positions")]
    create_raw.run_create_raw(_spark(spark), sources, path, start, end, CREATE, watchlist=watchlist,
                              labels={"purpose": "encounters"})
    return path


def create_raw_encounters(spark, sf_dir):
    return _read_raw(spark, _create_into(spark, sf_dir, raw_store.scratch_table(_spark(spark), "raw_encounters")))


def create_raw_encounters_two_feeds(spark, sf_dir):
    sources = [f"main::{table(sf_dir, 'positions')}", f"alt::{table(sf_dir, 'positions_alt')}"]
    return _read_raw(spark, _create_into(spark, sf_dir, raw_store.scratch_table(_spark(spark), "raw_two_feeds"), sources))


def create_raw_encounters_watchlist(spark, sf_dir):
    wl = read_watchlist(_spark(spark), table(sf_dir, "ssvid_watchlist"))
    return _read_raw(spark, _create_into(spark, sf_dir, raw_store.scratch_table(_spark(spark), "raw_watchlist"), watchlist=wl))


def write_raw_partitioned(spark, sf_dir):
    path = raw_store.scratch_table(_spark(spark), "raw_partitioned")
    raw_store.append(_raw(spark, sf_dir), path)
    return raw_store.read_table(spark, path)


def replace_raw_date_range(spark, sf_dir):
    spark = _spark(spark)
    path = raw_store.scratch_table(spark, "raw_rerun")
    pos = read_positions(spark, table(sf_dir, "positions"))
    early = pos.where(F.col("ingest_time") < F.lit(RERUN_CUTOFF))
    rows_a = create_raw.raw_encounters_from_fixes(positions_as_fixes(early, START, END), START, END, CREATE)
    raw_store.replace_date_range(spark, validate_schema(rows_a, RAW_ENCOUNTERS), path, START, END)
    s, e = "2024-03-02", "2024-03-03"
    rows_b = create_raw.raw_encounters_from_fixes(positions_as_fixes(pos, s, e), s, e, CREATE)
    raw_store.replace_date_range(spark, validate_schema(rows_b, RAW_ENCOUNTERS), path, s, e)
    return _read_raw(spark, path)


def resume_raw_backfill(spark, sf_dir):
    spark = _spark(spark)
    path = raw_store.scratch_table(spark, "raw_backfill")
    sources = [table(sf_dir, "positions")]
    # A first run stops after three days, as an interrupted backfill would; the
    # second run resumes and completes the range.
    create_raw.run_backfill(spark, sources, path, START, END, CREATE, stop_after=3)
    create_raw.run_backfill(spark, sources, path, START, END, CREATE)
    return _read_raw(spark, path)


def set_table_metadata(spark, sf_dir):
    path = _create_into(spark, sf_dir, raw_store.scratch_table(_spark(spark), "raw_metadata"))
    meta = raw_store.read_table_metadata(spark, path)
    return spark.createDataFrame(sorted(meta.items()), "key string, value string")


def scan_date_shards(spark, sf_dir):
    spark = _spark(spark)
    path = work_dir(spark, "resampled_shards")
    raw_store.write_date_shards(_resampled(spark, sf_dir).drop("day"), path)
    return raw_store.read_date_shards(spark, path, RESAMPLED, "2024-03-02", "2024-03-03")


def scan_raw_encounters(spark, sf_dir):
    path = _create_into(spark, sf_dir, raw_store.scratch_table(_spark(spark), "raw_scan"))
    return raw_store.scan_raw_encounters(spark, path, "2024-03-02", "2024-03-03")


# Merge steps ---------------------------------------------------------------------------------

def _seg_map(spark, sf_dir):
    return read_segment_map(_spark(spark), table(sf_dir, "segment_map"))


def _no_bad(spark, sf_dir):
    return merging.exclude_bad_segments(_raw(spark, sf_dir), read_bad_segments(spark, table(sf_dir, "bad_segments")))


def _with_ids(spark, sf_dir):
    return merging.attach_vessel_ids(_no_bad(spark, sf_dir).drop("encounter_id"), _seg_map(spark, sf_dir))


def _measured(spark, sf_dir, normalized=False):
    return merging.attach_spatial_measures(
        _with_ids(spark, sf_dir), read_spatial_measures(spark, table(sf_dir, "spatial_measures")), normalized
    )


def _filtered(spark, sf_dir):
    return merging.filter_port_shore(_measured(spark, sf_dir), MERGE.min_distance_from_port_m)


def exclude_bad_segments(spark, sf_dir):
    return _no_bad(spark, sf_dir)


def attach_vessel_ids(spark, sf_dir):
    return _with_ids(spark, sf_dir)


def gridcode_raw_codes(spark, sf_dir):
    return _raw(spark, sf_dir).select("encounter_id", gridcode_raw(F.col("mean_latitude"), F.col("mean_longitude")).alias("gridcode"))


def gridcode_normalized_codes(spark, sf_dir):
    return _raw(spark, sf_dir).select(
        "encounter_id", gridcode_normalized(F.col("mean_latitude"), F.col("mean_longitude")).alias("gridcode")
    )


def attach_spatial_measures(spark, sf_dir):
    return _measured(spark, sf_dir)


def filter_port_shore(spark, sf_dir):
    return _filtered(spark, sf_dir)


def near_port_encounters(spark, sf_dir):
    return merging.near_port_encounters(_measured(spark, sf_dir), MERGE.min_distance_from_port_m)


def order_vessel_pair(spark, sf_dir):
    return merging.order_vessel_pair(_filtered(spark, sf_dir))


def sessionize_encounters(spark, sf_dir):
    return merging.sessionize_encounters(_filtered(spark, sf_dir), MERGE.min_hours_between_encounters)


def merge_raw_intervals(spark, sf_dir):
    return merging.merge_raw_intervals(_filtered(spark, sf_dir), MERGE.min_hours_between_encounters)


def filter_min_duration(spark, sf_dir):
    return merging.filter_min_duration(merge_raw_intervals(spark, sf_dir), MERGE.min_encounter_time_minutes)


def merged_encounter_ids(spark, sf_dir):
    return merging.with_merged_ids(filter_min_duration(spark, sf_dir)).select(
        "vessel_1_id", "vessel_2_id", "start_time", "encounter_id"
    )


def unmapped_segment_encounters(spark, sf_dir):
    return reports.unmapped_segment_encounters(_no_bad(spark, sf_dir), _seg_map(spark, sf_dir))


def _merge_job(spark, sf_dir, sources=None, maps=None, params=MERGE, name="merged"):
    spark = _spark(spark)
    raw_path = _create_into(spark, sf_dir, raw_store.scratch_table(_spark(spark), f"{name}_raw"), sources)
    sink = raw_store.scratch_table(spark, name, ENCOUNTERS)
    merge.run_merge(
        spark,
        raw_path,
        maps or [table(sf_dir, "segment_map")],
        table(sf_dir, "spatial_measures"),
        sink,
        START,
        END,
        bad_segments=table(sf_dir, "bad_segments"),
        params=params,
        labels={"purpose": "encounters"},
    )
    return raw_store.read_table(spark, sink).drop("month")


def merge_encounters(spark, sf_dir):
    return _merge_job(spark, sf_dir)


def encounters_end_to_end(spark, sf_dir):
    return _merge_job(spark, sf_dir, name="end_to_end")


def merge_encounters_normalized_gridcode(spark, sf_dir):
    return _merge_job(spark, sf_dir, params=MergeParams(normalized_gridcode=True), name="merged_normalized")


def merge_encounters_two_feeds(spark, sf_dir):
    sources = [f"main::{table(sf_dir, 'positions')}", f"alt::{table(sf_dir, 'positions_alt')}"]
    maps = [f"main::{table(sf_dir, 'segment_map')}", f"alt::{table(sf_dir, 'segment_map_alt')}"]
    return _merge_job(spark, sf_dir, sources, maps, name="merged_two_feeds")


def nightly_encounter_update(spark, sf_dir):
    """A month of nightly runs over named tables; returns the merged table after the last night."""
    spark, named = _spark(spark), {}
    for name in ("positions", "segment_map", "bad_segments", "spatial_measures"):
        named[name] = f"{name}_{uuid.uuid4().hex[:12]}"
        spark.catalog.createTable(named[name], path=table(sf_dir, name), source="parquet")
    raw, merged = raw_store.scratch_table(spark, "nightly_raw"), raw_store.scratch_table(spark, "nightly_merged", ENCOUNTERS)
    for day in days_between(START, END):
        nightly.run_night(
            spark, day, [named["positions"]], raw, [named["segment_map"]], named["spatial_measures"], merged, START,
            named["bad_segments"], CREATE, MERGE, {"purpose": "encounters"},
        )
    return raw_store.read_table(spark, merged).drop("month")


def hot_pair_sessions(spark, sf_dir):
    """Merge the stored raw encounters of a year, with the vessel identities valid on each date."""
    spark = _spark(spark)
    raw = spark.read.parquet(table(sf_dir, "raw_history"))
    known = periods.attach_vessel_ids_at(raw, read_segment_history(spark, table(sf_dir, "segment_map_history")))
    measured = merging.attach_spatial_measures(known, read_spatial_measures(spark, table(sf_dir, "spatial_measures")), MERGE.normalized_gridcode)
    return merging.merge_prepared(merging.filter_port_shore(measured, MERGE.min_distance_from_port_m), MERGE)


def _merged(spark, sf_dir, arrived_before=None):
    """Merged encounters as one lazy plan (not written)."""
    spark = _spark(spark)
    raw = create_raw.build_raw_encounters(spark, [table(sf_dir, "positions")], START, END, CREATE, arrived_before=arrived_before).drop("encounter_id")
    return merging.merge_encounters(
        raw,
        _seg_map(spark, sf_dir),
        read_spatial_measures(spark, table(sf_dir, "spatial_measures")),
        read_bad_segments(spark, table(sf_dir, "bad_segments")),
        MERGE,
    )


# Reports ----------------------------------------------------------------------------------------

def quarantine_bad_positions(spark, sf_dir):
    return _quarantine(read_positions(_spark(spark), table(sf_dir, "positions")), START, END)


def load_usable_positions(spark, sf_dir):
    """Usable messages of both feeds; the rejected ones are written beside them."""
    folder = work_dir(_spark(spark), "usable_positions")
    feeds = {"main": table(sf_dir, "positions"), "alt": table(sf_dir, "positions_alt")}
    load_positions.load_usable_positions(spark, feeds, f"{folder}/usable", f"{folder}/quarantine", START, END)
    return spark.read.parquet(f"{folder}/usable")


def position_quality_report(spark, sf_dir):
    spark = _spark(spark)
    feeds = {"main": read_positions(spark, table(sf_dir, "positions")),
             "alt": read_positions(spark, table(sf_dir, "positions_alt"))}
    return reports.position_quality_report(feeds, START, END)


def dates_to_rerun(spark, sf_dir):
    return reports.dates_to_rerun(read_positions(_spark(spark), table(sf_dir, "positions")), RERUN_CUTOFF, START, END)


def daily_encounter_counts(spark, sf_dir):
    return reports.daily_encounter_counts(_raw(spark, sf_dir))


def encounters_per_vessel(spark, sf_dir):
    return reports.encounters_per_vessel(_merged(spark, sf_dir))


def encounter_density_grid(spark, sf_dir):
    return reports.encounter_density_grid(_merged(spark, sf_dir))


def vessel_pair_history(spark, sf_dir):
    return reports.vessel_pair_history(_merged(spark, sf_dir))


def encounter_gaps(spark, sf_dir):
    return reports.encounter_gaps(_merged(spark, sf_dir))


def merged_table_changes(spark, sf_dir):
    """What the merged table gains by the positions that arrived after its first day."""
    keys, watched = ["vessel_1_id", "vessel_2_id", "start_time"], ["end_time", "encounter_id", "vessel_1_seg_ids", "vessel_2_seg_ids", "vessel_1_point_count", "vessel_2_point_count"]
    found = table_changes(_merged(spark, sf_dir, FIRST_BUILD), _merged(spark, sf_dir), keys, watched)
    return found.select(*keys, "change", F.col("old.end_time").alias("old_end_time"), F.col("new.end_time").alias("new_end_time"))


def encounter_tracks(spark, sf_dir):
    return reports.encounter_tracks(_merged(spark, sf_dir), _resampled(spark, sf_dir))


def listed_vessel_encounters(spark, sf_dir):
    watchlist = read_watchlist(_spark(spark), table(sf_dir, "ssvid_watchlist"))
    return reports.listed_vessel_encounters(_merged(spark, sf_dir), _seg_map(spark, sf_dir), watchlist)


def encounter_networks_by_day(spark, sf_dir):
    return networks.networks_by_day(_merged(spark, sf_dir))


def self_encounters(spark, sf_dir):
    return reports.self_encounters(_merged(spark, sf_dir))


def encounter_groups(spark, sf_dir):
    return networks.encounter_groups(_spark(spark), _merged(spark, sf_dir))


def contact_chains(spark, sf_dir):
    spark = _spark(spark)
    merged = _merged(spark, sf_dir)
    wl = read_watchlist(spark, table(sf_dir, "ssvid_watchlist")).where(F.col("ssvid").isNotNull())
    listed = _seg_map(spark, sf_dir).join(wl.select("ssvid").distinct(), "ssvid", "left_semi")
    in_merged = merged.select(F.explode(F.array("vessel_1_id", "vessel_2_id")).alias("source")).distinct()
    sources = listed.select(F.col("vessel_id").alias("source")).where(F.col("source").isNotNull()).distinct().join(
        in_merged, "source", "left_semi"
    )
    return networks.contact_chains(spark, merged, sources)


def approx_distinct_vessels_per_cell(spark, sf_dir):
    return reports.approx_distinct_vessels_per_cell(read_positions(_spark(spark), table(sf_dir, "positions")), START, END)


def approx_encounter_distance_quantiles(spark, sf_dir):
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return reports.approx_quantiles(_merged(spark, sf_dir), "median_distance_km", qs)


def approx_neighbor_count_quantiles(spark, sf_dir):
    from ..functions.timeutil import utc_day

    counts = _counts(spark, sf_dir).withColumn("day", utc_day("timestamp"))
    return reports.approx_quantiles(counts, "neighbor_count", [0.5, 0.9, 0.99], by=["day"], cast="int")


# Land masks -----------------------------------------------------------------------------------

def _cells(spark, sf_dir):
    return read_elevation(_spark(spark), table(sf_dir, "elevation_cells"))


def threshold_land_mask(spark, sf_dir):
    return masks.threshold_land_mask(_cells(spark, sf_dir))


def sparsify_land_mask(spark, sf_dir):
    return masks.sparsify_land_mask(masks.threshold_land_mask(_cells(spark, sf_dir)))


def _mask_points(spark, sf_dir):
    pos = read_positions(_spark(spark), table(sf_dir, "positions"))
    return pos.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("msg_id", "lat", "lon").dropDuplicates(["msg_id"])


def sparse_mask_lookup(spark, sf_dir):
    cells = _cells(spark, sf_dir)
    n_lat, n_lon = masks.raster_shape(cells)
    sparse = masks.sparsify_land_mask(masks.threshold_land_mask(cells))
    return masks.sparse_mask_lookup(_mask_points(spark, sf_dir), sparse, n_lat, n_lon).select("msg_id", "on_land")


def dense_mask_lookup(spark, sf_dir):
    cells = _cells(spark, sf_dir)
    n_lat, n_lon = masks.raster_shape(cells)
    return masks.dense_mask_lookup(_mask_points(spark, sf_dir), cells, n_lat, n_lon).select("msg_id", "on_land")


def rasterize_sparse_mask(spark, sf_dir):
    cells = _cells(spark, sf_dir)
    n_lat, n_lon = masks.raster_shape(cells)
    sparse = masks.sparsify_land_mask(masks.threshold_land_mask(cells))
    return masks.rasterize_sparse_mask(_spark(spark), sparse, n_lat, n_lon)


def encounters_on_land(spark, sf_dir):
    cells = _cells(spark, sf_dir)
    n_lat, n_lon = masks.raster_shape(cells)
    merged = _merged(spark, sf_dir)
    out = masks.dense_mask_lookup(merged, cells, n_lat, n_lon, lat="mean_latitude", lon="mean_longitude")
    return out.select("encounter_id", "elevation_m", "on_land")
