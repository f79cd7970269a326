"""Queries against their DuckDB reference SQL over the stored tables."""

import os

import pytest

from rendezvous.plans import reference_sql, runs

from .oracle_compare import compare

CHECKED = [
    "scan_positions",
    "union_position_feeds",
    "dedupe_fixes",
    "clean_fixes",
    "resample_tracks",
    "resample_tracks_wrap_longitude",
    "extrapolate_tracks",
    "weighted_mean_position",
    "proximity_pairs",
    "nearest_neighbors",
    "raw_encounter_ids",
    "raw_encounters_from_adjacency",
    "attach_spatial_measures",
    "merge_raw_intervals",
    "quarantine_bad_positions",
    "position_quality_report",
    "dense_mask_lookup",
    "sparse_mask_lookup",
    "sparsify_land_mask",
    "group_tracks",
    "annotate_adjacency",
    "track_gaps",
    "segment_day_coverage",
    "hot_pair_sessions",
]

RUN_NAMES = {"gridcode_raw": "gridcode_raw_codes"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    sf_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(runs, RUN_NAMES.get(name, name))(spark, sf_dir)
    assert compare(df, reference_sql.ORACLES[name], sf_dir) == []
