"""Fixed schemas of the inputs, intermediate tables and outputs.

Nothing is inferred: readers apply these schemas and writers check rows
against them before anything is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, L = T.StringType(), T.DoubleType(), T.TimestampType(), T.LongType()


def _f(name, typ, nullable=True, comment=None):
    meta = {"comment": comment} if comment else {}
    return T.StructField(name, typ, nullable, meta)


# Position messages as stored by a feed.
POSITIONS = T.StructType(
    [
        _f("msg_id", S),
        _f("seg_id", S),
        _f("ssvid", S),
        _f("timestamp", TS),
        _f("lat", D),
        _f("lon", D),
        _f("speed", D),
        _f("course", D),
        _f("ingest_time", TS),
    ]
)

# A fix: one position of one segment; `id` is the (possibly feed-prefixed) segment id.
FIXES = T.StructType(
    [_f("id", S), _f("timestamp", TS), _f("lat", D), _f("lon", D), _f("speed", D), _f("course", D)]
)

RESAMPLED = T.StructType(
    [_f("id", S), _f("timestamp", TS), _f("lat", D), _f("lon", D), _f("speed", D), _f("point_density", D)]
)

ANNOTATED = T.StructType(
    list(RESAMPLED.fields)
    + [
        _f("closest_neighbors", T.ArrayType(RESAMPLED, False)),
        _f("closest_distances", T.ArrayType(D, False)),
    ]
)

_SHARED = [
    _f("encounter_id", S, False, "Unique id of the encounter"),
    _f("start_time", TS, False, "Time of the first tick of the encounter"),
    _f("end_time", TS, False, "Time of the last tick of the encounter"),
    _f("mean_latitude", D, False, "Mean latitude of the encounter"),
    _f("mean_longitude", D, False, "Dateline-safe mean longitude of the encounter"),
    _f("median_distance_km", D, False, "Median distance between the vessels, km"),
    _f("median_speed_knots", D, False, "Median speed implied by the track, knots"),
    _f("start_lat", D, False, "Latitude at the start"),
    _f("start_lon", D, False, "Longitude at the start"),
    _f("end_lat", D, False, "Latitude at the end"),
    _f("end_lon", D, False, "Longitude at the end"),
]

RAW_ENCOUNTERS = T.StructType(
    _SHARED
    + [
        _f("vessel_1_seg_id", S, False, "Segment of the first vessel"),
        _f("vessel_1_point_count", L, False, "Resampled points of the first vessel"),
        _f("vessel_2_seg_id", S, False, "Segment of the second vessel"),
        _f("vessel_2_point_count", L, False, "Resampled points of the second vessel"),
    ]
)

ENCOUNTERS = T.StructType(
    _SHARED
    + [
        _f("vessel_1_id", S, False, "Vessel id of the first vessel, the lesser id"),
        _f("vessel_1_seg_ids", T.ArrayType(S, False), False, "Segments of the first vessel"),
        _f("vessel_1_point_count", L, False, "Resampled points of the first vessel"),
        _f("vessel_2_id", S, False, "Vessel id of the second vessel"),
        _f("vessel_2_seg_ids", T.ArrayType(S, False), False, "Segments of the second vessel"),
        _f("vessel_2_point_count", L, False, "Resampled points of the second vessel"),
    ]
)

RAW_ENCOUNTER_COLUMNS = [f.name for f in RAW_ENCOUNTERS.fields]
ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTERS.fields]

SEGMENT_MAP = T.StructType([_f("seg_id", S), _f("vessel_id", S), _f("ssvid", S)])
SEGMENT_HISTORY = T.StructType(list(SEGMENT_MAP.fields) + [_f("valid_from", T.DateType()), _f("valid_to", T.DateType())])
BAD_SEGMENTS = T.StructType([_f("seg_id", S), _f("reason", S)])
SPATIAL_MEASURES = T.StructType([_f("gridcode", S), _f("distance_from_shore_m", D), _f("distance_from_port_m", D)])
ELEVATION_CELLS = T.StructType([_f("row", T.IntegerType()), _f("col", T.IntegerType()), _f("value", D)])
WATCHLIST = T.StructType([_f("ssvid", S), _f("list_name", S), _f("added_on", T.DateType())])
