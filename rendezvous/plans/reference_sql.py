"""Reference SQL for DuckDB: plain, unblocked statements of what the queries return.

Each constant is one self-contained statement over the input tables registered
as views under their names (positions, positions_alt, segment_map, ...). They
are written independently of the Spark plans: neighbours come from a plain
self-join on the tick instead of the blocked join, sessions from ordinary
windows. Times are returned as naive UTC timestamps.
"""

from __future__ import annotations

_LO = "TIMESTAMPTZ '2024-03-01 00:00:00+00'"
_HI = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
_IN_RANGE = f"timestamp >= {_LO} AND timestamp < {_HI}"
_INC = 600_000_000  # grid step, microseconds
_GAP = 3_600_000_000  # maximum gap, microseconds
_DAY = 86_400_000_000


def _hav(a_lat, a_lon, b_lat, b_lon):
    return (
        f"(2 * 6371.0 * asin(sqrt(least(pow(sin(radians({b_lat} - {a_lat}) * 0.5), 2) + "
        f"cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin(radians({b_lon} - {a_lon}) * 0.5), 2), 1.0))))"
    )


def _fixes(table="positions", prefix="", extra=""):
    idexpr = f"'{prefix}' || seg_id" if prefix else "seg_id"
    return f"""SELECT {idexpr} AS id, make_timestamp((epoch_us(timestamp) // 1000) * 1000) AS timestamp,
        lat, lon, speed, course FROM {table} WHERE {_IN_RANGE} {extra}"""


def _pmod360(x):
    return f"(((({x}) + 180.0) % 360.0 + 360.0) % 360.0 - 180.0)"


def _wrap_lon(x):
    return _pmod360(x)


def _clean_ctes(fixes_sql: str) -> str:
    """CTE chain from fixes to clean fixes (columns id, timestamp, lat, lon, speed, course, t, dayn)."""
    return f"""fixes AS ({fixes_sql}),
dedup AS (
    SELECT id, timestamp, median(lat) AS lat, median(lon) AS lon, median(speed) AS speed,
        atan2(median(sin(radians(course))), median(cos(radians(course)))) AS course
    FROM fixes WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY id, timestamp),
clean AS (
    SELECT id, timestamp, lat, lon, speed, coalesce(course, 0.0) AS course,
        epoch_us(timestamp) AS t, epoch_us(timestamp) // {_DAY} AS dayn
    FROM dedup WHERE speed IS NOT NULL AND (course IS NOT NULL OR speed <= 0.35))"""


CLEAN_CTES = _clean_ctes(_fixes())


def _resample_ctes(interp=True, before=True, after=True, true_course=False, wrap=False, src="clean"):
    """CTEs `seq` and `resampled` (id, dayn, tick, timestamp, lat, lon, speed, point_density)."""
    fl = lambda x: f"(({x}) // {_INC}) * {_INC}"
    ce = lambda x: f"((({x}) + {_INC - 1}) // {_INC}) * {_INC}"
    parts = []
    if interp:
        parts.append(f"""SELECT *, unnest(generate_series(
            CASE WHEN rn = 2 THEN {ce('t0')} ELSE {fl('t0')} + {_INC} END, {fl('t')}, {_INC})) AS tick, 0 AS kind
            FROM seq WHERE t0 IS NOT NULL AND t - t0 < {_GAP}""")
    if before:
        parts.append(f"""SELECT *, unnest(generate_series({ce(f'greatest(dayn * {_DAY}, t - {_GAP})')},
            {ce('t')} - {_INC}, {_INC})) AS tick, 1 AS kind FROM seq WHERE rn = 1""")
    if after:
        parts.append(f"""SELECT *, unnest(generate_series({fl('t')} + {_INC},
            {fl(f'least(dayn * {_DAY} + {_DAY - 1}, t + {_GAP})')}, {_INC})) AS tick, 2 AS kind FROM seq WHERE is_last""")
    course = "radians(degrees(course))" if true_course else "radians(course)"
    lon1 = f"(lon0 + {_pmod360('lon - lon0')})" if wrap else "lon"
    ilon = f"({lon1} * mix + lon0 * (1 - mix))"
    if wrap:
        ilon = _wrap_lon(ilon)
    v = "(speed / 3600.0 / 60.0)"
    return f"""seq AS (
    SELECT *, row_number() OVER w AS rn, lag(t) OVER w AS t0, lag(lat) OVER w AS lat0,
        lag(lon) OVER w AS lon0, lag(speed) OVER w AS speed0, (lead(t) OVER w) IS NULL AS is_last
    FROM {src} WINDOW w AS (PARTITION BY id, dayn ORDER BY t)),
ticks AS ({' UNION ALL '.join(parts)}),
resampled AS (
    SELECT id, dayn, tick, make_timestamp(tick) AS timestamp,
        CASE WHEN kind = 0 THEN lat * mix + lat0 * (1 - mix)
             ELSE lat + dt * (cos({course}) * {v}) END AS lat,
        CASE WHEN kind = 0 THEN {ilon}
             ELSE {_wrap_lon(f'lon + dt * (sin({course}) * {v} / greatest(cos(radians(lat)), 0.1))')} END AS lon,
        CASE WHEN kind = 0 THEN speed * mix + speed0 * (1 - mix) ELSE speed END AS speed,
        CASE WHEN kind = 0 THEN round_even(600.0 / greatest((t - t0) / 1e6, 600.0), 2)
             ELSE round_even(600.0 / greatest(dt, 600.0), 2) END AS point_density
    FROM (SELECT *, (tick - t0)::DOUBLE / (t - t0)::DOUBLE AS mix, (tick - t) / 1e6 AS dt FROM ticks))"""


RESAMPLE_CTES = _resample_ctes()

_RESAMPLED_COLS = "id, timestamp, lat, lon, speed, point_density"

# Neighbours by a plain self-join on the tick, k nearest kept.
NEIGHBOUR_CTES = f"""num AS (SELECT *, row_number() OVER (PARTITION BY id, dayn ORDER BY tick) AS rn FROM resampled),
pairs AS (
    SELECT a.id AS id_1, b.id AS id_2, a.tick, a.timestamp, a.dayn, a.rn AS rn_1, a.lat AS lat_1, a.lon AS lon_1,
        a.point_density AS pd_1, b.point_density AS pd_2, b.lat AS lat_2, b.lon AS lon_2, b.speed AS speed_2,
        {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS distance_km
    FROM num a JOIN num b ON a.tick = b.tick AND a.id <> b.id),
near AS (SELECT * FROM pairs WHERE distance_km <= 0.5),
nn AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_1, tick ORDER BY distance_km, id_2) AS rank
    FROM near) WHERE rank <= 100)"""

RUN_CTES = f"""adj AS (
    SELECT *, rn_1 - row_number() OVER w AS island,
        CASE WHEN lag(rn_1) OVER w = rn_1 - 1 THEN
            1000.0 * {_hav('lag(lat_1) OVER w', 'lag(lon_1) OVER w', 'lat_1', 'lon_1')} / ((tick - lag(tick) OVER w) / 1e6)
        END AS mps
    FROM nn WHERE distance_km <= 0.5 WINDOW w AS (PARTITION BY id_1, dayn, id_2 ORDER BY rn_1)),
runs AS (
    SELECT id_1 AS vessel_1_seg_id, id_2 AS vessel_2_seg_id, make_timestamp(min(tick)) AS start_time,
        make_timestamp(max(tick)) AS end_time, count(*) AS n_rows, avg(lat_1) AS mean_latitude,
        degrees(atan2(avg(sin(radians(lon_1))), avg(cos(radians(lon_1))))) AS mean_longitude,
        median(distance_km) AS median_distance_km, median(mps) * 1.94384 AS median_speed_knots,
        round_even(sum(round(pd_1 * 100)) / 100.0, 0)::BIGINT AS vessel_1_point_count,
        round_even(sum(round(pd_2 * 100)) / 100.0, 0)::BIGINT AS vessel_2_point_count,
        arg_min(lat_1, rn_1) AS start_lat, arg_min(lon_1, rn_1) AS start_lon,
        arg_max(lat_1, rn_1) AS end_lat, arg_max(lon_1, rn_1) AS end_lon
    FROM adj GROUP BY id_1, dayn, id_2, island),
raw AS (
    SELECT md5('encounter|' || vessel_1_seg_id || '|' || vessel_2_seg_id || '|' || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS encounter_id, *
    FROM runs WHERE n_rows >= 2 AND epoch_us(end_time) - epoch_us(start_time) >= 3600000000
        AND end_time < TIMESTAMP '2024-04-01' AND end_time >= TIMESTAMP '2024-03-01')"""

RAW_COLUMNS = """encounter_id, start_time, end_time, mean_latitude, mean_longitude, median_distance_km,
    median_speed_knots, start_lat, start_lon, end_lat, end_lon, vessel_1_seg_id, vessel_1_point_count,
    vessel_2_seg_id, vessel_2_point_count"""

def _raw_chain(fixes_sql: str) -> str:
    return f"WITH {_clean_ctes(fixes_sql)},\n{RESAMPLE_CTES},\n{NEIGHBOUR_CTES},\n{RUN_CTES}"


_RAW_CHAIN = _raw_chain(_fixes())


def _merge_ctes(normalized=False, segment_map="segment_map"):
    code = "printf('lon:%+07.2f_lat:%+07.2f', mean_longitude, mean_latitude)"
    if normalized:
        code = (
            "replace(replace(printf('lon:%+07.2f_lat:%+07.2f', round_even(mean_longitude, 2), "
            "round_even(least(greatest(mean_latitude, -89.99), 89.99), 2)), '-000.00', '+000.00'), '+180.00', '-180.00')"
        )
    return f"""nobad AS (
    SELECT * FROM raw
    WHERE vessel_1_seg_id NOT IN (SELECT seg_id FROM bad_segments WHERE seg_id IS NOT NULL)
      AND vessel_2_seg_id NOT IN (SELECT seg_id FROM bad_segments WHERE seg_id IS NOT NULL)),
mapped AS (
    SELECT r.*, m1.vessel_id AS vessel_1_id, m2.vessel_id AS vessel_2_id
    FROM nobad r JOIN {segment_map} m1 ON r.vessel_1_seg_id = m1.seg_id JOIN {segment_map} m2 ON r.vessel_2_seg_id = m2.seg_id),
measured AS (
    SELECT m.*, s.distance_from_shore_m, s.distance_from_port_m
    FROM mapped m JOIN spatial_measures s ON s.gridcode = {code}),
kept AS (SELECT * FROM measured WHERE distance_from_port_m >= 10000 AND distance_from_shore_m > 0),
sw AS (
    SELECT *, vessel_1_id >= vessel_2_id AS swapped,
        least(vessel_1_id, vessel_2_id) AS k1, greatest(vessel_1_id, vessel_2_id) AS k2,
        CASE WHEN vessel_1_id >= vessel_2_id THEN vessel_2_seg_id ELSE vessel_1_seg_id END AS s1,
        CASE WHEN vessel_1_id >= vessel_2_id THEN vessel_1_seg_id ELSE vessel_2_seg_id END AS s2,
        CASE WHEN vessel_1_id >= vessel_2_id THEN vessel_2_point_count ELSE vessel_1_point_count END AS p1,
        CASE WHEN vessel_1_id >= vessel_2_id THEN vessel_1_point_count ELSE vessel_2_point_count END AS p2,
        (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS w
    FROM kept WHERE vessel_1_id IS NOT NULL AND vessel_2_id IS NOT NULL),
ordered AS (
    SELECT *, row_number() OVER p AS ord,
        max(epoch_us(end_time)) OVER (p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
    FROM sw WINDOW p AS (PARTITION BY k1, k2 ORDER BY start_time, end_time, vessel_1_id, vessel_1_seg_id, vessel_2_id, vessel_2_seg_id)),
sessions AS (
    SELECT *, sum(CASE WHEN prior_end IS NULL OR epoch_us(start_time) - prior_end >= 14400000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY k1, k2 ORDER BY ord ROWS UNBOUNDED PRECEDING) AS session
    FROM ordered),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k1, k2, session ORDER BY end_time DESC, ord) AS end_rank FROM sessions),
merged AS (
    SELECT min(start_time) AS start_time, max(end_time) AS end_time,
        sum(w * mean_latitude) / greatest(sum(w), 1) AS mean_latitude,
        degrees(atan2(sum(w * sin(radians(mean_longitude))) / greatest(sum(w), 1),
                      sum(w * cos(radians(mean_longitude))) / greatest(sum(w), 1))) AS mean_longitude,
        median(median_distance_km) AS median_distance_km, median(median_speed_knots) AS median_speed_knots,
        arg_min(start_lat, ord) AS start_lat, arg_min(start_lon, ord) AS start_lon,
        max(CASE WHEN end_rank = 1 THEN end_lat END) AS end_lat, max(CASE WHEN end_rank = 1 THEN end_lon END) AS end_lon,
        k1 AS vessel_1_id, list_sort(list_distinct(list(s1))) AS vessel_1_seg_ids, sum(p1)::BIGINT AS vessel_1_point_count,
        k2 AS vessel_2_id, list_sort(list_distinct(list(s2))) AS vessel_2_seg_ids, sum(p2)::BIGINT AS vessel_2_point_count
    FROM ranked GROUP BY k1, k2, session),
final AS (
    SELECT md5('encounter|' || vessel_1_seg_ids[1] || '|' || vessel_2_seg_ids[1] || '|' || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS encounter_id, *
    FROM merged WHERE epoch_us(end_time) - epoch_us(start_time) >= 7200000000)"""


ENCOUNTER_COLUMNS = """encounter_id, start_time, end_time, mean_latitude, mean_longitude, median_distance_km,
    median_speed_knots, start_lat, start_lon, end_lat, end_lon, vessel_1_id, vessel_1_seg_ids,
    vessel_1_point_count, vessel_2_id, vessel_2_seg_ids, vessel_2_point_count"""

SCAN_POSITIONS = _fixes()

UNION_POSITION_FEEDS = f"{_fixes('positions', 'main:')} UNION ALL {_fixes('positions_alt', 'alt:')}"

UNION_SEGMENT_MAPS = """SELECT 'main:' || seg_id AS seg_id, vessel_id FROM segment_map
    UNION ALL SELECT 'alt:' || seg_id AS seg_id, vessel_id FROM segment_map_alt"""

FILTER_SSVID_WATCHLIST = f"""SELECT seg_id AS id, make_timestamp((epoch_us(timestamp) // 1000) * 1000) AS timestamp,
    lat, lon, speed, course FROM positions
    WHERE {_IN_RANGE} AND ssvid IN (SELECT ssvid FROM ssvid_watchlist WHERE ssvid IS NOT NULL)"""

DEDUPE_FIXES = f"WITH {CLEAN_CTES} SELECT id, timestamp, lat, lon, speed, course FROM dedup"

CLEAN_FIXES = f"WITH {CLEAN_CTES} SELECT id, timestamp, lat, lon, speed, course FROM clean"

CONVERT_EPOCH_RECORDS = f"""SELECT msg_id, seg_id AS id, (epoch_us(timestamp) // 1000) / 1000.0 AS epoch_s,
    make_timestamp((epoch_us(timestamp) // 1000) * 1000) AS back, lat, lon, speed, course
    FROM positions WHERE {_IN_RANGE}"""

RESAMPLE_TRACKS = f"WITH {CLEAN_CTES},\n{RESAMPLE_CTES}\nSELECT {_RESAMPLED_COLS} FROM resampled"
RESAMPLE_TRACKS_TRUE_COURSE = f"WITH {CLEAN_CTES},\n{_resample_ctes(true_course=True)}\nSELECT {_RESAMPLED_COLS} FROM resampled"
RESAMPLE_TRACKS_WRAP_LONGITUDE = f"WITH {CLEAN_CTES},\n{_resample_ctes(wrap=True)}\nSELECT {_RESAMPLED_COLS} FROM resampled"
INTERPOLATE_TRACKS = f"WITH {CLEAN_CTES},\n{_resample_ctes(before=False, after=False)}\nSELECT {_RESAMPLED_COLS} FROM resampled"
EXTRAPOLATE_TRACKS = (
    f"WITH {CLEAN_CTES},\n{_resample_ctes(interp=False, true_course=True)}\nSELECT {_RESAMPLED_COLS} FROM resampled"
)

DEAD_RECKON_POSITIONS = f"""WITH {CLEAN_CTES}
SELECT id, timestamp,
    lat + 600.0 * (cos(radians(degrees(course))) * (speed / 3600.0 / 60.0)) AS lat_ahead,
    {_wrap_lon('lon + 600.0 * (sin(radians(degrees(course))) * (speed / 3600.0 / 60.0) / greatest(cos(radians(lat)), 0.1))')} AS lon_ahead
FROM clean"""

CIRCULAR_MEAN_LONGITUDE = f"""WITH {CLEAN_CTES}
SELECT id, make_date(1970, 1, 1) + dayn::INTEGER AS day, avg(lat) AS mean_latitude,
    degrees(atan2(avg(sin(radians(lon))), avg(cos(radians(lon))))) AS mean_longitude
FROM clean GROUP BY id, dayn"""

EXACT_MEDIAN_SPEED = f"""WITH {CLEAN_CTES}
SELECT id, make_date(1970, 1, 1) + dayn::INTEGER AS day, count(*) AS n_fixes, median(speed) AS median_speed
FROM clean GROUP BY id, dayn"""

_NEXT = f"""nxt AS (SELECT *, lead(t) OVER w AS t1, lead(lat) OVER w AS lat1, lead(lon) OVER w AS lon1
    FROM clean WINDOW w AS (PARTITION BY id, dayn ORDER BY t))"""

WEIGHTED_MEAN_POSITION = f"""WITH {CLEAN_CTES}, {_NEXT},
wt AS (SELECT *, coalesce((t1 - t) / 1e6, 0.0) AS w FROM nxt),
agg AS (SELECT id, dayn, sum(w) AS total_seconds, sum(w * lat) / greatest(sum(w), 1) AS mean_latitude,
    sum(w * sin(radians(lon))) / greatest(sum(w), 1) AS s, sum(w * cos(radians(lon))) / greatest(sum(w), 1) AS c
    FROM wt GROUP BY id, dayn)
SELECT id, make_date(1970, 1, 1) + dayn::INTEGER AS day, total_seconds, mean_latitude,
    CASE WHEN s = 0 AND c = 0 THEN 0.0 ELSE degrees(atan2(s, c)) END AS mean_longitude FROM agg"""

TRACK_DISTANCE = f"""WITH {CLEAN_CTES}, {_NEXT}
SELECT id, make_date(1970, 1, 1) + dayn::INTEGER AS day,
    sum(coalesce({_hav('lat', 'lon', 'lat1', 'lon1')}, 0.0)) AS distance_km,
    (max(t) - min(t)) / 3.6e9 AS hours
FROM nxt GROUP BY id, dayn"""

TRACK_GAPS = f"""WITH {CLEAN_CTES}, {_NEXT}
SELECT id, timestamp AS gap_start, make_timestamp(t1) AS gap_end, (t1 - t) / 1e6 AS gap_seconds
FROM nxt WHERE t1 - t >= 3600000000"""

SEGMENT_DAY_COVERAGE = f"""WITH {CLEAN_CTES},\n{RESAMPLE_CTES},
msgs AS (SELECT id, epoch_us(timestamp) // {_DAY} AS dayn, count(*) AS n_messages FROM fixes GROUP BY ALL),
fx AS (SELECT id, dayn, count(*) AS n_fixes, min(timestamp) AS first_fix, max(timestamp) AS last_fix FROM clean GROUP BY ALL),
tk AS (SELECT id, dayn, count(*) AS n_ticks FROM resampled GROUP BY ALL)
SELECT m.id, make_date(1970, 1, 1) + m.dayn::INTEGER AS day, n_messages, coalesce(n_fixes, 0) AS n_fixes,
    coalesce(n_ticks, 0) AS n_ticks, first_fix, last_fix
FROM msgs m LEFT JOIN fx USING (id, dayn) LEFT JOIN tk USING (id, dayn)"""

_NEIGHBOUR_CHAIN = f"WITH {CLEAN_CTES},\n{RESAMPLE_CTES},\n{NEIGHBOUR_CTES}"

PROXIMITY_PAIRS = f"{_NEIGHBOUR_CHAIN}\nSELECT timestamp, id_1, id_2, distance_km FROM near"

NEAREST_NEIGHBORS = f"{_NEIGHBOUR_CHAIN}\nSELECT timestamp, id_1, rank::INTEGER AS rank, id_2, distance_km FROM nn"

NEIGHBOR_COUNTS = f"""{_NEIGHBOUR_CHAIN}
SELECT r.id, r.timestamp, coalesce(c.n, 0)::INTEGER AS neighbor_count
FROM resampled r LEFT JOIN (SELECT id_1, tick, count(*) AS n FROM nn GROUP BY ALL) c ON c.id_1 = r.id AND c.tick = r.tick"""

ADJACENCY_RUNS = f"""{_NEIGHBOUR_CHAIN},\n{RUN_CTES}
SELECT id_1, id_2, make_timestamp(min(tick)) AS run_start, make_timestamp(max(tick)) AS run_end, count(*) AS n_rows
FROM adj GROUP BY id_1, dayn, id_2, island"""

IMPLIED_SPEED = f"""{_NEIGHBOUR_CHAIN},\n{RUN_CTES}
SELECT id_1, id_2, timestamp, mps * 1.94384 AS implied_speed_knots FROM adj WHERE mps IS NOT NULL"""

RAW_ENCOUNTERS_FROM_ADJACENCY = f"""{_NEIGHBOUR_CHAIN},\n{RUN_CTES}
SELECT vessel_1_seg_id, vessel_2_seg_id, start_time, end_time, mean_latitude, mean_longitude, median_distance_km,
    median_speed_knots, vessel_1_point_count, vessel_2_point_count, start_lat, start_lon, end_lat, end_lon
FROM runs WHERE n_rows >= 2 AND epoch_us(end_time) - epoch_us(start_time) >= 3600000000"""

RAW_ENCOUNTER_IDS = f"{_RAW_CHAIN}\nSELECT vessel_1_seg_id, vessel_2_seg_id, start_time, encounter_id FROM raw"

CREATE_RAW_ENCOUNTERS = f"{_RAW_CHAIN}\nSELECT {RAW_COLUMNS} FROM raw"

SCAN_RAW_ENCOUNTERS = f"""{_RAW_CHAIN}
SELECT start_time, end_time, mean_latitude, mean_longitude, median_distance_km, median_speed_knots, start_lat,
    start_lon, end_lat, end_lon, vessel_1_seg_id, vessel_1_point_count, vessel_2_seg_id, vessel_2_point_count
FROM raw WHERE start_time >= TIMESTAMP '2024-03-02' AND start_time < TIMESTAMP '2024-03-04'"""

WRITE_RAW_PARTITIONED = f"{_RAW_CHAIN}\nSELECT {RAW_COLUMNS}, date_trunc('month', start_time)::DATE AS month FROM raw"

DAILY_ENCOUNTER_COUNTS = f"""{_RAW_CHAIN}
SELECT start_time::DATE AS day, count(*) AS n_raw,
    count(DISTINCT (least(vessel_1_seg_id, vessel_2_seg_id), greatest(vessel_1_seg_id, vessel_2_seg_id))) AS n_segment_pairs,
    avg((epoch_us(end_time) - epoch_us(start_time)) / 6e7) AS mean_minutes
FROM raw GROUP BY ALL"""

EXCLUDE_BAD_SEGMENTS = f"""{_RAW_CHAIN}
SELECT {RAW_COLUMNS} FROM raw
WHERE vessel_1_seg_id NOT IN (SELECT seg_id FROM bad_segments WHERE seg_id IS NOT NULL)
  AND vessel_2_seg_id NOT IN (SELECT seg_id FROM bad_segments WHERE seg_id IS NOT NULL)"""

GRIDCODE_RAW = f"""{_RAW_CHAIN}
SELECT encounter_id, printf('lon:%+07.2f_lat:%+07.2f', mean_longitude, mean_latitude) AS gridcode FROM raw"""

_MERGE_CHAIN = f"{_RAW_CHAIN},\n{_merge_ctes()}"

_RAW_VALUES = """start_time, end_time, mean_latitude, mean_longitude, median_distance_km, median_speed_knots,
    start_lat, start_lon, end_lat, end_lon, vessel_1_seg_id, vessel_1_point_count, vessel_2_seg_id, vessel_2_point_count"""

ATTACH_VESSEL_IDS = f"{_MERGE_CHAIN}\nSELECT {_RAW_VALUES}, vessel_1_id, vessel_2_id FROM mapped"

ATTACH_SPATIAL_MEASURES = f"""{_MERGE_CHAIN}
SELECT {_RAW_VALUES}, vessel_1_id, vessel_2_id, distance_from_shore_m, distance_from_port_m FROM measured"""

FILTER_PORT_SHORE = f"{_MERGE_CHAIN}\nSELECT {_RAW_VALUES}, vessel_1_id, vessel_2_id FROM kept"

NEAR_PORT_ENCOUNTERS = f"""{_MERGE_CHAIN}
SELECT vessel_1_id, vessel_2_id, vessel_1_seg_id, vessel_2_seg_id, start_time, end_time, distance_from_port_m,
    distance_from_shore_m,
    CASE WHEN distance_from_port_m < 10000 THEN 'port' WHEN distance_from_shore_m <= 0 THEN 'land' ELSE 'unknown' END AS reason
FROM measured
WHERE NOT coalesce(distance_from_port_m >= 10000 AND distance_from_shore_m > 0, false)"""

ORDER_VESSEL_PAIR = f"""{_MERGE_CHAIN}
SELECT start_time, end_time, k1 AS vessel_1_id, s1 AS vessel_1_seg_id, p1 AS vessel_1_point_count,
    k2 AS vessel_2_id, s2 AS vessel_2_seg_id, p2 AS vessel_2_point_count, swapped FROM sw"""

SESSIONIZE_ENCOUNTERS = f"""{_MERGE_CHAIN}
SELECT k1 AS vessel_1_id, k2 AS vessel_2_id, s1 AS vessel_1_seg_id, s2 AS vessel_2_seg_id, start_time, end_time,
    min(start_time) OVER s AS session_start, max(end_time) OVER s AS session_end
FROM sessions WINDOW s AS (PARTITION BY k1, k2, session)"""

_MERGED_VALUES = """start_time, end_time, mean_latitude, mean_longitude, median_distance_km, median_speed_knots,
    start_lat, start_lon, end_lat, end_lon, vessel_1_id, vessel_1_seg_ids, vessel_1_point_count, vessel_2_id,
    vessel_2_seg_ids, vessel_2_point_count"""

MERGE_RAW_INTERVALS = f"{_MERGE_CHAIN}\nSELECT {_MERGED_VALUES} FROM merged"

FILTER_MIN_DURATION = f"{_MERGE_CHAIN}\nSELECT {_MERGED_VALUES} FROM final"

MERGED_ENCOUNTER_IDS = f"{_MERGE_CHAIN}\nSELECT vessel_1_id, vessel_2_id, start_time, encounter_id FROM final"

MERGE_ENCOUNTERS = f"{_MERGE_CHAIN}\nSELECT {ENCOUNTER_COLUMNS} FROM final"

MERGE_ENCOUNTERS_NORMALIZED_GRIDCODE = f"{_RAW_CHAIN},\n{_merge_ctes(normalized=True)}\nSELECT {ENCOUNTER_COLUMNS} FROM final"

ENCOUNTERS_PER_VESSEL = f"""{_MERGE_CHAIN},
sides AS (
    SELECT DISTINCT vessel_1_id AS vessel_id, CASE WHEN vessel_2_id <> vessel_1_id THEN vessel_2_id END AS other,
        vessel_1_id, vessel_2_id, start_time, end_time FROM final
    UNION
    SELECT DISTINCT vessel_2_id, CASE WHEN vessel_2_id <> vessel_1_id THEN vessel_1_id END,
        vessel_1_id, vessel_2_id, start_time, end_time FROM final)
SELECT vessel_id, count(*) AS n_encounters, sum((epoch_us(end_time) - epoch_us(start_time)) / 3.6e9) AS total_hours,
    count(DISTINCT other) AS n_partners, min(start_time) AS first_start, max(end_time) AS last_end
FROM sides GROUP BY vessel_id"""

ENCOUNTER_DENSITY_GRID = f"""{_MERGE_CHAIN},
cells AS (SELECT *, floor(mean_latitude)::INTEGER AS cell_lat, floor(mean_longitude)::INTEGER AS cell_lon FROM final),
counts AS (SELECT cell_lat, cell_lon, count(*) AS n_encounters,
    sum((epoch_us(end_time) - epoch_us(start_time)) / 3.6e9) AS total_hours FROM cells GROUP BY ALL),
vessels AS (SELECT cell_lat, cell_lon, count(DISTINCT v) AS n_vessels FROM
    (SELECT cell_lat, cell_lon, vessel_1_id AS v FROM cells UNION ALL SELECT cell_lat, cell_lon, vessel_2_id FROM cells)
    GROUP BY ALL)
SELECT * FROM counts JOIN vessels USING (cell_lat, cell_lon)"""

VESSEL_PAIR_HISTORY = f"""{_MERGE_CHAIN}
SELECT vessel_1_id, vessel_2_id, count(*) AS n_encounters, min(start_time) AS first_start, max(end_time) AS last_end,
    sum((epoch_us(end_time) - epoch_us(start_time)) / 3.6e9) AS total_hours,
    max((epoch_us(end_time) - epoch_us(start_time)) / 3.6e9) AS longest_hours,
    length(list_distinct(flatten(list(list_concat(vessel_1_seg_ids, vessel_2_seg_ids))))) AS n_segments
FROM final GROUP BY vessel_1_id, vessel_2_id"""

ENCOUNTER_GAPS = f"""{_MERGE_CHAIN}
SELECT * FROM (
    SELECT vessel_1_id, vessel_2_id,
        lag(end_time) OVER (PARTITION BY vessel_1_id, vessel_2_id ORDER BY start_time, end_time) AS previous_end,
        start_time AS next_start
    FROM final)
WHERE previous_end IS NOT NULL"""

ENCOUNTER_GAPS_WITH_HOURS = f"""SELECT *, (epoch_us(next_start) - epoch_us(previous_end)) / 3.6e9 AS gap_hours
FROM ({ENCOUNTER_GAPS})"""

SELF_ENCOUNTERS = f"""{_MERGE_CHAIN}
SELECT encounter_id, vessel_1_id AS vessel_id, start_time, end_time, vessel_1_seg_ids, vessel_2_seg_ids
FROM final WHERE vessel_1_id = vessel_2_id"""

UNMAPPED_SEGMENT_ENCOUNTERS = f"""{_MERGE_CHAIN},
known AS (SELECT DISTINCT seg_id FROM segment_map WHERE vessel_id IS NOT NULL)
SELECT encounter_id, vessel_1_seg_id, vessel_2_seg_id, start_time,
    CASE WHEN k1.seg_id IS NULL AND k2.seg_id IS NULL THEN 'both' WHEN k1.seg_id IS NULL THEN 'vessel_1' ELSE 'vessel_2' END AS missing
FROM nobad LEFT JOIN known k1 ON k1.seg_id = vessel_1_seg_id LEFT JOIN known k2 ON k2.seg_id = vessel_2_seg_id
WHERE k1.seg_id IS NULL OR k2.seg_id IS NULL"""

QUARANTINE_BAD_POSITIONS = f"""SELECT DISTINCT msg_id, reason, seg_id, make_timestamp(epoch_us(timestamp)) AS timestamp FROM (
    SELECT msg_id, seg_id, timestamp, 'no_position' AS reason FROM positions WHERE lat IS NULL OR lon IS NULL
    UNION ALL SELECT msg_id, seg_id, timestamp, 'bad_coordinates' FROM positions
        WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
    UNION ALL SELECT msg_id, seg_id, timestamp, 'no_speed' FROM positions WHERE speed IS NULL
    UNION ALL SELECT msg_id, seg_id, timestamp, 'no_course' FROM positions WHERE course IS NULL AND speed > 0.35
    UNION ALL SELECT msg_id, seg_id, timestamp, 'outside_dates' FROM positions WHERE NOT ({_IN_RANGE}))"""


def _quality(table, feed):
    return f"""SELECT '{feed}' AS feed, (epoch_us(timestamp) // {_DAY}) AS dayn, count(*) AS n_rows,
        count(DISTINCT msg_id) AS n_messages, count(DISTINCT seg_id) AS n_segments,
        count(*) FILTER (WHERE speed IS NULL) AS n_null_speed, count(*) FILTER (WHERE course IS NULL) AS n_null_course,
        count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS n_null_position,
        count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(timestamp) > 3600000000) AS n_late,
        count(*) FILTER (WHERE shared) AS n_same_instant
    FROM (SELECT *, min(msg_id) OVER w <> max(msg_id) OVER w AS shared FROM {table}
          WHERE {_IN_RANGE} WINDOW w AS (PARTITION BY seg_id, timestamp))
    GROUP BY dayn"""


POSITION_QUALITY_REPORT = f"""SELECT feed, make_date(1970, 1, 1) + dayn::INTEGER AS day, n_rows, n_messages, n_segments,
    n_null_speed, n_null_course, n_null_position, n_late, n_same_instant
FROM ({_quality('positions', 'main')} UNION ALL {_quality('positions_alt', 'alt')})"""

DATES_TO_RERUN = f"""SELECT make_date(1970, 1, 1) + (epoch_us(timestamp) // {_DAY})::INTEGER AS day, count(*) AS n_late_rows,
    make_timestamp(min(epoch_us(ingest_time))) AS first_ingest, make_timestamp(max(epoch_us(ingest_time))) AS last_ingest
FROM positions
WHERE ingest_time >= TIMESTAMPTZ '2024-03-05 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-03-05 00:00:00+00' AND {_IN_RANGE}
GROUP BY ALL"""

THRESHOLD_LAND_MASK = "SELECT row, col, value > 0.5 AS land FROM elevation_cells"

SPARSIFY_LAND_MASK = """SELECT row, coalesce(list(col ORDER BY col) FILTER (WHERE flip), []::INTEGER[]) AS toggles FROM (
    SELECT row, col, (value > 0.5) <> coalesce(lag(value > 0.5) OVER (PARTITION BY row ORDER BY col), false) AS flip
    FROM elevation_cells) GROUP BY row"""

_DENSE = """WITH dims AS (SELECT max(row) + 1 AS n_lat, max(col) + 1 AS n_lon FROM elevation_cells),
pts AS (SELECT DISTINCT ON (msg_id) msg_id, lat, lon FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL),
cell AS (SELECT msg_id, floor((90.0 - lat) / (180.0 / n_lat))::BIGINT AS r, floor((lon + 180.0) / (360.0 / n_lon))::BIGINT AS c,
    n_lat, n_lon FROM pts, dims)
SELECT msg_id, CASE WHEN r BETWEEN 0 AND n_lat - 1 AND c BETWEEN 0 AND n_lon - 1 THEN e.value > 0.5 END AS on_land
FROM cell LEFT JOIN elevation_cells e ON e.row = cell.r AND e.col = cell.c"""

DENSE_MASK_LOOKUP = _DENSE
SPARSE_MASK_LOOKUP = _DENSE

_TWO_FEEDS = f"{_fixes('positions', 'main:')} UNION ALL {_fixes('positions_alt', 'alt:')}"
_TWO_MAPS = "(SELECT 'main:' || seg_id AS seg_id, vessel_id FROM segment_map UNION ALL SELECT 'alt:' || seg_id, vessel_id FROM segment_map_alt)"

CREATE_RAW_ENCOUNTERS_TWO_FEEDS = f"{_raw_chain(_TWO_FEEDS)}\nSELECT {RAW_COLUMNS} FROM raw"

MERGE_ENCOUNTERS_TWO_FEEDS = f"{_raw_chain(_TWO_FEEDS)},\n{_merge_ctes(segment_map=_TWO_MAPS)}\nSELECT {ENCOUNTER_COLUMNS} FROM final"

CREATE_RAW_ENCOUNTERS_WATCHLIST = f"{_raw_chain(FILTER_SSVID_WATCHLIST)}\nSELECT {RAW_COLUMNS} FROM raw"

_RERUN_DAYS = "start_time >= TIMESTAMP '2024-03-02' AND start_time < TIMESTAMP '2024-03-04'"
_EARLY = _fixes(extra="AND ingest_time < TIMESTAMPTZ '2024-03-05 00:00:00+00'")

REPLACE_RAW_DATE_RANGE = f"""SELECT * FROM ({_raw_chain(_EARLY)} SELECT {RAW_COLUMNS} FROM raw) WHERE NOT ({_RERUN_DAYS})
UNION ALL
SELECT * FROM ({_RAW_CHAIN} SELECT {RAW_COLUMNS} FROM raw) WHERE {_RERUN_DAYS}"""

SCAN_DATE_SHARDS = f"""WITH {CLEAN_CTES},\n{RESAMPLE_CTES}
SELECT {_RESAMPLED_COLS} FROM resampled
WHERE timestamp >= TIMESTAMP '2024-03-02' AND timestamp < TIMESTAMP '2024-03-04'"""

GRIDCODE_NORMALIZED = f"""{_RAW_CHAIN}
SELECT encounter_id, replace(replace(printf('lon:%+07.2f_lat:%+07.2f', mean_longitude,
    least(greatest(mean_latitude, -89.99), 89.99)), '-000.00', '+000.00'), '+180.00', '-180.00') AS gridcode
FROM raw"""

_FIX_STRUCT = "{'timestamp': timestamp, 'lat': lat, 'lon': lon, 'speed': speed, 'course': course}"

GROUP_TRACKS = f"""WITH {CLEAN_CTES}
SELECT id, make_date(1970, 1, 1) + dayn::INTEGER AS day, count(*) AS n_fixes,
    list({_FIX_STRUCT} ORDER BY timestamp) AS fixes
FROM clean GROUP BY id, dayn"""

GROUP_TRACKS_ALL_TIME = f"""WITH {CLEAN_CTES}
SELECT id, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS n_fixes,
    list({_FIX_STRUCT} ORDER BY timestamp) AS fixes
FROM clean GROUP BY id"""

ANNOTATE_ADJACENCY = f"""{_NEIGHBOUR_CHAIN},
lists AS (
    SELECT id_1, tick,
        list({{'id': id_2, 'timestamp': timestamp, 'lat': lat_2, 'lon': lon_2, 'speed': speed_2, 'point_density': pd_2}}
             ORDER BY rank) AS closest_neighbors,
        list(distance_km ORDER BY rank) AS closest_distances
    FROM nn GROUP BY id_1, tick)
SELECT r.id, r.timestamp, r.lat, r.lon, r.speed, r.point_density,
    coalesce(l.closest_neighbors, []) AS closest_neighbors, coalesce(l.closest_distances, []) AS closest_distances
FROM resampled r LEFT JOIN lists l ON l.id_1 = r.id AND l.tick = r.tick"""

ENCOUNTERS_ON_LAND = f"""{_MERGE_CHAIN},
dims AS (SELECT max(row) + 1 AS n_lat, max(col) + 1 AS n_lon FROM elevation_cells),
cell AS (SELECT encounter_id, floor((90.0 - mean_latitude) / (180.0 / n_lat))::BIGINT AS r,
    floor((mean_longitude + 180.0) / (360.0 / n_lon))::BIGINT AS c, n_lat, n_lon FROM final, dims)
SELECT encounter_id, e.value AS elevation_m, e.value > 0.5 AS on_land
FROM cell LEFT JOIN elevation_cells e ON e.row = cell.r AND e.col = cell.c
    AND r BETWEEN 0 AND n_lat - 1 AND c BETWEEN 0 AND n_lon - 1"""

LOAD_USABLE_POSITIONS = """SELECT DISTINCT feed, msg_id, seg_id, ssvid, make_timestamp(epoch_us(timestamp)) AS timestamp, lat, lon, speed, course,
    make_timestamp(epoch_us(ingest_time)) AS ingest_time
FROM (SELECT 'main' AS feed, * FROM positions UNION ALL BY NAME SELECT 'alt' AS feed, * FROM positions_alt)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND speed IS NOT NULL AND (course IS NOT NULL OR speed <= 0.35)
    AND timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00'"""

# Streaming: a row is late when the greatest event time among rows that arrived strictly
# earlier, minus two hours, has reached the end of the row's UTC day.
_SEEN = f"""(SELECT *, max(epoch_us(timestamp)) OVER (ORDER BY ingest_time
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS seen_us FROM positions)"""
_LATE = f"(seen_us IS NOT NULL AND seen_us - 7200000000 >= (epoch_us(timestamp) // {_DAY} + 1) * {_DAY})"
_ON_TIME = f"(SELECT * FROM {_SEEN} WHERE NOT {_LATE}) AS on_time"
_ON_TIME_FIXES = _fixes(_ON_TIME)

STREAMING_DEDUPE_POSITIONS = f"WITH {_clean_ctes(_ON_TIME_FIXES)} SELECT id, timestamp, lat, lon, speed, course FROM dedup"

STREAMING_RESAMPLE_TRACKS = f"WITH {_clean_ctes(_ON_TIME_FIXES)},\n{RESAMPLE_CTES}\nSELECT {_RESAMPLED_COLS} FROM resampled"

STREAMING_NEIGHBOR_COUNTS = f"""WITH {_clean_ctes(_ON_TIME_FIXES)},\n{RESAMPLE_CTES},\n{NEIGHBOUR_CTES}
SELECT r.id, r.timestamp, coalesce(c.n, 0)::INTEGER AS neighbor_count
FROM resampled r LEFT JOIN (SELECT id_1, tick, count(*) AS n FROM nn GROUP BY ALL) c ON c.id_1 = r.id AND c.tick = r.tick"""

STREAMING_RAW_ENCOUNTERS = f"{_raw_chain(_ON_TIME_FIXES)}\nSELECT {RAW_COLUMNS} FROM raw"

STREAMING_POSITION_QUARANTINE = f"""{QUARANTINE_BAD_POSITIONS}
UNION
SELECT DISTINCT msg_id, 'late' AS reason, seg_id, make_timestamp(epoch_us(timestamp)) AS timestamp FROM {_SEEN} WHERE {_LATE}"""

STREAMING_LATE_ROWS_BY_DAY = f"""SELECT make_date(1970, 1, 1) + (epoch_us(timestamp) // {_DAY})::INTEGER AS day, count(*) AS n_rows,
    count(*) FILTER (WHERE {_LATE}) AS n_late, count(DISTINCT seg_id) FILTER (WHERE {_LATE}) AS n_late_segments,
    make_timestamp(epoch_us(max(ingest_time) FILTER (WHERE {_LATE}))) AS last_late_ingest
FROM {_SEEN} WHERE timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY day"""

APPROX_NOTE = "approximate queries are checked by their error bounds, not by SQL"

# Each day's raw encounters see only what had arrived by the midnight that ends it.
_ON_TIME = _fixes(extra="AND ingest_time < date_trunc('day', timestamp) + INTERVAL 1 DAY")
NIGHTLY_ENCOUNTER_UPDATE = f"{_raw_chain(_ON_TIME)},\n{_merge_ctes()}\nSELECT {ENCOUNTER_COLUMNS} FROM final"

_FROM_MEASURES_ON = _merge_ctes()[_merge_ctes().index("measured AS"):]
HOT_PAIR_SESSIONS = f"""WITH mapped AS (
    SELECT r.*, m1.vessel_id AS vessel_1_id, m2.vessel_id AS vessel_2_id
    FROM raw_history r JOIN segment_map_history m1 ON r.vessel_1_seg_id = m1.seg_id JOIN segment_map_history m2 ON r.vessel_2_seg_id = m2.seg_id
    WHERE start_time::DATE >= coalesce(m1.valid_from, DATE '0001-01-01') AND start_time::DATE <= coalesce(m1.valid_to, DATE '9999-12-31')
      AND start_time::DATE >= coalesce(m2.valid_from, DATE '0001-01-01') AND start_time::DATE <= coalesce(m2.valid_to, DATE '9999-12-31')),
{_FROM_MEASURES_ON}
SELECT {ENCOUNTER_COLUMNS} FROM final"""

_FIRST_DAY = _fixes(extra="AND ingest_time < TIMESTAMPTZ '2024-03-02 00:00:00+00'")
_FIRST_BUILD = f"{_raw_chain(_FIRST_DAY)},\n{_merge_ctes()}"
MERGED_TABLE_CHANGES = f"""WITH older AS ({_FIRST_BUILD} SELECT * FROM final), newer AS ({_MERGE_CHAIN} SELECT * FROM final)
SELECT coalesce(o.vessel_1_id, n.vessel_1_id) AS vessel_1_id, coalesce(o.vessel_2_id, n.vessel_2_id) AS vessel_2_id,
    coalesce(o.start_time, n.start_time) AS start_time,
    CASE WHEN o.start_time IS NULL THEN 'added' WHEN n.start_time IS NULL THEN 'removed' ELSE 'changed' END AS change,
    o.end_time AS old_end_time, n.end_time AS new_end_time
FROM older o FULL JOIN newer n ON o.vessel_1_id = n.vessel_1_id AND o.vessel_2_id = n.vessel_2_id AND o.start_time = n.start_time
WHERE o.start_time IS NULL OR n.start_time IS NULL OR o.end_time <> n.end_time OR o.encounter_id <> n.encounter_id
    OR o.vessel_1_seg_ids <> n.vessel_1_seg_ids OR o.vessel_2_seg_ids <> n.vessel_2_seg_ids
    OR o.vessel_1_point_count <> n.vessel_1_point_count OR o.vessel_2_point_count <> n.vessel_2_point_count"""

ENCOUNTER_TRACKS = f"""{_MERGE_CHAIN},
sides AS (
    SELECT *, 1 AS side, unnest(vessel_1_seg_ids) AS seg_id FROM final
    UNION ALL SELECT *, 2, unnest(vessel_2_seg_ids) FROM final)
SELECT encounter_id, vessel_1_id, vessel_2_id, start_time, side, seg_id, r.timestamp, lat, lon, speed, point_density
FROM sides JOIN resampled r ON r.id = seg_id AND r.timestamp BETWEEN start_time AND end_time"""

LISTED_VESSEL_ENCOUNTERS = f"""{_MERGE_CHAIN},
listed AS (SELECT DISTINCT seg_id, list_name FROM segment_map JOIN ssvid_watchlist USING (ssvid)),
lists AS (SELECT DISTINCT list_name FROM listed),
sides AS (SELECT list_name, f.*,
    EXISTS (SELECT 1 FROM listed l WHERE l.list_name = s.list_name AND list_contains(vessel_1_seg_ids, l.seg_id)) AS one,
    EXISTS (SELECT 1 FROM listed l WHERE l.list_name = s.list_name AND list_contains(vessel_2_seg_ids, l.seg_id)) AS two
    FROM final f CROSS JOIN lists s)
SELECT list_name, vessel_1_id AS listed_vessel_id, vessel_2_id AS other_vessel_id, start_time, end_time, encounter_id, two AS other_listed
FROM sides WHERE one AND vessel_1_id <> vessel_2_id
UNION ALL SELECT list_name, vessel_2_id, vessel_1_id, start_time, end_time, encounter_id, one FROM sides WHERE two AND vessel_1_id <> vessel_2_id
UNION ALL SELECT list_name, vessel_1_id, vessel_2_id, start_time, end_time, encounter_id, one AND two
FROM sides WHERE (one OR two) AND vessel_1_id = vessel_2_id"""

ORACLES: dict[str, str] = {
    "nightly_encounter_update": NIGHTLY_ENCOUNTER_UPDATE,
    "hot_pair_sessions": HOT_PAIR_SESSIONS,
    "merged_table_changes": MERGED_TABLE_CHANGES,
    "encounter_tracks": ENCOUNTER_TRACKS,
    "listed_vessel_encounters": LISTED_VESSEL_ENCOUNTERS,
    "scan_positions": SCAN_POSITIONS,
    "union_position_feeds": UNION_POSITION_FEEDS,
    "union_segment_maps": UNION_SEGMENT_MAPS,
    "filter_ssvid_watchlist": FILTER_SSVID_WATCHLIST,
    "dedupe_fixes": DEDUPE_FIXES,
    "drop_unusable_fixes": CLEAN_FIXES,
    "clean_fixes": CLEAN_FIXES,
    "convert_epoch_records": CONVERT_EPOCH_RECORDS,
    "interpolate_tracks": INTERPOLATE_TRACKS,
    "extrapolate_tracks": EXTRAPOLATE_TRACKS,
    "resample_tracks": RESAMPLE_TRACKS,
    "resample_tracks_true_course": RESAMPLE_TRACKS_TRUE_COURSE,
    "resample_tracks_wrap_longitude": RESAMPLE_TRACKS_WRAP_LONGITUDE,
    "dead_reckon_positions": DEAD_RECKON_POSITIONS,
    "circular_mean_longitude": CIRCULAR_MEAN_LONGITUDE,
    "weighted_mean_position": WEIGHTED_MEAN_POSITION,
    "exact_median_speed": EXACT_MEDIAN_SPEED,
    "track_distance": TRACK_DISTANCE,
    "track_gaps": TRACK_GAPS,
    "segment_day_coverage": SEGMENT_DAY_COVERAGE,
    "proximity_pairs": PROXIMITY_PAIRS,
    "nearest_neighbors": NEAREST_NEIGHBORS,
    "neighbor_counts": NEIGHBOR_COUNTS,
    "adjacency_runs": ADJACENCY_RUNS,
    "implied_speed": IMPLIED_SPEED,
    "raw_encounters_from_adjacency": RAW_ENCOUNTERS_FROM_ADJACENCY,
    "raw_encounter_ids": RAW_ENCOUNTER_IDS,
    "validate_raw_encounters": CREATE_RAW_ENCOUNTERS,
    "create_raw_encounters": CREATE_RAW_ENCOUNTERS,
    "resume_raw_backfill": CREATE_RAW_ENCOUNTERS,
    "write_raw_partitioned": WRITE_RAW_PARTITIONED,
    "scan_raw_encounters": SCAN_RAW_ENCOUNTERS,
    "daily_encounter_counts": DAILY_ENCOUNTER_COUNTS,
    "exclude_bad_segments": EXCLUDE_BAD_SEGMENTS,
    "attach_vessel_ids": ATTACH_VESSEL_IDS,
    "gridcode_raw": GRIDCODE_RAW,
    "attach_spatial_measures": ATTACH_SPATIAL_MEASURES,
    "filter_port_shore": FILTER_PORT_SHORE,
    "near_port_encounters": NEAR_PORT_ENCOUNTERS,
    "order_vessel_pair": ORDER_VESSEL_PAIR,
    "sessionize_encounters": SESSIONIZE_ENCOUNTERS,
    "merge_raw_intervals": MERGE_RAW_INTERVALS,
    "filter_min_duration": FILTER_MIN_DURATION,
    "merged_encounter_ids": MERGED_ENCOUNTER_IDS,
    "merge_encounters": MERGE_ENCOUNTERS,
    "encounters_end_to_end": MERGE_ENCOUNTERS,
    "merge_encounters_normalized_gridcode": MERGE_ENCOUNTERS_NORMALIZED_GRIDCODE,
    "encounters_per_vessel": ENCOUNTERS_PER_VESSEL,
    "encounter_density_grid": ENCOUNTER_DENSITY_GRID,
    "vessel_pair_history": VESSEL_PAIR_HISTORY,
    "self_encounters": SELF_ENCOUNTERS,
    "encounter_gaps": ENCOUNTER_GAPS_WITH_HOURS,
    "unmapped_segment_encounters": UNMAPPED_SEGMENT_ENCOUNTERS,
    "quarantine_bad_positions": QUARANTINE_BAD_POSITIONS,
    "position_quality_report": POSITION_QUALITY_REPORT,
    "dates_to_rerun": DATES_TO_RERUN,
    "threshold_land_mask": THRESHOLD_LAND_MASK,
    "sparsify_land_mask": SPARSIFY_LAND_MASK,
    "dense_mask_lookup": DENSE_MASK_LOOKUP,
    "sparse_mask_lookup": SPARSE_MASK_LOOKUP,
    "create_raw_encounters_two_feeds": CREATE_RAW_ENCOUNTERS_TWO_FEEDS,
    "merge_encounters_two_feeds": MERGE_ENCOUNTERS_TWO_FEEDS,
    "create_raw_encounters_watchlist": CREATE_RAW_ENCOUNTERS_WATCHLIST,
    "replace_raw_date_range": REPLACE_RAW_DATE_RANGE,
    "scan_date_shards": SCAN_DATE_SHARDS,
    "gridcode_normalized": GRIDCODE_NORMALIZED,
    "group_tracks": GROUP_TRACKS,
    "group_tracks_all_time": GROUP_TRACKS_ALL_TIME,
    "annotate_adjacency": ANNOTATE_ADJACENCY,
    "encounters_on_land": ENCOUNTERS_ON_LAND,
    "load_usable_positions": LOAD_USABLE_POSITIONS,
}
ORACLES = {k: v for k, v in ORACLES.items() if v}
