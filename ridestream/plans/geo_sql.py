"""DuckDB statements of the GPS jobs, over views ``geo_records`` and ``lifecycle_records``.

They restate in plain SQL what the Spark jobs compute from the GPS topic:
permissive parsing, verdicts, clean points, repeatable alerts, per-trip and
per-driver analytics, grid cells and feed monitoring. Tests compare the jobs
with these statements.
"""

from __future__ import annotations

from ridestream.plans.lifecycle_sql import PARSED_CTES as LIFECYCLE_CTES
from ridestream.plans.sql_parts import double, event_time, payload, text

ZERO_TRIP = "'00000000-0000-0000-0000-000000000000'"
GEO_COLUMNS = "event_id, timestamp_utc, trip_id, user_id, driver_id, lat, lon, status, schema_version, kafka_ts"
POINT_COLUMNS = "event_id, trip_id, user_id, driver_id, event_ts, lat, lon, status, schema_version, kafka_ts"

_FIELDS = ",\n    ".join(
    [f"{text('$.' + f)} AS {f}" for f in ("event_id", "timestamp_utc", "trip_id", "user_id", "driver_id")]
    + [f"{double('$.lat')} AS lat", f"{double('$.lon')} AS lon"]
    + [f"{text('$.' + f)} AS {f}" for f in ("status", "schema_version")]
)


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return f"(2 * 6371.0088 * asin(CASE WHEN sqrt({a}) > 1.0 THEN 1.0 ELSE sqrt({a}) END))"


GEO_CTES = f"""
graw AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value, {payload()} AS s
  FROM geo_records
), gobjs AS (
  SELECT *, coalesce(json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false) AS is_obj FROM graw
), gobjs_js AS (
  SELECT *, CASE WHEN is_obj THEN s END AS js FROM gobjs
), gparsed AS (
  SELECT topic, "partition", "offset", ts, value, is_obj, js,
    {_FIELDS},
    ts AS kafka_ts
  FROM gobjs_js
), gtimed AS (
  SELECT *, {event_time('timestamp_utc')} AS event_ts FROM gparsed
), gchecked AS (
  SELECT *, CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
      WHEN NOT is_obj THEN 'bad_json'
      WHEN event_id IS NULL OR regexp_matches(event_id, '^\\s*$') THEN 'missing_id'
      WHEN trip_id IS NULL OR regexp_matches(trip_id, '^\\s*$') THEN 'missing_trip'
      WHEN event_ts IS NULL THEN 'bad_time'
      WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR NOT (lat BETWEEN -90 AND 90)
        OR NOT (lon BETWEEN -180 AND 180) OR (lat = 0 AND lon = 0) THEN 'bad_coordinates'
    END AS failure
  FROM gtimed
), gverdicts AS (
  SELECT *, failure AS reason FROM gchecked WHERE failure IS NOT NULL
  UNION ALL
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY event_id ORDER BY ts, "partition", "offset") = 1 THEN 'ok' ELSE 'duplicate' END
  FROM gchecked WHERE failure IS NULL
), points AS (
  SELECT event_id, trip_id, user_id, driver_id, event_ts, lat, lon, upper(trim(status)) AS status, schema_version,
         kafka_ts, timestamp_utc
  FROM gverdicts WHERE reason = 'ok'
), real_points AS (
  SELECT * FROM points WHERE trip_id <> {ZERO_TRIP}
), steps AS (
  SELECT *,
    lag(event_id) OVER w AS prev_event_id, lag(event_ts) OVER w AS prev_event_ts,
    lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon, lag(status) OVER w AS prev_status,
    row_number() OVER w AS seq
  FROM real_points WINDOW w AS (PARTITION BY trip_id ORDER BY event_ts, event_id)
), steps2 AS (
  SELECT *, {_haversine('prev_lat', 'prev_lon', 'lat', 'lon')} AS step_km,
    (epoch_us(event_ts) - epoch_us(prev_event_ts)) / 1e6 AS step_s
  FROM steps
)"""


def _geo(body: str) -> str:
    return f"WITH {GEO_CTES}\n{body}"


def _both(body: str) -> str:
    return f"WITH {LIFECYCLE_CTES}, {GEO_CTES}\n{body}"


GEO_EVENTS_SQL = _geo(f"SELECT {GEO_COLUMNS} FROM gparsed")
GEO_EVENTS_LAKE_SQL = _geo(f"SELECT {GEO_COLUMNS}, CAST(event_ts AS DATE) AS event_date FROM gtimed")
GEO_ARCHIVE_EXACTLY_ONCE_SQL = _geo(
    f"""SELECT {GEO_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts, "partition", "offset") AS rn
  FROM gparsed WHERE event_id IS NOT NULL) WHERE rn = 1"""
)
GEO_RECORD_VALIDATION_SQL = _geo('SELECT topic, "partition", "offset", event_id, reason FROM gverdicts')
GEO_CLEAN_POINTS_SQL = _geo(f"SELECT {POINT_COLUMNS} FROM points")

_SCORE = "CAST(CAST('0x' || substr(md5('42:' || event_id), 1, 13) AS BIGINT) AS DOUBLE) / 4503599627370496"
REPEATABLE_ALERTS_SQL = _geo(
    f"""SELECT event_id AS source_event_id, timestamp_utc AS source_timestamp_utc, trip_id, user_id, driver_id, lat, lon,
  status, '1.0' AS schema_version, kafka_ts, risk_score,
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS event_id,
  '2026-01-01 00:00:00' AS alert_timestamp_utc, true AS risk_alert, 'random_zone_risk_10pct' AS reason
FROM (SELECT *, {_SCORE} AS risk_score, md5('alert:' || event_id) AS h FROM gparsed WHERE event_id IS NOT NULL)
WHERE risk_score < 0.10"""
)
ALERT_RATE_PER_TRIP_SQL = _geo(
    f"""SELECT trip_id, count(*) AS records,
  count(*) FILTER (WHERE event_id IS NOT NULL AND {_SCORE} < 0.10) AS alerts,
  count(*) FILTER (WHERE event_id IS NOT NULL AND {_SCORE} < 0.10) / count(*) AS alert_share
FROM gparsed WHERE trip_id IS NOT NULL AND trip_id <> {ZERO_TRIP} GROUP BY trip_id"""
)
TRIP_DISTANCE_SQL = _geo(
    """SELECT trip_id, count(*) AS n_points, coalesce(sum(step_km), 0.0) AS distance_km,
  coalesce(sum(step_km) FILTER (WHERE status = 'TO_PICKUP' AND prev_status = 'TO_PICKUP'), 0.0) AS pickup_km,
  coalesce(sum(step_km) FILTER (WHERE status = 'PROGRESS' AND prev_status = 'PROGRESS'), 0.0) AS ride_km,
  (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_s
FROM steps2 GROUP BY trip_id"""
)
SPEED_ANOMALY_POINTS_SQL = _geo(
    """SELECT event_id, trip_id, event_ts, prev_event_id, CASE WHEN step_s > 0 THEN step_km / step_s * 3600.0 END AS speed_kmh
FROM steps2
WHERE prev_event_id IS NOT NULL AND ((step_s > 0 AND step_km / step_s * 3600.0 > 200) OR (step_s = 0 AND step_km > 0))"""
)
TRIP_GAP_SEGMENTS_SQL = _geo(
    """SELECT trip_id, CAST(segment_no AS INTEGER) AS segment_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS points
FROM (SELECT *, sum(CASE WHEN step_s IS NULL OR step_s > 60 THEN 1 ELSE 0 END)
        OVER (PARTITION BY trip_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS segment_no FROM steps2)
GROUP BY trip_id, segment_no"""
)
DRIVER_LATEST_LOCATION_SQL = _geo(
    """SELECT driver_id, arg_max(event_ts, (event_ts, event_id)) AS event_ts, arg_max(lat, (event_ts, event_id)) AS lat,
  arg_max(lon, (event_ts, event_id)) AS lon, arg_max_null(trip_id, (event_ts, event_id)) AS trip_id,
  arg_max_null(status, (event_ts, event_id)) AS status
FROM points WHERE driver_id IS NOT NULL GROUP BY driver_id"""
)
DRIVER_SHIFT_SESSIONS_SQL = _geo(
    f"""SELECT driver_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS points,
  count(DISTINCT CASE WHEN trip_id <> {ZERO_TRIP} THEN trip_id END) AS trips
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY driver_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM (SELECT *, lag(event_ts) OVER (PARTITION BY driver_id ORDER BY event_ts, event_id) AS prev
        FROM points WHERE driver_id IS NOT NULL))
GROUP BY driver_id, session"""
)
TOP_DRIVERS_BY_POINTS_SQL = _geo(
    """SELECT activity_date, CAST(rank AS INTEGER) AS rank, driver_id, points FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_date ORDER BY points DESC, driver_id) AS rank FROM (
    SELECT CAST(event_ts AS DATE) AS activity_date, driver_id, count(*) AS points
    FROM points WHERE driver_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""
)
GRID_HEATMAP_HOURLY_SQL = _geo(
    """SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
  date_trunc('hour', event_ts) AS hour, count(*) AS points, count(DISTINCT driver_id) AS drivers
FROM points GROUP BY ALL"""
)
TOP_HOT_CELLS_SQL = _geo(
    """SELECT CAST(row_number() OVER (ORDER BY trips DESC, cell_lat, cell_lon) AS INTEGER) AS rank, cell_lat, cell_lon, trips, points
FROM (SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
        count(DISTINCT trip_id) AS trips, count(*) AS points FROM real_points GROUP BY ALL)
ORDER BY rank LIMIT 20"""
)
EVENT_TIME_NORMALIZE_SQL = _both(
    """SELECT topic, "partition", "offset", timestamp_utc, event_ts,
  (epoch_us(ts) - epoch_us(event_ts)) / 1e6 AS lateness_s FROM gtimed
UNION ALL
SELECT topic, "partition", "offset", timestamp_utc, event_ts,
  (epoch_us(ts) - epoch_us(event_ts)) / 1e6 AS lateness_s FROM timed"""
)
LATE_ARRIVAL_REPORT_SQL = _both(
    """SELECT topic, date_trunc('hour', event_ts) AS event_hour, count(*) AS records,
  count(*) FILTER (WHERE lateness_s > 60) AS late_records, max(lateness_s) AS max_lateness_s
FROM (SELECT topic, event_ts, (epoch_us(ts) - epoch_us(event_ts)) / 1e6 AS lateness_s FROM gtimed
      UNION ALL SELECT topic, event_ts, (epoch_us(ts) - epoch_us(event_ts)) / 1e6 FROM timed)
WHERE event_ts IS NOT NULL GROUP BY ALL"""
)
BAD_RECORD_SUMMARY_SQL = _both(
    """SELECT topic, "partition", reason, count(*) AS records
FROM (SELECT topic, "partition", reason FROM gverdicts UNION ALL SELECT topic, "partition", reason FROM verdicts)
GROUP BY ALL"""
)
PARTITION_THROUGHPUT_SQL = _both(
    """SELECT topic, "partition", date_trunc('minute', ts) AS minute, count(*) AS records,
  CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS payload_bytes,
  count(*) FILTER (WHERE failure IS NOT NULL) AS bad_records,
  max((epoch_us(ts) - epoch_us(event_ts)) / 1e6) AS max_lateness_s
FROM (SELECT topic, "partition", ts, value, failure, event_ts FROM gchecked
      UNION ALL SELECT topic, "partition", ts, value, failure, event_ts FROM checked)
GROUP BY ALL"""
)
DUPLICATE_DELIVERY_REPORT_SQL = _both(
    """SELECT topic, event_id, count(*) AS copies, count(DISTINCT value) AS distinct_payloads,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT topic, event_id, value, ts FROM gparsed UNION ALL SELECT topic, event_id, value, ts FROM parsed)
WHERE event_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
)
ORPHAN_TRIPS_SQL = _both(
    """SELECT coalesce(g.trip_id, l.trip_id) AS trip_id,
  CASE WHEN l.trip_id IS NULL THEN 'gps_only' ELSE 'lifecycle_only' END AS side,
  coalesce(g.n, l.n) AS rows
FROM (SELECT trip_id, count(*) AS n FROM real_points GROUP BY trip_id) g
FULL OUTER JOIN (SELECT trip_id, count(*) AS n FROM clean GROUP BY trip_id) l ON g.trip_id = l.trip_id
WHERE g.trip_id IS NULL OR l.trip_id IS NULL"""
)
GPS_OUTSIDE_TRIP_WINDOW_SQL = _both(
    """SELECT * FROM (
  SELECT p.event_id, p.trip_id, p.event_ts,
    CASE WHEN t.accepted_ts IS NULL THEN 'no_window' WHEN p.event_ts < t.accepted_ts THEN 'before'
         WHEN coalesce(t.completed_ts, t.cancelled_ts) IS NOT NULL AND p.event_ts > coalesce(t.completed_ts, t.cancelled_ts) THEN 'after'
    END AS side
  FROM real_points p JOIN trips t ON p.trip_id = t.trip_id)
WHERE side IS NOT NULL"""
)
DRIVER_DAILY_ACTIVITY_SQL = _both(
    f"""SELECT coalesce(p.driver_id, c.driver_id) AS driver_id, coalesce(p.d, c.d) AS activity_date,
  coalesce(p.points, 0) AS points, coalesce(p.trips, 0) AS trips, p.first_ts, p.last_ts,
  coalesce(c.completed_trips, 0) AS completed_trips
FROM (SELECT driver_id, CAST(event_ts AS DATE) AS d, count(*) AS points,
        count(DISTINCT CASE WHEN trip_id <> {ZERO_TRIP} THEN trip_id END) AS trips,
        min(event_ts) AS first_ts, max(event_ts) AS last_ts
      FROM points WHERE driver_id IS NOT NULL GROUP BY ALL) p
FULL OUTER JOIN (SELECT driver_id, CAST(completed_ts AS DATE) AS d, count(*) AS completed_trips
      FROM trips WHERE driver_id IS NOT NULL AND completed_ts IS NOT NULL GROUP BY ALL) c
  ON p.driver_id = c.driver_id AND p.d = c.d"""
)
ROUTE_DETOUR_RATIO_SQL = _both(
    f"""SELECT d.trip_id, r.straight_km, d.ride_km, CASE WHEN r.straight_km <> 0 THEN d.ride_km / r.straight_km END AS detour_ratio
FROM (SELECT trip_id, coalesce(sum(step_km) FILTER (WHERE status = 'PROGRESS' AND prev_status = 'PROGRESS'), 0.0) AS ride_km
      FROM steps2 GROUP BY trip_id) d
JOIN (SELECT trip_id, {_haversine('o_lat', 'o_lon', 'd_lat', 'd_lon')} AS straight_km FROM (
        SELECT trip_id, arg_min_null(origin_lat, (event_ts, event_id)) AS o_lat, arg_min_null(origin_lon, (event_ts, event_id)) AS o_lon,
          arg_min_null(destination_lat, (event_ts, event_id)) AS d_lat, arg_min_null(destination_lon, (event_ts, event_id)) AS d_lon
        FROM clean WHERE event_type = 'REQUESTED' GROUP BY trip_id)
      WHERE o_lat IS NOT NULL AND o_lon IS NOT NULL AND d_lat IS NOT NULL AND d_lon IS NOT NULL) r
ON d.trip_id = r.trip_id"""
)
ALERT_TRIP_ENRICHMENT_SQL = _both(
    f"""SELECT a.event_id, a.source_event_id, a.trip_id, a.risk_score, t.city, t.ride_type, t.driver_id, t.final_state,
  CASE WHEN a.src_ts BETWEEN t.started_ts AND t.completed_ts THEN true
       WHEN t.started_ts IS NOT NULL AND t.completed_ts IS NOT NULL AND a.src_ts IS NOT NULL THEN false END AS in_ride
FROM (SELECT md5('alert:' || event_id) AS h, event_id AS source_event_id, trip_id, {_SCORE} AS risk_score,
        event_ts AS src_ts,
        substr(md5('alert:' || event_id), 1, 8) || '-' || substr(md5('alert:' || event_id), 9, 4) || '-' ||
        substr(md5('alert:' || event_id), 13, 4) || '-' || substr(md5('alert:' || event_id), 17, 4) || '-' ||
        substr(md5('alert:' || event_id), 21, 12) AS event_id
      FROM gtimed WHERE event_id IS NOT NULL AND {_SCORE} < 0.10) a
LEFT JOIN trips t ON a.trip_id = t.trip_id AND a.trip_id <> {ZERO_TRIP}"""
)
SCHEMA_VERSION_DRIFT_SQL = _both(
    """SELECT topic, schema_version, count(*) AS records, list_sort(list_distinct(flatten(list(extra)))) AS extra_fields
FROM (
  SELECT topic, schema_version, list_filter(json_keys(js), lambda k: NOT list_contains(
    ['event_id', 'timestamp_utc', 'trip_id', 'user_id', 'driver_id', 'lat', 'lon', 'status', 'schema_version'], k)) AS extra
  FROM gparsed WHERE is_obj
  UNION ALL
  SELECT topic, schema_version, list_filter(json_keys(js), lambda k: NOT list_contains(
    ['event_id', 'event_type', 'timestamp_utc', 'trip_id', 'user_id', 'driver_id', 'ride_type', 'status', 'origin',
     'destination', 'estimated_price', 'currency', 'schema_version'], k)) AS extra
  FROM (SELECT p.*, o.js FROM parsed p JOIN objs_js o USING (topic, "partition", "offset")) WHERE is_obj
) GROUP BY ALL"""
)

# ---- zones ----------------------------------------------------------------------------

ZONE_CTES = """
zraw AS (
  SELECT DISTINCT * FROM risk_zones
), zring AS (
  SELECT *, CASE WHEN len(polygon) >= 2 AND polygon[1] = polygon[len(polygon)] THEN polygon[1:len(polygon) - 1]
                 ELSE polygon END AS ring
  FROM zraw
), zones AS (
  SELECT zone_id, city, trim(zone_name) AS zone_name, category, risk_level, CAST(len(ring) AS INTEGER) AS vertices, ring,
    timezone('UTC', active_from) AS active_from, timezone('UTC', active_to) AS active_to,
    list_min(list_transform(ring, lambda v: v.lat)) AS lat0, list_max(list_transform(ring, lambda v: v.lat)) AS lat1,
    list_min(list_transform(ring, lambda v: v.lon)) AS lon0, list_max(list_transform(ring, lambda v: v.lon)) AS lon1
  FROM zring WHERE polygon IS NOT NULL AND len(list_distinct(ring)) >= 3
), hits AS (
  SELECT p.event_id, z.zone_id, p.trip_id, p.driver_id, p.event_ts, p.lat, p.lon, z.risk_level, p.user_id, p.timestamp_utc
  FROM points p JOIN zones z
    ON p.lat BETWEEN z.lat0 AND z.lat1 AND p.lon BETWEEN z.lon0 AND z.lon1
   AND z.active_from <= p.event_ts AND (z.active_to IS NULL OR p.event_ts < z.active_to)
  WHERE len(list_filter(range(1, len(z.ring) + 1), lambda i:
      (z.ring[i].lat > p.lat) <> (z.ring[CASE WHEN i = 1 THEN len(z.ring) ELSE i - 1 END].lat > p.lat)
      AND p.lon < (z.ring[CASE WHEN i = 1 THEN len(z.ring) ELSE i - 1 END].lon - z.ring[i].lon) * (p.lat - z.ring[i].lat)
                  / (z.ring[CASE WHEN i = 1 THEN len(z.ring) ELSE i - 1 END].lat - z.ring[i].lat) + z.ring[i].lon)) % 2 = 1
), visits AS (
  SELECT trip_id, zone_id, min(event_ts) AS enter_ts, max(event_ts) AS exit_ts, count(*) AS points
  FROM (SELECT h.trip_id, h.zone_id, h.event_ts, s.seq - row_number() OVER (PARTITION BY h.trip_id, h.zone_id ORDER BY s.seq) AS grp
        FROM hits h JOIN steps s ON h.event_id = s.event_id)
  GROUP BY trip_id, zone_id, grp
)"""


def _zones(body: str) -> str:
    return f"WITH {GEO_CTES}, {ZONE_CTES}\n{body}"


RISK_ZONE_REGISTRY_CLEAN_SQL = (
    f"WITH {ZONE_CTES.split('), hits AS (')[0]})\n"
    "SELECT zone_id, city, zone_name, category, risk_level, vertices, ring, active_from, active_to FROM zones"
)
GEOFENCE_HITS_SQL = _zones("SELECT event_id, zone_id, trip_id, driver_id, event_ts, lat, lon, risk_level FROM hits")
ZONE_ENTRY_EXIT_SQL = _zones("SELECT trip_id, zone_id, enter_ts, exit_ts, points FROM visits")
ZONE_DWELL_TIME_SQL = _zones(
    """SELECT zone_id, CAST(enter_ts AS DATE) AS visit_date, count(*) AS visits, count(DISTINCT trip_id) AS trips,
  sum((epoch_us(exit_ts) - epoch_us(enter_ts)) / 1e6) AS dwell_s
FROM visits GROUP BY ALL"""
)
ZONE_EXPOSURE_BY_DRIVER_SQL = _zones(
    """SELECT driver_id, CAST(event_ts AS DATE) AS activity_date, count(DISTINCT event_id) AS points_in_zones,
  count(DISTINCT zone_id) AS zones, max(risk_level) AS max_risk_level
FROM hits WHERE driver_id IS NOT NULL GROUP BY ALL"""
)
GEOFENCE_ALERTS_SQL = _zones(
    """SELECT trip_id AS key,
  substr(md5('alert:' || event_id), 1, 8) || '-' || substr(md5('alert:' || event_id), 9, 4) || '-' ||
  substr(md5('alert:' || event_id), 13, 4) || '-' || substr(md5('alert:' || event_id), 17, 4) || '-' ||
  substr(md5('alert:' || event_id), 21, 12) AS event_id,
  event_id AS source_event_id, timestamp_utc AS source_timestamp_utc, trip_id, user_id, driver_id, lat, lon,
  true AS risk_alert, 'zone:' || CAST(zone_id AS VARCHAR) AS reason, zone_id, '1.0' AS schema_version
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY coalesce(risk_level, -2147483648) DESC, zone_id) AS rn FROM hits)
WHERE rn = 1"""
)

POINTS_PER_MINUTE_SQL = _geo(
    """SELECT date_trunc('minute', event_ts) AS window_start, date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
  status, count(*) AS points, count(DISTINCT driver_id) AS drivers
FROM points GROUP BY ALL"""
)

GEO_LIFECYCLE_JOIN_SQL = _both(
    """SELECT p.event_id, p.trip_id, p.event_ts, r.event_ts AS requested_ts, r.city, upper(trim(r.ride_type)) AS ride_type
FROM real_points p JOIN clean r
  ON p.trip_id = r.trip_id AND r.event_type = 'REQUESTED'
 AND p.event_ts >= r.event_ts AND p.event_ts <= r.event_ts + INTERVAL 4 HOURS"""
)
TRIP_GPS_TRACE_SQL = _geo(
    """SELECT trip_id, count(*) AS n_points, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
  list({'event_ts': event_ts, 'lat': lat, 'lon': lon, 'status': status} ORDER BY event_ts, event_id) AS points
FROM real_points GROUP BY trip_id"""
)
TOPIC_RECORDS_SQL = """SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM geo_records
UNION ALL
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM lifecycle_records"""

TOPIC_SECOND_HALF_SQL = """SELECT * EXCLUDE (rn, n) FROM (
  SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType",
    row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rn, count(*) OVER (PARTITION BY "partition") AS n
  FROM geo_records)
WHERE rn > n // 2"""
NEAREST_FREE_DRIVERS_SQL = _both(
    f"""SELECT event_id, CAST(rank AS INTEGER) AS rank, trip_id, driver_id, distance_km, position_ts FROM (
  SELECT r.event_id, r.trip_id, p.driver_id, p.event_ts AS position_ts, {_haversine('r.origin_lat', 'r.origin_lon', 'p.lat', 'p.lon')} AS distance_km,
    row_number() OVER (PARTITION BY r.event_id ORDER BY {_haversine('r.origin_lat', 'r.origin_lon', 'p.lat', 'p.lon')}, p.driver_id) AS rank
  FROM (SELECT * FROM clean WHERE event_type = 'REQUESTED' AND origin_lat BETWEEN -90 AND 90 AND origin_lon BETWEEN -180 AND 180
      AND NOT (origin_lat = 0 AND origin_lon = 0)) r
  JOIN (SELECT *, lead(event_ts) OVER (PARTITION BY driver_id ORDER BY event_ts, event_id) AS next_ts FROM points WHERE driver_id IS NOT NULL) p
    ON r.event_ts >= p.event_ts AND r.event_ts <= p.event_ts + INTERVAL 30 MINUTE AND r.event_ts < coalesce(p.next_ts, 'infinity'::TIMESTAMP)
  WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.driver_id = p.driver_id AND t.accepted_ts <= r.event_ts
      AND r.event_ts < coalesce(t.completed_ts, t.cancelled_ts, 'infinity'::TIMESTAMP)))
WHERE rank <= 3"""
)
SURGE_CELLS_SQL = _both(
    """, asked AS (
  SELECT CAST(floor(origin_lat * 100) AS INTEGER) AS cell_lat, CAST(floor(origin_lon * 100) AS INTEGER) AS cell_lon,
    time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(5 * k) AS window_start, count(*) AS requests
  FROM clean, range(3) r(k)
  WHERE event_type = 'REQUESTED' AND origin_lat BETWEEN -90 AND 90 AND origin_lon BETWEEN -180 AND 180 AND NOT (origin_lat = 0 AND origin_lon = 0)
  GROUP BY ALL
), counted AS (
  SELECT a.*, window_start + INTERVAL 15 MINUTE AS window_end,
    (SELECT count(DISTINCT driver_id) FROM points p WHERE floor(p.lat * 100) = a.cell_lat AND floor(p.lon * 100) = a.cell_lon
      AND p.event_ts >= a.window_start AND p.event_ts < a.window_start + INTERVAL 15 MINUTE) AS drivers
  FROM asked a)
SELECT cell_lat, cell_lon, window_start, window_end, requests, drivers, requests > drivers AS surge FROM counted"""
)
_GEO_FIELDS = GEO_COLUMNS.removesuffix(", kafka_ts")
ARCHIVE_TOPIC_AUDIT_SQL = f"""WITH archive AS ({GEO_ARCHIVE_EXACTLY_ONCE_SQL}), topic AS ({GEO_EVENTS_SQL})
SELECT {_GEO_FIELDS}, CAST(sum(t) AS BIGINT) AS topic_copies, CAST(sum(a) AS BIGINT) AS archive_copies
FROM (SELECT *, 1 AS t, 0 AS a FROM topic UNION ALL SELECT *, 0, 1 FROM archive)
GROUP BY {_GEO_FIELDS} HAVING sum(t) <> sum(a)"""
DRIVERS_TRAVELLING_TOGETHER_SQL = _geo(
    f""", placed AS (
  SELECT driver_id, date_trunc('minute', event_ts) AS minute, arg_max(lat, (event_ts, event_id)) AS lat, arg_max(lon, (event_ts, event_id)) AS lon
  FROM points WHERE driver_id IS NOT NULL GROUP BY ALL
), close AS (
  SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, a.minute, 1000 * {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS m
  FROM placed a JOIN placed b ON a.minute = b.minute AND a.driver_id < b.driver_id
  WHERE 1000 * {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 500
), runs AS (
  SELECT *, epoch(minute) / 60 - row_number() OVER (PARTITION BY driver_a, driver_b ORDER BY minute) AS run FROM close)
SELECT driver_a, driver_b, min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS minutes, max(m) AS max_distance_m
FROM runs GROUP BY driver_a, driver_b, run HAVING count(*) >= 2"""
)
TYPICAL_ROUTES_SQL = _geo(
    """, placed AS (
  SELECT trip_id, event_ts, event_id, CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon FROM real_points
), moves AS (
  SELECT *, lag(cell_lat) OVER w AS from_lat, lag(cell_lon) OVER w AS from_lon FROM placed WINDOW w AS (PARTITION BY trip_id ORDER BY event_ts, event_id)
), entered AS (
  SELECT *, sum(CASE WHEN abs(cell_lat - from_lat) > 1 OR abs(cell_lon - from_lon) > 1 THEN 1 ELSE 0 END)
      OVER (PARTITION BY trip_id ORDER BY event_ts, event_id) AS piece
  FROM moves WHERE from_lat IS NULL OR cell_lat <> from_lat OR cell_lon <> from_lon
), paths AS (
  SELECT trip_id, list({'cell_lat': cell_lat, 'cell_lon': cell_lon} ORDER BY event_ts, event_id) AS path FROM entered GROUP BY trip_id, piece
), starts AS (
  SELECT trip_id, path, unnest(range(1, len(path) + 1)) AS first FROM paths
), parts AS (
  SELECT trip_id, path, first, unnest(range(first + 2, len(path) + 1)) AS last FROM starts
), shared AS (
  SELECT path[first:last] AS cells, count(DISTINCT trip_id) AS trips FROM parts GROUP BY ALL HAVING count(DISTINCT trip_id) >= 3
), covered AS (
  SELECT cells[1:len(cells) - 1] AS cells, trips FROM shared UNION SELECT cells[2:] AS cells, trips FROM shared
)
SELECT cells, CAST(len(cells) AS INTEGER) AS n_cells, trips FROM shared ANTI JOIN covered USING (cells, trips)"""
)
