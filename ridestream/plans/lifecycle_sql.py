"""DuckDB statements of the lifecycle jobs, over a view ``lifecycle_records``.

They restate, in plain SQL, what the Spark jobs in ``batch.py`` and
``streams.py`` compute from the lifecycle topic: permissive JSON parsing,
event-time normalization, verdicts, clean events, trip facts and the
aggregates over them. Tests compare the jobs with these statements.
"""

from __future__ import annotations

from ridestream.plans.sql_parts import double as _double
from ridestream.plans.sql_parts import event_time as _event_time
from ridestream.plans.sql_parts import finite_positive as _finite_positive
from ridestream.plans.sql_parts import payload as _payload
from ridestream.plans.sql_parts import text as _text

_FIELDS = ",\n    ".join(
    [
        f"{_text('$.event_id')} AS event_id",
        f"{_text('$.event_type')} AS event_type",
        f"{_text('$.timestamp_utc')} AS timestamp_utc",
        f"{_text('$.trip_id')} AS trip_id",
        f"{_text('$.user_id')} AS user_id",
        f"{_text('$.driver_id')} AS driver_id",
        f"{_text('$.ride_type')} AS ride_type",
        f"{_text('$.status')} AS status",
    ]
    + [
        expr
        for place in ("origin", "destination")
        for expr in (
            f"{_double(f'$.{place}.lat')} AS {place}_lat",
            f"{_double(f'$.{place}.lon')} AS {place}_lon",
            f"{_text(f'$.{place}.city')} AS {place}_city",
            f"{_text(f'$.{place}.country')} AS {place}_country",
        )
    ]
    + [
        f"{_double('$.estimated_price')} AS estimated_price",
        f"{_text('$.currency')} AS currency",
        f"{_text('$.schema_version')} AS schema_version",
    ]
)

LIFECYCLE_COLUMNS = (
    "event_id, event_type, timestamp_utc, trip_id, user_id, driver_id, ride_type, status, "
    "origin_lat, origin_lon, origin_city, origin_country, destination_lat, destination_lon, "
    "destination_city, destination_country, estimated_price, currency, schema_version"
)

# Parsed records, their verdicts, and the clean events.
PARSED_CTES = f"""
raw AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value, {_payload()} AS s
  FROM lifecycle_records
), objs AS (
  SELECT *, coalesce(json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false) AS is_obj FROM raw
), objs_js AS (
  SELECT *, CASE WHEN is_obj THEN s END AS js FROM objs
), parsed AS (
  SELECT topic, "partition", "offset", ts, value, is_obj,
    {_FIELDS}
  FROM objs_js
), timed AS (
  SELECT *, {_event_time('timestamp_utc')} AS event_ts FROM parsed
), checked AS (
  SELECT *, CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
      WHEN NOT is_obj THEN 'bad_json'
      WHEN event_id IS NULL OR regexp_matches(event_id, '^\\s*$') THEN 'missing_id'
      WHEN trip_id IS NULL OR regexp_matches(trip_id, '^\\s*$') THEN 'missing_trip'
      WHEN coalesce(upper(trim(event_type)) NOT IN ('REQUESTED', 'ACCEPTED', 'STARTED', 'COMPLETED', 'CANCELLED'), true) THEN 'bad_type'
      WHEN event_ts IS NULL THEN 'bad_time'
    END AS failure
  FROM timed
), verdicts AS (
  SELECT *, failure AS reason FROM checked WHERE failure IS NOT NULL
  UNION ALL
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY event_id ORDER BY ts, "partition", "offset") = 1 THEN 'ok' ELSE 'duplicate' END
  FROM checked WHERE failure IS NULL
), clean AS (
  SELECT event_id, upper(trim(event_type)) AS event_type, trip_id, user_id, driver_id, ride_type, status,
         origin_lat, origin_lon, destination_lat, destination_lon, estimated_price,
         upper(trim(currency)) AS currency, lower(nfc_normalize(trim(origin_city))) AS city,
         event_ts, ts AS kafka_ts, "partition", "offset"
  FROM verdicts WHERE reason = 'ok'
), summary AS (
  SELECT trip_id,
    arg_min(user_id, (event_ts, event_id)) AS user_id,
    arg_min_null(driver_id, (event_ts, event_id)) FILTER (WHERE event_type = 'ACCEPTED') AS driver_id,
    arg_min(city, (event_ts, event_id)) AS city,
    arg_min(upper(trim(ride_type)), (event_ts, event_id)) AS ride_type,
    min(event_ts) FILTER (WHERE event_type = 'REQUESTED') AS requested_ts,
    min(event_ts) FILTER (WHERE event_type = 'ACCEPTED') AS accepted_ts,
    min(event_ts) FILTER (WHERE event_type = 'STARTED') AS started_ts,
    min(event_ts) FILTER (WHERE event_type = 'COMPLETED') AS completed_ts,
    min(event_ts) FILTER (WHERE event_type = 'CANCELLED') AS cancelled_ts,
    arg_min_null(estimated_price, (event_ts, event_id)) FILTER (WHERE event_type = 'REQUESTED') AS quoted_price,
    arg_max_null(estimated_price, (event_ts, event_id)) FILTER (WHERE event_type = 'COMPLETED') AS final_price,
    arg_min(currency, (event_ts, event_id)) AS currency
  FROM clean GROUP BY trip_id
), trips AS (
  SELECT trip_id, user_id, driver_id, city, ride_type, requested_ts, accepted_ts, started_ts, completed_ts, cancelled_ts,
    CASE WHEN completed_ts IS NOT NULL THEN 'COMPLETED' WHEN cancelled_ts IS NOT NULL THEN 'CANCELLED' ELSE 'OPEN' END AS final_state,
    quoted_price, final_price, currency
  FROM summary
)"""


def _with(body: str) -> str:
    return f"WITH {PARSED_CTES}\n{body}"


def _with_more(body: str) -> str:
    return f"WITH {PARSED_CTES}, {body}"




LIFECYCLE_EVENTS_SQL = _with(f"SELECT {LIFECYCLE_COLUMNS} FROM parsed")
LIFECYCLE_RECORD_VALIDATION_SQL = _with('SELECT topic, "partition", "offset", event_id, reason FROM verdicts')
LIFECYCLE_EVENTS_LAKE_SQL = _with(f"SELECT {LIFECYCLE_COLUMNS}, CAST(event_ts AS DATE) AS event_date FROM timed")
LIFECYCLE_ARCHIVE_EXACTLY_ONCE_SQL = _with(
    f"""SELECT {LIFECYCLE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts, "partition", "offset") AS rn
  FROM parsed WHERE event_id IS NOT NULL) WHERE rn = 1"""
)
TRIP_SUMMARY_SQL = _with("SELECT * FROM trips")
TRIP_FUNNEL_DAILY_SQL = _with(
    """SELECT CAST(requested_ts AS DATE) AS request_date, city, count(*) AS requested, count(accepted_ts) AS accepted,
  count(started_ts) AS started, count(completed_ts) AS completed, count(cancelled_ts) AS cancelled
FROM trips WHERE requested_ts IS NOT NULL GROUP BY ALL"""
)
PICKUP_WAIT_TIMES_SQL = _with(
    """SELECT trip_id, city, ride_type,
  (epoch_us(accepted_ts) - epoch_us(requested_ts)) / 1e6 AS wait_accept_s,
  (epoch_us(started_ts) - epoch_us(accepted_ts)) / 1e6 AS wait_pickup_s
FROM trips WHERE requested_ts IS NOT NULL AND accepted_ts IS NOT NULL"""
)
CANCELLATION_RATE_BY_CITY_SQL = _with(
    """SELECT city, ride_type, count(*) AS trips, count(*) FILTER (WHERE final_state = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE final_state = 'CANCELLED') / count(*) AS cancel_rate
FROM trips WHERE final_state <> 'OPEN' GROUP BY ALL"""
)
PRICE_STATS_BY_CITY_SQL = _with(
    f"""SELECT city, currency, count(*) AS quotes, avg(estimated_price) AS avg_price, min(estimated_price) AS min_price,
  max(estimated_price) AS max_price
FROM clean WHERE event_type = 'REQUESTED' AND {_finite_positive('estimated_price')} GROUP BY ALL"""
)
HOURLY_DEMAND_BY_CITY_SQL = _with(
    """SELECT city, date_trunc('hour', event_ts) AS hour, count(*) AS requests, count(DISTINCT user_id) AS riders
FROM clean WHERE event_type = 'REQUESTED' GROUP BY ALL"""
)
OUT_OF_ORDER_LIFECYCLE_SQL = _with(
    """SELECT a.trip_id, any_value(n.events) AS events, count(*) AS inversions
FROM clean a JOIN clean b ON a.trip_id = b.trip_id
  AND (a.kafka_ts, a."partition", a."offset") < (b.kafka_ts, b."partition", b."offset") AND a.event_ts > b.event_ts
JOIN (SELECT trip_id, count(*) AS events FROM clean GROUP BY trip_id) n ON n.trip_id = a.trip_id
GROUP BY a.trip_id"""
)
RIDER_ACTIVITY_SQL = _with(
    f"""SELECT user_id, count(*) AS requests, count(*) FILTER (WHERE final_state = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE final_state = 'CANCELLED') AS cancelled, min(requested_ts) AS first_request,
  max(requested_ts) AS last_request,
  coalesce(sum(final_price) FILTER (WHERE final_state = 'COMPLETED' AND {_finite_positive('final_price')}), 0.0) AS spend,
  count(DISTINCT city) AS cities
FROM trips WHERE user_id IS NOT NULL AND requested_ts IS NOT NULL GROUP BY user_id"""
)
FARE_REVISION_BY_CITY_SQL = _with(
    f"""SELECT city, ride_type, count(*) AS trips, avg(final_price / quoted_price) AS avg_ratio,
  max(final_price / quoted_price) AS max_ratio, count(*) FILTER (WHERE final_price / quoted_price > 1) AS raised
FROM trips WHERE final_state = 'COMPLETED' AND {_finite_positive('quoted_price')} AND {_finite_positive('final_price')}
GROUP BY ALL"""
)
DRIVER_ACCEPTANCE_STATS_SQL = _with(
    """SELECT driver_id, count(*) AS accepted, count(*) FILTER (WHERE final_state = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE final_state = 'CANCELLED') AS cancelled,
  count(*) FILTER (WHERE final_state = 'COMPLETED') / count(*) AS completion_rate,
  min(accepted_ts) AS first_accept, max(accepted_ts) AS last_accept
FROM trips WHERE driver_id IS NOT NULL AND accepted_ts IS NOT NULL GROUP BY driver_id"""
)
STALE_OPEN_TRIPS_SQL = _with_more(
    """last AS (
  SELECT trip_id, arg_max(event_type, (event_ts, CASE event_type WHEN 'REQUESTED' THEN 0 WHEN 'ACCEPTED' THEN 1
      WHEN 'STARTED' THEN 2 WHEN 'CANCELLED' THEN 3 WHEN 'COMPLETED' THEN 4 END, event_id)) AS last_event_type,
    max(event_ts) AS last_event_ts, count(DISTINCT event_id) AS events
  FROM clean GROUP BY trip_id
)
SELECT l.trip_id, l.last_event_type, l.last_event_ts, l.events
FROM last l JOIN trips t USING (trip_id)
WHERE t.final_state = 'OPEN' AND l.last_event_ts <= (SELECT max(event_ts) FROM clean) - INTERVAL 2 HOURS"""
)
ACTIVE_TRIPS_PER_MINUTE_SQL = _with_more(
    """spans AS (
  SELECT city, started_ts AS s, coalesce(completed_ts, cancelled_ts, (SELECT max(event_ts) FROM clean)) AS e
  FROM trips WHERE started_ts IS NOT NULL
)
SELECT city, m AS minute, count(*) AS active_trips
FROM spans, LATERAL (SELECT unnest(generate_series(date_trunc('minute', s), e, INTERVAL 1 MINUTE)) AS m)
WHERE m >= s AND m < e
GROUP BY ALL"""
)
TRIP_STATE_SQL = _with(
    """SELECT trip_id,
  arg_max(event_type, k) AS state, arg_max_null(status, k) AS status,
  arg_max(driver_id, k) AS driver_id, max(event_ts) AS last_event_ts, count(DISTINCT event_id) AS events
FROM (SELECT *, (event_ts, CASE event_type WHEN 'REQUESTED' THEN 0 WHEN 'ACCEPTED' THEN 1 WHEN 'STARTED' THEN 2
      WHEN 'CANCELLED' THEN 3 WHEN 'COMPLETED' THEN 4 END, event_id) AS k FROM clean)
GROUP BY trip_id"""
)
REVENUE_WITH_SUBTOTALS_SQL = _with(
    f"""SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(city) = 0 THEN 'city' END, CASE WHEN grouping(ride_type) = 0 THEN 'ride_type' END,
    CASE WHEN grouping(ride_date) = 0 THEN 'ride_date' END), ''), 'total') AS level,
  currency, city, ride_type, ride_date, count(*) AS rides, sum(final_price) AS revenue
FROM (SELECT *, CAST(completed_ts AS DATE) AS ride_date FROM trips WHERE final_state = 'COMPLETED' AND {_finite_positive('final_price')})
GROUP BY currency, CUBE (city, ride_type, ride_date)"""
)
