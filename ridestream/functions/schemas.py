"""Fixed record schemas of the two topics and of the derived tables.

Schemas are applied on read and never inferred. Every input field is nullable.
"""

from pyspark.sql import types as T

GEOLOCATION_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("schema_version", T.StringType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

LIFECYCLE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("ride_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("origin", LOCATION_SCHEMA),
        T.StructField("destination", LOCATION_SCHEMA),
        T.StructField("estimated_price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("schema_version", T.StringType()),
    ]
)

# Columns of a record as a message broker delivers it (Kafka source layout).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

GEOLOCATION_FIELDS = [f.name for f in GEOLOCATION_SCHEMA.fields]
LIFECYCLE_FIELDS = [f.name for f in LIFECYCLE_SCHEMA.fields]

# Table geo_events: the nine GPS fields and the broker time.
GEO_EVENTS_COLUMNS = GEOLOCATION_FIELDS + ["kafka_ts"]

# Table lifecycle_events: lifecycle fields with both locations flattened in place.
LIFECYCLE_EVENTS_COLUMNS = [
    "event_id",
    "event_type",
    "timestamp_utc",
    "trip_id",
    "user_id",
    "driver_id",
    "ride_type",
    "status",
    "origin_lat",
    "origin_lon",
    "origin_city",
    "origin_country",
    "destination_lat",
    "destination_lon",
    "destination_city",
    "destination_country",
    "estimated_price",
    "currency",
    "schema_version",
]

# Detector output, in the order the detector produces it.
DETECTOR_COLUMNS = [
    "source_event_id",
    "source_timestamp_utc",
    "trip_id",
    "user_id",
    "driver_id",
    "lat",
    "lon",
    "status",
    "schema_version",
    "kafka_ts",
    "risk_score",
    "event_id",
    "alert_timestamp_utc",
    "risk_alert",
    "reason",
]

# Fields of the alert JSON value, in wire order.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source_event_id", T.StringType()),
        T.StructField("source_timestamp_utc", T.StringType()),
        T.StructField("alert_timestamp_utc", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("risk_alert", T.BooleanType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("schema_version", T.StringType()),
    ]
)
ALERT_FIELDS = [f.name for f in ALERT_SCHEMA.fields]

# Fields of a geofence alert JSON value, in wire order.
ZONE_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source_event_id", T.StringType()),
        T.StructField("source_timestamp_utc", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("risk_alert", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("schema_version", T.StringType()),
    ]
)
ZONE_ALERT_FIELDS = [f.name for f in ZONE_ALERT_SCHEMA.fields]

# Trip id that many devices send when they have no trip: a hot key.
PLACEHOLDER_TRIP_ID = "00000000-0000-0000-0000-000000000000"

# Lifecycle event types in stage order.
EVENT_TYPES = ["REQUESTED", "ACCEPTED", "STARTED", "CANCELLED", "COMPLETED"]
