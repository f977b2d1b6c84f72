"""Record verdicts, quarantine and the clean event tables.

Every topic record gets exactly one verdict: the first failed check, else
``duplicate`` when an earlier arrival (by broker time, partition, offset)
carried the same event id and passed the checks, else ``ok``. The ``ok``
records are the clean events every analytic reads.

The duplicate check finds each event id's first arrival with a hash
aggregate and joins it back. Records that already failed a check are keyed
by their own topic position instead, so unparseable records (which share a
null event id) never pile up in one task. The clean tables skip the join:
one aggregate per event id picks the first arrival's fields directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.functions.event_time import parse_event_time, seconds_between
from ridestream.functions.records import is_blank, is_json_object, lifecycle_events, parse_geolocation, parsed_once, payload_text
from ridestream.functions.schemas import EVENT_TYPES, GEOLOCATION_FIELDS, LIFECYCLE_EVENTS_COLUMNS
from ridestream.functions.text import clean_city, clean_label
from ridestream.operators.ordering import first_per_key

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def _payload_checks(value: Column) -> list[tuple[Column, str]]:
    return [
        (value.isNull() | (F.length(value) == 0), "no_payload"),
        (~is_json_object(value), "bad_json"),
    ]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    verdict = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        verdict = F.when(cond, F.lit(reason)).otherwise(verdict)
    return verdict


def bad_coordinates(lat: Column, lon: Column) -> Column:
    """True unless both are degrees on Earth; 0, 0 is what devices send without a fix."""
    return (
        lat.isNull()
        | lon.isNull()
        | F.isnan(lat)
        | F.isnan(lon)
        | ~lat.between(-90.0, 90.0)
        | ~lon.between(-180.0, 180.0)
        | ((lat == 0.0) & (lon == 0.0))
    )


def _point_checks() -> list[tuple[Column, str]]:
    return [
        (is_blank(F.col("event_id")), "missing_id"),
        (is_blank(F.col("trip_id")), "missing_trip"),
        (F.col("event_ts").isNull(), "bad_time"),
        (bad_coordinates(F.col("lat"), F.col("lon")), "bad_coordinates"),
    ]


def geo_prechecks(records: DataFrame) -> DataFrame:
    """Parsed GPS records with ``event_ts`` and ``failure`` (first failed check, or null)."""
    parsed = parse_geolocation(records, keep=RECORD_COLUMNS).withColumn("event_ts", parse_event_time(F.col("timestamp_utc")))
    return parsed.withColumn("failure", _first_failure(_payload_checks(F.col("value")) + _point_checks()))


def lifecycle_prechecks(records: DataFrame) -> DataFrame:
    """Flattened lifecycle records with ``event_ts`` and ``failure`` (first failed check, or null)."""
    parsed = lifecycle_events(records, keep=RECORD_COLUMNS).withColumn(
        "event_ts", parse_event_time(F.col("timestamp_utc"))
    )
    checks = _payload_checks(F.col("value")) + [
        (is_blank(F.col("event_id")), "missing_id"),
        (is_blank(F.col("trip_id")), "missing_trip"),
        (~F.coalesce(clean_label(F.col("event_type")).isin(EVENT_TYPES), F.lit(False)), "bad_type"),
        (F.col("event_ts").isNull(), "bad_time"),
    ]
    return parsed.withColumn("failure", _first_failure(checks))


def _arrival(prefix: str = "") -> Column:
    return F.struct(
        F.col(f"{prefix}timestamp").alias("ts"), F.col(f"{prefix}partition").alias("p"), F.col(f"{prefix}offset").alias("o")
    )


def with_verdict(checked: DataFrame) -> DataFrame:
    """Add ``reason``: the failure, else ``duplicate`` for later arrivals of an event id, else ``ok``.

    The first arrival of every event id is found with a hash aggregate
    (combined map-side, so a hot id shrinks before the shuffle) and joined
    back. Failed records join on their own topic position, never on a shared
    null id, so they spread evenly; adaptive execution splits a hot event id.
    """
    passed = F.col("failure").isNull()
    key = F.when(passed, F.concat(F.lit("i"), F.col("event_id"))).otherwise(
        F.concat_ws(":", F.lit("r"), F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    )
    keyed = checked.withColumn("_key", key)
    firsts = (
        keyed.where(passed)
        .groupBy("_key")
        .agg(F.min(_arrival()).alias("_first"))
    )
    joined = keyed.join(firsts, "_key", "left")
    reason = (
        F.when(~passed, F.col("failure"))
        .when(_arrival() == F.col("_first"), F.lit("ok"))
        .otherwise(F.lit("duplicate"))
    )
    return joined.withColumn("reason", reason).drop("_key", "_first")


def geo_verdicts(records: DataFrame) -> DataFrame:
    return with_verdict(geo_prechecks(records))


def lifecycle_verdicts(records: DataFrame) -> DataFrame:
    return with_verdict(lifecycle_prechecks(records))


def verdict_report(verdicts: DataFrame) -> DataFrame:
    """One row per record: its position, parsed event id and verdict."""
    return verdicts.select("topic", "partition", "offset", "event_id", "reason")


def quarantine(verdicts: DataFrame) -> DataFrame:
    """Records that cannot be used, with their raw payload and reason."""
    return verdicts.where(F.col("reason") != "ok").select(
        "topic", "partition", "offset", "timestamp", "value", "reason"
    )


def clean_points_from(verdicts: DataFrame, passed_only: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean GPS points from verdict rows.

    ``passed_only`` keeps every record that passed the checks without the
    duplicate window (for streams, which deduplicate downstream); ``extra``
    carries more parsed columns, such as the raw ``timestamp_utc``.
    """
    ok = F.col("failure").isNull() if passed_only else F.col("reason") == "ok"
    return verdicts.where(ok).select(
        "event_id",
        "trip_id",
        "user_id",
        "driver_id",
        "event_ts",
        "lat",
        "lon",
        F.upper(F.trim(F.col("status"))).alias("status"),
        "schema_version",
        F.col("timestamp").alias("kafka_ts"),
        *extra,
    )


def first_arrivals(checked: DataFrame) -> DataFrame:
    """Records that passed every check, one per event id: the earliest arrival's row.

    Equivalent to keeping the ``ok`` verdicts, as one hash aggregate with
    map-side combining instead of a join back to every record.
    """
    passed = checked.where(F.col("failure").isNull())
    # The raw payload is not needed once a record passed; keep it out of the aggregate.
    cols = [c for c in passed.columns if c not in ("event_id", "value")]
    return first_per_key(passed, "event_id", ["timestamp", "partition", "offset"], ["event_id", *cols]).withColumn("reason", F.lit("ok"))


def geo_clean_points(records: DataFrame, extra: tuple[str, ...] = (), columns: Sequence[str] = ()) -> DataFrame:
    """Valid, deduplicated GPS points: one per distinct valid event id, earliest arrival kept.

    ``columns`` names the ones to return; with fewer of them, less is shuffled.
    """
    passed = clean_points_from(geo_prechecks(records), passed_only=True, extra=tuple(dict.fromkeys((*extra, "partition", "offset"))))
    columns = columns or [c for c in passed.columns if c in extra or c not in ("partition", "offset")]
    return first_per_key(passed, "event_id", ["kafka_ts", "partition", "offset"], columns)


#: Names that fields of GPS records had in older producers.
OLD_FIELD_NAMES = {
    "event_id": "eventId",
    "timestamp_utc": "timestampUtc",
    "trip_id": "tripId",
    "user_id": "userId",
    "driver_id": "driverId",
    "schema_version": "schemaVersion",
}
_JSON_NUMBER = r"^\s*-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\s*$"


def repaired_geo_checks(rejected: DataFrame) -> DataFrame:
    """Rejected GPS records parsed again and checked like ``geo_prechecks`` does.

    Fields that are missing are taken from their old names, and coordinates
    sent as text are read as numbers. ``rejected`` holds well-formed JSON objects.
    """
    names = [*GEOLOCATION_FIELDS, *OLD_FIELD_NAMES.values()]
    parsed = parsed_once(
        rejected, [F.from_json(payload_text("value"), ", ".join(f"{n} string" for n in names)).alias("_geo"), *map(F.col, RECORD_COLUMNS)]
    )

    def repaired(name: str) -> Column:
        value = F.col(f"_geo.{name}")
        if name in ("lat", "lon"):
            return F.when(value.rlike(_JSON_NUMBER), F.regexp_replace(value, r"\s", "").cast("double"))
        return F.coalesce(value, F.col(f"_geo.{OLD_FIELD_NAMES[name]}")) if name in OLD_FIELD_NAMES else value

    fields = parsed.select(*(repaired(name).alias(name) for name in GEOLOCATION_FIELDS), *RECORD_COLUMNS)
    return fields.withColumn("event_ts", parse_event_time(F.col("timestamp_utc"))).withColumn("failure", _first_failure(_point_checks()))


def clean_lifecycle_from(verdicts: DataFrame, passed_only: bool = False) -> DataFrame:
    """Clean lifecycle events with normalized type, currency and ``city`` (clean origin city)."""
    ok = F.col("failure").isNull() if passed_only else F.col("reason") == "ok"
    cols = [c for c in LIFECYCLE_EVENTS_COLUMNS if c not in ("event_type", "currency")]
    return verdicts.where(ok).select(
        *cols,
        clean_label(F.col("event_type")).alias("event_type"),
        clean_label(F.col("currency")).alias("currency"),
        clean_city(F.col("origin_city")).alias("city"),
        "event_ts",
        F.col("timestamp").alias("kafka_ts"),
        "topic",
        "partition",
        "offset",
    )


def clean_lifecycle_events(records: DataFrame) -> DataFrame:
    """Clean lifecycle events: ``ok`` records only, one per distinct valid event id."""
    return clean_lifecycle_from(first_arrivals(lifecycle_prechecks(records)))


def event_times(records: DataFrame) -> DataFrame:
    """Per record: the parsed event time and how many seconds after it the broker received it."""
    parsed = parsed_once(
        records,
        [*map(F.col, ("topic", "partition", "offset", "timestamp")), F.from_json(payload_text("value"), "timestamp_utc string").alias("_p")],
    )
    return parsed.select(
        "topic",
        "partition",
        "offset",
        F.col("_p.timestamp_utc").alias("timestamp_utc"),
        parse_event_time(F.col("_p.timestamp_utc")).alias("event_ts"),
        "timestamp",
    ).select(
        "topic",
        "partition",
        "offset",
        "timestamp_utc",
        "event_ts",
        seconds_between(F.col("timestamp"), F.col("event_ts")).alias("lateness_s"),
    )
