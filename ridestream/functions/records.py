"""Decoding topic records: payload bytes to parsed, flattened columns.

Parsing follows Spark's permissive ``from_json``: a malformed, empty or
non-object payload gives a row of nulls, and a wrongly typed field is nulled
while its siblings survive. Nothing is dropped here; validation is a separate
step (``ridestream.operators.validation``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.functions.schemas import (
    GEOLOCATION_FIELDS,
    GEOLOCATION_SCHEMA,
    LIFECYCLE_SCHEMA,
)


def payload_text(value: str | Column = "value") -> Column:
    """The payload bytes as UTF-8 text; JSON parsing replaces invalid bytes by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def payload_keys(value: str | Column = "value") -> Column:
    """Top-level field names of a well-formed JSON object payload, else null."""
    return F.json_object_keys(payload_text(value))


def is_json_object(value: str | Column = "value") -> Column:
    """Whether the payload is one well-formed JSON object with nothing but white space around it.

    Put into an array before a number, such a payload makes an array of two;
    text after the object breaks the array or adds to it.
    """
    text = payload_text(value)
    return text.rlike(r"^\s*\{") & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def decode_envelope(records: DataFrame, keep_kafka_ts: bool = True) -> DataFrame:
    """Payload as text in ``json_str``, plus the broker time as ``kafka_ts``."""
    cols = [payload_text("value").alias("json_str")]
    if keep_kafka_ts:
        cols.append(F.col("timestamp").alias("kafka_ts"))
    return records.select(*cols)


def parsed_once(records: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """Evaluate ``columns`` (holding the JSON parse) exactly once per record.

    The columns are produced by a one-element ``inline``, a Generate node.
    Catalyst cannot push a filter on generated columns below it, so checks on
    parsed fields run on the parsed struct instead of being pushed into the
    scan, where each referenced field would parse the whole payload again
    (and would run before any repartition that spreads the parsing).
    """
    return records.select(F.inline(F.array(F.struct(*columns))))


def parse_geolocation(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """GPS topic records as the nine geolocation fields and ``kafka_ts``.

    ``keep`` names record columns (``topic``, ``offset``, ...) to carry along
    after ``kafka_ts``. One row out per record in.
    """
    parsed = parsed_once(
        records,
        [
            F.from_json(payload_text("value"), GEOLOCATION_SCHEMA).alias("_geo"),
            F.col("timestamp").alias("kafka_ts"),
            *[F.col(c) for c in keep],
        ],
    )
    return parsed.select(*[F.col(f"_geo.{f}").alias(f) for f in GEOLOCATION_FIELDS], "kafka_ts", *keep)


def parse_lifecycle(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lifecycle topic records as one nested struct column ``lc``."""
    return parsed_once(
        records, [F.from_json(payload_text("value"), LIFECYCLE_SCHEMA).alias("lc"), *[F.col(c) for c in keep]]
    )


def flatten_lifecycle(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 ``lifecycle_events`` columns: each location becomes four prefixed columns.

    A null or non-object location gives four nulls; field order follows the
    record schema, with ``origin_*`` and ``destination_*`` in place.
    """
    lc = "lc"
    cols: list[Column] = [
        F.col(f"{lc}.event_id").alias("event_id"),
        F.col(f"{lc}.event_type").alias("event_type"),
        F.col(f"{lc}.timestamp_utc").alias("timestamp_utc"),
        F.col(f"{lc}.trip_id").alias("trip_id"),
        F.col(f"{lc}.user_id").alias("user_id"),
        F.col(f"{lc}.driver_id").alias("driver_id"),
        F.col(f"{lc}.ride_type").alias("ride_type"),
        F.col(f"{lc}.status").alias("status"),
    ]
    for place in ("origin", "destination"):
        for field in ("lat", "lon", "city", "country"):
            cols.append(F.col(f"{lc}.{place}.{field}").alias(f"{place}_{field}"))
    cols += [
        F.col(f"{lc}.estimated_price").alias("estimated_price"),
        F.col(f"{lc}.currency").alias("currency"),
        F.col(f"{lc}.schema_version").alias("schema_version"),
    ]
    return parsed.select(*cols, *keep)


def lifecycle_events(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lifecycle topic records parsed and flattened into ``lifecycle_events`` columns."""
    return flatten_lifecycle(parse_lifecycle(records, keep), keep)


def is_blank(col: Column) -> Column:
    """True for null or white-space-only text."""
    return col.isNull() | col.rlike(r"^\s*$")
