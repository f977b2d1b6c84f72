"""Risk alerts from GPS rows.

``detect_alerts`` is the random detector: every row independently gets a
uniform ``risk_score`` and is kept when the score is below the threshold, so
about ``threshold`` of the rows become alerts. ``repeatable_alerts`` replaces
``rand``, ``uuid`` and the clock by hashes of the source event id and a
caller-supplied time, so its output can be replayed and checked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.functions.hashing import hashed_uuid, repeatable_score
from ridestream.functions.schemas import ALERT_FIELDS, ALERT_SCHEMA, DETECTOR_COLUMNS

DEFAULT_THRESHOLD = 0.10
# Reason tag and schema version written on every random alert, whatever the threshold.
DEFAULT_REASON = "random_zone_risk_10pct"
ALERT_SCHEMA_VERSION = "1.0"


def check_threshold(threshold: float) -> float:
    """Reject a NaN threshold; values <= 0 keep nothing and >= 1 keep everything, infinity included."""
    value = float(threshold)
    if math.isnan(value):
        raise ValueError(f"risk threshold must be a number, got {threshold!r}")
    return value


def _require(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns {missing}")


def risk_score(df: DataFrame, seed: int | None = None) -> DataFrame:
    """Add a uniform ``risk_score`` in [0, 1); a seed repeats scores only for the same partitioning."""
    return df.withColumn("risk_score", F.rand(seed) if seed is not None else F.rand())


def threshold_filter(df: DataFrame, threshold: float) -> DataFrame:
    """Keep rows scoring strictly below ``threshold`` (a Bernoulli sample)."""
    return df.where(F.col("risk_score") < F.lit(check_threshold(threshold)))


def source_lineage(df: DataFrame) -> DataFrame:
    """Rename ``event_id``/``timestamp_utc`` to ``source_event_id``/``source_timestamp_utc``."""
    _require(df, "event_id", "timestamp_utc")
    return df.withColumnsRenamed({"event_id": "source_event_id", "timestamp_utc": "source_timestamp_utc"})


def alert_id(df: DataFrame) -> DataFrame:
    """A fresh random UUID per alert as ``event_id``."""
    return df.withColumn("event_id", F.expr("uuid()"))


def alert_timestamp(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Processing time as UTC text (``yyyy-MM-dd HH:mm:ss[.f]``), constant within one query."""
    return df.withColumn("alert_timestamp_utc", (at if at is not None else F.current_timestamp()).cast("string"))


def alert_tags(df: DataFrame, reason: str = DEFAULT_REASON) -> DataFrame:
    """Constant tags: ``risk_alert`` true, the reason, and the alert schema version."""
    return df.withColumns(
        {
            "risk_alert": F.lit(True),
            "reason": F.lit(reason),
            "schema_version": F.lit(ALERT_SCHEMA_VERSION),
        }
    )


def _detector_order(df: DataFrame) -> DataFrame:
    cols = [c for c in DETECTOR_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in DETECTOR_COLUMNS]
    return df.select(*cols, *rest)


def detect_alerts(geo_events: DataFrame, threshold: float = DEFAULT_THRESHOLD, seed: int | None = None) -> DataFrame:
    """Random detector on parsed GPS rows, batch or stream; ``kafka_ts`` is optional.

    Kept rows keep their columns, with the source id and time renamed, and gain
    a new UUID, the processing time, and the constant tags.
    """
    _require(geo_events, "event_id", "timestamp_utc")
    threshold = check_threshold(threshold)
    out = threshold_filter(risk_score(geo_events, seed), threshold)
    out = alert_tags(alert_timestamp(alert_id(source_lineage(out))))
    return _detector_order(out)


def repeatable_alerts(
    geo_events: DataFrame,
    alert_time: str,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = 42,
) -> DataFrame:
    """Deterministic detector: score and alert id hashed from the source event id.

    Rows with a null ``event_id`` get no score and are dropped. Repeated rows
    give identical alerts; partitioning and micro-batching change nothing.
    """
    _require(geo_events, "event_id", "timestamp_utc")
    threshold = check_threshold(threshold)
    scored = geo_events.withColumn("risk_score", repeatable_score(F.col("event_id"), seed))
    kept = scored.where(F.col("risk_score") < F.lit(threshold))
    out = source_lineage(kept).withColumn("event_id", hashed_uuid(F.col("source_event_id")))
    out = out.withColumn("alert_timestamp_utc", F.lit(alert_time).cast("string"))
    return _detector_order(alert_tags(out))


def encode_alert(alerts: DataFrame) -> DataFrame:
    """Wire record: key ``trip_id``, value the 13-field alert JSON (null fields omitted)."""
    return alerts.select(
        F.col("trip_id").cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in ALERT_FIELDS])).alias("value"),
    )


def decode_alert(keyed: DataFrame) -> DataFrame:
    """Key plus the alert fields read back from the JSON value."""
    return keyed.select(
        F.col("key").cast("string").alias("key"),
        F.from_json(F.col("value").cast("string"), ALERT_SCHEMA).alias("_a"),
    ).select("key", *[F.col(f"_a.{c}").alias(c) for c in ALERT_FIELDS])
