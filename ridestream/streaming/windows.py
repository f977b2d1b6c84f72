"""Event-time and broker-time windowed counts on streams.

``point_counts`` is the append-only feed: each one-minute window is emitted
once, after the watermark passes its end, and older state is dropped.
``current_point_counts`` counts all windows as they stand, also those that the
watermark has not closed, from a table that a stream keeps up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_bounds(counts: DataFrame) -> DataFrame:
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "status", "points", "drivers")


def point_counts(clean_points: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """Points and distinct drivers per one-minute event-time window and status."""
    deduped = clean_points.withWatermark("event_ts", watermark).dropDuplicatesWithinWatermark(["event_id"])
    counts = deduped.groupBy(F.window("event_ts", "1 minute"), "status").agg(
        F.count(F.lit(1)).alias("points"), F.size(F.collect_set("driver_id")).cast("bigint").alias("drivers")
    )
    return _with_bounds(counts)


def current_point_counts(points: DataFrame) -> DataFrame:
    """The same counts over a static table that holds each point once."""
    counts = points.groupBy(F.window("event_ts", "1 minute"), "status").agg(F.count(F.lit(1)).alias("points"), F.count_distinct("driver_id").alias("drivers"))
    return _with_bounds(counts)


def combined_throughput(stored: DataFrame) -> DataFrame:
    """Final feed throughput from the partial sums of each micro-batch, however late a partition was."""
    sums = [F.sum(c).alias(c) for c in ("records", "payload_bytes", "bad_records")]
    return stored.groupBy("topic", "partition", "minute").agg(*sums, F.max("max_lateness_s").alias("max_lateness_s"))
