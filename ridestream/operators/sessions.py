"""Gap-based sessions that stay balanced when one key holds a large share of the rows.

A session breaks where consecutive points of a key are more than ``gap``
apart. Points are first reduced, per key, to buckets of width ``gap`` in
event time: two points in one bucket are less than ``gap`` apart, so a
break can only fall between buckets. Only the bucket summaries (one row per
key and bucket, bounded by the time span) are ordered per key, so even a key
holding a third of all rows never brings its points into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_sessions(points: DataFrame, key: str, gap_s: float) -> DataFrame:
    """Per key and gap-wide time bucket: first and last time, point count and session number (from 1)."""
    width = max(1, int(round(gap_s * 1_000_000)))
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(width)).cast("bigint")
    buckets = points.groupBy(key, bucket.alias("bucket")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count(F.lit(1)).alias("points")
    )
    w = Window.partitionBy(key).orderBy("bucket")
    prev_last = F.lag("last_ts").over(w)
    gap = F.unix_micros("first_ts") - F.unix_micros(prev_last)
    starts = buckets.withColumn("_new", F.when(prev_last.isNull() | (gap > F.lit(width)), 1).otherwise(0))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("session_no", F.sum("_new").over(running).cast("int")).drop("_new")


def sessions(points: DataFrame, key: str, gap_s: float) -> DataFrame:
    """One row per session: key, session_no, start, end and point count."""
    return bucket_sessions(points, key, gap_s).groupBy(key, "session_no").agg(
        F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts"), F.sum("points").alias("points")
    )


def session_of_points(points: DataFrame, key: str, gap_s: float, buckets: DataFrame) -> DataFrame:
    """Each point with its session number, joined through its bucket."""
    width = max(1, int(round(gap_s * 1_000_000)))
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(width)).cast("bigint")
    return points.withColumn("bucket", bucket).join(buckets.select(key, "bucket", "session_no"), [key, "bucket"])
