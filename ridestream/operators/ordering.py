"""Predecessors and positions of points in a key's time order, balanced for hot keys.

A plain window partitioned by trip would put every point of a trip in one
task. Here points are grouped by key and a short event-time bucket instead:

* within a (key, bucket) group, a window gives each point its predecessor
  and position inside the bucket;
* one summary row per (key, bucket) (its last point and point count) is
  ordered per key, which gives each bucket the last point of the previous
  non-empty bucket and the number of points before it;
* the first point of each bucket takes that predecessor, and every position
  is shifted by the count before its bucket.

The per-key window runs over bucket summaries only (one row per key and
minute), so a key holding a large share of all rows is split by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 60.0


def first_per_key(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the columns of the row that is smallest by ``order``, ties to the smallest values.

    Each column is shuffled once, whether it is the key, orders the rows or is wanted.
    """
    inner = [c for c in dict.fromkeys((*order, *columns)) if c != key]
    picked = rows.groupBy(key).agg(F.min(F.struct(*inner)).alias("_r"))
    return picked.select(*[F.col(c if c == key else f"_r.{c}").alias(c) for c in columns])


def ordered_steps(
    points: DataFrame,
    key: str,
    carry: Sequence[str],
    order: Sequence[str] = ("event_ts", "event_id"),
    bucket_s: float = BUCKET_SECONDS,
) -> DataFrame:
    """``points`` plus ``seq`` (1-based position per key) and ``prev_<c>`` for each carried column.

    Order is by ``order`` (event time first); ``carry`` names the columns whose
    predecessor values are wanted.
    """
    width = max(1, int(round(bucket_s * 1_000_000)))
    b = points.withColumn("_b", F.floor(F.unix_micros(order[0]) / F.lit(width)).cast("bigint"))
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    within = b.withColumns(
        {
            "_pos": F.row_number().over(inner),
            **{f"_in_prev_{c}": F.lag(c).over(inner) for c in carry},
        }
    )
    summary = b.groupBy(key, "_b").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    across = Window.partitionBy(key).orderBy("_b")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        key,
        "_b",
        F.lag("_last").over(across).alias("_prev_last"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = within.join(summary, [key, "_b"])
    first = F.col("_pos") == 1
    cols = {
        "seq": (F.col("_offset") + F.col("_pos")).cast("bigint"),
        **{f"prev_{c}": F.when(first, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_in_prev_{c}")) for c in carry},
    }
    out = joined.withColumns(cols)
    return out.drop("_b", "_pos", "_prev_last", "_offset", *[f"_in_prev_{c}" for c in carry])
