"""Approximate distinct counts and quantiles with bounded error (HyperLogLog++ and GK sketches)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.event_time import seconds_between

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def _finite_positive(col):
    return col.isNotNull() & ~F.isnan(col) & (col > 0) & (col < F.lit(float("inf")))


def distinct_riders_approx(clean_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Requests and approximate distinct riders per clean city and UTC request date."""
    req = clean_events.where((F.col("event_type") == "REQUESTED") & F.col("user_id").isNotNull())
    return req.groupBy("city", F.to_date("event_ts").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", rsd).alias("riders_estimate"),
    )


def price_quantiles_approx(summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Trips and approximate 50th, 90th and 99th percentiles of quoted fares per city."""
    s = summary.where(_finite_positive(F.col("quoted_price")))
    q = F.percentile_approx("quoted_price", [0.5, 0.9, 0.99], accuracy)
    agg = s.groupBy("city").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select("city", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def trip_duration_quantiles_approx(summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Trips and approximate median and 90th percentile ride seconds per city and ride type."""
    s = summary.where(F.col("started_ts").isNotNull() & F.col("completed_ts").isNotNull()).withColumn(
        "duration_s", seconds_between(F.col("completed_ts"), F.col("started_ts"))
    )
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    agg = s.groupBy("city", "ride_type").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select("city", "ride_type", "trips", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"))


def daily_rider_summaries(clean_events: DataFrame, log_size: int = 14) -> DataFrame:
    """Requests per city and UTC day, with a sketch of their riders that takes 2 ** ``log_size`` bytes at most."""
    asked = clean_events.where((F.col("event_type") == "REQUESTED") & F.col("user_id").isNotNull())
    return asked.groupBy("city", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg("user_id", F.lit(log_size)).alias("riders")
    )


def riders_by_date_range(summaries: DataFrame) -> DataFrame:
    """Requests and estimated distinct riders per city for every range between two of its days.

    Ranges with the same first day grow day by day, so each takes one more
    summary instead of all that it covers.
    """
    first = summaries.select(F.col("city").alias("first_city"), F.col("day").alias("first_day"))
    ranges = summaries.join(first, F.col("city").eqNullSafe(F.col("first_city")) & (F.col("first_day") <= F.col("day")))
    so_far = Window.partitionBy("city", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select(
        "city",
        "first_day",
        F.col("day").alias("last_day"),
        F.sum("requests").over(so_far).alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("riders").over(so_far)).alias("riders_estimate"),
    )
