"""Payments made where the driver never was.

A payment is suspicious when none of its driver's GPS points from the
``window_minutes`` before it lies within ``radius_km`` of where it was made.
Points and payments meet in an interval join keyed by driver and a time
bucket as wide as the window: a payment looks into the bucket of its time
and the one before, so each payment meets only that driver's points of
about two windows, and a driver id carried by many devices is still split
by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.geo import haversine_km
from ridestream.operators.grid import with_cells
from ridestream.operators.validation import bad_coordinates


def payments_off_route(
    payments: DataFrame, clean_points: DataFrame, radius_km: float = 1.0, window_minutes: float = 30.0
) -> DataFrame:
    """One row per payment: nearest driver point in the window, points checked, and the flag.

    ``payments`` holds ``payment_id``, ``trip_id``, ``driver_id``, ``paid_at``,
    ``lat`` and ``lon``; ``clean_points`` the clean GPS points.
    """
    width = int(window_minutes * 60 * 1_000_000)

    def bucket(col):
        return F.floor(F.unix_micros(col) / F.lit(width)).cast("bigint")

    pay = payments.select("payment_id", "trip_id", "driver_id", "paid_at", F.col("lat").alias("pay_lat"), F.col("lon").alias("pay_lon"))
    pay_keys = pay.withColumn("bucket", F.explode(F.array(bucket(F.col("paid_at")) - 1, bucket(F.col("paid_at")))))
    pts = clean_points.where(F.col("driver_id").isNotNull()).select(
        "driver_id", "event_ts", "lat", "lon", bucket(F.col("event_ts")).alias("bucket")
    )
    start = F.col("paid_at") - F.make_dt_interval(secs=F.lit(window_minutes * 60.0))
    near = pay_keys.join(pts, ["driver_id", "bucket"]).where(
        (F.col("event_ts") >= start) & (F.col("event_ts") <= F.col("paid_at"))
    )
    dist = near.groupBy("payment_id").agg(
        F.min(haversine_km(F.col("lat"), F.col("lon"), F.col("pay_lat"), F.col("pay_lon"))).alias("nearest_km"),
        F.count(F.lit(1)).alias("points_checked"),
    )
    out = pay.join(dist, "payment_id", "left")
    return out.select(
        "payment_id",
        "trip_id",
        "driver_id",
        "paid_at",
        F.col("pay_lat").alias("lat"),
        F.col("pay_lon").alias("lon"),
        "nearest_km",
        F.coalesce("points_checked", F.lit(0)).cast("bigint").alias("points_checked"),
        (F.col("nearest_km").isNull() | (F.col("nearest_km") > radius_km)).alias("flagged"),
    )


def payments_in_unknown_places(payments: DataFrame, points: DataFrame) -> DataFrame:
    """Payments made where their driver had never been: no earlier point in the same or a bordering grid cell.

    Payments without a driver or usable coordinates can't be judged and are
    left out. Only the first visit of each driver to each cell matters, so
    points are reduced to that before they meet the payments.
    """
    first_visits = (
        with_cells(points.where(F.col("driver_id").isNotNull())).groupBy("driver_id", "cell_lat", "cell_lon").agg(F.min("event_ts").alias("first_visit"))
    )
    judged = payments.where(F.col("driver_id").isNotNull() & ~bad_coordinates(F.col("lat"), F.col("lon")))
    around = lambda cell: F.explode(F.sequence(F.col(cell) - 1, F.col(cell) + 1)).alias(cell)
    looked_up = with_cells(judged).select("payment_id", "driver_id", "paid_at", around("cell_lat"), "cell_lon").select(
        "payment_id", "driver_id", "paid_at", "cell_lat", around("cell_lon")
    )
    cleared = looked_up.join(first_visits, ["driver_id", "cell_lat", "cell_lon"]).where("first_visit <= paid_at").select("payment_id").distinct()
    return judged.join(cleared, "payment_id", "left_anti")
