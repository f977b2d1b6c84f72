"""Ride demand: forecasts per city and hour, and cells where it exceeds the drivers around."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.operators.grid import with_cells
from ridestream.operators.validation import bad_coordinates


def past_demand(hourly_demand: DataFrame, day: str, half_life_days: float = 14.0) -> DataFrame:
    """Requests per city, date and hour of day before ``day``, with a weight that fades with age."""
    age = F.datediff(F.lit(day).cast("date"), F.to_date("hour"))
    return hourly_demand.where(F.col("city").isNotNull() & (F.col("hour") < F.lit(day).cast("timestamp"))).select(
        "city", F.to_date("hour").alias("date"), F.hour("hour").alias("hour_of_day"), "requests", F.pow(F.lit(0.5), age / half_life_days).alias("weight")
    )


def demand_forecast_hourly(past: DataFrame, day: str, shared_days: float = 2.0) -> DataFrame:
    """Expected requests of every city for each UTC hour of ``day``.

    The forecast is a city's mean demand at that hour over the days with any
    requests, recent days weighing more. So that a few quiet days don't decide
    it, the daily pattern of all cities, scaled to the city's size, counts
    like ``shared_days`` further days. An hour without requests counts as 0.
    """
    seen = F.sum(F.col("requests") * F.col("weight"))
    days = past.select("date", "weight").distinct().agg(F.sum("weight")).scalar()
    pattern = past.groupBy("hour_of_day").agg((seen / past.agg(seen).scalar()).alias("share"))
    own = past.groupBy("city", "hour_of_day").agg(seen.alias("seen"))
    cities = past.groupBy("city").agg((seen / days).alias("per_day")).withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    joined = cities.join(own, ["city", "hour_of_day"], "left").join(pattern, "hour_of_day", "left").fillna(0.0, ["seen", "share"])
    hour = F.lit(day).cast("timestamp") + F.make_dt_interval(hours=F.col("hour_of_day"))
    expected = (F.col("seen") + shared_days * F.col("per_day") * F.col("share")) / (days + shared_days)
    return joined.select("city", hour.alias("hour"), expected.alias("expected_requests"))


def surge_cells(requests: DataFrame, points: DataFrame, window_minutes: int = 15, every_minutes: int = 5) -> DataFrame:
    """Requests and distinct drivers per grid cell and overlapping window, for those with a request.

    ``requests`` has ``event_ts, origin_lat, origin_lon`` and ``points`` has
    ``driver_id, event_ts, lat, lon``. Windows last ``window_minutes`` and one
    starts every ``every_minutes``, counted from the full hour; the first must
    be a multiple of the second. ``surge`` tells whether requests exceed drivers.
    """
    width = every_minutes * 60

    def by_slot(rows: DataFrame) -> DataFrame:
        return with_cells(rows).withColumn("slot", F.floor(F.unix_seconds("event_ts") / width))

    def in_windows(slots: DataFrame) -> DataFrame:
        earlier = F.sequence(F.col("slot") - (window_minutes // every_minutes - 1), F.col("slot"))
        return slots.withColumn("slot", F.explode(earlier))

    window = ["cell_lat", "cell_lon", "slot"]
    placed = requests.where(~bad_coordinates(F.col("origin_lat"), F.col("origin_lon"))).select("event_ts", F.col("origin_lat").alias("lat"), F.col("origin_lon").alias("lon"))
    asked = in_windows(by_slot(placed).groupBy(*window).agg(F.count(F.lit(1)).alias("n"))).groupBy(*window).agg(F.sum("n").alias("requests"))
    # A driver counts once per slot before the slots are copied into their windows.
    seen = by_slot(points.where(F.col("driver_id").isNotNull())).select(*window, "driver_id").distinct()
    around = in_windows(seen).distinct().groupBy(*window).agg(F.count(F.lit(1)).alias("drivers"))
    drivers = F.coalesce("drivers", F.lit(0)).cast("bigint")
    return asked.join(around, window, "left").select(
        "cell_lat",
        "cell_lon",
        F.timestamp_seconds(F.col("slot") * width).alias("window_start"),
        F.timestamp_seconds(F.col("slot") * width + window_minutes * 60).alias("window_end"),
        "requests",
        drivers.alias("drivers"),
        (F.col("requests") > drivers).alias("surge"),
    )
