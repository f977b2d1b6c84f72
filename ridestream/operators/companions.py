"""Drivers whose devices move together for minutes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.geo import EARTH_RADIUS_KM, haversine_km


def minute_positions(clean_points: DataFrame) -> DataFrame:
    """Each driver's last position in every minute with points (ties to the greater event id)."""
    latest = F.max_by(F.struct("lat", "lon"), F.struct("event_ts", "event_id")).alias("p")
    own = clean_points.where(F.col("driver_id").isNotNull())
    return own.groupBy("driver_id", F.date_trunc("minute", "event_ts").alias("minute")).agg(latest).select("driver_id", "minute", "p.lat", "p.lon")


def _place() -> list[Column]:
    """Position in km from the Earth's centre, which has no date line and no poles."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return [EARTH_RADIUS_KM * axis for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def drivers_travelling_together(clean_points: DataFrame, max_m: float = 500.0, min_minutes: int = 2) -> DataFrame:
    """Pairs of drivers at most ``max_m`` apart in ``min_minutes`` successive minutes or more, a row per unbroken run.

    Space is cut into cubes twice as wide as the distance. One driver of a pair
    is looked for in all cubes that the other one's surroundings touch, three or
    four on average, so drivers meet only those around them.
    """
    km = max_m / 1000.0
    positions = minute_positions(clean_points)

    def cube(shift: tuple[float, ...]) -> Column:
        return F.struct(*(F.floor((axis + by) / (2 * km)).alias(name) for axis, by, name in zip(_place(), shift, "xyz")))

    # A trace of slack keeps pairs that are exactly that far apart.
    reach = km * (1 + 1e-6)
    near = F.array_distinct(F.array(*(cube(corner) for corner in product((-reach, reach), repeat=3))))
    a = positions.select(F.col("driver_id").alias("driver_a"), "minute", F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.explode(near).alias("cube"))
    b = positions.select(F.col("driver_id").alias("driver_b"), "minute", "lat", "lon", cube((0.0, 0.0, 0.0)).alias("cube"))
    met = a.join(b, ["minute", "cube"]).where("driver_a < driver_b")
    close = met.select("driver_a", "driver_b", "minute", (haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon")) * 1000.0).alias("m")).where(F.col("m") <= max_m)
    # In a run, the number of the minute and its place among the pair's minutes grow alike.
    place = F.row_number().over(Window.partitionBy("driver_a", "driver_b").orderBy("minute"))
    runs = close.withColumn("run", F.unix_seconds("minute") / 60 - place).groupBy("driver_a", "driver_b", "run").agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"), F.count(F.lit(1)).alias("minutes"), F.max("m").alias("max_distance_m")
    )
    return runs.where(F.col("minutes") >= min_minutes).drop("run")
