"""The nearest free drivers for each ride request.

A driver's position holds from one GPS point to the next, so it matches a
request by minute and by place. Places are squares of a grid: the search starts
with the small squares around a request and goes on with larger ones only for
requests that have not found enough drivers within the distance that the
squares are sure to cover. The last round takes the whole globe, so no distance
is too far, and yet most requests meet only the drivers around them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestream.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridestream.operators.ordering import ordered_steps
from ridestream.sources.storage import materialize

#: Squares per round of the search: 360 degrees are cut into so many, from about 2 km to the whole globe.
ROUNDS = (1 << 14, 1 << 11, 1 << 8, 1 << 5, 1)
MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def _micros(name: str) -> Column:
    return F.unix_micros(F.col(name))


def position_spans(points: DataFrame, max_age_minutes: float = 30.0) -> DataFrame:
    """``driver_id, position_ts, lat, lon`` of each point, with ``from_us`` and ``to_us`` between which it is the driver's latest.

    The span holds its start but not its end. A point expires after ``max_age_minutes``, the last moment included.
    """
    own = points.where(F.col("driver_id").isNotNull()).select("driver_id", "event_id", "event_ts", "lat", "lon")
    carry = ["event_ts", "lat", "lon"]
    steps = ordered_steps(own, "driver_id", carry).where(F.col("prev_event_ts").isNotNull())
    followed = steps.select("driver_id", *(F.col(f"prev_{c}").alias(c) for c in carry), _micros("event_ts").alias("next_us"))
    last = own.groupBy("driver_id").agg(F.max_by(F.struct(*carry), F.struct("event_ts", "event_id")).alias("p"))
    ends = last.select("driver_id", "p.*", F.lit(None).cast("bigint").alias("next_us"))
    expires = _micros("event_ts") + int(max_age_minutes * MINUTE_US) + 1
    spans = followed.unionByName(ends).select(
        "driver_id", F.col("event_ts").alias("position_ts"), "lat", "lon", _micros("event_ts").alias("from_us"), F.least("next_us", expires).alias("to_us")
    )
    return spans.where("from_us < to_us")


def with_busy_times(spans: DataFrame, trips: DataFrame) -> DataFrame:
    """Spans by minute with what is known of their driver's trips then.

    ``busy_until`` is the latest end of the trips accepted in earlier hours and
    ``accepted`` lists those of the same hour, so even a driver with very many
    trips never has them in one row. Trips without an end never end.
    """
    minutes = spans.withColumn("minute", F.explode(F.sequence(F.floor(F.col("from_us") / MINUTE_US), F.floor((F.col("to_us") - 1) / MINUTE_US))))
    minutes = minutes.withColumn("hour", F.floor(F.col("minute") / 60))
    end = F.coalesce(_micros("completed_ts"), _micros("cancelled_ts"), F.lit((1 << 63) - 1))
    served = trips.where(F.col("driver_id").isNotNull() & F.col("accepted_ts").isNotNull()).select("driver_id", _micros("accepted_ts").alias("start_us"), end.alias("end_us"))
    by_hour = served.where("start_us < end_us").groupBy("driver_id", F.floor(F.col("start_us") / HOUR_US).alias("hour")).agg(
        F.max("end_us").alias("ends"), F.collect_set(F.struct("start_us", "end_us")).alias("accepted")
    )
    seen = minutes.select("driver_id", "hour").distinct().join(by_hour, ["driver_id", "hour"], "full")
    earlier = Window.partitionBy("driver_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return minutes.join(seen.select("driver_id", "hour", "accepted", F.max("ends").over(earlier).alias("busy_until")), ["driver_id", "hour"]).drop("hour")


def _square(degrees: Column, squares: int) -> Column:
    return F.pmod(F.floor((degrees + 180.0) / (360.0 / squares)), F.lit(squares))


def _sure_km(lat: Column, squares: int) -> Column:
    """A distance within which every place lies in the square of a point or in one next to it."""
    return EARTH_RADIUS_KM * F.asin(F.cos(F.radians(lat)) * math.sin(math.radians(360.0 / squares))) * (1 - 1e-9)


def nearest_free_drivers(spark: SparkSession, requests: DataFrame, points: DataFrame, trips: DataFrame, drivers: int = 3, max_age_minutes: float = 30.0) -> DataFrame:
    """The ``drivers`` nearest free drivers of each request at its time, nearest first.

    ``requests`` has ``event_id, trip_id, event_ts, origin_lat, origin_lon``,
    ``points`` the clean GPS points and ``trips`` the trip summary. A driver is
    free when their latest point is at most ``max_age_minutes`` old and none of
    their trips is under way. Ties go to the smaller driver id.
    """
    positions = materialize(spark, with_busy_times(position_spans(points, max_age_minutes), trips), "driver-positions")
    wanted = requests.select("event_id", "trip_id", _micros("event_ts").alias("t"), F.col("origin_lat").alias("o_lat"), F.col("origin_lon").alias("o_lon"))
    open_requests = materialize(spark, wanted.withColumn("minute", F.floor(F.col("t") / MINUTE_US)), "requests")
    order = Window.partitionBy("event_id").orderBy("distance_km", "driver_id")
    free = (F.coalesce(F.col("busy_until"), F.lit(0)) <= F.col("t")) & ~F.coalesce(
        F.exists("accepted", lambda trip: (trip["start_us"] <= F.col("t")) & (F.col("t") < trip["end_us"])), F.lit(False)
    )
    found = []
    for squares in ROUNDS:
        asking, there = open_requests, positions
        if squares > 1:
            near = F.sequence(F.lit(-1), F.lit(1))
            for axis in ("lat", "lon"):
                step = F.explode(near).alias("step")
                asking = asking.select("*", step).withColumn(f"s_{axis}", F.pmod(_square(F.col(f"o_{axis}"), squares) + F.col("step"), F.lit(squares))).drop("step")
                there = there.withColumn(f"s_{axis}", _square(F.col(axis), squares))
        keys = ["minute"] if squares == 1 else ["minute", "s_lat", "s_lon"]
        met = asking.join(there, keys).where((F.col("from_us") <= F.col("t")) & (F.col("t") < F.col("to_us")) & free)
        met = met.select("event_id", "trip_id", "o_lat", "driver_id", haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("lat"), F.col("lon")).alias("distance_km"), "position_ts")
        nearest = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= drivers)
        if squares > 1:
            nearest = materialize(spark, nearest, "nearest-drivers")
            done = nearest.where((F.col("rank") == drivers) & (F.col("distance_km") <= _sure_km(F.col("o_lat"), squares))).select("event_id")
            open_requests = materialize(spark, open_requests.join(done, "event_id", "left_anti"), "requests")
            nearest = nearest.join(done, "event_id", "left_semi")
        found.append(nearest.select("event_id", "rank", "trip_id", "driver_id", "distance_km", "position_ts"))
        if squares > 1 and open_requests.isEmpty():
            break
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
