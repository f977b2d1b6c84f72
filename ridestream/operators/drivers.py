"""Driver analytics from clean points and trip facts.

Driver-level groupings include the placeholder trip id (its points still
belong to a real driver) but never count it as a trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.event_time import seconds_between
from ridestream.functions.schemas import PLACEHOLDER_TRIP_ID
from ridestream.operators.sessions import bucket_sessions, session_of_points
from ridestream.operators.trips import rank_within


def _real_trip(col: str = "trip_id"):
    return F.when(F.col(col) != PLACEHOLDER_TRIP_ID, F.col(col))


def driver_points(clean_points: DataFrame) -> DataFrame:
    return clean_points.where(F.col("driver_id").isNotNull())


def driver_latest_location(clean_points: DataFrame) -> DataFrame:
    """Last known position per driver: greatest event time, ties to the greater event id."""
    latest = driver_points(clean_points).groupBy("driver_id").agg(
        F.max_by(F.struct("event_ts", "lat", "lon", "trip_id", "status"), F.struct("event_ts", "event_id")).alias("p")
    )
    return latest.select(
        "driver_id",
        F.col("p.event_ts").alias("event_ts"),
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        F.col("p.trip_id").alias("trip_id"),
        F.col("p.status").alias("status"),
    )


def driver_daily_activity(clean_points: DataFrame, summary: DataFrame) -> DataFrame:
    """Per driver and UTC day: points, trips, active span and completed trips."""
    pts = driver_points(clean_points).groupBy("driver_id", F.to_date("event_ts").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(_real_trip()).alias("trips"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    done = (
        summary.where(F.col("driver_id").isNotNull() & F.col("completed_ts").isNotNull())
        .groupBy("driver_id", F.to_date("completed_ts").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("completed_trips"))
    )
    both = pts.join(done, ["driver_id", "activity_date"], "full_outer")
    return both.select(
        "driver_id",
        "activity_date",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        "first_ts",
        "last_ts",
        F.coalesce("completed_trips", F.lit(0)).cast("bigint").alias("completed_trips"),
    )


def driver_shift_sessions(clean_points: DataFrame, max_gap_minutes: float = 30.0) -> DataFrame:
    """Split each driver's points into shifts separated by silences over ``max_gap_minutes``.

    Built from gap-wide time buckets (``ridestream.operators.sessions``), so a
    driver id shared by many devices does not end up in a single task.
    Distinct trips per shift come from distinct (driver, bucket, trip) triples.
    """
    pts = driver_points(clean_points)
    gap_s = max_gap_minutes * 60.0
    buckets = bucket_sessions(pts, "driver_id", gap_s)
    shifts = buckets.groupBy("driver_id", "session_no").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("points").alias("points")
    )
    trips = (
        session_of_points(pts.select("driver_id", "event_ts", _real_trip().alias("trip")).where(F.col("trip").isNotNull()), "driver_id", gap_s, buckets)
        .groupBy("driver_id", "session_no")
        .agg(F.count_distinct("trip").alias("trips"))
    )
    out = shifts.join(trips, ["driver_id", "session_no"], "left")
    return out.select(
        "driver_id",
        "session_start",
        "session_end",
        F.col("points").cast("bigint").alias("points"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
    )


def top_drivers_by_points(clean_points: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` drivers by GPS points per UTC day, ties to the smaller driver id."""
    daily = driver_points(clean_points).groupBy(F.to_date("event_ts").alias("activity_date"), "driver_id").agg(
        F.count(F.lit(1)).alias("points")
    )
    ranked = rank_within(daily, ["activity_date"], [F.col("points").desc(), F.col("driver_id").asc()], top)
    return ranked.select("activity_date", F.col("rank").cast("int").alias("rank"), "driver_id", "points")


#: Widths in seconds of the time cells that trips are matched on, from an hour up to more than all of calendar time.
OVERLAP_CELLS = [3600 * 16**k for k in range(8)]


def served_trips(summary: DataFrame) -> DataFrame:
    """Accepted trips that ended, with the time from acceptance to completion or cancellation."""
    end = F.coalesce("completed_ts", "cancelled_ts").alias("end_ts")
    return summary.where(F.col("driver_id").isNotNull()).select("driver_id", "trip_id", "accepted_ts", end).where("end_ts > accepted_ts")


def driver_overlapping_trips(served: DataFrame) -> DataFrame:
    """Pairs of trips that one driver served at the same time, the one accepted earlier first.

    Two trips overlap when the later one is accepted before the earlier one
    ends. Each trip covers at most two time cells about as long as itself, and
    is looked up by its acceptance in one cell of every width. A pair thus
    meets once, and a driver with very many trips is split by time.
    """
    seconds = lambda time: F.unix_seconds(time)
    level = F.lit(len(OVERLAP_CELLS) - 1)
    for k in range(len(OVERLAP_CELLS) - 2, -1, -1):
        level = F.when(seconds(F.col("end_ts")) - seconds(F.col("accepted_ts")) < OVERLAP_CELLS[k], k).otherwise(level)
    width = F.element_at(F.array(*map(F.lit, OVERLAP_CELLS)), level + 1)
    cell = lambda time, size: F.floor(seconds(time) / size)
    covered = F.array_distinct(F.array(cell(F.col("accepted_ts"), width), cell(F.col("end_ts"), width)))
    first = served.select(
        "driver_id", level.alias("level"), F.explode(covered).alias("cell"),
        F.col("trip_id").alias("first_trip_id"), F.col("accepted_ts").alias("first_ts"), F.col("end_ts").alias("first_end"),
    )
    cells = F.array(*(F.struct(F.lit(k).alias("level"), cell(F.col("accepted_ts"), size).alias("cell")) for k, size in enumerate(OVERLAP_CELLS)))
    second = served.select("driver_id", F.inline(cells), F.col("trip_id").alias("second_trip_id"), F.col("accepted_ts").alias("overlap_start"), "end_ts")
    in_order = F.struct("first_ts", "first_trip_id") < F.struct(F.col("overlap_start").alias("first_ts"), F.col("second_trip_id").alias("first_trip_id"))
    pairs = first.join(second, ["driver_id", "level", "cell"]).where(in_order & (F.col("overlap_start") < F.col("first_end")))
    return pairs.withColumn("overlap_end", F.least("first_end", "end_ts")).select(
        "driver_id", "first_trip_id", "second_trip_id", "overlap_start", "overlap_end",
        seconds_between(F.col("overlap_end"), F.col("overlap_start")).alias("overlap_s"),
    )
