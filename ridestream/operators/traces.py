"""Per-trip GPS traces: ordering, distance, speed, gaps and the trip window.

All of these read clean points without the placeholder trip id (the known
hot key), ordered within a trip by event time then event id. Predecessors
and positions come from time-bucketed ordering (``ordering.ordered_steps``)
and gaps from gap-wide buckets (``sessions``), so even a trip id carried by
a large share of all points is split across tasks by time. Only the trace
itself, one array per trip by definition, gathers a trip in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.functions.event_time import seconds_between
from ridestream.functions.geo import haversine_km
from ridestream.functions.schemas import PLACEHOLDER_TRIP_ID
from ridestream.operators.ordering import ordered_steps
from ridestream.operators.sessions import sessions


def real_trip_points(clean_points: DataFrame) -> DataFrame:
    """Clean points of real trips (placeholder trip id removed)."""
    return clean_points.where(F.col("trip_id") != PLACEHOLDER_TRIP_ID)


def with_previous(points: DataFrame) -> DataFrame:
    """Each point with its predecessor in the trip and the step distance and time.

    Uses time-bucketed ordering (``ridestream.operators.ordering``), so one
    trip id carried by very many points is still split across tasks.
    """
    out = ordered_steps(points, "trip_id", ["event_id", "event_ts", "lat", "lon", "status"])
    return out.withColumns(
        {
            "step_km": haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")),
            "step_s": seconds_between(F.col("event_ts"), F.col("prev_event_ts")),
        }
    )


def trip_gps_trace(clean_points: DataFrame) -> DataFrame:
    """Each trip's points as an array ordered by event time, then event id."""
    pts = real_trip_points(clean_points)
    agg = pts.groupBy("trip_id").agg(
        F.array_sort(F.collect_list(F.struct("event_ts", "event_id", "lat", "lon", "status"))).alias("_pts"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    trace = F.transform(
        "_pts", lambda p: F.struct(p["event_ts"].alias("event_ts"), p["lat"].alias("lat"), p["lon"].alias("lon"), p["status"].alias("status"))
    )
    return agg.select(
        "trip_id",
        F.size("_pts").cast("bigint").alias("n_points"),
        "first_ts",
        "last_ts",
        trace.alias("points"),
    )


def trip_distance(clean_points: DataFrame) -> DataFrame:
    """Driven distance, pickup and ride legs, and duration of each trip."""
    steps = with_previous(real_trip_points(clean_points))

    def both(status: str) -> Column:
        return (F.col("status") == status) & (F.col("prev_status") == status)

    return steps.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.sum(F.when(both("TO_PICKUP"), F.col("step_km"))), F.lit(0.0)).alias("pickup_km"),
        F.coalesce(F.sum(F.when(both("PROGRESS"), F.col("step_km"))), F.lit(0.0)).alias("ride_km"),
        seconds_between(F.max("event_ts"), F.min("event_ts")).alias("duration_s"),
    )


def speed_anomaly_points(clean_points: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Points implying more than ``max_kmh`` from their predecessor, or a jump in zero time."""
    steps = with_previous(real_trip_points(clean_points)).where(F.col("prev_event_id").isNotNull())
    speed = F.when(F.col("step_s") > 0, F.col("step_km") / F.col("step_s") * 3600.0)
    flagged = steps.withColumn("speed_kmh", speed).where(
        (F.col("speed_kmh") > max_kmh) | ((F.col("step_s") == 0) & (F.col("step_km") > 0))
    )
    return flagged.select("event_id", "trip_id", "event_ts", "prev_event_id", "speed_kmh")


def trip_gap_segments(clean_points: DataFrame, max_gap_s: float = 60.0) -> DataFrame:
    """Split trip traces where the device was silent for more than ``max_gap_s``."""
    seg = sessions(real_trip_points(clean_points), "trip_id", max_gap_s)
    return seg.select(
        "trip_id",
        F.col("session_no").alias("segment_no"),
        "start_ts",
        "end_ts",
        F.col("points").cast("bigint").alias("points"),
    )


def gps_outside_trip_window(clean_points: DataFrame, summary: DataFrame) -> DataFrame:
    """Points sent before driver acceptance, after the trip ended, or for a trip never accepted."""
    pts = real_trip_points(clean_points).select("event_id", "trip_id", "event_ts")
    trips = summary.select(
        "trip_id", "accepted_ts", F.coalesce("completed_ts", "cancelled_ts").alias("end_ts")
    )
    joined = pts.join(trips, "trip_id")
    side = (
        F.when(F.col("accepted_ts").isNull(), F.lit("no_window"))
        .when(F.col("event_ts") < F.col("accepted_ts"), F.lit("before"))
        .when(F.col("end_ts").isNotNull() & (F.col("event_ts") > F.col("end_ts")), F.lit("after"))
    )
    return joined.select("event_id", "trip_id", "event_ts", side.alias("side")).where(F.col("side").isNotNull())


def orphan_trips(clean_points: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Trips seen in only one of the two feeds, with their row count there."""
    gps = real_trip_points(clean_points).groupBy("trip_id").agg(F.count(F.lit(1)).alias("gps_rows"))
    life = clean_events.groupBy("trip_id").agg(F.count(F.lit(1)).alias("lc_rows"))
    both = gps.join(life, "trip_id", "full_outer")
    side = F.when(F.col("lc_rows").isNull(), F.lit("gps_only")).when(F.col("gps_rows").isNull(), F.lit("lifecycle_only"))
    return both.select("trip_id", side.alias("side"), F.coalesce("gps_rows", "lc_rows").alias("rows")).where(
        F.col("side").isNotNull()
    )


def point_sequence(clean_points: DataFrame) -> DataFrame:
    """Real-trip points numbered 1.. in trip order as ``seq``."""
    return ordered_steps(real_trip_points(clean_points), "trip_id", [])
