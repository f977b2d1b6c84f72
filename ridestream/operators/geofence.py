"""Geofencing: GPS points against risk-zone polygons.

Zones are matched through a grid: each zone's bounding box is expanded into
the grid cells it touches, points compute their own cell, and the two meet in
an equi-join on the cell. Only candidate pairs then run the exact even-odd
polygon test, so the work grows with points times the zones that share their
cell, never with points times all zones. The zone-cell table is broadcast
only when its counted size is under a limit; otherwise Spark shuffles both
sides on the cell and adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.geo import point_in_ring
from ridestream.functions.hashing import hashed_uuid
from ridestream.functions.schemas import PLACEHOLDER_TRIP_ID

CELLS_PER_DEGREE = 100
BROADCAST_CELL_ROWS = 200_000


def _ring_without_closing_vertex(poly: Column) -> Column:
    n = F.size(poly)
    closes = (n >= 2) & (F.get(poly, 0) == F.get(poly, n - 1))
    return F.when(closes, F.slice(poly, 1, n - 1)).otherwise(poly)


def registry_with_status(zones: DataFrame) -> DataFrame:
    """Distinct registry rows with the cleaned ring and a ``problem`` (null when usable)."""
    distinct = zones.dropDuplicates()
    ring = _ring_without_closing_vertex(F.col("polygon"))
    checked = distinct.withColumn("ring", ring)
    problem = (
        F.when(F.col("polygon").isNull(), F.lit("null_polygon"))
        .when(F.size(F.array_distinct("ring")) < 3, F.lit("too_few_vertices"))
    )
    return checked.withColumn("problem", problem)


def clean_registry(zones: DataFrame) -> DataFrame:
    """One usable polygon per zone: at least 3 distinct vertices, closing vertex dropped."""
    ok = registry_with_status(zones).where(F.col("problem").isNull())
    return ok.select(
        "zone_id",
        "city",
        F.trim("zone_name").alias("zone_name"),
        "category",
        "risk_level",
        F.size("ring").cast("int").alias("vertices"),
        "ring",
        "active_from",
        "active_to",
    )


def registry_quarantine(zones: DataFrame) -> DataFrame:
    """Unusable zones with the reason they were set aside."""
    bad = registry_with_status(zones).where(F.col("problem").isNotNull())
    return bad.select("zone_id", "city", "zone_name", F.col("problem").alias("reason"))


def zone_cells(registry: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """One row per zone and grid cell its bounding box touches."""
    k = F.lit(cells_per_degree)
    lats = F.transform("ring", lambda v: v["lat"])
    lons = F.transform("ring", lambda v: v["lon"])
    boxed = registry.select(
        "zone_id",
        "risk_level",
        "ring",
        "active_from",
        "active_to",
        F.floor(F.array_min(lats) * k).cast("int").alias("lat0"),
        F.floor(F.array_max(lats) * k).cast("int").alias("lat1"),
        F.floor(F.array_min(lons) * k).cast("int").alias("lon0"),
        F.floor(F.array_max(lons) * k).cast("int").alias("lon1"),
    )
    rows = boxed.withColumn("cell_lat", F.explode(F.sequence("lat0", "lat1")))
    rows = rows.withColumn("cell_lon", F.explode(F.sequence("lon0", "lon1")))
    return rows.drop("lat0", "lat1", "lon0", "lon1")


def _maybe_broadcast(df: DataFrame, limit: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= limit else df


def geofence_hits(
    points: DataFrame,
    registry: DataFrame,
    cells_per_degree: int = CELLS_PER_DEGREE,
    broadcast_rows: int = BROADCAST_CELL_ROWS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Point-zone pairs where the zone is active at the point's time and contains it."""
    cells = _maybe_broadcast(zone_cells(registry, cells_per_degree), broadcast_rows)
    k = F.lit(cells_per_degree)
    pts = points.withColumns(
        {"cell_lat": F.floor(F.col("lat") * k).cast("int"), "cell_lon": F.floor(F.col("lon") * k).cast("int")}
    )
    pairs = pts.join(cells, ["cell_lat", "cell_lon"])
    active = (F.col("active_from") <= F.col("event_ts")) & (
        F.col("active_to").isNull() | (F.col("event_ts") < F.col("active_to"))
    )
    hits = pairs.where(active & point_in_ring(F.col("lat"), F.col("lon"), F.col("ring")))
    return hits.select(
        "event_id", "zone_id", "trip_id", "driver_id", "event_ts", "lat", "lon", "risk_level", *keep
    )


def zone_alerts(hits: DataFrame) -> DataFrame:
    """One keyed alert per point with a hit, for its highest-risk zone (ties to the smaller id)."""
    rank = F.struct(
        F.coalesce(F.col("risk_level"), F.lit(-(2**31))).alias("lvl"), (-F.col("zone_id")).alias("neg_id")
    )
    per_point = hits.groupBy("event_id").agg(
        F.max_by(
            F.struct("zone_id", "timestamp_utc", "trip_id", "user_id", "driver_id", "lat", "lon"), rank
        ).alias("z")
    )
    return per_point.select(
        F.col("z.trip_id").alias("key"),
        hashed_uuid(F.col("event_id")).alias("event_id"),
        F.col("event_id").alias("source_event_id"),
        F.col("z.timestamp_utc").alias("source_timestamp_utc"),
        F.col("z.trip_id").alias("trip_id"),
        F.col("z.user_id").alias("user_id"),
        F.col("z.driver_id").alias("driver_id"),
        F.col("z.lat").alias("lat"),
        F.col("z.lon").alias("lon"),
        F.lit(True).alias("risk_alert"),
        F.concat(F.lit("zone:"), F.col("z.zone_id").cast("string")).alias("reason"),
        F.col("z.zone_id").alias("zone_id"),
        F.lit("1.0").alias("schema_version"),
    )


def zone_visits(sequenced_hits: DataFrame) -> DataFrame:
    """Maximal runs of consecutive trip points inside the same zone.

    ``sequenced_hits`` carries ``seq``, the point's position in its trip. A
    hit starts a visit when the trip's previous point has no hit in the same
    zone, and ends one when the next point has none; both are equi-joins on
    (trip, zone, position), whose keys are unique. The k-th start pairs with
    the k-th end, so only visit boundaries are ever ordered per trip and zone.
    """
    keys = ["trip_id", "zone_id", "seq"]
    h = sequenced_hits.select(*keys, "event_ts")
    has_next = h.select("trip_id", "zone_id", (F.col("seq") - 1).alias("seq"), F.lit(True).alias("_next"))
    has_prev = h.select("trip_id", "zone_id", (F.col("seq") + 1).alias("seq"), F.lit(True).alias("_prev"))
    flagged = h.join(has_next, keys, "left").join(has_prev, keys, "left")
    nth = Window.partitionBy("trip_id", "zone_id").orderBy("seq")
    starts = flagged.where(F.col("_prev").isNull()).select(
        "trip_id", "zone_id", F.col("seq").alias("s0"), F.col("event_ts").alias("enter_ts"), F.row_number().over(nth).alias("k")
    )
    ends = flagged.where(F.col("_next").isNull()).select(
        "trip_id", "zone_id", F.col("seq").alias("s1"), F.col("event_ts").alias("exit_ts"), F.row_number().over(nth).alias("k")
    )
    visits = starts.join(ends, ["trip_id", "zone_id", "k"])
    return visits.select(
        "trip_id", "zone_id", "enter_ts", "exit_ts", (F.col("s1") - F.col("s0") + 1).cast("bigint").alias("points")
    )


def zone_dwell_time(visits: DataFrame) -> DataFrame:
    """Per zone and UTC day of entry: visits, distinct trips and seconds inside."""
    return visits.groupBy("zone_id", F.to_date("enter_ts").alias("visit_date")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("trip_id").alias("trips"),
        F.sum((F.unix_micros("exit_ts") - F.unix_micros("enter_ts")) / 1_000_000.0).alias("dwell_s"),
    )


def zone_exposure_by_driver(hits: DataFrame) -> DataFrame:
    """Per driver and UTC day: points inside zones, distinct zones, highest risk level."""
    return (
        hits.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id", F.to_date("event_ts").alias("activity_date"))
        .agg(
            F.count_distinct("event_id").alias("points_in_zones"),
            F.count_distinct("zone_id").alias("zones"),
            F.max("risk_level").alias("max_risk_level"),
        )
    )


def dedup_alerts(hits: DataFrame, min_gap_minutes: float = 5.0) -> DataFrame:
    """At most one alert per trip and zone in any ``min_gap_minutes``.

    Hits of one trip and zone are folded in time order: a hit is kept when it
    comes at least the gap after the last kept one. The fold is a JVM
    higher-order ``aggregate`` over that trip-zone's hits.
    """
    real = hits.where(F.col("trip_id") != PLACEHOLDER_TRIP_ID)
    grouped = real.groupBy("trip_id", "zone_id").agg(
        F.array_sort(F.collect_list(F.struct("event_ts", "event_id"))).alias("hits")
    )
    gap = F.make_dt_interval(secs=F.lit(float(min_gap_minutes) * 60.0))
    zero = F.struct(
        F.lit(None).cast("timestamp").alias("last"),
        F.array().cast("array<struct<event_ts:timestamp,event_id:string>>").alias("kept"),
    )

    def step(acc: Column, h: Column) -> Column:
        take = acc["last"].isNull() | (h["event_ts"] >= acc["last"] + gap)
        return F.when(
            take, F.struct(h["event_ts"].alias("last"), F.array_append(acc["kept"], h).alias("kept"))
        ).otherwise(acc)

    folded = grouped.select("trip_id", "zone_id", F.explode(F.aggregate("hits", zero, step)["kept"]).alias("h"))
    return folded.select(
        F.col("h.event_id").alias("event_id"), "zone_id", "trip_id", F.col("h.event_ts").alias("event_ts")
    )
