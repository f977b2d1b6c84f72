"""Pickup hotspots: k-means of ride request origins, per city, iterated as Spark jobs.

All cities are clustered at once. Each round joins every origin with its
city's current centers (one small array per city), picks the nearest center
with a JVM higher-order function, and averages the members of each cluster in
a hash aggregate. Centers are checkpointed every round to cut the lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestream.operators.trips import rank_within

BROADCAST_CITIES = 100_000


def _squared(lat: Column, lon: Column, c: Column) -> Column:
    # Equirectangular distance: longitude scaled by the cosine of the latitude.
    dx = (lon - c["lon"]) * F.cos(F.radians(lat))
    dy = lat - c["lat"]
    return dx * dx + dy * dy


def _center_arrays(centers: DataFrame) -> DataFrame:
    return centers.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("cluster_id", "lat", "lon"))).alias("centers"))


def _assign(points: DataFrame, arrays: DataFrame) -> DataFrame:
    small = F.broadcast(arrays) if arrays.count() <= BROADCAST_CITIES else arrays
    joined = points.join(small, "city")
    zero = F.struct(F.lit(-1).alias("id"), F.lit(float("inf")).alias("d"))

    def nearest(acc: Column, c: Column) -> Column:
        d = _squared(F.col("lat"), F.col("lon"), c)
        return F.when(d < acc["d"], F.struct(c["cluster_id"].alias("id"), d.alias("d"))).otherwise(acc)

    return joined.withColumn("cluster_id", F.aggregate("centers", zero, nearest)["id"]).drop("centers")


def pickup_hotspots(origins: DataFrame, k: int = 5, iterations: int = 10) -> DataFrame:
    """Per city, ``k`` hotspot centers of request origins with their request counts.

    ``origins`` holds ``city``, ``lat``, ``lon`` and ``event_id``. Initial
    centers are the origins with the smallest hash of their event id.
    """
    pts = origins.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    pts = pts.select(F.coalesce("city", F.lit("")).alias("city"), "lat", "lon", "event_id").persist(StorageLevel.MEMORY_AND_DISK)
    seeds = rank_within(pts, ["city"], [F.xxhash64("event_id"), F.col("event_id")], k)
    centers = seeds.select("city", (F.col("rank") - 1).cast("int").alias("cluster_id"), "lat", "lon").checkpoint()
    for _ in range(iterations):
        assigned = _assign(pts, _center_arrays(centers))
        moved = assigned.groupBy("city", "cluster_id").agg(F.avg("lat").alias("new_lat"), F.avg("lon").alias("new_lon"))
        centers = (
            centers.join(moved, ["city", "cluster_id"], "left")
            .select(
                "city",
                "cluster_id",
                F.coalesce("new_lat", "lat").alias("lat"),
                F.coalesce("new_lon", "lon").alias("lon"),
            )
            .checkpoint()
        )
    final = _assign(pts, _center_arrays(centers))
    counts = final.groupBy("city", "cluster_id").agg(F.count(F.lit(1)).alias("requests"))
    out = centers.join(counts, ["city", "cluster_id"], "left").select(
        F.when(F.col("city") == "", F.lit(None)).otherwise(F.col("city")).alias("city"),
        "cluster_id",
        F.col("lat").alias("center_lat"),
        F.col("lon").alias("center_lon"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
    ).checkpoint()
    pts.unpersist()
    return out
