"""Fastest ways through the observed traffic, as shortest paths over the grid.

The graph has a node for each cell and an edge for each pair of cells that a
driver was seen to pass between. It is cut into square regions, whose size
bounds what one task holds. A round solves every region that news has reached,
each on its own, and tells the regions around it of the times that improved. So
the number of rounds follows the regions that a way crosses, not its steps.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions.geo import haversine_km
from ridestream.operators.grid import CELLS_PER_DEGREE, step_cells, traffic_steps
from ridestream.sources.storage import materialize

TIMES = "hot_rank int, lat int, lon int, travel_s double"


def cell_steps(steps: DataFrame) -> DataFrame:
    """Edges ``from_lat, from_lon, to_lat, to_lon, seconds`` between cells in which traffic moves.

    The first half of the way between two centres is driven at the speed of the
    first cell, the second half at that of the second.
    """
    speed = steps.groupBy("cell_lat", "cell_lon").agg((F.sum("step_km") / F.sum("step_s")).alias("km_s")).where("km_s > 0")
    pairs = steps.select("cell_lat", "cell_lon", "to_lat", "to_lon").where("cell_lat <> to_lat or cell_lon <> to_lon").distinct()
    left = pairs.join(speed, ["cell_lat", "cell_lon"]).withColumnsRenamed({"cell_lat": "from_lat", "cell_lon": "from_lon", "km_s": "from_km_s"})
    both = left.join(speed.withColumnsRenamed({"cell_lat": "to_lat", "cell_lon": "to_lon"}), ["to_lat", "to_lon"])
    km = haversine_km(*((F.col(c) + 0.5) / CELLS_PER_DEGREE for c in ("from_lat", "from_lon", "to_lat", "to_lon")))
    return both.select("from_lat", "from_lon", "to_lat", "to_lon", (km / 2 / F.col("from_km_s") + km / 2 / F.col("km_s")).alias("seconds"))


def _region(lat: str, lon: str, size: int) -> list[Column]:
    return [F.floor(F.col(lat) / size).alias("region_lat"), F.floor(F.col(lon) / size).alias("region_lon")]


def _solve(edges: pd.DataFrame, news: pd.DataFrame) -> pd.DataFrame:
    """Fastest times from the cells of a region to each hot cell, by way of the cells that there is news of."""
    into = defaultdict(list)
    for from_lat, from_lon, to_lat, to_lon, seconds in edges[["from_lat", "from_lon", "to_lat", "to_lon", "seconds"]].itertuples(index=False):
        into[to_lat, to_lon].append((seconds, (from_lat, from_lon)))
    found = []
    for rank, times in news.groupby("hot_rank"):
        best = {(row.lat, row.lon): row.travel_s for row in times.itertuples()}
        heap = [(time, cell) for cell, time in best.items()]
        heapq.heapify(heap)
        reached = set()
        while heap:
            time, cell = heapq.heappop(heap)
            if time > best[cell]:
                continue
            for seconds, before in into.get(cell, ()):
                if time + seconds < best.get(before, float("inf")):
                    best[before] = time + seconds
                    reached.add(before)
                    heapq.heappush(heap, (time + seconds, before))
        found += [(rank, *cell, best[cell]) for cell in reached]
    return pd.DataFrame(found, columns=["hot_rank", "lat", "lon", "travel_s"])


def travel_times(spark: SparkSession, edges: DataFrame, targets: DataFrame, region_cells: int = 50) -> DataFrame:
    """Least ``travel_s`` from each cell to each target that can be reached from it.

    ``edges`` are those of ``cell_steps``; ``targets`` has ``hot_rank, lat, lon``.
    A region has ``region_cells`` cells on each side.
    """
    edges = materialize(spark, edges.select("*", *_region("from_lat", "from_lon", region_cells)), "cell-steps")
    # The regions that have to hear of a cell's time: those with a step into it.
    listeners = edges.select(F.col("to_lat").alias("lat"), F.col("to_lon").alias("lon"), "region_lat", "region_lon").distinct()
    listeners = materialize(spark, listeners, "listeners")
    regions = ["region_lat", "region_lon"]
    times = news = materialize(spark, targets.select("hot_rank", "lat", "lon", F.lit(0.0).alias("travel_s")), "travel-times")
    while not news.isEmpty():
        heard = news.join(listeners, ["lat", "lon"])
        active = edges.join(heard.select(*regions).distinct(), regions, "left_semi")
        found = active.groupBy(*regions).cogroup(heard.groupBy(*regions)).applyInPandas(_solve, TIMES)
        known = times.withColumn("old", F.col("travel_s")).unionByName(found.withColumn("old", F.lit(None).cast("double")))
        merged = known.groupBy("hot_rank", "lat", "lon").agg(F.min("travel_s").alias("travel_s"), F.min("old").alias("old"))
        merged = materialize(spark, merged, "travel-times")
        times = merged.drop("old")
        news = merged.where(F.col("old").isNull() | (F.col("travel_s") < F.col("old"))).drop("old")
    return times


def travel_time_to_hot_cells(spark: SparkSession, clean_points: DataFrame, hot_cells: DataFrame, region_cells: int = 50) -> DataFrame:
    """Seconds that drivers need from each cell to each of the hot cells, given as ``rank, cell_lat, cell_lon``."""
    steps = materialize(spark, step_cells(traffic_steps(clean_points)), "traffic-steps")
    edges = cell_steps(steps)
    moving = steps.groupBy("cell_lat", "cell_lon").agg(F.sum("step_km").alias("km")).where("km > 0").select("cell_lat", "cell_lon")
    targets = hot_cells.join(moving, ["cell_lat", "cell_lon"]).select(F.col("rank").alias("hot_rank"), F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon"))
    return travel_times(spark, edges, targets, region_cells).select("hot_rank", F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"), "travel_s")
