"""Routes that several trips share, as sequences of grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.operators.grid import with_cells
from ridestream.operators.ordering import ordered_steps
from ridestream.operators.traces import real_trip_points
from ridestream.sources.storage import materialize

CELLS = ["cell_lat", "cell_lon"]


def cell_moves(clean_points: DataFrame) -> DataFrame:
    """Moves of real trips into a touching cell: ``cells`` holds both, ``at`` is the move's place in the trip's path.

    Where a trip jumps to a cell further away, a place is missing, so a route never runs across the gap.
    """
    points = ordered_steps(with_cells(real_trip_points(clean_points)), "trip_id", CELLS).drop("seq")
    entered = points.where(F.col("prev_cell_lat").isNull() | (F.col("cell_lat") != F.col("prev_cell_lat")) | (F.col("cell_lon") != F.col("prev_cell_lon")))
    touching = (F.abs(F.col("cell_lat") - F.col("prev_cell_lat")) <= 1) & (F.abs(F.col("cell_lon") - F.col("prev_cell_lon")) <= 1)
    pair = F.array(F.struct(*(F.col(f"prev_{c}").alias(c) for c in CELLS)), F.struct(*CELLS))
    return ordered_steps(entered, "trip_id", []).where(touching).select("trip_id", F.col("seq").alias("at"), pair.alias("cells"))


def _without_ends() -> Column:
    """A route without its last and without its first cell."""
    shorter = F.size("cells") - 1
    return F.array(F.slice("cells", 1, shorter), F.slice("cells", 2, shorter))


def typical_routes(spark: SparkSession, clean_points: DataFrame, min_cells: int = 3, min_trips: int = 3) -> DataFrame:
    """Sequences of ``min_cells`` cells or more that ``min_trips`` different trips drove without a gap.

    A route is left out if a longer one holds it and has as many trips. Routes
    grow by one cell at a time: a longer one can only be shared where both of
    its shorter parts are, so what is left to compare shrinks with every step.
    There are as many steps as the longest shared route has cells.
    """
    parts, levels = cell_moves(clean_points), []
    while True:
        parts = materialize(spark, parts, "route-parts")
        counted = parts.groupBy("cells").agg(F.count_distinct("trip_id").alias("trips"))
        levels.append(materialize(spark, counted.where(F.col("trips") >= min_trips), "shared-routes"))
        if levels[-1].isEmpty():
            break
        shared = parts.join(levels[-1], "cells", "left_semi")
        following = shared.select("trip_id", (F.col("at") - 1).alias("at"), F.element_at("cells", -1).alias("next"))
        parts = shared.join(following, ["trip_id", "at"]).select("trip_id", "at", F.concat("cells", F.array("next")).alias("cells"))
    routes = levels[0]
    for level in levels[1:]:
        routes = routes.unionByName(level)
    covered = routes.select(F.explode(_without_ends()).alias("cells"), "trips")
    whole = routes.where(F.size("cells") >= min_cells).join(covered, ["cells", "trips"], "left_anti")
    return whole.select("cells", F.size("cells").alias("n_cells"), "trips")
