"""GPS density on a fixed grid of 0.01-degree cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestream.functions.geo import grid_cell
from ridestream.operators.traces import real_trip_points, with_previous


#: Grid lines per degree of latitude and longitude.
CELLS_PER_DEGREE = 100


def with_cells(points: DataFrame) -> DataFrame:
    return points.withColumns({"cell_lat": grid_cell(F.col("lat")), "cell_lon": grid_cell(F.col("lon"))})


def grid_heatmap_hourly(clean_points: DataFrame) -> DataFrame:
    """Points and distinct drivers per cell and UTC hour."""
    return with_cells(clean_points).groupBy("cell_lat", "cell_lon", F.date_trunc("hour", "event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("driver_id").alias("drivers")
    )


def top_hot_cells(clean_points: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` cells by distinct real trips over the whole period.

    A global top-k: ``orderBy().limit()`` plans as a per-partition top-k
    merged on one node, so only ``top`` rows per partition move.
    """
    cells = with_cells(real_trip_points(clean_points)).groupBy("cell_lat", "cell_lon").agg(
        F.count_distinct("trip_id").alias("trips"), F.count(F.lit(1)).alias("points")
    )
    order = [F.col("trips").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    best = cells.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "cell_lat", "cell_lon", "trips", "points")


def traffic_steps(clean_points: DataFrame, max_gap_s: float = 60.0, max_kmh: float = 200.0) -> DataFrame:
    """Steps between successive points of a trip that say something about traffic.

    Steps over a silence longer than ``max_gap_s`` or faster than ``max_kmh`` are left out.
    """
    return with_previous(real_trip_points(clean_points)).where(
        (F.col("step_s") > 0) & (F.col("step_s") <= max_gap_s) & (F.col("step_km") / F.col("step_s") * 3600.0 <= max_kmh)
    )


def step_cells(steps: DataFrame) -> DataFrame:
    """The cells in which steps start (``cell_lat, cell_lon``) and end (``to_lat, to_lon``), with distance and time."""
    cells = {"cell_lat": "prev_lat", "cell_lon": "prev_lon", "to_lat": "lat", "to_lon": "lon"}
    return steps.select(*(grid_cell(F.col(coord)).alias(name) for name, coord in cells.items()), "step_km", "step_s")


def traffic_speed_map(clean_points: DataFrame, max_gap_s: float = 60.0, max_kmh: float = 200.0) -> DataFrame:
    """Driving speed per cell and UTC hour of day, from steps between successive points of a trip.

    A step belongs to the cell and hour that it starts in. Speed is all distance
    over all time, so long steps weigh more.
    """
    steps = traffic_steps(clean_points, max_gap_s, max_kmh)
    return steps.groupBy(
        grid_cell(F.col("prev_lat")).alias("cell_lat"), grid_cell(F.col("prev_lon")).alias("cell_lon"), F.hour("prev_event_ts").alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_distinct("trip_id").alias("trips"),
        (F.sum("step_km") / F.sum("step_s") * 3600.0).alias("speed_kmh"),
    )
