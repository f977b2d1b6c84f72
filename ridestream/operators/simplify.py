"""GPS traces thinned out by the Douglas-Peucker rule.

Between two kept points, the one farthest from the straight line between them
is kept if it is far enough, and both halves are treated alike. Stretches with
many points are cut by aggregation over the cluster, and only what is short
enough goes to one task as a whole, so a trip may have any number of points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.functions.geo import EARTH_RADIUS_KM
from ridestream.operators.ordering import ordered_steps
from ridestream.operators.traces import point_sequence
from ridestream.sources.storage import materialize

END = "struct<seq: bigint, x: double, y: double>"


def _off_line(x, y, a, b, least, greatest, root):
    """Distance of x, y from the straight line between a and b, for columns and for arrays alike."""
    (ax, ay), (bx, by) = a, b
    dx, dy = bx - ax, by - ay
    along = greatest(least(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy + 1e-300), 1.0), 0.0)
    return root((x - ax - along * dx) ** 2 + (y - ay - along * dy) ** 2)


def kept_points(x: np.ndarray, y: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Places of the points that stay, without the first and last."""
    kept, open_lines = [], [(0, len(x) - 1)]
    while open_lines:
        a, b = open_lines.pop()
        if b - a < 2:
            continue
        away = _off_line(x[a + 1 : b], y[a + 1 : b], (x[a], y[a]), (x[b], y[b]), np.minimum, np.maximum, np.sqrt)
        farthest = int(np.argmax(away))
        if away[farthest] > tolerance_m:
            middle = a + 1 + farthest
            kept.append(middle)
            open_lines += [(a, middle), (middle, b)]
    return np.array(sorted(kept), np.int64)


def _solve(tolerance_m: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trips, kept = [], []
            for trip, line in zip(batch.column("trip_id").to_pylist(), batch.column("line")):
                points = line.values
                seq, x, y = (points.field(name).to_numpy() for name in ("seq", "x", "y"))
                found = seq[kept_points(x, y, tolerance_m)].tolist()
                trips += [trip] * len(found)
                kept += found
            yield pa.RecordBatch.from_arrays([pa.array(trips, pa.string()), pa.array(kept, pa.int64())], ["trip_id", "seq"])

    return run


def _point() -> Column:
    return F.struct("seq", "x", "y").cast(END)


def _flat(prefix: str, shrink: Column) -> Column:
    """A point in metres on the plane of its trip."""
    metres = F.lit(EARTH_RADIUS_KM * 1000.0)
    x, y = metres * F.radians(f"{prefix}lon") * shrink, metres * F.radians(f"{prefix}lat")
    return F.struct(F.col(f"{prefix}seq").alias("seq"), x.alias("x"), y.alias("y")).cast(END)


def simplified_gps_traces(spark: SparkSession, clean_points: DataFrame, tolerance_m: float = 25.0, points_per_task: int = 20_000) -> DataFrame:
    """The points of each trip that keep its trace within ``tolerance_m``, numbered from 1.

    Distances are those of a plane that fits the trip's first point. Of points
    equally far away, the earliest is kept.
    """
    ordered = materialize(spark, point_sequence(clean_points).select("trip_id", "seq", "event_id", "event_ts", "lat", "lon"), "ordered-points")
    place = F.struct("seq", "lat", "lon")
    ends = ordered.groupBy("trip_id").agg(F.min_by(place, "seq").alias("first"), F.max_by(place, "seq").alias("last"))
    shrink = F.cos(F.radians("first.lat"))
    ends = ends.select("trip_id", shrink.alias("shrink"), _flat("first.", shrink).alias("a"), _flat("last.", shrink).alias("b"))
    kept = [ends.select("trip_id", F.explode(F.array_distinct(F.array("a.seq", "b.seq"))).alias("seq"))]
    between = ordered.select("trip_id", "seq", "lat", "lon").join(ends, "trip_id").where((F.col("seq") > F.col("a.seq")) & (F.col("seq") < F.col("b.seq")))
    inner = between.select("trip_id", _flat("", F.col("shrink")).alias("p"), "a", "b").select("trip_id", "p.*", "a", "b")
    length = F.col("b.seq") - F.col("a.seq")
    solved = []
    away = _off_line(F.col("x"), F.col("y"), (F.col("a.x"), F.col("a.y")), (F.col("b.x"), F.col("b.y")), lambda v, top: F.least(v, F.lit(top)), lambda v, low: F.greatest(v, F.lit(low)), F.sqrt)
    while True:
        inner = materialize(spark, inner, "open-lines")
        solved.append(inner.where(length <= points_per_task))
        inner = inner.where(length > points_per_task)
        if inner.isEmpty():
            break
        farthest = inner.groupBy("trip_id", F.col("a.seq").alias("start")).agg(F.max(F.struct(away.alias("m"), (-F.col("seq")).alias("earliest"), "x", "y")).alias("top"))
        cut = farthest.where(F.col("top.m") > tolerance_m).select("trip_id", "start", F.struct((-F.col("top.earliest")).alias("seq"), "top.x", "top.y").cast(END).alias("c"))
        cut = materialize(spark, cut, "cuts")
        kept.append(cut.select("trip_id", "c.seq"))
        halves = inner.withColumn("start", F.col("a.seq")).join(cut, ["trip_id", "start"]).where(F.col("seq") != F.col("c.seq"))
        before = F.col("seq") < F.col("c.seq")
        inner = halves.select("trip_id", "seq", "x", "y", F.when(before, F.col("a")).otherwise(F.col("c")).alias("a"), F.when(before, F.col("c")).otherwise(F.col("b")).alias("b"))
    short = solved[0]
    for more in solved[1:]:
        short = short.unionByName(more)
    line = F.concat(F.array("a"), F.sort_array(F.collect_list(_point())), F.array("b")).alias("line")
    lines = short.groupBy("trip_id", "a", "b").agg(line).select("trip_id", "line")
    kept.append(lines.mapInArrow(_solve(tolerance_m), "trip_id string, seq bigint"))
    places = kept[0]
    for more in kept[1:]:
        places = places.unionByName(more)
    numbered = ordered_steps(materialize(spark, ordered.join(places, ["trip_id", "seq"], "left_semi").drop("seq"), "kept-points"), "trip_id", [])
    return numbered.select("event_id", "trip_id", F.col("seq").cast("int").alias("point_no"), "event_ts", "lat", "lon")
