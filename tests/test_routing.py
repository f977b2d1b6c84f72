"""Travel times against one shortest-path search over the whole graph, and the search for drivers across the date line."""

import datetime as dt
import heapq
import math
import os
from collections import defaultdict

import pytest

from helpers import T0
from ridestream.functions.schemas import PLACEHOLDER_TRIP_ID
from ridestream.operators.dispatch import nearest_free_drivers
from ridestream.operators.routing import travel_time_to_hot_cells
from ridestream.plans import batch


def km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def fastest_times(points, hot):
    """Dijkstra from each hot cell against the direction of travel."""
    trips, driven, edges = defaultdict(list), defaultdict(lambda: [0.0, 0.0]), set()
    for p in points:
        if p.trip_id != PLACEHOLDER_TRIP_ID:
            trips[p.trip_id].append((p.event_ts, p.event_id, p.lat, p.lon))
    for trace in trips.values():
        trace.sort()
        for (t, _, a, b), (u, _, c, d) in zip(trace, trace[1:]):
            seconds, way = (u - t).total_seconds(), km(a, b, c, d)
            if 0 < seconds <= 60 and way / seconds * 3600 <= 200:
                cells = [(math.floor(x * 100), math.floor(y * 100)) for x, y in ((a, b), (c, d))]
                driven[cells[0]][0] += way
                driven[cells[0]][1] += seconds
                edges.add(tuple(cells))
    speed = {cell: way / seconds for cell, (way, seconds) in driven.items() if way > 0}
    into = defaultdict(list)
    for a, b in edges:
        if a != b and a in speed and b in speed:
            half = km(*((x + 0.5) / 100 for x in (*a, *b))) / 2
            into[b].append((a, half / speed[a] + half / speed[b]))
    found = {}
    for rank, cell in hot.items():
        heap = [(0.0, cell)] if cell in speed else []
        while heap:
            time, at = heapq.heappop(heap)
            if (rank, *at) not in found:
                found[rank, *at] = time
                for before, seconds in into[at]:
                    heapq.heappush(heap, (time + seconds, before))
    return found


@pytest.mark.parametrize("scale,region", [("sf0.01", 50), ("sf0.01", 4), ("odd", 50)])
def test_travel_times(spark, data_root, scale, region):
    data = os.path.join(data_root, scale)
    points, hot = batch.stored_clean_points(spark, data), batch.top_hot_cells(spark, data)
    got = {(r.hot_rank, r.cell_lat, r.cell_lon): r.travel_s for r in travel_time_to_hot_cells(spark, points, hot, region).collect()}
    wanted = fastest_times(points.collect(), {r.rank: (r.cell_lat, r.cell_lon) for r in hot.collect()})
    assert got.keys() == wanted.keys() and len(got) > 20
    assert all(got[key] == pytest.approx(wanted[key], rel=1e-9) for key in wanted)


def test_drivers_across_the_date_line_and_busy_ones(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    points = [("near", at(0), 10.0, -179.999), ("far", at(0), 10.0, 179.0), ("busy", at(0), 10.0, 179.999), ("old", at(-31), 10.0, 179.999), ("other side", at(0), -10.0, 0.0)]
    rows = spark.createDataFrame([(name, f"p-{name}", *rest) for name, *rest in points], "driver_id string, event_id string, event_ts timestamp, lat double, lon double")
    requests = spark.createDataFrame([("r", "trip", at(1), 10.0, 179.999)], "event_id string, trip_id string, event_ts timestamp, origin_lat double, origin_lon double")
    trips = spark.createDataFrame(
        [("busy", at(-300), at(-200), None), ("busy", at(-100), None, None), ("near", at(-50), None, at(1)), ("far", at(2), None, None)],
        "driver_id string, accepted_ts timestamp, completed_ts timestamp, cancelled_ts timestamp",
    )
    for wanted in (1, 2, 3):
        found = nearest_free_drivers(spark, requests, rows, trips, wanted).orderBy("rank").collect()
        assert [r.driver_id for r in found] == ["near", "far", "other side"][:wanted]
