"""Thinned traces against the rule applied trip by trip, and pairs of drivers on made-up positions."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from helpers import T0
from ridestream.functions.schemas import PLACEHOLDER_TRIP_ID
from ridestream.operators.companions import drivers_travelling_together
from ridestream.operators.simplify import simplified_gps_traces
from ridestream.plans import batch


def simplified(trace, tolerance):
    """Event ids that stay of one trip's ordered points."""
    shrink = math.cos(math.radians(trace[0].lat))
    flat = [(6371008.8 * math.radians(p.lon) * shrink, 6371008.8 * math.radians(p.lat)) for p in trace]

    def away(p, a, b):
        span = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
        along = ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / span if span else 0.0
        along = min(1.0, max(0.0, along))
        return math.hypot(p[0] - a[0] - along * (b[0] - a[0]), p[1] - a[1] - along * (b[1] - a[1]))

    kept, lines = {0, len(trace) - 1}, [(0, len(trace) - 1)]
    while lines:
        a, b = lines.pop()
        found = [(away(flat[k], flat[a], flat[b]), -k) for k in range(a + 1, b)]
        if found and max(found)[0] > tolerance:
            middle = -max(found)[1]
            kept.add(middle)
            lines += [(a, middle), (middle, b)]
    return [trace[k].event_id for k in sorted(kept)]


@pytest.mark.parametrize("scale,points_per_task", [("sf0.01", 20_000), ("sf0.01", 30), ("odd", 20_000)])
def test_simplified_traces(spark, data_root, scale, points_per_task):
    points = batch.stored_clean_points(spark, os.path.join(data_root, scale))
    trips = defaultdict(list)
    for p in points.where(points.trip_id != PLACEHOLDER_TRIP_ID).orderBy("event_ts", "event_id").collect():
        trips[p.trip_id].append(p)
    found = defaultdict(dict)
    for r in simplified_gps_traces(spark, points, points_per_task=points_per_task).collect():
        found[r.trip_id][r.point_no] = r.event_id
    assert found.keys() == trips.keys()
    for trip, trace in trips.items():
        assert [*sorted(found[trip].items())] == [*enumerate(simplified(trace, 25.0), 1)]


def test_runs_of_minutes_together(spark):
    def sent(driver, minute, lat, lon, second=0):
        return driver, f"{driver}-{minute}-{second}", T0 + dt.timedelta(minutes=minute, seconds=second), lat, lon

    rows = [sent("a", m, 10.0, 179.9999) for m in (0, 1, 2, 4, 5, 9)]
    rows += [sent("b", m, 10.0, -179.9999) for m in (0, 1, 2, 3, 4, 5, 9)]  # across the date line
    rows += [sent("c", m, 10.004, 179.9999) for m in (0, 1)] + [sent("c", 1, 11.0, 0.0, second=30)]  # leaves within the minute
    rows += [sent(None, m, 10.0, 180.0) for m in (0, 1)]
    points = spark.createDataFrame(rows, "driver_id string, event_id string, event_ts timestamp, lat double, lon double")
    found = sorted((r.driver_a, r.driver_b, (r.first_minute - T0).seconds // 60, (r.last_minute - T0).seconds // 60, r.minutes) for r in drivers_travelling_together(points).collect())
    assert found == [("a", "b", 0, 2, 3), ("a", "b", 4, 5, 2)]
