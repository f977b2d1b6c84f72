"""Shared routes against a search over all parts of made-up paths."""

import datetime as dt
import random

from ridestream.operators.routes import typical_routes

T0 = dt.datetime(2026, 3, 3, 12, 0, 0)
SCHEMA = "trip_id string, event_id string, event_ts timestamp, lat double, lon double"


def found(spark, paths, **limits):
    """Routes of trips that send a point from the middle of each given cell."""
    rows = [
        (trip, f"{trip}-{i:03}", T0 + dt.timedelta(seconds=20 * i), (a + 0.5) / 100, (b + 0.5) / 100)
        for trip, path in paths.items()
        for i, (a, b) in enumerate(path)
    ]
    random.Random(1).shuffle(rows)
    routes = typical_routes(spark, spark.createDataFrame(rows, SCHEMA), **limits).collect()
    assert all(r.n_cells == len(r.cells) for r in routes)
    return sorted((tuple(map(tuple, r.cells)), r.trips) for r in routes)


def expected(paths, min_cells=3, min_trips=3):
    trips = {}
    for trip, path in paths.items():
        cells = [c for i, c in enumerate(path) if i == 0 or path[i - 1] != c]
        for i in range(len(cells)):
            for j in range(i + 1, len(cells) + 1):
                if j - i > 1 and max(abs(x - y) for x, y in zip(cells[j - 1], cells[j - 2])) > 1:
                    break
                trips.setdefault(tuple(cells[i:j]), set()).add(trip)
    shared = {r: len(t) for r, t in trips.items() if len(r) >= min_cells and len(t) >= min_trips}

    def held(route, longer):
        return len(longer) > len(route) and any(longer[k : k + len(route)] == route for k in range(len(longer)))

    return sorted((r, n) for r, n in shared.items() if not any(m == n and held(r, other) for other, m in shared.items()))


def test_longest_route_stands_for_its_parts(spark):
    road = [(1, n) for n in range(6)]
    paths = {"a": road, "b": road, "c": [*road[:2], road[1], *road[2:]], "d": road[:4], "back": road[::-1]}
    assert found(spark, paths) == [(tuple(road[:4]), 4), (tuple(road), 3)]


def test_gaps_repeats_and_second_rounds(spark):
    jump = [(1, 1), (1, 2), (1, 5), (1, 6)]
    round_trip = [(5, 5), (5, 6), (6, 6), (5, 5), (5, 6), (6, 6)]
    paths = {"a": jump, "b": jump, "c": jump, "d": round_trip, "e": round_trip[:3]}
    assert found(spark, paths) == []
    assert found(spark, paths, min_trips=2) == expected(paths, min_trips=2) == [(tuple(round_trip[:3]), 2)]


def test_random_walks(spark):
    rng = random.Random(7)
    paths = {}
    for trip in range(25):
        at, path = (rng.randrange(3), rng.randrange(3)), []
        for _ in range(rng.randrange(1, 25)):
            path.append(at)
            at = tuple(min(2, max(0, c + rng.choice((-1, 0, 1)))) for c in at) if rng.random() < 0.95 else (rng.randrange(3) + 7, 0)
        paths[f"t{trip}"] = path
    assert found(spark, paths) == expected(paths) != []
    assert found(spark, paths, min_cells=2, min_trips=2) == expected(paths, 2, 2)


def test_no_points(spark):
    assert found(spark, {}) == []
