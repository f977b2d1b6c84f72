"""GPS trace analytics checked against plain-Python brute force on made-up points."""

import datetime as dt
import math
import random

import pytest

from helpers import gps, record, records_df
from ridestream.functions.geo import EARTH_RADIUS_KM
from ridestream.operators import drivers, geofence, traces
from ridestream.operators import validation as V

BASE = dt.datetime(2026, 3, 3, 12, 0, 0)


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(a)))


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(11)
    docs = []
    for t in range(6):
        trip = f"trip-{t}"
        sec = 0
        for i in range(rng.randint(1, 25)):
            sec += rng.choice([2, 5, 30, 90, 0])
            status = "TO_PICKUP" if i < 5 else "PROGRESS"
            lat = 4.6 + rng.random() * 0.02 + (0.5 if rng.random() < 0.05 else 0)
            lon = -74.1 + rng.random() * 0.02
            stamp = (BASE + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%SZ")
            docs.append(gps(f"{trip}-{i:03d}", stamp, trip=trip, driver=f"d{t % 2}", lat=lat, lon=lon, status=status))
    docs.append(gps("zero-1", "2026-03-03T12:00:00Z", trip="00000000-0000-0000-0000-000000000000"))
    rows = [record(d, offset=i, seconds=i) for i, d in enumerate(docs)]
    return V.geo_clean_points(records_df(spark, rows)), docs


def ordered(docs):
    by_trip = {}
    for d in docs:
        if d["trip_id"].startswith("0000"):
            continue
        by_trip.setdefault(d["trip_id"], []).append(d)
    for v in by_trip.values():
        v.sort(key=lambda d: (d["timestamp_utc"], d["event_id"]))
    return by_trip


def seconds(d):
    return dt.datetime.strptime(d["timestamp_utc"], "%Y-%m-%dT%H:%M:%SZ").timestamp()


def test_trip_distance_matches_brute_force(points):
    clean, docs = points
    got = {r.trip_id: r for r in traces.trip_distance(clean).collect()}
    want = ordered(docs)
    assert set(got) == set(want)
    for trip, pts in want.items():
        pairs = list(zip(pts, pts[1:]))
        total = sum(hav(a["lat"], a["lon"], b["lat"], b["lon"]) for a, b in pairs)
        ride = sum(hav(a["lat"], a["lon"], b["lat"], b["lon"]) for a, b in pairs if a["status"] == b["status"] == "PROGRESS")
        assert got[trip].distance_km == pytest.approx(total, rel=1e-9, abs=1e-9)
        assert got[trip].ride_km == pytest.approx(ride, rel=1e-9, abs=1e-9)
        assert got[trip].n_points == len(pts)
        assert got[trip].duration_s == seconds(pts[-1]) - seconds(pts[0])


def test_speed_anomalies_and_gaps(points):
    clean, docs = points
    flagged = {r.event_id for r in traces.speed_anomaly_points(clean).collect()}
    want, segments = set(), {}
    for trip, pts in ordered(docs).items():
        seg = 1
        segments[(trip, 1)] = 1
        for a, b in zip(pts, pts[1:]):
            km, dt_s = hav(a["lat"], a["lon"], b["lat"], b["lon"]), seconds(b) - seconds(a)
            if (dt_s > 0 and km / dt_s * 3600 > 200) or (dt_s == 0 and km > 0):
                want.add(b["event_id"])
            if dt_s > 60:
                seg += 1
            segments[(trip, seg)] = segments.get((trip, seg), 0) + 1
    assert flagged == want
    got = {(r.trip_id, r.segment_no): r.points for r in traces.trip_gap_segments(clean).collect()}
    assert got == segments


def test_trace_order(points):
    clean, docs = points
    for r in traces.trip_gps_trace(clean).collect():
        stamps = [p.event_ts for p in r.points]
        assert stamps == sorted(stamps) and r.n_points == len(stamps)


def test_driver_sessions(points):
    clean, docs = points
    sessions = drivers.driver_shift_sessions(clean, 30.0).collect()
    assert sum(r.points for r in sessions) == clean.where("driver_id is not null").count()


def test_even_odd_rule_matches_brute_force(spark):
    rng = random.Random(5)
    ring = [(0.0, 0.0), (0.0, 4.0), (3.0, 4.0), (1.5, 2.0), (3.0, 0.0)]

    def inside(lat, lon):
        res, n = False, len(ring)
        for i in range(n):
            ya, xa = ring[i]
            yb, xb = ring[i - 1]
            if (ya > lat) != (yb > lat) and lon < (xb - xa) * (lat - ya) / (yb - ya) + xa:
                res = not res
        return res

    pts = [(rng.uniform(-1, 4), rng.uniform(-1, 5)) for _ in range(400)]
    poly = [{"lat": a, "lon": b} for a, b in ring]
    zones = spark.createDataFrame(
        [(1, "c", "z", "flooding", 3, poly, dt.datetime(2026, 1, 1), None, dt.datetime(2026, 1, 1))],
        "zone_id bigint, city string, zone_name string, category string, risk_level int, "
        "polygon array<struct<lat:double,lon:double>>, active_from timestamp, active_to timestamp, updated_at timestamp",
    )
    pdf = spark.createDataFrame(
        [(f"p{i}", "t", "d", BASE, lat, lon) for i, (lat, lon) in enumerate(pts)],
        "event_id string, trip_id string, driver_id string, event_ts timestamp, lat double, lon double",
    )
    hits = {r.event_id for r in geofence.geofence_hits(pdf, geofence.clean_registry(zones), cells_per_degree=2).collect()}
    want = {f"p{i}" for i, (lat, lon) in enumerate(pts) if inside(lat, lon)}
    assert hits == want


def test_registry_cleaning(spark):
    sq = [{"lat": 0.0, "lon": 0.0}, {"lat": 0.0, "lon": 1.0}, {"lat": 1.0, "lon": 1.0}, {"lat": 0.0, "lon": 0.0}]
    two = [{"lat": 0.0, "lon": 0.0}, {"lat": 1.0, "lon": 1.0}]
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "c", " Name ", "flooding", 2, sq, t, None, t),
        (1, "c", " Name ", "flooding", 2, sq, t, None, t),
        (2, "c", "n", "protest", None, None, t, None, t),
        (3, "c", "n", "protest", 1, two, t, None, t),
    ]
    zones = spark.createDataFrame(
        rows,
        "zone_id bigint, city string, zone_name string, category string, risk_level int, "
        "polygon array<struct<lat:double,lon:double>>, active_from timestamp, active_to timestamp, updated_at timestamp",
    )
    clean = geofence.clean_registry(zones).collect()
    assert [(r.zone_id, r.zone_name, r.vertices) for r in clean] == [(1, "Name", 3)]
    reasons = {r.zone_id: r.reason for r in geofence.registry_quarantine(zones).collect()}
    assert reasons == {2: "null_polygon", 3: "too_few_vertices"}


def test_alert_dedup_greedy(spark):
    rng = random.Random(3)
    rows, want = [], set()
    for trip in ("t1", "t2"):
        stamps = sorted(rng.sample(range(0, 3600, 20), 40))
        last = None
        for s in stamps:
            rows.append((f"{trip}-{s}", 9, trip, "d", BASE + dt.timedelta(seconds=s), 0.0, 0.0, 1))
            if last is None or s - last >= 300:
                want.add(f"{trip}-{s}")
                last = s
    hits = spark.createDataFrame(
        rows, "event_id string, zone_id bigint, trip_id string, driver_id string, event_ts timestamp, lat double, lon double, risk_level int"
    )
    assert {r.event_id for r in geofence.dedup_alerts(hits, 5.0).collect()} == want


def test_zone_visits_are_runs(spark):
    seq_hits = spark.createDataFrame(
        [("t", 1, s, f"e{s}", BASE + dt.timedelta(seconds=s)) for s in (1, 2, 3, 5, 6, 9)],
        "trip_id string, zone_id bigint, seq int, event_id string, event_ts timestamp",
    )
    got = sorted((r.points, r.enter_ts) for r in geofence.zone_visits(seq_hits).collect())
    assert [p for p, _ in got] == [1, 2, 3]


def test_ordered_steps_match_a_full_sort(spark):
    from ridestream.operators.ordering import ordered_steps

    rng = random.Random(21)
    rows, sec = [], 0
    for i in range(500):
        sec += rng.choice([0, 1, 7, 59, 60, 61, 400])
        rows.append(("hot", f"p{rng.randint(0, 10**6):07d}", BASE + dt.timedelta(seconds=sec)))
    rows += [("other", f"q{i}", BASE + dt.timedelta(seconds=10 * i)) for i in range(5)]
    df = spark.createDataFrame(rows, "trip_id string, event_id string, event_ts timestamp")
    got = {(r.trip_id, r.event_id, r.event_ts): (r.seq, r.prev_event_id) for r in ordered_steps(df, "trip_id", ["event_id"]).collect()}
    for trip in ("hot", "other"):
        pts = sorted((r for r in rows if r[0] == trip), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(pts):
            assert got[r] == (i + 1, pts[i - 1][1] if i else None)
