"""Approximate sketches against exact answers, models on held-out days, k-means against plain Lloyd iterations."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridestream.operators import clusters
from ridestream.plans import batch


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_riders_within_tolerance(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = {(r.city, r.request_date): r for r in batch.distinct_riders_approx(spark, d).collect()}
    req = batch.clean_events(spark, d).where((F.col("event_type") == "REQUESTED") & F.col("user_id").isNotNull())
    exact = req.groupBy("city", F.to_date("event_ts").alias("request_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("riders")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.city, r.request_date)]
        assert g.requests == r.n
        assert abs(g.riders_estimate - r.riders) <= (2 if r.riders < 40 else 0.05 * r.riders)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_riders_of_every_range_of_days(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    riders = defaultdict(lambda: defaultdict(list))
    for r in batch.clean_events(spark, d).where("event_type = 'REQUESTED' and user_id is not null").select("city", F.to_date("event_ts").alias("day"), "user_id").collect():
        riders[r.city][r.day].append(r.user_id)
    got = {(r.city, r.first_day, r.last_day): r for r in batch.riders_by_date_range(spark, d).collect()}
    assert len(got) == sum(len(days) * (len(days) + 1) // 2 for days in riders.values())
    for (city, first, last), row in got.items():
        found = [rider for day, some in riders[city].items() if first <= day <= last for rider in some]
        exact = len({*found})
        assert row.requests == len(found)
        assert abs(row.riders_estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fare_and_duration_quantiles_are_valid_ranks(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    trips = batch.summary(spark, d).collect()
    for r in batch.price_quantiles_approx(spark, d).collect():
        vals = [t.quoted_price for t in trips if t.city == r.city and t.quoted_price is not None
                and math.isfinite(t.quoted_price) and t.quoted_price > 0]
        assert r.trips == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q)
    for r in batch.trip_duration_quantiles_approx(spark, d).collect():
        vals = [(t.completed_ts - t.started_ts).total_seconds() for t in trips
                if t.city == r.city and t.ride_type == r.ride_type and t.started_ts and t.completed_ts]
        assert r.trips == len(vals)
        assert _rank_ok(vals, r.p50_s, 0.5) and _rank_ok(vals, r.p90_s, 0.9)


def test_models_score_the_last_day(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    facts = {r.trip_id: r for r in batch.summary(spark, d).collect()}
    probs = batch.cancellation_model(spark, d).collect()
    on_day = [t for t in facts.values() if t.requested_ts is not None and t.requested_ts.strftime("%Y-%m-%d") == "2026-03-08"]
    assert {p.trip_id for p in probs} == {t.trip_id for t in on_day}
    assert all(0.0 <= p.cancel_probability <= 1.0 for p in probs)
    preds = batch.trip_duration_model(spark, d).collect()
    errors = []
    for p in preds:
        t = facts[p.trip_id]
        target = (t.completed_ts - t.started_ts).total_seconds()
        assert p.predicted_s > 0
        errors.append(abs(p.predicted_s - target) / target)
    assert len(errors) > 30 and sum(errors) / len(errors) <= 0.20


def _spark_xxhash64(text):
    value = xxhash.xxh64(text.encode("utf-8"), seed=42).intdigest()
    return value - (1 << 64) if value >= (1 << 63) else value


def test_kmeans_matches_lloyd_iterations(spark):
    rng = random.Random(8)
    rows = []
    for city, (clat, clon) in {"a": (4.6, -74.1), "b": (50.0, 8.6)}.items():
        for i in range(60):
            hub = rng.choice([(0.0, 0.0), (0.05, 0.04), (-0.03, 0.06)])
            rows.append((city, clat + hub[0] + rng.gauss(0, 0.005), clon + hub[1] + rng.gauss(0, 0.005), f"{city}-{i}"))
    df = spark.createDataFrame(rows, "city string, lat double, lon double, event_id string")
    got = {(r.city, r.cluster_id): r for r in clusters.pickup_hotspots(df, k=3, iterations=6).collect()}
    for city in ("a", "b"):
        pts = [(lat, lon, eid) for c, lat, lon, eid in rows if c == city]
        seeds = sorted(pts, key=lambda p: (_spark_xxhash64(p[2]), p[2]))[:3]
        centers = np.array([[s[0], s[1]] for s in seeds])
        xy = np.array([[p[0], p[1]] for p in pts])

        def assign(cs):
            dx = (xy[:, None, 1] - cs[None, :, 1]) * np.cos(np.radians(xy[:, None, 0]))
            dy = xy[:, None, 0] - cs[None, :, 0]
            return np.argmin(dx * dx + dy * dy, axis=1)

        for _ in range(6):
            lab = assign(centers)
            for j in range(3):
                if (lab == j).any():
                    centers[j] = xy[lab == j].mean(axis=0)
        lab = assign(centers)
        for j in range(3):
            g = got[(city, j)]
            assert g.center_lat == pytest.approx(centers[j][0], abs=1e-9)
            assert g.center_lon == pytest.approx(centers[j][1], abs=1e-9)
            assert g.requests == int((lab == j).sum())
