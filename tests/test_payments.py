"""The payment check against brute force on made-up payments and points."""

import datetime as dt
import math
import random

from ridestream.functions.geo import EARTH_RADIUS_KM
from ridestream.operators.fraud import payments_off_route
from ridestream.plans.batch import payment_fraud_join

T0 = dt.datetime(2026, 3, 3, 12, 0, 0)


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(x)))


def test_flags_match_brute_force(spark):
    rng = random.Random(4)
    # Payments and points below are made up for the test.
    points = [
        (f"d{rng.randint(0, 3)}", T0 + dt.timedelta(minutes=rng.uniform(0, 300)), 4.6 + rng.uniform(0, 0.05), -74.1 + rng.uniform(0, 0.05))
        for _ in range(400)
    ]
    pays = [
        (f"p{i}", f"t{i}", f"d{rng.randint(0, 4)}", T0 + dt.timedelta(minutes=rng.uniform(0, 320)), 4.6 + rng.uniform(-0.02, 0.07), -74.1 + rng.uniform(-0.02, 0.07))
        for i in range(60)
    ]
    pdf = spark.createDataFrame(points, "driver_id string, event_ts timestamp, lat double, lon double")
    paydf = spark.createDataFrame(pays, "payment_id string, trip_id string, driver_id string, paid_at timestamp, lat double, lon double")
    got = {r.payment_id: r for r in payments_off_route(paydf, pdf, 1.0, 30.0).collect()}
    for pid, _, drv, at, lat, lon in pays:
        near = [hav(p[2], p[3], lat, lon) for p in points if p[0] == drv and at - dt.timedelta(minutes=30) <= p[1] <= at]
        want_flag = not near or min(near) > 1.0
        assert got[pid].flagged == want_flag
        assert got[pid].points_checked == len(near)
        if near:
            assert abs(got[pid].nearest_km - min(near)) < 1e-9


def test_payments_table_is_checked_whole(spark, tiny_dir):
    payments = spark.read.parquet(f"{tiny_dir}/payments.parquet").select("payment_id").distinct().count()
    rows = payment_fraud_join(spark, tiny_dir).collect()
    assert len(rows) == payments
    assert all(r.flagged for r in rows if r.driver_id is None or r.lat is None)
