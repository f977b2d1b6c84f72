"""Jobs that hold trips, payments and GPS traces against each other, on small made-up feeds."""

import datetime as dt
import random

import pytest

from helpers import gps, lifecycle, record, records_df
from ridestream.operators import demand, drivers, fraud, grid, payments
from ridestream.operators import validation as V
from ridestream.plans import batch

TRIP = "trip_id string, driver_id string, accepted_ts timestamp, completed_ts timestamp, cancelled_ts timestamp"
PAYMENT = "payment_id long, trip_id string, driver_id string, paid_at timestamp, lat double, lon double, amount double, currency string"


def at(minutes):
    return dt.datetime(2026, 3, 3, 8) + dt.timedelta(minutes=minutes)


def test_overlapping_trips_against_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for n in range(300):
        start = rng.randrange(0, 3000)
        length = rng.choice([5, 20, 59, 60, 61, 400, 3000, 60 * 24 * 90])
        end = at(start + length)
        rows.append((f"t{n:03}", f"d{n % 7}", at(start), end if n % 3 else None, None if n % 3 else end))
    # ends when the next begins; same times twice; never ended; ended before it was accepted; no driver
    rows += [("a1", "x", at(0), at(10), None), ("a2", "x", at(10), at(20), None), ("a3", "x", at(10), at(15), None)]
    rows += [("b1", "y", at(0), None, None), ("b2", "y", at(0), at(-5), None), ("b3", None, at(0), at(9), None), ("b4", None, at(0), at(9), None)]
    served = drivers.served_trips(spark.createDataFrame(rows, TRIP))
    found = [tuple(r) for r in drivers.driver_overlapping_trips(served).collect()]
    trips = sorted((a, t, d, c or x) for t, d, a, c, x in rows if d and (c or x) and (c or x) > a)
    expected = [
        (d, t, t2, a2, min(e, e2), (min(e, e2) - a2).total_seconds())
        for k, (a, t, d, e) in enumerate(trips) for a2, t2, d2, e2 in trips[k + 1 :] if d == d2 and a2 < e
    ]
    assert sorted(found) == sorted(expected)
    assert [f[1:3] for f in found if f[0] == "x"] == [("a2", "a3")]


def test_payment_verdicts(spark):
    trips = [
        ("settled", "COMPLETED", "EUR", 10.0), ("unpaid", "COMPLETED", "EUR", 10.0), ("under", "COMPLETED", "EUR", 10.0), ("over", "COMPLETED", None, 10.0),
        ("other", "COMPLETED", "EUR", 10.0), ("free", "COMPLETED", "EUR", float("nan")), ("open", "OPEN", "EUR", None), ("ignored", "CANCELLED", "EUR", None),
    ]
    paid = [
        (1, "settled", 12.0, " eur"), (2, "settled", -2.0, None), (2, "settled", -2.0, None), (3, "under", 9.9, "EUR"), (4, "under", None, "EUR"),
        (5, "over", 11.0, "KSN"), (6, "other", 10.0, "EUR"), (7, "other", float("inf"), "KSN"), (8, "free", 1.0, "EUR"), (9, "open", 1.0, "EUR"),
        (10, None, 1.0, "EUR"), (11, None, 2.5, "EUR"), (12, "Settled", 1.0, "EUR"),
    ]
    result = payments.payment_trip_reconciliation(
        spark.createDataFrame(paid, "payment_id long, trip_id string, amount double, currency string"),
        spark.createDataFrame(trips, "trip_id string, final_state string, currency string, final_price double"),
    )
    assert {r.trip_id: (r.fare, r.payments, r.paid, r.verdict) for r in result.collect()} == {
        "settled": (10.0, 2, 10.0, "settled"), "unpaid": (10.0, 0, 0.0, "unpaid"), "under": (10.0, 2, 9.9, "underpaid"), "over": (10.0, 1, 11.0, "overpaid"),
        "other": (10.0, 2, 10.0, "other_currency"), "free": (None, 1, 1.0, "no_fare"), "open": (None, 1, 1.0, "not_completed"),
        None: (None, 2, 3.5, "unknown_trip"), "Settled": (None, 1, 1.0, "unknown_trip"),
    }


def test_traffic_speed(spark):
    points = [
        gps("a", "2026-03-03T08:59:00Z", lat=4.601), gps("b", "2026-03-03T08:59:30Z", lat=4.604), gps("c", "2026-03-03T09:00:30Z", lat=4.604),
        gps("d", "2026-03-03T09:02:00Z", lat=4.605),  # after a silence
        gps("e", "2026-03-03T09:02:10Z", lat=4.705),  # impossibly fast
        gps("f", "2026-03-03T08:10:00Z", trip="trip-2", lat=4.601), gps("g", "2026-03-03T08:10:10Z", trip="trip-2", lat=4.601),
    ]
    clean = V.geo_clean_points(records_df(spark, [record(p, offset=k) for k, p in enumerate(points)]))
    (row,) = grid.traffic_speed_map(clean).collect()
    assert (row.cell_lat, row.cell_lon, row.hour_of_day, row.segments, row.trips) == (460, -7410, 8, 3, 2)
    assert row.speed_kmh == pytest.approx(0.003 * 111.195 / 100 * 3600, rel=1e-3)


def test_recovered_points_are_added_once(spark, scratch):
    old = gps("old", "2026-03-03T10:00:00Z")
    for name, former in V.OLD_FIELD_NAMES.items():
        old[former] = old.pop(name)
    rows = [
        gps("fine", "2026-03-03T10:00:00Z"), old, gps("quoted", "2026-03-03T10:00:00Z", lat=" 4.5 ", lon="-7.41e1"), gps("quoted", "2026-03-03T10:00:00Z", lat="9"),
        gps("fine", "2026-03-03T10:00:00Z", lat="4.5"), gps("words", "2026-03-03T10:00:00Z", lat="north"), gps("padded", "2026-03-03T10:00:00Z", lat="04.5"),
        gps("null", "2026-03-03T10:00:00Z", trip=None, tripId="trip-9"), "{broken", None,
    ]
    records = records_df(spark, [record(r, offset=k, seconds=k) for k, r in enumerate(rows)])
    table = f"{scratch}-points"
    V.geo_clean_points(records).select(*batch.CLEAN_POINT_COLUMNS).write.parquet(table)
    found = {r.event_id: r for r in batch.recover_points(spark, records, table, f"{scratch}-first").collect()}
    assert set(found) == {"old", "quoted", "null"}
    assert (found["quoted"].lat, found["quoted"].lon, found["null"].trip_id, found["old"].driver_id) == (4.5, -74.1, "trip-9", "driver_1")
    assert batch.recover_points(spark, records, table, f"{scratch}-second").count() == 0
    assert spark.read.parquet(table).count() == 4
    left = spark.read.parquet(f"{scratch}-first").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in left} == {"bad_coordinates": 2, "bad_json": 1, "no_payload": 1}


def test_payments_in_unknown_places(spark):
    visits = [("e1", "d", at(0), 4.605, -74.105), ("e2", "d", at(60), 8.0, 8.0), ("e3", None, at(0), 1.0, 1.0)]
    points = spark.createDataFrame(visits, "event_id string, driver_id string, event_ts timestamp, lat double, lon double")
    made = [
        (1, "d", at(0), 4.605, -74.105), (2, "d", at(5), 4.615, -74.095), (3, "d", at(5), 4.625, -74.105), (4, "d", at(59), 8.0, 8.0), (5, "d", at(60), 8.0, 8.0),
        (6, "D", at(60), 8.0, 8.0), (7, None, at(5), 1.0, 1.0), (8, "d", at(5), None, 1.0), (9, "d", at(5), 0.0, 0.0), (10, "d", None, 8.0, 8.0),
    ]
    paid = spark.createDataFrame([(k, None, d, t, lat, lon, 1.0, "EUR") for k, d, t, lat, lon in made], PAYMENT)
    assert sorted(r.payment_id for r in fraud.payments_in_unknown_places(paid, points).collect()) == [3, 4, 6, 10]


def test_forecast_of_a_known_pattern(spark):
    rng = random.Random(1)
    rate = lambda city, hour: (40 if city == "a" else 12) * (2 if 7 <= hour < 10 else 0.5 if hour < 5 else 1)
    day = lambda d, h: dt.datetime(2026, 3, d, h)
    drawn = lambda mean: sum(rng.random() < 0.1 for _ in range(int(mean * 10)))
    rows = [(c, day(d, h), drawn(rate(c, h))) for c in "ab" for d in range(1, 9) for h in range(24)]
    rows += [("new", day(8, 3), 5), (None, day(2, 3), 5), ("old", dt.datetime(1990, 1, 1), 1)]
    hourly = spark.createDataFrame(rows, "city string, hour timestamp, requests long")
    found = {(r.city, r.hour): r.expected_requests for r in demand.demand_forecast_hourly(demand.past_demand(hourly, "2026-03-08"), "2026-03-08").collect()}
    assert len(found) == 72 and {city for city, _ in found} == {"a", "b", "old"} and min(found.values()) >= 0
    actual = {(c, t): n for c, t, n in rows if t >= day(8, 0) and c != "new"}
    assert sum(abs(found[k] - n) for k, n in actual.items()) / sum(actual.values()) < 0.25
