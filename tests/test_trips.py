"""Trip facts and the analytics over them, on small made-up lifecycle feeds."""

import datetime as dt

import pytest

from helpers import lifecycle, record, records_df
from ridestream.operators import trips
from ridestream.operators import validation as V


def clean(spark, docs):
    rows = [record(d, offset=i, seconds=s, topic="topic.lifecycle") for i, (d, s) in enumerate(docs)]
    return V.clean_lifecycle_events(records_df(spark, rows))


def ts(h, m=0, s=0):
    return dt.datetime(2026, 3, 3, h, m, s)


@pytest.fixture()
def feed(spark):
    docs = [
        # trip-1 completes; its COMPLETED event arrives before STARTED
        (lifecycle("a1", "REQUESTED", "2026-03-03T10:00:00Z", trip="trip-1", price=10.0), 0),
        (lifecycle("a2", "ACCEPTED", "2026-03-03T10:01:00Z", trip="trip-1", driver="d1", status="DRIVER_ASSIGNED"), 60),
        (lifecycle("a4", "COMPLETED", "2026-03-03T10:20:00Z", trip="trip-1", driver="d1", price=12.5, status="FINISHED"), 70),
        (lifecycle("a3", "STARTED", "2026-03-03T10:05:00Z", trip="trip-1", driver="d1", status="IN_PROGRESS"), 80),
        # trip-2 is cancelled before acceptance
        (lifecycle("b1", "REQUESTED", "2026-03-03T11:00:00Z", trip="trip-2", city="port élan", user="user_2"), 100),
        (lifecycle("b2", "CANCELLED", "2026-03-03T11:04:00Z", trip="trip-2", user="user_2", status="CANCELLED"), 110),
        # trip-3 stays open
        (lifecycle("c1", "REQUESTED", "2026-03-03T08:00:00Z", trip="trip-3", city="Kyōmura", currency=" ksn"), 120),
        (lifecycle("c2", "ACCEPTED", "2026-03-03T08:02:00Z", trip="trip-3", driver="d2", city="Kyōmura"), 130),
    ]
    return clean(spark, docs)


def test_trip_summary(feed):
    got = {r.trip_id: r for r in trips.trip_summary(feed).collect()}
    t1 = got["trip-1"]
    assert (t1.final_state, t1.driver_id, t1.quoted_price, t1.final_price) == ("COMPLETED", "d1", 10.0, 12.5)
    assert (t1.requested_ts, t1.accepted_ts, t1.started_ts, t1.completed_ts) == (ts(10), ts(10, 1), ts(10, 5), ts(10, 20))
    assert t1.city == "port élan" and t1.ride_type == "ECONOMY" and t1.currency == "EUR"
    assert got["trip-2"].final_state == "CANCELLED" and got["trip-2"].driver_id is None
    assert got["trip-2"].city == "port élan"
    assert got["trip-3"].final_state == "OPEN" and got["trip-3"].currency == "KSN"


def test_funnel_waits_and_rates(feed):
    s = trips.trip_summary(feed)
    funnel = {r.city: r for r in trips.trip_funnel_daily(s).collect()}
    assert (funnel["port élan"].requested, funnel["port élan"].accepted, funnel["port élan"].completed) == (2, 1, 1)
    waits = {r.trip_id: r for r in trips.pickup_wait_times(s).collect()}
    assert waits["trip-1"].wait_accept_s == 60.0 and waits["trip-1"].wait_pickup_s == 240.0
    assert waits["trip-3"].wait_pickup_s is None
    rates = {(r.city, r.ride_type): r for r in trips.cancellation_rate_by_city(s).collect()}
    assert rates[("port élan", "ECONOMY")].cancel_rate == 0.5


def test_out_of_order(feed):
    got = {r.trip_id: (r.events, r.inversions) for r in trips.out_of_order_lifecycle(feed).collect()}
    assert got == {"trip-1": (4, 1)}


def test_stale_and_active(feed):
    s = trips.trip_summary(feed)
    stale = trips.stale_open_trips(feed, s, 2.0).collect()
    assert [(r.trip_id, r.last_event_type, r.events) for r in stale] == [("trip-3", "ACCEPTED", 2)]
    active = {(r.city, r.minute): r.active_trips for r in trips.active_trips_per_minute(feed, s).collect()}
    # trip-1 rides from 10:05 to 10:20: minutes 10:05 .. 10:19
    minutes = sorted(m for (c, m) in active if c == "port élan")
    assert minutes[0] == ts(10, 5) and minutes[-1] == ts(10, 19) and len(minutes) == 15


def test_rider_and_driver_stats(feed):
    s = trips.trip_summary(feed)
    riders = {r.user_id: r for r in trips.rider_activity(s).collect()}
    assert riders["user_1"].requests == 2 and riders["user_1"].spend == 12.5 and riders["user_1"].cities == 2
    drivers = {r.driver_id: r for r in trips.driver_acceptance_stats(s).collect()}
    assert drivers["d1"].completion_rate == 1.0 and drivers["d2"].completed == 0
