"""Reports on both feeds over a few records with results worked out by hand (all records are made up)."""

import pytest

from helpers import gps, lifecycle, record, records_df
from ridestream.functions.schemas import PLACEHOLDER_TRIP_ID
from ridestream.plans import batch
from ridestream.sources.storage import new_folder


@pytest.fixture(scope="module")
def feeds(spark):
    """Trip 1 is in both feeds, trip 2 in the GPS feed only, trips 3 and 4 in the lifecycle feed only."""
    early = gps("g1", "2026-03-03T11:58:00Z", trip="trip-1")
    points = [
        early,
        gps("g2", "2026-03-03T12:00:05Z", trip="trip-1"),
        gps("g3", "2026-03-03T12:00:06Z", trip="trip-2", driver="driver_2"),
        early,  # a retry
        gps("g4", "2026-03-03T12:20:00Z", trip="trip-1", driver=None),
        gps("g5", "2026-03-02T23:59:59Z", trip=PLACEHOLDER_TRIP_ID, driver="driver_2"),
        "ping",
    ]
    events = [
        lifecycle("l1", "REQUESTED", "2026-03-03T11:59:00Z", trip="trip-1"),
        lifecycle("l2", "ACCEPTED", "2026-03-03T12:00:00Z", trip="trip-1", driver="driver_1"),
        lifecycle("l3", "CANCELLED", "2026-03-03T12:10:00Z", trip="trip-1", driver="driver_1"),
        lifecycle("l4", "REQUESTED", "2026-03-03T11:00:00Z", trip="trip-3"),
        lifecycle("l5", "REQUESTED", "2026-03-03T12:00:00Z", trip="trip-4", user="user_2"),
        lifecycle("l5", "REQUESTED", "2026-03-03T12:00:00Z", trip="trip-4", user="user_3"),  # the id again with other content
    ]
    folder = new_folder(spark, "feeds")
    for name, topic, docs in (("geo_records", "topic.geolocation", points), ("lifecycle_records", "topic.lifecycle", events)):
        rows = [record(doc, offset=i, seconds=10 * i, topic=topic) for i, doc in enumerate(docs)]
        records_df(spark, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_trips_in_one_feed_only(spark, feeds):
    assert rows(batch.orphan_trips(spark, feeds), "trip_id", "side", "rows") == {("trip-2", "gps_only", 1), ("trip-3", "lifecycle_only", 1), ("trip-4", "lifecycle_only", 1)}


def test_points_outside_their_trip(spark, feeds):
    assert rows(batch.gps_outside_trip_window(spark, feeds), "event_id", "side") == {("g1", "before"), ("g4", "after")}


def test_records_delivered_again(spark, feeds):
    found = rows(batch.duplicate_delivery_report(spark, feeds), "topic", "event_id", "copies", "distinct_payloads")
    assert found == {("topic.geolocation", "g1", 2, 1), ("topic.lifecycle", "l5", 2, 2)}


def test_verdicts_are_counted(spark, feeds):
    found = {(topic, reason): n for topic, reason, n in rows(batch.bad_record_summary(spark, feeds), "topic", "reason", "records")}
    assert found[("topic.geolocation", "ok")] == 5 and found[("topic.geolocation", "bad_json")] == 1
    assert found[("topic.lifecycle", "ok")] == 5 and sum(found.values()) == 13


def test_busiest_drivers_of_each_day(spark, feeds):
    found = rows(batch.top_drivers_by_points(spark, feeds), "activity_date", "rank", "driver_id", "points")
    assert {(day.day, *rest) for day, *rest in found} == {(2, 1, "driver_2", 1), (3, 1, "driver_1", 2), (3, 2, "driver_2", 1)}


def test_requests_by_hour(spark, feeds):
    found = rows(batch.hourly_demand_by_city(spark, feeds), "hour", "requests", "riders")
    assert {(hour.hour, *rest) for hour, *rest in found} == {(11, 2, 1), (12, 1, 1)}


def test_late_records_by_hour(spark, feeds):
    found = rows(batch.late_arrival_report(spark, feeds), "topic", "event_hour", "records", "late_records", "max_lateness_s")
    geo = {(hour.day, hour.hour, *rest) for topic, hour, *rest in found if topic == "topic.geolocation"}
    # The retry of g1 came at 12:00:30; g4 is stamped later than it was sent.
    assert geo == {(3, 11, 2, 2, 150.0), (3, 12, 3, 0, 14.0), (2, 23, 1, 1, 43251.0)}


def test_cells_by_hour_and_hottest_cell(spark, feeds):
    found = rows(batch.grid_heatmap_hourly(spark, feeds), "cell_lat", "cell_lon", "hour", "points", "drivers")
    assert {(lat, lon, hour.day, hour.hour, *rest) for lat, lon, hour, *rest in found} == {
        (459, -7410, 2, 23, 1, 1), (459, -7410, 3, 11, 1, 1), (459, -7410, 3, 12, 3, 2)
    }
    assert rows(batch.top_hot_cells(spark, feeds), "rank", "trips", "points") == {(1, 2, 4)}
