"""Verdicts, the duplicate rule, and the clean tables."""

from helpers import gps, lifecycle, record, records_df
from ridestream.operators import validation as V


def reasons(df):
    return {(r.partition, r.offset): r.reason for r in V.verdict_report(df).collect()}


def test_geo_reasons_in_order(spark):
    ok = gps("e1", "2026-03-03T12:00:00Z")
    rows = [
        record(None, offset=0),
        record("", offset=1),
        record('{"event_id":"x"', offset=2),
        record("<html>error</html>", offset=3),
        record(dict(ok, event_id="  "), offset=4),
        record(dict(ok, event_id="e2", trip_id=None), offset=5),
        record(dict(ok, event_id="e3", timestamp_utc="yesterday"), offset=6),
        record(dict(ok, event_id="e4", lat=0.0, lon=0.0), offset=7),
        record(dict(ok, event_id="e5", lat=95.0), offset=8),
        record(dict(ok, event_id="e6", lat="NaN"), offset=9),
        record(ok, offset=10, seconds=10),
        record(ok, offset=11, seconds=20),
        record(ok, partition=1, offset=0, seconds=5),
        record(dict(ok, event_id="e7", trip_id="00000000-0000-0000-0000-000000000000"), offset=12),
        record(dict(ok, event_id="e3"), offset=13, seconds=30),
    ]
    got = reasons(V.geo_verdicts(records_df(spark, rows)))
    assert got[(0, 0)] == got[(0, 1)] == "no_payload"
    assert got[(0, 2)] == got[(0, 3)] == "bad_json"
    assert got[(0, 4)] == "missing_id"
    assert got[(0, 5)] == "missing_trip"
    assert got[(0, 6)] == "bad_time"
    assert got[(0, 7)] == got[(0, 8)] == got[(0, 9)] == "bad_coordinates"
    # the earliest arrival (broker time, then partition, then offset) is the one kept
    assert got[(1, 0)] == "ok" and got[(0, 10)] == "duplicate" and got[(0, 11)] == "duplicate"
    assert got[(0, 12)] == "ok"
    # a record that failed a check does not make a later valid copy a duplicate
    assert got[(0, 13)] == "ok"


def test_clean_points(spark):
    rows = [
        record(gps("e1", "2026-03-03T12:00:00Z", status=" progress "), offset=0),
        record(gps("e1", "2026-03-03T12:00:00Z", status=" progress "), offset=1, seconds=3),
        record(gps("e2", "not a time"), offset=2),
    ]
    pts = V.geo_clean_points(records_df(spark, rows)).collect()
    assert len(pts) == 1 and pts[0].status == "PROGRESS" and pts[0].event_id == "e1"


def test_lifecycle_reasons_and_clean_form(spark):
    rows = [
        record(lifecycle("a", " requested", "2026-03-03T12:00:00Z", city=" PORT ÉLAN ", currency=" eur"), topic="topic.lifecycle"),
        record(lifecycle("b", "BOOKED", "2026-03-03T12:00:00Z"), offset=1, topic="topic.lifecycle"),
        record(lifecycle("c", "ACCEPTED", "bad"), offset=2, topic="topic.lifecycle"),
        record(lifecycle("a", "REQUESTED", "2026-03-03T12:00:00Z"), offset=3, seconds=9, topic="topic.lifecycle"),
    ]
    verdicts = V.lifecycle_verdicts(records_df(spark, rows))
    got = reasons(verdicts)
    assert got == {(0, 0): "ok", (0, 1): "bad_type", (0, 2): "bad_time", (0, 3): "duplicate"}
    clean = V.clean_lifecycle_from(verdicts).collect()
    assert len(clean) == 1
    assert (clean[0].event_type, clean[0].currency, clean[0].city) == ("REQUESTED", "EUR", "port élan")


def test_quarantine_holds_raw_payloads(spark):
    rows = [record("ping", offset=0), record(gps("e1", "2026-03-03T12:00:00Z"), offset=1)]
    q = V.quarantine(V.geo_verdicts(records_df(spark, rows))).collect()
    assert [(bytes(r.value), r.reason) for r in q] == [(b"ping", "bad_json")]


def test_some_columns_of_clean_points(spark):
    """The earliest arrival counts, though its place in the topic isn't asked for."""
    later, first = (record(gps("e1", "2026-03-03T12:00:00Z", lat=lat), offset=at, seconds=at) for lat, at in ((1.0, 9), (2.0, 3)))
    points = V.geo_clean_points(records_df(spark, [later, first, record(gps("e2", "bad"), offset=1)]), columns=("lat", "event_id"))
    assert [tuple(r) for r in points.collect()] == [(2.0, "e1")]
