"""Payload decoding: permissive JSON parsing, flattening, and event time text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import lifecycle, record, records_df
from ridestream.functions.event_time import parse_event_time
from ridestream.functions.records import lifecycle_events, parse_geolocation
from ridestream.functions.schemas import GEO_EVENTS_COLUMNS, LIFECYCLE_EVENTS_COLUMNS


def parse_one(spark, value):
    return parse_geolocation(records_df(spark, [record(value)])).collect()[0]


def test_columns_and_kafka_ts(spark):
    df = parse_geolocation(records_df(spark, [record({"event_id": "a"}, seconds=5)]))
    assert df.columns == GEO_EVENTS_COLUMNS
    assert df.collect()[0].kafka_ts == dt.datetime(2026, 3, 3, 12, 0, 5)


@pytest.mark.parametrize("payload", [None, "", "not json", "null", "{}", '{"event_id":"a","lat":1.5', "[]", '[{"event_id":"a"}]', "ping"])
def test_unusable_payloads_give_null_fields(spark, payload):
    row = parse_one(spark, payload)
    assert all(row[c] is None for c in GEO_EVENTS_COLUMNS[:-1])


def test_wrong_types_null_only_their_field(spark):
    row = parse_one(spark, '{"event_id":"a","lat":"x","lon":"1.5","status":"k"}')
    assert (row.event_id, row.lat, row.lon, row.status) == ("a", None, None, "k")


def test_special_numbers_and_number_text(spark):
    row = parse_one(spark, '{"event_id":7,"lat":"NaN","lon":"Infinity","trip_id":{"q":1}}')
    assert row.event_id == "7" and row.lat != row.lat and row.lon == float("inf")
    assert row.trip_id == '{"q":1}'


def test_names_are_case_sensitive(spark):
    row = parse_one(spark, '{"eventId":"a","EVENT_ID":"b","extra":1}')
    assert row.event_id is None


def test_strings_kept_verbatim_and_invalid_utf8_replaced(spark):
    row = parse_one(spark, b'{"event_id":" a ","status":"PRO\xffGRESS "}')
    assert row.event_id == " a "
    assert row.status == "PRO�GRESS "


def test_lifecycle_flatten(spark):
    good = lifecycle("e1", "REQUESTED", "2026-03-03T12:00:00Z", price=5.5)
    no_dest = lifecycle("e2", "REQUESTED", "2026-03-03T12:00:00Z", destination=False)
    bad_origin = dict(good, event_id="e3", origin="somewhere")
    typed = dict(good, event_id="e4", origin={"lat": "x", "lon": 1.0, "city": "c", "country": "k"})
    df = lifecycle_events(records_df(spark, [record(good), record(no_dest, offset=1), record(bad_origin, offset=2), record(typed, offset=3)]))
    assert df.columns == LIFECYCLE_EVENTS_COLUMNS
    rows = {r.event_id: r for r in df.collect()}
    assert rows["e1"].origin_city == "Port Élan" and rows["e1"].estimated_price == 5.5
    assert rows["e2"].destination_lat is None and rows["e2"].destination_city is None and rows["e2"].origin_lat == 4.6
    assert rows["e3"].origin_lat is None and rows["e3"].origin_city is None and rows["e3"].destination_city == "Port Élan"
    assert rows["e4"].origin_lat is None and rows["e4"].origin_lon == 1.0 and rows["e4"].origin_city == "c"


CASES = [
    ("2026-03-03T15:38:20.268Z", dt.datetime(2026, 3, 3, 15, 38, 20, 268000)),
    ("2026-03-03T15:38:20Z", dt.datetime(2026, 3, 3, 15, 38, 20)),
    ("2026-03-03 15:38:20", dt.datetime(2026, 3, 3, 15, 38, 20)),
    ("  2026-03-03T15:38:20+00:00\t", dt.datetime(2026, 3, 3, 15, 38, 20)),
    ("2026-03-03T10:38:20.5-05:00", dt.datetime(2026, 3, 3, 15, 38, 20, 500000)),
    ("2026-03-04T00:38:20+09:00", dt.datetime(2026, 3, 3, 15, 38, 20)),
    ("2026-03-03T15:38:20.123456789Z", dt.datetime(2026, 3, 3, 15, 38, 20, 123456)),
    ("1772551100268", dt.datetime(2026, 3, 3, 15, 18, 20, 268000)),
    ("2026-02-30T10:00:00Z", None),
    ("2026-03-03T24:00:00Z", None),
    ("2026-03-03T15:38Z", None),
    ("2026-03-03T15:38:20.Z", None),
    ("2026-03-03  15:38:20", None),
    ("03/03/2026 15:38:20", None),
    ("-1772551100268", None),
    ("", None),
    (None, None),
]


def test_event_time_forms(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string").select("s", parse_event_time(F.col("s")).alias("t"))
    got = {r.s: r.t for r in df.collect()}
    for text, want in CASES:
        assert got[text] == want, text
