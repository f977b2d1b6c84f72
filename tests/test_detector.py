"""The random detector keeps a fair share of points and only adds to them; the repeatable one gives fixed results."""

import math

import pytest

from helpers import gps, record, records_df
from ridestream.functions.records import parse_geolocation
from ridestream.operators.alerts import detect_alerts, encode_alert, repeatable_alerts

GEO_COLS = "event_id string, timestamp_utc string, trip_id string, user_id string, driver_id string, lat double, lon double, status string, schema_version string"


def points(spark, n):
    """Parsed topic records of old and new clients along a line; every fifth lacks its rider."""
    docs = (gps(f"p{k:05d}", f"2026-03-05T08:{k % 60:02d}:00Z", trip=f"t{k // 7}", lat=k / 100, user=None if k % 5 == 0 else f"u{k}", schema_version=("0.9", "1.1")[k % 2]) for k in range(n))
    return parse_geolocation(records_df(spark, [record(doc, offset=k) for k, doc in enumerate(docs)]))


@pytest.mark.parametrize(("threshold", "kept"), [(-0.5, 0), (0, 0), (1, 60), (7.5, 60), (math.inf, 60), (-math.inf, 0)])
def test_thresholds_outside_the_scores_keep_all_or_nothing(spark, threshold, kept):
    assert detect_alerts(points(spark, 60), threshold).count() == kept


@pytest.mark.parametrize("threshold", [0.1, 0.35])
def test_each_point_is_kept_with_the_chance_of_the_threshold(spark, threshold):
    n = 3000
    scores = [r.risk_score for r in detect_alerts(points(spark, n), threshold, seed=11).select("risk_score").collect()]
    assert abs(len(scores) - n * threshold) <= 4 * math.sqrt(n * threshold * (1 - threshold))
    assert 0 <= min(scores) and max(scores) < threshold


def test_an_alert_keeps_its_point_and_gets_an_identity_of_its_own(spark):
    source = {r.event_id: r.asDict() for r in points(spark, 40).collect()}
    alerts = detect_alerts(points(spark, 40), 1).collect()
    assert {a.source_event_id for a in alerts} == set(source)
    assert len({a.event_id for a in alerts} | set(source)) == 80
    for alert in alerts:
        point = source[alert.source_event_id]
        assert alert.source_timestamp_utc == point["timestamp_utc"]
        assert all(alert[c] == point[c] for c in ("trip_id", "user_id", "driver_id", "lat", "lon", "status", "kafka_ts"))
        assert (alert.risk_alert, alert.reason, alert.schema_version) == (True, "random_zone_risk_10pct", "1.0")


def test_alerts_of_one_run_share_a_plain_time(spark):
    (time,) = {a.alert_timestamp_utc for a in detect_alerts(points(spark, 30), 1).collect()}
    assert len(time) >= 19 and time[10] == " "


def test_a_seed_repeats_the_choice(spark):
    once, again = ({r.source_event_id for r in detect_alerts(points(spark, 500), 0.2, seed=5).collect()} for _ in range(2))
    assert once == again and once


def test_column_order(spark):
    out = detect_alerts(points(spark, 5), 1.0, seed=5)
    assert out.columns == [
        "source_event_id", "source_timestamp_utc", "trip_id", "user_id", "driver_id", "lat", "lon", "status",
        "schema_version", "kafka_ts", "risk_score", "event_id", "alert_timestamp_utc", "risk_alert", "reason",
    ]


def test_nan_threshold_rejected(spark):
    with pytest.raises(ValueError):
        detect_alerts(points(spark, 5), float("nan"))


def test_missing_source_columns_fail(spark):
    with pytest.raises(ValueError):
        detect_alerts(points(spark, 5).drop("timestamp_utc"), 0.5)


def test_repeatable_check_value(spark):
    row = spark.createDataFrame(
        [("geo-1", "2026-03-05T07:41:12Z", "ride-a", "rider-a", "cab-a", 1.2, 103.6, "PROGRESS", "0.9")], GEO_COLS
    )
    out = repeatable_alerts(row, "2026-01-01 00:00:00").collect()[0]
    assert out.risk_score == pytest.approx(0.05528334196133167, abs=0)
    assert out.event_id == "2d9c8f39-fbe6-3912-bfb6-3c7e91fac5d9"
    assert out.schema_version == "1.0" and out.alert_timestamp_utc == "2026-01-01 00:00:00"


def test_repeatable_ignores_partitioning_and_drops_null_ids(spark):
    df = points(spark, 1000).drop("kafka_ts").unionByName(
        spark.createDataFrame([(None, "t", "trip", "u", "d", 1.0, 1.0, "PROGRESS", "1.0")], GEO_COLS)
    )
    a = {tuple(r) for r in repeatable_alerts(df.repartition(1), "T").select("event_id", "risk_score").collect()}
    b = {tuple(r) for r in repeatable_alerts(df.repartition(7), "T").select("event_id", "risk_score").collect()}
    assert a == b and 0 < len(a) < 1000


def test_alert_json_text(spark):
    row = spark.createDataFrame(
        [("e1", "2026-03-05T07:41:12Z", "ride-b", None, "cab-b", 0.0001, float("nan"), "PROGRESS", "1.0")], GEO_COLS
    )
    keyed = encode_alert(detect_alerts(row, 1.0, seed=1)).collect()[0]
    assert keyed.key == "ride-b"
    assert '"user_id"' not in keyed.value
    assert '"lat":1.0E-4' in keyed.value and '"lon":"NaN"' in keyed.value
    assert keyed.value.startswith('{"event_id":')
