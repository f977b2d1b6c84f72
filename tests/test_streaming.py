"""Streaming flows on folder topics: JDBC archives, empty batches, replays, restarts, offsets, the app."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import gps, lifecycle, record, records_df
from ridestream.operators.alerts import decode_alert
from ridestream.operators import validation as V
from ridestream.sources.lake import ParquetTable
from ridestream.sources.storage import list_folder, new_folder, path_exists
from ridestream.sources.topics import exact_halves, from_starting_offsets, land_records, read_topic_folder, read_topic_table
from ridestream.streaming.flows import (
    AVAILABLE_NOW,
    FlowSet,
    FolderTopicSink,
    StreamSettings,
    alert_flow,
    geo_archive_flow,
    lifecycle_archive_flow,
    start_app,
    supervise,
)

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def land(spark, folder, docs, start=0, partition=0):
    rows = [record(d, partition=partition, offset=start + i, seconds=start + i) for i, d in enumerate(docs)]
    land_records(records_df(spark, rows), folder)


def geo_docs(n, start=0):
    return [gps(f"e{i}", f"2026-03-03T12:{i // 60 % 60:02d}:{i % 60:02d}Z") for i in range(start, start + n)]


def test_restart_reads_only_new_records(spark):
    landing, ck = new_folder(spark, "landing"), new_folder(spark, "ck")
    sink = ParquetTable(new_folder(spark, "sink"))
    land(spark, landing, geo_docs(10))
    geo_archive_flow(read_topic_folder(spark, landing), sink, ck, AVAILABLE_NOW).awaitTermination()
    land(spark, landing, geo_docs(6, start=10), start=10)
    geo_archive_flow(read_topic_folder(spark, landing), sink, ck, AVAILABLE_NOW).awaitTermination()
    ids = sorted(r.event_id for r in sink.read(spark).collect())
    assert ids == sorted(f"e{i}" for i in range(16))


def test_lifecycle_archive_flattens(spark):
    landing = new_folder(spark, "landing")
    rows = [record(lifecycle("l1", "REQUESTED", "2026-03-03T12:00:00Z"), topic="topic.lifecycle")]
    land_records(records_df(spark, rows), landing)
    sink = ParquetTable(new_folder(spark, "sink"))
    lifecycle_archive_flow(read_topic_folder(spark, landing), sink, new_folder(spark, "ck"), AVAILABLE_NOW).awaitTermination()
    row = sink.read(spark).collect()[0]
    assert row.origin_city == "Port Élan" and row.destination_lat == 4.7 and len(row) == 19


def test_alert_flow_publishes_keyed_json(spark):
    landing = new_folder(spark, "landing")
    land(spark, landing, geo_docs(200))
    sink = FolderTopicSink(new_folder(spark, "alerts"))
    alert_flow(read_topic_folder(spark, landing), sink, new_folder(spark, "ck"), 1.0, AVAILABLE_NOW).awaitTermination()
    out = decode_alert(sink.read(spark))
    assert out.count() == 200
    first = sink.read(spark).collect()[0]
    assert json.loads(bytes(first.value))["reason"] == "random_zone_risk_10pct"
    assert bytes(first.key).decode() == "trip-1"


def test_starting_offsets(spark):
    rows = [record(gps(f"e{p}-{o}", "2026-03-03T12:00:00Z"), partition=p, offset=o) for p in (0, 1) for o in range(5)]
    df = records_df(spark, rows)

    def offsets(setting):
        got = from_starting_offsets(spark, df, df, "topic.geolocation", setting)
        return sorted((r.partition, r.offset) for r in got.collect())

    assert len(offsets("earliest")) == 10
    assert offsets("latest") == []
    spec = json.dumps({"topic.geolocation": {"0": 3, "1": -2}})
    assert offsets(spec) == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    # an offset below the first available starts at the first available
    assert offsets({"topic.geolocation": {"0": -2, "1": -1}}) == [(0, o) for o in range(5)]


def test_latest_skips_present_but_reads_later_arrivals(spark):
    landing, ck, out = new_folder(spark, "landing"), new_folder(spark, "ck"), new_folder(spark, "out")
    land(spark, landing, geo_docs(5))

    def run():
        stream = from_starting_offsets(
            spark, read_topic_folder(spark, landing), read_topic_table(spark, landing), "topic.geolocation", "latest", ck
        )
        q = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).trigger(**AVAILABLE_NOW).start()
        q.awaitTermination()

    run()
    land(spark, landing, geo_docs(3, start=5), start=5)
    run()
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [5, 6, 7]


@pytest.mark.parametrize("stop_early", [True, False])
def test_latest_holds_after_a_stop_with_files_unread(spark, stop_early):
    landing, ck, out = new_folder(spark, "landing"), new_folder(spark, "ck"), new_folder(spark, "out")
    for k in range(4):
        land(spark, landing, geo_docs(2, start=2 * k), start=2 * k)

    def start(setting, **trigger):
        present = read_topic_table(spark, landing)
        stream = from_starting_offsets(spark, read_topic_folder(spark, landing, 1), present, "topic.geolocation", setting, ck)
        return stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).trigger(**trigger).start()

    query = start("latest", processingTime="0 seconds")
    while not stop_early and not query.lastProgress:
        query.awaitTermination(0.05)
    query.stop()
    land(spark, landing, geo_docs(3, start=8), start=8)
    start("earliest", **AVAILABLE_NOW).awaitTermination()
    land(spark, landing, geo_docs(1), partition=3)
    start("latest", **AVAILABLE_NOW).awaitTermination()
    assert sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect()) == [(0, 8), (0, 9), (0, 10), (3, 0)]


def test_exact_halves_of_partitions(spark):
    offsets = {0: range(5, 12), 1: [3], 2: [0, 7, 900, 5000], 3: range(0, 200, 2)}
    rows = [record("x", partition=p, offset=o) for p, found in offsets.items() for o in found]
    wanted = {p: sorted(found)[len(found) // 2 - 1] if len(found) > 1 else -1 for p, found in offsets.items()}
    assert exact_halves(records_df(spark, rows), width=10) == wanted


def test_app_runs_three_flows_and_stops_on_failure(spark):
    geo_landing, lc_landing = new_folder(spark, "geo"), new_folder(spark, "lc")
    land(spark, geo_landing, geo_docs(20))
    land_records(records_df(spark, [record(lifecycle("l1", "REQUESTED", "2026-03-03T12:00:00Z"), topic="topic.lifecycle")]), lc_landing)
    geo_sink, lc_sink = ParquetTable(new_folder(spark, "g")), ParquetTable(new_folder(spark, "l"))
    alert_sink = FolderTopicSink(new_folder(spark, "a"))
    # The password is made up for the test.
    settings = StreamSettings(checkpoint_dir=new_folder(spark, "ck"), jdbc_password="secret")
    assert "secret" not in repr(settings)
    flows = FlowSet(
        geo_source=read_topic_folder(spark, geo_landing),
        geo_source_for_archive=read_topic_folder(spark, geo_landing),
        lifecycle_source=read_topic_folder(spark, lc_landing),
        alert_sink=alert_sink,
        geo_sink=geo_sink,
        lifecycle_sink=lc_sink,
    )
    supervise(spark, start_app(spark, settings, flows, AVAILABLE_NOW), until_all_done=True)
    assert geo_sink.read(spark).count() == 20 and lc_sink.read(spark).count() == 1

    class Broken:
        def append(self, df):
            raise RuntimeError("database down")

    flows.geo_sink = Broken()
    flows.alert_sink = FolderTopicSink(new_folder(spark, "a2"))
    settings2 = StreamSettings(checkpoint_dir=new_folder(spark, "ck2"))
    queries = start_app(spark, settings2, flows, {"processingTime": "1 second"})
    with pytest.raises(Exception):
        supervise(spark, queries)
    assert not any(q.isActive for q in queries)


def test_nan_threshold_rejected_by_settings():
    with pytest.raises(ValueError):
        StreamSettings(risk_threshold=float("nan"))


def test_throughput_counts_a_partition_that_lags(spark):
    from ridestream.operators.feeds import partition_throughput
    from ridestream.streaming.windows import combined_throughput

    ahead = [record(gps(f"a{i}", "2026-03-03T12:00:00Z"), offset=i, seconds=7200 + i) for i in range(3)]
    behind = [record(gps(f"b{i}", "2026-03-03T12:00:00Z"), offset=9 + i, seconds=i) for i in range(5)]
    parts = [partition_throughput(V.geo_prechecks(records_df(spark, rows))) for rows in (ahead, behind[:2], behind[2:])]
    stored = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert sorted(r.records for r in combined_throughput(stored).collect()) == [3, 5]


def test_append_windows_emitted_once_after_watermark(spark):
    from ridestream.operators import validation as V
    from ridestream.streaming.windows import point_counts

    landing, ck, out = new_folder(spark, "landing"), new_folder(spark, "ck"), new_folder(spark, "out")

    def run():
        clean = V.clean_points_from(V.geo_prechecks(read_topic_folder(spark, landing)), passed_only=True)
        q = (
            point_counts(clean, "10 minutes")
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ck)
            .outputMode("append")
            .trigger(**AVAILABLE_NOW)
            .start()
        )
        q.awaitTermination()
        if not path_exists(spark, out):
            return []
        return sorted((r.window_start.minute, r.points) for r in spark.read.parquet(out).collect())

    land(spark, landing, [gps(f"a{i}", f"2026-03-03T12:0{i}:10Z") for i in range(3)] + [gps("a9", "2026-03-03T12:00:20Z")])
    assert run() == []
    land(spark, landing, [gps("b1", "2026-03-03T12:30:00Z")], start=10)
    assert run() == [(0, 2), (1, 1), (2, 1)]
    land(spark, landing, [gps("c1", "2026-03-03T12:31:00Z")], start=20)
    assert run() == [(0, 2), (1, 1), (2, 1)]


def test_lake_rerun_replaces_only_its_dates(spark):
    from ridestream.sources.lake import write_replacing_partitions

    path = new_folder(spark, "lake")
    docs = [gps("e1", "2026-03-03T12:00:00Z"), gps("e2", "2026-03-04T12:00:00Z"), gps("e3", "bad time")]
    land_records(records_df(spark, [record(d, offset=i) for i, d in enumerate(docs)]), path + "-in")
    folder = path + "-in"

    from ridestream.functions.event_time import parse_event_time
    from ridestream.functions.records import parse_geolocation

    def rows_of(records):
        return parse_geolocation(records).withColumn("event_date", F.to_date(parse_event_time(F.col("timestamp_utc"))))

    write_replacing_partitions(rows_of(read_topic_table(spark, folder)), path, "event_date")
    write_replacing_partitions(rows_of(read_topic_table(spark, folder)), path, "event_date")
    first = sorted((r.event_id, str(r.event_date)) for r in spark.read.parquet(path).collect())
    assert first == [("e1", "2026-03-03"), ("e2", "2026-03-04"), ("e3", "None")]
    only_e2 = rows_of(read_topic_table(spark, folder)).where(F.col("event_id") == "e2")
    write_replacing_partitions(only_e2, path, "event_date")
    assert sorted((r.event_id, str(r.event_date)) for r in spark.read.parquet(path).collect()) == first


def feed_folder(spark):
    """A data folder with a GPS topic: two drivers, one retry, one record without a driver and one that isn't valid."""
    folder = new_folder(spark, "feed")
    docs = [gps("p1", "2026-03-03T12:00:10Z", driver="a"), gps("p2", "2026-03-03T12:00:20Z", driver="b"), gps("p1", "2026-03-03T12:00:10Z", driver="a")]
    docs += [gps("p3", "2026-03-03T12:01:00Z", driver=None), gps("p4", "never")]
    land_records(records_df(spark, [record(d, offset=k, seconds=k) for k, d in enumerate(docs)]), f"{folder}/geo_records.parquet")
    return folder


def test_landed_records_are_stored_densely(spark):
    names = list_folder(spark, f"{feed_folder(spark)}/geo_records.parquet")
    assert any(name.endswith(".zstd.parquet") for name in names) and not any("snappy" in name for name in names)
