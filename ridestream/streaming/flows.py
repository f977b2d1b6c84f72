"""The three streaming flows and the app that runs them together.

* alert flow: GPS topic -> parse -> random detector -> keyed JSON -> alert topic
* GPS archive flow: GPS topic -> parse -> append each micro-batch to ``geo_events``
* lifecycle archive flow: lifecycle topic -> parse -> flatten -> append to ``lifecycle_events``

Each flow takes a streaming source DataFrame of topic records and a sink, so
Kafka and folder topics, JDBC and Parquet tables are interchangeable. Every
flow has its own checkpoint folder; a restart resumes after the committed
offsets. Archive delivery is at-least-once: a replayed micro-batch is
appended again. All plans are narrow: no shuffle and no Python on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridestream.functions.records import lifecycle_events, parse_geolocation
from ridestream.operators.alerts import DEFAULT_THRESHOLD, check_threshold, detect_alerts, encode_alert
from ridestream.sources.jdbc import POSTGRES_DRIVER, JdbcTable, append_nonempty
from ridestream.sources.topics import read_kafka_topic


@dataclass(frozen=True)
class StreamSettings:
    """Settings of the three flows, with the production defaults. The password is never shown."""

    brokers: str = "localhost:9092"
    topic_geolocation: str = "topic.geolocation"
    topic_lifecycle: str = "topic.lifecycle"
    topic_alert: str = "topic.alert"
    checkpoint_dir: str = "/tmp/spark-checkpoints"
    risk_threshold: float = DEFAULT_THRESHOLD
    starting_offsets: str = "latest"
    trigger_interval: str = "10 seconds"
    app_name: str = "danger-zone-streaming"
    jdbc_url: str = "jdbc:postgresql://localhost:5432/ridesim"
    jdbc_user: str = "postgres"
    jdbc_password: str = field(default="", repr=False)
    jdbc_driver: str = POSTGRES_DRIVER

    def __post_init__(self) -> None:
        check_threshold(self.risk_threshold)

    def checkpoint(self, flow: str) -> str:
        """Sibling checkpoint folders, so resetting one flow leaves the others alone."""
        return f"{self.checkpoint_dir.rstrip('/')}/{flow}"

    def table(self, name: str) -> JdbcTable:
        return JdbcTable(self.jdbc_url, name, self.jdbc_user, self.jdbc_password, self.jdbc_driver)


class AppendSink(Protocol):
    def append(self, df: DataFrame) -> None: ...


class KeyedSink(Protocol):
    def start(self, keyed: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery: ...


@dataclass(frozen=True)
class KafkaTopicSink:
    """Publishes key/value records to a Kafka topic."""

    brokers: str
    topic: str

    def start(self, keyed: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        return (
            keyed.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.brokers)
            .option("topic", self.topic)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class FolderTopicSink:
    """Publishes key/value records into a Parquet folder topic (exactly-once file sink)."""

    path: str
    topic: str = "topic.alert"

    def start(self, keyed: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        from pyspark.sql import functions as F

        records = keyed.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
        )
        return (
            records.writeStream.format("parquet")
            .option("path", self.path)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def interval_trigger(interval: str = "10 seconds") -> dict:
    return {"processingTime": interval}


AVAILABLE_NOW = {"availableNow": True}


def archive_writer(sink: AppendSink):
    """foreachBatch callback appending non-empty micro-batches; the batch id is not used (at-least-once)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_nonempty(batch, sink)

    return write


def geo_archive_flow(
    records: DataFrame, sink: AppendSink, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Append every parsed GPS record, bad and repeated ones included, to ``geo_events``."""
    writer = parse_geolocation(records).writeStream.foreachBatch(archive_writer(sink))
    if name:
        writer = writer.queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or interval_trigger())).start()


def lifecycle_archive_flow(
    records: DataFrame, sink: AppendSink, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Append every lifecycle record, parsed and flattened into 19 columns, to ``lifecycle_events``."""
    writer = lifecycle_events(records).writeStream.foreachBatch(archive_writer(sink))
    if name:
        writer = writer.queryName(name)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or interval_trigger())).start()


def alert_stream(records: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Keyed alert records for a GPS record stream (random detector, unseeded)."""
    return encode_alert(detect_alerts(parse_geolocation(records), check_threshold(threshold)))


def alert_flow(
    records: DataFrame,
    sink: KeyedSink,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish a random share of GPS records as alerts keyed by trip id."""
    return sink.start(alert_stream(records, threshold), checkpoint, trigger or interval_trigger())


@dataclass
class FlowSet:
    """Sources and sinks of one app run; defaults are the Kafka topics and JDBC tables of the settings."""

    geo_source: DataFrame | None = None
    geo_source_for_archive: DataFrame | None = None
    lifecycle_source: DataFrame | None = None
    alert_sink: KeyedSink | None = None
    geo_sink: AppendSink | None = None
    lifecycle_sink: AppendSink | None = None


def start_app(spark: SparkSession, settings: StreamSettings, flows: FlowSet | None = None, trigger: dict | None = None):
    """Start the alert, lifecycle and GPS archive flows on one session.

    The two GPS flows read the topic independently, each with its own offsets.
    """
    flows = flows or FlowSet()
    trig = trigger or interval_trigger(settings.trigger_interval)

    def kafka(topic: str) -> DataFrame:
        return read_kafka_topic(spark, settings.brokers, topic, settings.starting_offsets)

    geo_a = flows.geo_source if flows.geo_source is not None else kafka(settings.topic_geolocation)
    geo_b = flows.geo_source_for_archive if flows.geo_source_for_archive is not None else kafka(settings.topic_geolocation)
    life = flows.lifecycle_source if flows.lifecycle_source is not None else kafka(settings.topic_lifecycle)
    alert_sink = flows.alert_sink or KafkaTopicSink(settings.brokers, settings.topic_alert)
    geo_sink = flows.geo_sink or settings.table("geo_events")
    life_sink = flows.lifecycle_sink or settings.table("lifecycle_events")
    return [
        alert_flow(geo_a, alert_sink, settings.checkpoint("alerts"), settings.risk_threshold, trig),
        lifecycle_archive_flow(life, life_sink, settings.checkpoint("lifecycle"), trig),
        geo_archive_flow(geo_b, geo_sink, settings.checkpoint("geo_db"), trig),
    ]


def supervise(spark: SparkSession, queries: list[StreamingQuery], until_all_done: bool = False, poll_s: float = 0.5) -> None:
    """Wait for the flows; when one fails (or, unless ``until_all_done``, stops), stop the rest.

    A failure is re-raised after every flow has been stopped.
    """
    try:
        while True:
            finished = [q for q in queries if not q.isActive]
            failed = [q for q in finished if q.exception() is not None]
            if failed:
                raise failed[0].exception()
            if finished and (not until_all_done or len(finished) == len(queries)):
                return
            active = [q for q in queries if q.isActive]
            if active:
                try:
                    active[0].awaitTermination(poll_s)
                except Exception:
                    continue
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_app(
    spark: SparkSession,
    settings: StreamSettings,
    flows: FlowSet | None = None,
    trigger: dict | None = None,
    stop_session: bool = True,
) -> None:
    """Run the three flows until any of them ends; the run ends with that flow's outcome.

    On any exit (a flow ending or failing, an interrupt, or SIGTERM) every
    flow is stopped, then the session when ``stop_session`` is set.
    """
    import signal

    def terminate(signum, frame):
        raise KeyboardInterrupt(f"signal {signum}")

    previous = signal.signal(signal.SIGTERM, terminate)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        supervise(spark, start_app(spark, settings, flows, trigger))
    finally:
        signal.signal(signal.SIGTERM, previous)
        if stop_session:
            spark.stop()
