"""Kafka source and sink options, checked on a recording stand-in (no broker or connector here)."""

from ridestream.sources.topics import read_kafka_topic, write_kafka_topic
from ridestream.streaming.flows import KafkaTopicSink, StreamSettings


class Recorder:
    """Records builder calls; every method returns the recorder itself."""

    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls.append((name, args, kwargs))
            return self

        return call


class FakeSpark:
    def __init__(self):
        self.readStream = Recorder()


class FakeFrame:
    def __init__(self):
        self.writeStream = Recorder()


def options(rec):
    return {args[0]: args[1] for name, args, _ in rec.calls if name == "option"}


def test_source_options():
    spark = FakeSpark()
    read_kafka_topic(spark, "b1:9092", "topic.geolocation", "earliest", max_offsets_per_trigger=5000)
    rec = spark.readStream
    assert ("format", ("kafka",), {}) in rec.calls
    assert options(rec) == {
        "kafka.bootstrap.servers": "b1:9092",
        "subscribe": "topic.geolocation",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5000",
    }


def test_sink_options():
    df = FakeFrame()
    write_kafka_topic(df, "b1:9092", "topic.alert", "/ck/alerts")
    rec = df.writeStream
    assert ("outputMode", ("append",), {}) in rec.calls
    assert ("trigger", (), {"processingTime": "10 seconds"}) in rec.calls
    assert options(rec) == {"kafka.bootstrap.servers": "b1:9092", "topic": "topic.alert", "checkpointLocation": "/ck/alerts"}
    df2 = FakeFrame()
    KafkaTopicSink("b1:9092", "topic.alert").start(df2, "/ck/a", {"processingTime": "10 seconds"})
    assert options(df2.writeStream)["topic"] == "topic.alert"


def test_settings_defaults_and_checkpoints():
    s = StreamSettings()
    assert (s.brokers, s.topic_geolocation, s.topic_lifecycle, s.topic_alert) == (
        "localhost:9092", "topic.geolocation", "topic.lifecycle", "topic.alert"
    )
    assert (s.risk_threshold, s.starting_offsets, s.trigger_interval) == (0.10, "latest", "10 seconds")
    assert s.jdbc_url == "jdbc:postgresql://localhost:5432/ridesim" and s.jdbc_user == "postgres"
    assert len({s.checkpoint("alerts"), s.checkpoint("geo_db"), s.checkpoint("lifecycle")}) == 3
    assert StreamSettings(risk_threshold=0.05).risk_threshold == 0.05
