"""Topic sources and sinks.

Two interchangeable kinds of topic are supported, both yielding the broker
record columns ``key, value, topic, partition, offset, timestamp, timestampType``:

* a Kafka topic (``spark.readStream.format("kafka")``), as in production;
* a folder of Parquet files holding landed topic records, read as a batch
  table or as a file stream. New files in the folder are new arrivals.

Starting offsets follow the Kafka source: ``earliest``, ``latest``, or a JSON
map ``{"topic": {"partition": offset}}`` where -2 means earliest and -1
latest. A requested offset below the first available one starts at the first
available one (``failOnDataLoss=false``). The offsets that a query on a folder
topic starts from are kept in its checkpoint. They hold for every later run, so
records from before the start are never delivered, whenever the query stops.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridestream.functions.schemas import TOPIC_RECORD_SCHEMA
from ridestream.sources.storage import WORK_COMPRESSION, has_committed_batches, path_exists

EARLIEST = -2
LATEST = -1


def read_kafka_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; lost offsets do not fail the query."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def write_kafka_topic(
    keyed: DataFrame,
    brokers: str,
    topic: str,
    checkpoint: str,
    trigger_interval: str = "10 seconds",
) -> StreamingQuery:
    """Publish ``key``/``value`` string records to a Kafka topic in append mode."""
    return (
        keyed.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(processingTime=trigger_interval)
        .start()
    )


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records as a batch table."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)


def read_topic_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records as a stream; each new file is a new arrival."""
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def parse_starting_offsets(setting: str | Mapping, topic: str) -> str | dict[int, int]:
    """``'earliest'``, ``'latest'`` or a partition -> offset map for ``topic``."""
    if isinstance(setting, Mapping):
        spec = setting
    else:
        text = setting.strip()
        if text in ("earliest", "latest"):
            return text
        spec = json.loads(text)
    per_topic = spec.get(topic, spec) if isinstance(spec, Mapping) else spec
    return {int(p): int(o) for p, o in per_topic.items()}


def _offsets_map(offsets: Mapping[int, int]) -> Column:
    pairs = []
    for partition, offset in sorted(offsets.items()):
        pairs += [F.lit(partition), F.lit(offset).cast("bigint")]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<int,bigint>")


def latest_offsets(records: DataFrame) -> dict[int, int]:
    """Last offset of every partition present now (one row per partition, like a broker's offset fetch)."""
    rows = records.groupBy("partition").agg(F.max("offset").alias("last")).collect()
    return {int(r["partition"]): int(r["last"]) for r in rows}


def first_offsets(present: DataFrame, topic: str, starting_offsets: str | Mapping) -> dict[int, int]:
    """First offset to deliver of each partition; one that is not listed is delivered from its beginning."""
    spec = parse_starting_offsets(starting_offsets, topic)
    if spec == "earliest":
        return {}
    last = latest_offsets(present)
    wanted = {} if spec == "latest" else spec
    first = {partition: wanted.get(partition, LATEST) for partition in set(last) | set(wanted)}
    return {p: last.get(p, -1) + 1 if offset == LATEST else max(offset, 0) for p, offset in first.items()}


_STARTS = "partition int, first bigint"


def from_starting_offsets(
    spark: SparkSession,
    records: DataFrame,
    present: DataFrame,
    topic: str,
    starting_offsets: str | Mapping = "earliest",
    checkpoint: str | None = None,
) -> DataFrame:
    """Records delivered by a query that first started at ``starting_offsets``.

    ``records`` is the (batch or streaming) record flow and ``present`` the
    batch view of what the topic holds now. With a ``checkpoint``, the offsets
    found at the first start are stored there, and later runs use these instead
    of the setting, even if the first run stopped before it committed anything.
    """
    stored = f"{checkpoint}/first-offsets"
    if checkpoint and path_exists(spark, f"{stored}/_SUCCESS"):
        first = {row["partition"]: row["first"] for row in spark.read.schema(_STARTS).parquet(stored).collect()}
    elif checkpoint and has_committed_batches(spark, checkpoint):
        return records  # the query was started without this function
    else:
        first = first_offsets(present, topic, starting_offsets)
        if checkpoint:
            spark.createDataFrame([*first.items()], _STARTS).coalesce(1).write.mode("overwrite").parquet(stored)
    if not first:
        return records
    return records.where(F.col("offset") >= F.coalesce(F.element_at(_offsets_map(first), F.col("partition")), F.lit(0)))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def land_records(records: DataFrame, folder: str) -> None:
    """Append topic records to a folder topic as new files (new arrivals for its streams)."""
    records.select(*[f.name for f in TOPIC_RECORD_SCHEMA.fields]).write.mode("append").option("compression", WORK_COMPRESSION).parquet(folder)


def offset_cuts(records: DataFrame, fraction: float = 0.5) -> dict[int, int]:
    """A per-partition offset at the given fraction of each partition (one row per partition)."""
    rows = records.groupBy("partition").agg(F.percentile_approx("offset", fraction).alias("cut")).collect()
    return {int(r["partition"]): int(r["cut"]) for r in rows}


def split_at(records: DataFrame, cuts: Mapping[int, int]) -> tuple[DataFrame, DataFrame]:
    """Records up to and including each partition's cut, and the records after it."""
    cut = F.coalesce(F.element_at(_offsets_map(cuts), F.col("partition")), F.lit(-1).cast("bigint"))
    return records.where(F.col("offset") <= cut), records.where(F.col("offset") > cut)


def exact_halves(records: DataFrame, width: int = 1 << 16) -> dict[int, int]:
    """The offset that ends the first half, floor(n / 2) records, of each partition; -1 if that is empty.

    Records are counted by stretches of ``width`` offsets, and only the stretch
    with the middle is put in order, so no task sorts a whole partition.
    """
    stretch = F.floor(F.col("offset") / width)
    counts = records.groupBy("partition", stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("partition")
    before = F.coalesce(F.sum("n").over(whole.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("partition", "stretch", "n", before.alias("before"), F.floor(F.sum("n").over(whole) / 2).alias("half"))
    middle = counts.where((F.col("before") < F.col("half")) & (F.col("half") <= F.col("before") + F.col("n")))
    near = records.select("partition", "offset", stretch.alias("stretch")).join(middle, ["partition", "stretch"])
    place = F.row_number().over(Window.partitionBy("partition").orderBy("offset")) + F.col("before")
    ends = near.select("partition", "offset", (place == F.col("half")).alias("last")).where("last").collect()
    return {row["partition"]: -1 for row in counts.select("partition").distinct().collect()} | {row["partition"]: row["offset"] for row in ends}
