"""Loading the landed tables of a data folder.

A landed topic table may hold few Parquet row groups, and a scan cannot
split a row group, so a small table can arrive in fewer splits than the
cluster has cores. ``spread`` then hash-partitions the raw records on their
unique topic position over the cluster's parallelism before any JSON is
parsed; hashing a unique key spreads evenly and, unlike round-robin, needs no
sort to stay deterministic when a task is retried. On large inputs the scan
already yields more splits than cores and nothing is added to the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridestream.functions.schemas import TOPIC_RECORD_SCHEMA


def use_utc(spark: SparkSession) -> None:
    """Jobs state dates, hours and minutes in UTC; pin the session time zone accordingly."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_splits(df: DataFrame) -> int:
    """Number of input splits of a batch scan (planning only, no job)."""
    return df.rdd.getNumPartitions()


def spread(spark: SparkSession, df: DataFrame, splits: int | None = None) -> DataFrame:
    """Spread topic records over the cluster when the scan has fewer splits than cores."""
    parallelism = spark.sparkContext.defaultParallelism
    n = splits if splits is not None else scan_splits(df)
    return df.repartition(parallelism, "topic", "partition", "offset") if n < parallelism else df


def topic_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Landed topic records of table ``name``, spread over the cluster if needed."""
    use_utc(spark)
    return spread(spark, spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(table_path(data_dir, name)))


def geo_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS topic records as landed from the broker."""
    return topic_records(spark, data_dir, "geo_records")


def lifecycle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lifecycle topic records as landed from the broker."""
    return topic_records(spark, data_dir, "lifecycle_records")


def risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk-zone registry."""
    use_utc(spark)
    return load(spark, data_dir, "risk_zones")
