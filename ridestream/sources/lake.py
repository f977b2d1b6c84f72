"""Parquet lake and table folders.

``ParquetTable`` is a plain append-only Parquet folder, the file-based stand-in
for a relational table. ``write_replacing_partitions`` rewrites only the
partitions present in its input (dynamic partition overwrite), so a rerun
replaces rather than duplicates data. ``BatchLog`` keeps each micro-batch in
its own ``batch_id`` partition: replaying a batch rewrites that partition,
which makes merge-on-read views of it exactly-once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_replacing_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


@dataclass(frozen=True)
class ParquetTable:
    """An append-only table stored as a Parquet folder."""

    path: str
    schema: T.StructType | None = None

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path)


@dataclass(frozen=True)
class BatchLog:
    """Micro-batches stored one partition per ``batch_id``; a replay rewrites its partition."""

    path: str

    def write(self, batch: DataFrame, batch_id: int) -> None:
        write_replacing_partitions(batch.withColumn("batch_id", F.lit(int(batch_id))), self.path, "batch_id")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        return spark.read.schema(full).parquet(self.path).drop("batch_id")
