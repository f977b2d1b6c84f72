"""Shared working folders for checkpoints, sinks and lineage cuts.

Jobs write scratch data under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only when that
setting is missing and Spark runs in local mode (tests, a laptop) does this
module pick a local temporary folder and register it as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Codec of working tables. Most of their bytes are ids in hexadecimal digits, which Spark's default doesn't shorten.
WORK_COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="ridestream-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; empty if there is no such folder."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    fs, hpath = _file_system(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling code wrote earlier in this run."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def has_committed_batches(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming checkpoint already holds committed offsets."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where a plan reads the same expensive input in several branches (a
    self-join, a summary joined back): Spark would otherwise recompute the
    input, JSON parsing included, once per branch. It also cuts the lineage,
    so a lost executor does not send the job back to the raw records. The copy
    is removed when the application ends, since results may read it until then.
    """
    path = new_folder(spark, name)
    df.write.option("compression", WORK_COMPRESSION).parquet(path)
    fs, hpath = _file_system(spark, path)
    fs.deleteOnExit(hpath)
    return spark.read.parquet(path)
