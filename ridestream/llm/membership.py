"""A bit map of hashes that tasks use to skip rows which cannot join.

The map never exceeds ``MAX_BITS``, whatever it is built from, so it may be
broadcast. It lets every member through and some others; a join follows that
settles them. Beyond eight million hashes it only lets more others through.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BITS = 1 << 28
BITS_PER_HASH = 32


def bit_map(spark: SparkSession, hashes: DataFrame, column: str) -> Broadcast:
    """Broadcast bit map of the distinct values of a long column."""
    n = hashes.count()
    bits = min(MAX_BITS, 1 << max(16, int(n * BITS_PER_HASH - 1).bit_length() if n else 16))
    places = F.explode(F.array(F.col(column), F.shiftrightunsigned(column, 32))).alias("at")
    cells = (
        hashes.where(F.col(column).isNotNull()).select(places).select(F.col("at").bitwiseAND(bits - 1).alias("at"))
        .groupBy(F.shiftright("at", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(bits // 64, np.uint64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return spark.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, whether the map may hold it; never False for a member."""
    mask = np.uint64(len(table) * 64 - 1)
    found = np.ones(len(hashes), bool)
    for at in (hashes & mask, (hashes >> np.uint64(32)) & mask):
        found &= (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0
    return found
