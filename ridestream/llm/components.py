"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.sources.storage import materialize


def _to_smallest(edges: DataFrame, with_self: bool) -> DataFrame:
    """Join each edge ``(u, v)`` with the smallest neighbour ``least`` of ``u``."""
    low = F.least("u", F.min("v")) if with_self else F.min("v")
    return edges.join(edges.groupBy("u").agg(low.alias("least")), "u")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each end of ``a, b`` edges, as ``node, component``.

    Alternates two steps until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. Each step
    keeps components whole and needs only minima per node and joins, so a node
    with very many neighbours is never gathered in one place. Rounds are
    stored, which bounds the lineage. Edges with a null end are ignored.
    """
    current = materialize(
        spark, edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, True).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_smallest(large, False)
        pairs = F.explode(F.array(F.struct(F.col("u"), F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v"))))
        current = materialize(spark, small.select(pairs.alias("e")).select("e.u", "e.v").where("u <> v").distinct(), "edges")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
