"""Join documents whose sets of word n-grams have a Jaccard similarity above a threshold.

1. Pivots split the corpus into Voronoi regions. In a random order of all
   n-grams, a document belongs to the first n-gram that it holds, and two
   documents share that pivot with a chance equal to their similarity. Several
   pivots together name a region. Enough independent orders are used that a
   pair at the threshold shares no region with a chance under ``MISSED``.
2. Regions that share documents are joined together. There, documents are the
   pivots: each document goes to its nearest pivot and, by the triangle
   inequality, to every other pivot whose region may hold a partner of it.
   Regions that are still large are split again, small ones compare exactly.

Equal sets count once, and links that join documents already known to belong
together are never written, so large groups of copies stay cheap.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm.components import connected_components
from ridestream.llm.membership import bit_map, may_hold
from ridestream.llm.words import Words, as_long, mix, pieces, shingles
from ridestream.sources.storage import materialize

MISSED = 1e-9
#: Pivots that together name a region.
PIVOTS = 4
#: N-grams that one task compares; a larger region is joined block by block.
BLOCK = 1_000_000
#: Documents from which on a region is split by document pivots.
SPLIT_FROM = 256
_SPLIT_INTO = 8


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of all runs of ``n`` words; of fewer words, the one of all of them."""
    return np.unique(shingles(words, min(n, len(words)))) if len(words) else words


def _regions_of(own: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One region per order: ``factors`` is order by pivot."""
    nearest = np.array([(own * f).min() for f in factors.ravel()]).reshape(factors.shape)
    name = np.arange(len(factors), dtype=np.uint64)
    for k in range(factors.shape[1]):
        name = name * np.uint64(0x9E3779B97F4A7C15) + nearest[:, k]
    return mix(name)


def _sketch(n: int, orders: int):
    factors = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 63, (orders, PIVOTS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches):
        for batch in batches:
            for part in pieces(batch):
                words = Words(part.column("text"))
                sizes, keys, regions = [], np.zeros((2, part.num_rows), np.uint64), []
                for k, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
                    own = shingle_set(words.hashes[a:b], n)
                    sizes.append(len(own))
                    if len(own):
                        keys[:, k] = own.sum(), mix(own).sum()
                        regions.append(_regions_of(own, factors).view(np.int64))
                    else:
                        regions.append(np.empty(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), as_long(keys[0]), as_long(keys[1]), pa.array(regions, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "key", "check", "regions"],
                )

    return run


def _sets(n: int, wanted):
    def run(batches):
        for batch in batches:
            kept = may_hold(wanted.value, batch.column("hash").to_numpy().view(np.uint64))
            for part in pieces(batch.filter(pa.array(kept))):
                words = Words(part.column("text"))
                own = [shingle_set(words.hashes[a:b], n).view(np.int64) for a, b in zip(words.bounds, words.bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own, pa.list_(pa.int64()))], ["doc_id", "own"])

    return run


class Region:
    """Sets of one region, and the links found between them: fewer than there are sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        _, places, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.sets = np.split(places, np.cumsum(self.sizes)[:-1])
        #: N-grams of each set that others hold too, the most that it can have in common with one.
        self.shared = np.array([np.count_nonzero(holders[s] > 1) for s in self.sets])
        self.marked = np.zeros(len(holders), bool)
        self.percent, self.reach = percent, 1 - percent / 100 + 1e-9
        self.links: list[tuple[int, int]] = []
        self._parent = list(range(len(sets)))

    def compare(self, pivot: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Jaccard distance of the members from a pivot, and which are linked with it."""
        self.marked[self.sets[pivot]] = True
        held = self.marked[np.concatenate([self.sets[m] for m in members])]
        sizes = self.sizes[members]
        common = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
        self.marked[self.sets[pivot]] = False
        union = sizes + self.sizes[pivot] - common
        return 1 - common / union, 100 * common >= self.percent * union

    def join(self, members: np.ndarray) -> None:
        """Find links that connect all members that are connected at all."""
        large = len(members) >= SPLIT_FROM
        pivots = members[np.linspace(0, len(members) - 1, _SPLIT_INTO if large else 1).astype(int)]
        distance = np.array([self.compare(p, members)[0] for p in pivots])
        if large:
            inside = distance <= distance.min(0) + 2 * self.reach
            if (inside.sum(1) ** 2).sum() <= len(members) ** 2 // 2:
                for row in inside:
                    self.join(members[row])
                return
        # Each group grows from one member, and only members not yet reached are compared. Those with the
        # fewest n-grams of their own come first, since they reach most others at once.
        order = np.argsort(self.sizes[members] - self.shared[members], kind="stable")
        members, distance = members[order], distance[:, order]
        left, reached = np.flatnonzero(100 * self.shared[members] >= self.percent * self.sizes[members]), []
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
            k = heapq.heappop(reached)
            near = np.flatnonzero(self._may_link(members[k], members[left]))
            near = near[(np.abs(distance[:, left[near]] - distance[:, [k]]) <= self.reach).all(0)]
            if len(near):
                near = near[self.compare(members[k], members[left[near]])[1]]
                self._link(members[k], members[left[near]])
                for found in left[near].tolist():
                    heapq.heappush(reached, found)
                left = np.delete(left, near)

    def _may_link(self, one: int, others: np.ndarray) -> np.ndarray:
        """Whether the n-grams that sets share with any other are enough for a link."""
        common = np.minimum(self.shared[one], self.shared[others])
        return (100 + self.percent) * common >= self.percent * (self.sizes[one] + self.sizes[others])

    def _link(self, one: int, others: np.ndarray) -> None:
        """Keep the links that join two groups; members may meet again in another part of the region."""
        for other in others.tolist():
            a, b = self._head(one), self._head(other)
            if a != b:
                self._parent[b] = a
                self.links.append((one, other))

    def _head(self, one: int) -> int:
        while self._parent[one] != one:
            self._parent[one] = one = self._parent[self._parent[one]]
        return one


def _join_region(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        own = table.column("own").combine_chunks()
        starts = own.offsets.to_numpy()
        values = own.values.to_numpy()
        region = Region([values[a:b] for a, b in zip(starts, starts[1:])], percent)
        region.join(np.arange(len(ids)))
        a, b = np.array(region.links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return run


def jaccard_groups(spark: SparkSession, documents: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by n-gram sets with a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Words are separated by white space, A-Z counts as lower case. A text with
    fewer than ``n`` words has one n-gram, the whole of it. Returns ``doc_id,
    n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead
    to, one row per row of ``documents``. Texts that are null or without words
    have no n-grams and are linked with nothing. A row without an id never names
    a group, but belongs to that of the documents with the same n-grams.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    orders = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** PIVOTS)) if percent < 100 else 1
    sketch = materialize(
        spark, texts.mapInArrow(_sketch(n, orders), "doc_id bigint, n_shingles bigint, key bigint, check bigint, regions array<bigint>"), "sketch"
    )
    same = materialize(
        spark,
        sketch.where("n_shingles > 0").groupBy("key", "check").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_shingles", "regions"))).alias("first")).select("key", "check", "first.*"),
        "distinct-sets",
    )
    regions = same.select("doc_id", F.explode("regions").alias("region"))
    shared = regions.groupBy("region").agg(F.min("doc_id").alias("a"), F.count("*").alias("members")).where("members > 1")
    # Of a document's regions, all lead to the one with the smallest id, so that it needs one edge and not one per region.
    heads = regions.where("doc_id IS NOT NULL").join(shared, "region").groupBy("doc_id").agg(F.collect_set("a").alias("heads"))
    edges = heads.select(F.array_min("heads").alias("a"), F.explode(F.array_append("heads", F.col("doc_id"))).alias("b"))
    together = materialize(spark, connected_components(spark, edges), "regions")
    wanted = bit_map(spark, together.select(F.xxhash64("node").alias("hash")), "hash")
    sets = texts.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(_sets(n, wanted), "doc_id bigint, own array<bigint>")
    sizes = together.join(same.select(F.col("doc_id").alias("node"), "n_shingles"), "node").groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("node", "component"), F.col("blocks"))
    tasks = (
        together.join(sizes, "component")
        .withColumn("block", block)
        .select("component", F.col("node").alias("doc_id"), "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
        .select("component", "doc_id", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    links = tasks.join(sets, "doc_id").groupBy("component", "first", "second").applyInArrow(_join_region(percent), "a bigint, b bigint")
    groups = connected_components(spark, links)
    return (
        sketch.select("doc_id", "n_shingles", "key", "check")
        .join(same.select("key", "check", F.col("doc_id").alias("node")), ["key", "check"], "left")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )
