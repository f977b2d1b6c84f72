"""Near-duplicate embeddings from a neighbour graph that is refined by NN-descent.

Equal vectors count as one. Random planes cut the space into cells, often
enough that a pair at the threshold most likely shares one. Within a cell all
vectors are compared, and those that links connect form a group, however many
they are. Every vector remembers its nearest neighbours in its own group and,
apart from them, those outside, so a dense group can't hide what lies next to
it. Then neighbours of neighbours meet and join groups until no two groups
are found to be linked. An audit compares some vectors with all others. While
links are missing, the search goes on with more cells, and full lists of
neighbours grow.

Within each group all vectors are compared in double precision, so counts do
not depend on the lists' length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestream.llm.components import connected_components
from ridestream.sources.storage import materialize

#: Vectors that one task compares with each other at a time.
BLOCK = 1024
CELL = 256
#: Audited vectors that should have links, and the most that are drawn to find them.
AUDITED, MOST_DRAWN = 200, 16_000
#: Share of all vectors from which a group is audited on its own.
LARGE_GROUP = 0.01
#: Stands for the nearness of two vectors that are linked through others.
JOINED = 3.0
#: The search compares in single precision and so allows for rounding.
ROUNDING = 1e-5


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _unit(batches):
    """Scale vectors to length 1 and drop those that have no direction."""
    for batch in batches:
        ids, units = [], []
        for vec_id, vector in zip(batch.column("vec_id"), batch.column("embedding")):
            if vector.is_valid and len(vector.values):
                v = vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
                largest = np.abs(v).max()
                if np.isfinite(largest) and largest > 0:
                    v = v / largest
                    ids.append(vec_id.as_py())
                    units.append(v / np.sqrt(v @ v))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(units, pa.list_(pa.float64()))], ["vec_id", "unit"])


def _cells(bits: int, trees: range):
    """The cell of each vector in every tree: on which side of random planes it lies."""

    def run(batches):
        for batch in batches:
            sizes = np.diff(batch.column("unit").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                units, names = _matrix(part.column("unit")), []
                for tree in trees:
                    planes = np.random.default_rng([int(size), tree]).standard_normal((size, bits))
                    codes = (units @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    names.append(pa.array(codes.astype(np.int64)))
                for tree, name in zip(trees, names):
                    same = [pa.array(np.full(part.num_rows, x, np.int32)) for x in (size, tree)]  # vectors of different length never meet
                    yield pa.RecordBatch.from_arrays([part.column("vec_id"), *same, name], ["vec_id", "size", "tree", "cell"])

    return run


def _connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that they lead to."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(linked)).min(1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _best(ids: np.ndarray, near: np.ndarray, allowed: np.ndarray, k: int, least: np.ndarray | float = -2.0) -> list[np.ndarray]:
    """For each row up to ``k`` closest others among the allowed ones that are closer than ``least``."""
    near = np.where(allowed & (ids[:, None] != ids), near, -2)
    k = min(k, len(ids) - 1)
    top = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(ids), 0), int)
    value = np.take_along_axis(near, top, 1)
    row, place = np.nonzero((value > -2) & (value > np.reshape(least, (-1, 1))))
    return [ids[row], ids[top[row, place]], value[row, place].astype(np.float64)]


def _table(parts: list[list[np.ndarray]]) -> pa.Table:
    u, v, near = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return pa.table({"u": u, "v": v, "near": near})


def _within_cells(k: int, similarity: float):
    """Neighbours in and outside the groups of a block, and for each vector a linked one that leads to the group's others."""

    def run(table: pa.Table) -> pa.Table:
        units, ids = _matrix(table.column("unit")), table.column("vec_id").to_numpy()
        near = units @ units.T
        linked = near >= similarity
        label = _connected(linked | linked.T)
        same = label[:, None] == label
        joined = np.flatnonzero(label != np.arange(len(ids)))
        links = [ids[joined], ids[label[joined]], np.full(len(joined), JOINED)]
        return _table([_best(ids, near, same, k), _best(ids, near, ~same, k), links])

    return run


def _meet(k: int):
    """Neighbours of the same vectors get to know each other, unless they are in one group already."""

    def run(table: pa.Table) -> pa.Table:
        centre, ids, group, least = (table.column(c).to_numpy() for c in ("centre", "vec_id", "group", "least"))
        units, order, parts = _matrix(table.column("unit")), np.argsort(centre, kind="stable"), []
        for own in np.split(order, np.flatnonzero(np.diff(centre[order])) + 1):
            for at in range(0, len(own), BLOCK):
                some = own[at : at + BLOCK]
                parts.append(_best(ids[some], units[some] @ units[some].T, group[some, None] != group[some], k, least[some]))
        return _table(parts)

    return run


def _with_group(rows: DataFrame, groups: DataFrame, column: str, name: str) -> DataFrame:
    """Add the group of the vector in ``column``; a vector without links is its own."""
    of = groups.select(F.col("node").alias(column), F.col("component").alias("_group"))
    return rows.join(of, column, "left").withColumn(name, F.coalesce("_group", column)).drop("_group")


def _shorten(edges: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` closest neighbours of each vector in its group, and the ``k`` closest outside."""
    best = edges.where(F.col("near") < JOINED).groupBy("u", "v").agg(F.max("near").alias("near"))
    tagged = _with_group(_with_group(best, groups, "u", "gu"), groups, "v", "gv").withColumn("inside", F.col("gu") == F.col("gv"))
    rank = F.row_number().over(Window.partitionBy("u", "inside").orderBy(F.desc("near"), "v"))
    return tagged.withColumn("rank", rank).where(F.col("rank") <= k).select("u", "v", "near", "inside")


def _exact(similarity: float):
    """Links within one block of a group, or between two: their number per vector, and a vector it is connected to."""

    def run(table: pa.Table) -> pa.Table:
        ids, block, copies = (table.column(c).to_numpy() for c in ("vec_id", "block", "copies"))
        units = _matrix(table.column("unit"))
        linked = units @ units.T >= similarity
        np.fill_diagonal(linked, False)
        across = block[:, None] != block if block.min() != block.max() else np.True_
        return pa.table({"vec_id": ids, "links": (linked & across) @ copies, "root": ids[_connected(linked)]})

    return run


def _blocks(members: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Split the rows of each key into blocks of about ``size`` rows."""
    sizes = members.groupBy(keys).agg(F.ceil(F.count("*") / size).alias("blocks"))
    return members.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("vec_id", *keys), F.col("blocks")))


def _missing_share(spark: SparkSession, vectors: DataFrame, groups: DataFrame, similarity: float) -> float:
    """Mean share of a vector's links that lead out of its group, over audited vectors that have links.

    Large groups are audited by one vector each and apart from the others, so
    they can't make up for what is missing elsewhere; the worse mean counts.
    More vectors are drawn until enough of the others have links.
    """
    total = vectors.count()
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    large = [r.component for r in sizes.where((F.col("size") > LARGE_GROUP * total) & (F.col("size") > 2)).collect()]
    grouped = _with_group(vectors.select("vec_id", F.col("unit").cast("array<float>").alias("unit")), groups, "vec_id", "group")
    is_large = F.col("group").isin(large) if large else F.lit(False)
    drawn = AUDITED
    while True:
        drawn = min(5 * drawn, MOST_DRAWN)
        others = grouped.where(~is_large).orderBy(F.xxhash64("vec_id"), "vec_id").limit(drawn)
        chosen = others.unionByName(grouped.where(F.col("vec_id").isin(large))).toArrow() if large else others.toArrow()
        if not chosen.num_rows:
            return 0.0
        counts = grouped.mapInArrow(_count_links(spark.sparkContext.broadcast(chosen), similarity), "asked int, links bigint, outside bigint")
        found = counts.groupBy("asked").agg(F.sum("links").alias("links"), F.sum("outside").alias("outside")).toArrow()
        asked, links, outside = (found.column(c).to_numpy() for c in ("asked", "links", "outside"))
        of_large = np.isin(chosen.column("group").to_numpy(), large)[asked]
        if (~of_large).sum() >= AUDITED or drawn == MOST_DRAWN or chosen.num_rows < drawn:
            return max((float((outside[part] / links[part]).mean()) for part in (of_large, ~of_large) if part.any()), default=0.0)


def _count_links(chosen, similarity: float):
    """Links of the chosen vectors with those of each batch, and how many of them lead out of the group."""

    def run(batches):
        table = chosen.value
        ids, group = table.column("vec_id").to_numpy(), table.column("group").to_numpy()
        lengths = pc.list_value_length(table.column("unit")).to_numpy()
        asked = [(size, own[at : at + BLOCK]) for size in np.unique(lengths) for own in [np.flatnonzero(lengths == size)] for at in range(0, len(own), BLOCK)]
        asked = [(size, own, _matrix(table.column("unit").take(pa.array(own)))) for size, own in asked]
        for batch in batches:
            sizes = np.diff(batch.column("unit").offsets.to_numpy())
            for size, own, units in asked:
                part = batch.filter(pa.array(sizes == size))
                if part.num_rows:
                    linked = (units @ _matrix(part.column("unit")).T >= similarity) & (ids[own, None] != part.column("vec_id").to_numpy())
                    links, outside = linked.sum(1), (linked & (group[own, None] != part.column("group").to_numpy())).sum(1)
                    some = np.flatnonzero(links)
                    columns = [pa.array(own[some], pa.int32()), pa.array(links[some], pa.int64()), pa.array(outside[some], pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["asked", "links", "outside"])

    return run


def _distinct(spark: SparkSession, given: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The key of every row's vector, and the vectors of length 1 by key, each with its smallest id and number of copies."""
    units = given.where("vec_id is not null").mapInArrow(_unit, "vec_id bigint, unit array<double>")
    units = units.withColumn("key", F.struct(F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b")))
    keys = materialize(spark, units.groupBy("vec_id").agg(F.min("key").alias("key")), "vector-keys")
    first = keys.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    return keys, materialize(spark, units.join(first, ["vec_id", "key"]).dropDuplicates(["vec_id"]), "vectors")


def _introduce(graph: DataFrame, vectors: DataFrame, groups: DataFrame, k: int, tasks: int) -> DataFrame:
    """Closer neighbours outside each vector's group, found among the neighbours of its neighbours."""
    outside = F.when(~F.col("inside"), F.col("near"))
    least = graph.groupBy(F.col("u").alias("vec_id")).agg(F.when(F.count(outside) >= k, F.min(outside)).otherwise(-2.0).alias("least"))
    pairs = graph.select(F.col("u").alias("centre"), F.col("v").alias("vec_id"))
    both = pairs.unionByName(graph.select(F.col("v").alias("centre"), F.col("u").alias("vec_id"))).distinct()
    known = _with_group(vectors.join(least, "vec_id"), groups, "vec_id", "group")
    around = both.join(known, "vec_id").withColumn("some", F.pmod(F.xxhash64("centre"), F.lit(tasks)))
    return around.groupBy("some").applyInArrow(_meet(k), "u bigint, v bigint, near double")


def _groups(spark: SparkSession, vectors: DataFrame, similarity: float, k: int, recall: float, most_searches: int) -> DataFrame:
    """Groups of vectors that links connect, as ``node, component``."""
    total, least = vectors.count(), similarity - ROUNDING
    single = vectors.select("vec_id", F.col("unit").cast("array<float>").alias("unit"))
    bits = min(40, max(0, int(np.log2(max(1, total) / CELL))))
    # A plane parts two vectors with a chance of their angle / pi; so many trees leave few pairs that never share a cell.
    parted = 1 - (1 - np.arccos(np.clip(similarity, -1, 1)) / np.pi) ** bits
    trees = range(max(1, int(np.ceil(np.log(1 - recall) / np.log(parted)))) if parted > 0 else 1)
    graph = links = None
    for _ in range(most_searches):
        cells = _blocks(vectors.mapInArrow(_cells(bits, trees), "vec_id bigint, size int, tree int, cell bigint"), ["size", "tree", "cell"], BLOCK)
        found = cells.join(single, "vec_id").groupBy("size", "tree", "cell", "block").applyInArrow(_within_cells(k, least), "u bigint, v bigint, near double")
        found, new = materialize(spark, found, "neighbours"), True
        while new:
            linked = found.where(F.col("near") >= least).select(F.col("u").alias("a"), F.col("v").alias("b"))
            groups = materialize(spark, connected_components(spark, linked if links is None else links.unionByName(linked)), "groups")
            links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            edges = found if graph is None else graph.select("u", "v", "near").unionByName(found)
            graph = materialize(spark, _shorten(edges, groups, k), "graph")
            found = materialize(spark, _introduce(graph, single, groups, k, max(1, total // 500)), "neighbours")
            new = not found.where(F.col("near") >= least).isEmpty()
        if _missing_share(spark, vectors, groups, least) <= 1 - recall:
            return groups
        trees, k = range(trees.stop, 2 * trees.stop), 2 * k
    # The graph has not found enough: all vectors of one length count as a group, whose members are all compared.
    length = F.size("unit").alias("length")
    first = vectors.groupBy(length).agg(F.min("vec_id").alias("component"))
    return vectors.select(F.col("vec_id").alias("node"), length).join(first, "length").drop("length")


def near_duplicate_vectors(
    spark: SparkSession, embeddings: DataFrame, *, similarity: float = 0.9, neighbours: int = 10, recall: float = 0.98, most_searches: int = 6
) -> DataFrame:
    """Links between vectors with a cosine of at least ``similarity``.

    Takes ``vec_id`` (an integer) and ``embedding``; other columns are ignored.
    Returns ``vec_id, n_links`` and ``component_id``, the smallest ``vec_id``
    that links lead to, one row per row. A vector that is null, empty, zero or
    holds a null or non-finite number is linked with nothing, and so are
    vectors of different length and rows that repeat a ``vec_id``.

    If after ``most_searches`` searches, each with twice the cells and twice as
    long lists, audited vectors still miss more than ``1 - recall`` of their
    links, all vectors are compared in blocks. The result is then exact, but
    the time grows with the square of their number.
    """
    given = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    keys, vectors = _distinct(spark, given)
    groups = _groups(spark, vectors, similarity, neighbours, recall, most_searches)
    members = _blocks(groups.withColumnRenamed("node", "vec_id"), ["component"], BLOCK)
    tasks = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    tasks = tasks.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("other", "blocks")
    exact = tasks.join(vectors.drop("key"), "vec_id").groupBy("component", "one", "two").applyInArrow(_exact(similarity), "vec_id bigint, links bigint, root bigint")
    exact = materialize(spark, exact, "links")
    links = exact.groupBy("vec_id").agg(F.sum("links").alias("links"))
    final = connected_components(spark, exact.select(F.col("root").alias("a"), F.col("vec_id").alias("b"))).withColumnRenamed("node", "vec_id")
    of_key = vectors.select("key", "vec_id", "copies").join(links, "vec_id", "left").join(final, "vec_id", "left")
    of_key = of_key.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    return (
        given.select("vec_id")
        .join(keys.join(of_key, "key").drop("key"), "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
