"""Find passages that repeat across documents with a sparse, distributed suffix array.

Of all suffixes of all texts, only those that start at a minimiser are kept:
the position with the smallest hash of a few words in every window, which
depends on the words alone, so each copy of a passage keeps the same ones.
Sorting the suffixes puts copies next to each other. Neighbours are compared
to the right of the minimiser and to its left, and long agreements are
repeated passages. They are sorted twice, by the words to the right and by
those to the left: where many texts share one side of a passage, the other
side still brings its copies together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestream.llm.membership import bit_map, may_hold
from ridestream.llm.words import Words, as_long, pieces, shingles
from ridestream.sources.storage import materialize

#: Words hashed together to choose positions.
ANCHOR = 8


def _sliding(values: np.ndarray, width: int, smallest) -> np.ndarray:
    """``smallest`` (np.minimum or np.maximum) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = smallest(values[: len(values) - step], values[step:])
        done += step
    return values


def minimisers(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that any passage of ``min_words`` words has one of, and the hashes there."""
    hashes, width = shingles(words, ANCHOR), min_words - ANCHOR + 1
    if len(hashes) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    lowest = _sliding(hashes, width, np.minimum)
    padding = np.zeros(width - 1, np.uint64)
    kept = _sliding(np.concatenate([padding, lowest, padding]), width, np.maximum) == hashes
    kept[1:] &= hashes[1:] != hashes[:-1]
    at = np.flatnonzero(kept)
    return at, hashes[at]


def _anchors(min_words: int):
    def run(batches):
        for batch in batches:
            for part in pieces(batch):
                words = Words(part.column("text"))
                found = minimisers(words.hashes, min_words)[1] if len(words.hashes) else words.hashes
                yield pa.RecordBatch.from_arrays([as_long(found)], ["anchor"])

    return run


def _suffixes(min_words: int, repeated):
    """Suffixes at repeated minimisers, as big-endian bytes that sort like the words' hashes."""
    reach = np.arange(min_words + ANCHOR)

    def run(batches):
        for batch in batches:
            for part in pieces(batch):
                words = Words(part.column("text"))
                at, anchor = minimisers(words.hashes, min_words)
                kept = may_hold(repeated.value, anchor)
                at, anchor = at[kept], anchor[kept]
                text = np.searchsorted(words.bounds, at, "right") - 1
                short = np.concatenate([(words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(1, np.uint32)])
                right, left = at[:, None] + reach, at[:, None] - 1 - reach[:min_words]
                right[right >= words.bounds[text + 1][:, None]] = len(short) - 1
                left[left < words.bounds[text][:, None]] = len(short) - 1
                sides = [pa.array([row.tobytes() for row in short[side].astype(">u4")], pa.binary()) for side in (right, left)]
                yield pa.RecordBatch.from_arrays(
                    [as_long(anchor), part.column("doc_id").take(pa.array(text)), pa.array(at - words.bounds[text], pa.int64()), *sides],
                    ["anchor", "doc_id", "at", "after", "before"],
                )

    return run


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two stretches share from their start; 0 marks the end of a text."""
    return np.logical_and.accumulate((a == b) & (a != 0), axis=1).sum(1)


def _compare_neighbours(min_words: int):
    """Matches of each suffix with the nearest ones of other documents, and the outermost suffixes of the partition."""

    def run(batches):
        carried, first, schema = None, True, None
        for batch in batches:
            schema = batch.schema
            table = pa.Table.from_batches([batch] if carried is None else [*carried.to_batches(), batch]).combine_chunks()
            rows = table.num_rows
            if not rows:
                continue
            ids = table.column("doc_id").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            changes = np.flatnonzero(np.diff(ids)) + 1
            anchor, at = table.column("anchor").to_numpy(), table.column("at").to_numpy()
            after, before = (np.frombuffer(b"".join(table.column(c).to_pylist()), ">u4").reshape(rows, -1) for c in ("after", "before"))
            run_of = np.searchsorted(changes, np.arange(rows), "right")
            starts, ends = np.append(0, changes)[run_of], np.append(changes, rows)[run_of]
            for other in (starts - 1, ends):
                mine = np.flatnonzero((other >= 0) & (other < rows))
                mine = mine[anchor[mine] == anchor[other[mine]]]
                right = _agreement(after[mine], after[other[mine]])
                left = _agreement(before[mine], before[other[mine]])
                long = right + left >= min_words
                mine, right, left = mine[long], right[long], left[long]
                yield _found(table.take(pa.array(mine)), at[mine] - left, at[mine] + right, table.column("doc_id").take(pa.array(other[mine])))
            if first:
                yield _found(table.slice(0, 1))
                if len(changes):
                    yield _found(table.slice(int(changes[0]), 1))
                first = False
            carried = table.slice(max(0, int(starts[-1]) - 1))
        if carried is not None:
            yield _found(carried.slice(0, 1))
            yield _found(carried.slice(carried.num_rows - 1))

    return run


def _found(table: pa.Table, start=None, end=None, other=None) -> pa.RecordBatch:
    """Matches, without their words; without ``start``, suffixes to compare again."""
    rows = table.num_rows
    columns = [table.column(c).combine_chunks() if isinstance(table.column(c), pa.ChunkedArray) else table.column(c) for c in table.schema.names]
    if start is None:
        extra = [pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.nulls(rows, table.schema.field("doc_id").type)]
    else:
        columns[-2:] = [pa.nulls(rows, pa.binary())] * 2
        extra = [pa.array(start, pa.int64()), pa.array(end, pa.int64()), other.combine_chunks() if isinstance(other, pa.ChunkedArray) else other]
    return pa.RecordBatch.from_arrays([*columns, *extra], [*table.schema.names, "start", "end", "other"])


def repeated_passages(spark: SparkSession, documents: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that another document holds too.

    Takes ``doc_id, text``; other columns are ignored. Words are separated by
    white space, A-Z counts as lower case. Returns ``doc_id, first_word,
    n_words`` and ``other_doc_id``, one document with the same words; passages
    that overlap or touch in a document count as one. Repetition inside one
    document is not reported, nor are rows that repeat a ``doc_id``. Null and
    short texts have no passages.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    repeated = texts.mapInArrow(_anchors(min_words), "anchor bigint").groupBy("anchor").count().where("count > 1").select("anchor")
    table = bit_map(spark, materialize(spark, repeated, "anchors"), "anchor")
    suffix = f"anchor bigint, doc_id {id_type}, at bigint, after binary, before binary"
    suffixes = materialize(spark, texts.mapInArrow(_suffixes(min_words, table), suffix), "suffixes")
    compared = f"{suffix}, start bigint, end bigint, other {id_type}"
    found = []
    for sides in (["after", "before"], ["before", "after"]):
        order = ["anchor", *sides, "doc_id", "at"]
        matches = materialize(
            spark, suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_compare_neighbours(min_words), compared), "matches"
        )
        # Neighbours in different partitions: a few suffixes of each partition meet here.
        outermost = matches.where("start is null").select("anchor", "doc_id", "at", "after", "before")
        across = outermost.coalesce(1).sortWithinPartitions(*order).mapInArrow(_compare_neighbours(min_words), compared)
        found.append(matches.unionByName(across).where("start is not null").select("doc_id", "start", "end", "other"))
    spans = found[0].unionByName(found[1])
    earlier = Window.partitionBy("doc_id").orderBy("start", "end", "other")
    new = F.coalesce(F.col("start") > F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (
        spans.distinct()
        .withColumn("new", new.cast("int"))
        .withColumn("passage", F.sum("new").over(earlier))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"), F.min("other").alias("other_doc_id"))
        .drop("passage")
    )
