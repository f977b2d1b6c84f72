"""Find benchmark passages in a corpus, also when some of their words were replaced.

Fixed masks pick word positions out of a short window and ignore the others
(spaced seeds). A window of a document and one of a benchmark item that agree
in all positions of a mask are a hit, whatever stands between them. Around
each hit the words of both texts are compared one by one, and a stretch of
enough words in which enough of them agree is an overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm.membership import bit_map, may_hold
from ridestream.llm.words import Words, as_long, mix, pieces
from ridestream.sources.storage import materialize

#: Positions marked 1 must agree; each mask asks for six words. Together they hit every
#: stretch of 13 words or more in which a fifth was replaced, wherever these words stand.
MASKS = ("1111011", "110110011", "1011001011", "10010001111")
#: Words kept on both sides of a hit for the comparison.
REACH = 40


def seeds(words: np.ndarray, masks: tuple[str, ...] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all masked windows of one text, and the word each starts at."""
    found, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for number, mask in enumerate(masks):
        n = len(words) - len(mask) + 1
        if n > 0:
            h = np.full(n, number + 1, np.uint64)
            for k, used in enumerate(mask):
                if used == "1":
                    h = h * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
            found.append(mix(h))
            at.append(np.arange(n))
    return np.concatenate(found), np.concatenate(at)


def longest_overlap(same: np.ndarray, similarity: float) -> tuple[int, int]:
    """Longest ``[start, end)`` of a row of agreements in which at least that share is True."""
    gain = np.concatenate([[0.0], np.cumsum(np.where(same, 1.0 - similarity, -similarity))]) + 1e-9 * np.arange(len(same) + 1)
    best_later = np.maximum.accumulate(gain[::-1])[::-1]
    ends = np.searchsorted(-best_later, -gain, "right") - 1
    start = int(np.argmax(ends - np.arange(len(ends))))
    return start, int(ends[start])


def _regions(table, masks: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of documents around windows that the bit map lets through."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch):
                words = Words(part.column("text"), "punctuation")
                hashes, at = seeds(words.hashes, masks)
                kept = may_hold(table.value, hashes)
                hashes, at = hashes[kept], at[kept]
                order = np.argsort(at, kind="stable")
                hashes, at = hashes[order], at[order]
                owner = np.searchsorted(words.bounds, at, "right") - 1
                cuts = np.flatnonzero((np.diff(at) > REACH) | (np.diff(owner) > 0)) + 1 if len(at) else []
                rows = []
                for group in np.split(np.arange(len(at)), cuts) if len(at) else []:
                    text = owner[group[0]]
                    low = max(words.bounds[text], at[group[0]] - REACH)
                    high = min(words.bounds[text + 1], at[group[-1]] + REACH)
                    rows.append((text, low - words.bounds[text], words.hashes[low:high].view(np.int64), hashes[group].view(np.int64), at[group] - low))
                if rows:
                    text, start, own, found, places = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), pa.array(start, pa.int64()), pa.array(own, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64()))],
                        ["doc_id", "start", "words", "hashes", "places"],
                    )

    return run


def _item_words(batches):
    for batch in batches:
        for part in pieces(batch):
            words = Words(part.column("text"), "punctuation")
            own = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), as_long(words.hashes))
            yield pa.RecordBatch.from_arrays([part.column("item_id"), own], ["item_id", "item_words"])


def _item_seeds(masks):
    def run(batches):
        for batch in batches:
            for number, words in zip(batch.column("item").to_pylist(), batch.column("item_words")):
                hashes, at = seeds(words.values.to_numpy().view(np.uint64), masks)
                yield pa.RecordBatch.from_arrays([as_long(hashes), pa.array(np.full(len(at), number)), pa.array(at)], ["hash", "item", "item_at"])

    return run


def _compare(min_words: int, similarity: float):
    def run(batches):
        for batch in batches:
            rows = []
            columns = [batch.column(c) for c in ("words", "item_words", "shift", "start")]
            for k, (own, item, shift, start) in enumerate(zip(*columns)):
                own, item, shift = own.values.to_numpy(), item.values.to_numpy(), shift.as_py()
                low, high = max(0, shift), min(len(own), shift + len(item))
                same = own[low:high] == item[low - shift : high - shift]
                a, b = longest_overlap(same, similarity)
                if b - a >= min(min_words, len(item)):
                    rows.append((k, start.as_py() + low + a, low - shift + a, b - a, int(same[a:b].sum())))
            if rows:
                k, *found = zip(*rows)
                ids = [batch.column(c).take(pa.array(k)) for c in ("doc_id", "item_id")]
                yield pa.RecordBatch.from_arrays([*ids, *(pa.array(x, pa.int64()) for x in found)], ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_same"])

    return run


def benchmark_overlaps(
    spark: SparkSession, documents: DataFrame, benchmark: DataFrame, *, min_words: int = 13, similarity: float = 0.8, masks: tuple[str, ...] = MASKS
) -> DataFrame:
    """Longest overlap of each document with each benchmark item that it shares a passage with.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Words are runs of letters and digits, compared in lower case. An overlap has at
    least ``min_words`` words (all of a shorter item), of which a share of
    ``similarity`` agree in place. Returns ``doc_id, item_id, doc_word,
    item_word`` (where it starts), ``n_words, n_same`` and ``similarity``, one
    row per pair. Texts that are null or shorter than the shortest mask overlap
    with nothing; repeated ids count as one document or item.
    """
    id_type, item_type = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    items = materialize(
        spark,
        benchmark.select("item_id", F.lower("text").alias("text")).mapInArrow(_item_words, f"item_id {item_type}, item_words array<bigint>").withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )
    item_seeds = materialize(spark, items.select("item", "item_words").mapInArrow(_item_seeds(masks), "hash bigint, item bigint, item_at bigint"), "benchmark-seeds")
    table = bit_map(spark, item_seeds, "hash")
    regions = materialize(
        spark,
        documents.select("doc_id", F.lower("text").alias("text"))
        .mapInArrow(_regions(table, masks), f"doc_id {id_type}, start bigint, words array<bigint>, hashes array<bigint>, places array<bigint>")
        .withColumn("region", F.monotonically_increasing_id()),
        "benchmark-hits",
    )
    hits = regions.select("region", F.explode(F.arrays_zip("hashes", "places")).alias("hit")).select("region", F.col("hit.hashes").alias("hash"), F.col("hit.places").alias("at"))
    shifts = hits.join(item_seeds, "hash").select("region", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    overlaps = (
        shifts.join(regions.select("region", "doc_id", "start", "words"), "region")
        .join(items, "item")
        .select("doc_id", "start", "words", "item_id", "item_words", "shift")
        .mapInArrow(_compare(min_words, similarity), f"doc_id {id_type}, item_id {item_type}, doc_word bigint, item_word bigint, n_words bigint, n_same bigint")
    )
    best = F.max(F.struct("n_words", "n_same", (-F.col("doc_word")).alias("before"), "item_word")).alias("best")
    return overlaps.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id",
        "item_id",
        (-F.col("best.before")).alias("doc_word"),
        "best.item_word",
        "best.n_words",
        "best.n_same",
        (F.col("best.n_same") / F.col("best.n_words")).alias("similarity"),
    )
