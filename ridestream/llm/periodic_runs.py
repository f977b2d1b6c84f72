"""Find stretches in which a text repeats itself over and over, and collapse them.

A run is a stretch of words with a period that no neighbouring word continues.
Each run holds a Lyndon word of its period's length, the longest one that
starts where it does, under one of the two orders of the words. So the lengths
of the longest Lyndon words from each position, under both orders, name every
period that has to be tried. The grouping phase of Baier's suffix sorter gives
these lengths directly: groups of suffixes are taken from the greatest down,
and each suffix of a group lengthens the word of the nearest smaller one before
it. Longest common extensions to both sides then turn a word into its run.

Texts are independent, so tasks take them as they come and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridestream.llm.words import mix, pieces

#: Words in a row that every run repeats.
REPEATED_WORDS = 3

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word from each position; ``ranks`` are 0, 1, ... without gaps, the end is smallest."""
    groups: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for at, rank in enumerate(ranks):
        groups[rank].append(at)
    words = [1] * len(groups)  # length of the word that the suffixes of a group start with
    below, above = [*range(-1, len(groups) - 1)], [*range(1, len(groups) + 1)]
    group_of = list(ranks)
    lengths = [0] * len(ranks)
    earlier = [*range(-1, len(ranks))]  # earlier[at + 1] is at itself until at is done, then a place before it
    current = len(groups) - 1
    while current >= 0:
        members = [at for at in groups[current] if group_of[at] == current]
        groups[current], length = [], words[current]
        for at in members:
            lengths[at] = length
            earlier[at + 1] = at - 1
        copies: dict[int, int] = {}
        for at in members:
            smaller = at - 1
            while (next_one := earlier[smaller + 1]) != smaller:
                earlier[smaller + 1] = earlier[next_one + 1]
                smaller = next_one
            if smaller >= 0:
                copies[smaller] = copies.get(smaller, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, count in copies.items():
            moved.setdefault((count, group_of[at]), []).append(at)
        # A new group comes right above its old one, below those with more copies of this word.
        for count, old in sorted(moved, reverse=True):
            new = len(groups)
            groups.append(moved[count, old])
            words.append(words[old] + count * length)
            for at in groups[new]:
                group_of[at] = new
            below.append(old)
            above.append(above[old])
            if above[old] < new:
                below[above[old]] = new
            above[old] = new
        current = below[current]
    return lengths


class Extensions:
    """How far the words from two places agree, to the right and to the left."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]  # level k numbers the stretches of 2**k words
        while len(last := self.levels[-1]) > (half := 1 << (len(self.levels) - 1)):
            numbers, copies = np.unique(last[:-half] * (int(last.max()) + 1) + last[half:], return_inverse=True)
            if len(numbers) == len(copies):
                break
            self.levels.append(copies)

    def _agree(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        numbers = self.levels[level]
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(numbers))
        last = len(numbers) - 1
        return inside & (numbers[np.clip(a, 0, last)] == numbers[np.clip(b, 0, last)])

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on."""
        done = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            done += self._agree(level, a + done, b + done).astype(np.int64) << level
        return done

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words before ``a`` and ``b``."""
        done = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            width = 1 << level
            done += self._agree(level, a - done - width, b - done - width).astype(np.int64) << level
        return done


def runs(words: np.ndarray, min_words: int = 6, min_exponent: int = 4) -> np.ndarray:
    """``start, length, period`` of each run of ``min_words`` words and ``min_exponent`` periods or more, in that order.

    ``words`` are integers that tell the words apart.
    """
    ranks = np.unique(words, return_inverse=True)[1]
    extensions = Extensions(ranks.astype(np.int64))
    found = []
    for order in (ranks, ranks.max(initial=0) - ranks):
        periods = np.array(lyndon_lengths(order.tolist()), np.int64)
        # Of three periods or more, the first Lyndon word is followed by one more whole period.
        start = np.flatnonzero(np.arange(len(ranks)) + 2 * periods <= len(ranks))
        right = extensions.right(start, start + periods[start])
        start, right = start[right >= periods[start]], right[right >= periods[start]]
        period, left = periods[start], extensions.left(start, start + periods[start])
        found.append(np.stack([start - left, left + period + right, period], 1))
    every = np.unique(np.concatenate(found), axis=0)
    return every[every[:, 1] >= np.maximum(min_words, min_exponent * every[:, 2])]


def repeated_stretches(words: np.ndarray, owner: np.ndarray, width: int = REPEATED_WORDS) -> np.ndarray:
    """First and last + 1 of the stretches whose words all lie in sequences of ``width`` words that their text repeats.

    Every run lies in one of them, as any few words of a run stand one period before or after too.
    """
    count = len(words) - width + 1
    if count < 1:
        return np.empty((0, 2), np.int64)
    key = mix(owner[:count].astype(np.uint64))
    for k in range(width):
        key = mix(key + words[k : k + count].astype(np.uint64))
    key[owner[:count] != owner[width - 1 :]] = np.arange(np.count_nonzero(owner[:count] != owner[width - 1 :]), dtype=np.uint64)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    again = np.zeros(count, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int8)
    for k in range(width):
        covered[k : k + count] |= again
    new_text = np.append(True, owner[1:] != owner[:-1])
    starts = np.flatnonzero(covered[:-1].astype(bool) & (new_text | np.append(True, covered[:-2] == 0)))
    ends = np.flatnonzero(covered[:-1].astype(bool) & np.append(new_text[1:] | (covered[1:-1] == 0), True)) + 1
    return np.stack([starts, ends], 1)


def _collapse(min_words: int, min_exponent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                # Without an argument, bytes are split at the six ASCII white-space characters alone.
                texts = [(text or "").encode().split() for text in part.column("text").to_pylist()]
                bounds = np.cumsum([0, *map(len, texts)])
                numbers: dict[bytes, int] = {}
                words = np.fromiter((numbers.setdefault(word, len(numbers)) for text in texts for word in text), np.int64, int(bounds[-1]))
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                found: list[list[dict]] = [[] for _ in texts]
                dropped = np.zeros(len(words) + 1, np.int64)
                for start, end in repeated_stretches(words, owner).tolist():
                    if end - start < min_words:
                        continue
                    text = int(owner[start])
                    for first, length, period in runs(words[start:end], min_words, min_exponent).tolist():
                        first += start
                        dropped[first + period] += 1
                        dropped[first + length] -= 1
                        found[text].append({"start": first - int(bounds[text]), "length": length, "period": period})
                kept = np.cumsum(dropped)[:-1] == 0
                collapsed = []
                for k, text in enumerate(texts):
                    keep = kept[bounds[k] : bounds[k + 1]]
                    collapsed.append(b" ".join(text if keep.all() else [text[at] for at in np.flatnonzero(keep)]).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    return run


def collapse_runs(spark: SparkSession, documents: DataFrame, *, min_words: int = 6, min_exponent: int = 4) -> DataFrame:
    """Runs of every text, and the text with one period left of each.

    Takes ``doc_id, text``; other columns are ignored, repeated rows give a row
    each. Words are separated by ASCII white space and compared exactly. A run
    is a stretch with a smallest period that no neighbouring word continues,
    of at least ``min_words`` words and ``min_exponent`` (3 or more) periods.

    Returns ``doc_id``, ``runs`` (``start, length, period`` in words, by start,
    then period) and ``collapsed``: the words that no run repeats, joined by
    spaces. A null text is an empty one.
    """
    if min_exponent < 3 or min_words < REPEATED_WORDS + 1:
        raise ValueError(f"runs of less than 3 periods or {REPEATED_WORDS + 1} words are not looked for")
    texts = documents.select("doc_id", "text")
    schema = T.StructType([texts.schema["doc_id"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return texts.mapInArrow(_collapse(min_words, min_exponent), schema)
