"""Words of many texts as numpy arrays of 64-bit hashes.

Tasks read texts as Arrow batches. Hashing all words of a batch with array
operations keeps the per-word cost at some nanoseconds, and the hashes are
the same in every process, so they can be joined, shuffled and stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one array operation covers; a longer text is taken alone.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_NOT_WORD = np.ones(256, bool)
_NOT_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

SEPARATORS = {"space": _SPACE, "punctuation": _NOT_WORD}

_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), _BASE), dtype=np.uint64)


class Words:
    """Words of consecutive texts: ``hashes`` in order, text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, separators: str = "space"):
        if texts.type != pa.large_string():
            texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = ~SEPARATORS[separators][data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.text_starts = offsets[:-1]
        lengths = self.ends - self.starts
        self.letters = _LOWER[data[inside]]
        self.begins = np.cumsum(lengths) - lengths
        self.place = np.arange(len(self.letters)) - np.repeat(self.begins, lengths)
        if len(lengths):
            self.values = _CODES[self.letters] * _powers(int(lengths.max()))[self.place]
            self.hashes = mix(np.add.reduceat(self.values, self.begins))
        else:
            self.values = self.hashes = np.empty(0, np.uint64)

    def starts_with(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``n`` bytes of the words that are longer, and which words these are."""
        longer = np.flatnonzero(self.ends - self.starts > n)
        if not len(longer):
            return np.empty(0, np.uint64), longer
        return mix(self.values[self.begins[longer, None] + np.arange(n)].sum(1, dtype=np.uint64) + np.uint64(n)), longer

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, for all words that ``n`` words start at."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k : k + len(out)]
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``size`` bytes of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's signed long, bit for bit."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
