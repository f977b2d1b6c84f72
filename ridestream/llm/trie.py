"""Compact levels of an n-gram trie: Elias-Fano coded keys and pointers, and probabilities in one byte."""

from __future__ import annotations

import tempfile

import numpy as np


class EliasFano:
    """A rising sequence of unsigned numbers: high parts in unary as a bit map, low parts in whole bytes."""

    def __init__(self, values: np.ndarray, file):
        values = values.astype(np.uint64)
        self.size = len(values)
        spare = int(values[-1]) // self.size if self.size else 0
        self.low_bytes = max(0, -(-(spare.bit_length() - 3) // 8))
        self.shift = np.uint64(8 * self.low_bytes)
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros(self.size + int(high[-1]) + 1 if self.size else 1, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.high = _mapped(np.packbits(bits), file)
        self.low = _mapped(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes], file)
        self.bits = len(bits)
        #: Where the numbers of each high part begin.
        self.begins = np.append(0, np.flatnonzero(bits == 0) - np.arange(len(bits) - self.size)).astype(np.int64)
        if self.size:
            self.begins = np.append(self.begins, self.size)

    def _lows(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, : self.low_bytes] = self.low[at]
        return wide.view("<u8")[:, 0]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.begins, at, "right").astype(np.uint64) - np.uint64(1)
        return (high << self.shift) | self._lows(at)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """Place of the first number that is not below each wanted one; the size if there is none."""
        high = np.minimum(wanted >> self.shift, np.uint64(len(self.begins) - 1)).astype(np.int64)
        low = wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        a, b = self.begins[high], self.begins[np.minimum(high + 1, len(self.begins) - 1)]
        while (open_ := np.flatnonzero(a < b)).size:
            middle = (a[open_] + b[open_]) >> 1
            below = self._lows(middle) < low[open_]
            a[open_[below]] = middle[below] + 1
            b[open_[~below]] = middle[~below]
        return a


def _mapped(values: np.ndarray, file) -> np.ndarray:
    """The same array, held by the file instead of by memory."""
    if not values.size:
        return values
    at = file.seek(0, 2)
    file.write(np.ascontiguousarray(values).tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", at, values.shape)


class BigramTrie:
    """Words, and below each word the words seen before it, with a value for each pair.

    Built from pairs sorted by word and then by the word before. The file
    behind the levels has no name and goes with the trie.
    """

    def __init__(self, words: np.ndarray, word_of_pair: np.ndarray, before: np.ndarray, values: np.ndarray):
        self.file = tempfile.TemporaryFile()
        self.words = EliasFano(words, self.file)
        self.pointers = EliasFano(np.searchsorted(word_of_pair, np.arange(len(words) + 1)), self.file)
        self.before = EliasFano((word_of_pair.astype(np.uint64) << np.uint64(32)) | before, self.file)
        self.least, most = (float(values.min()), float(values.max())) if len(values) else (0.0, 0.0)
        self.step = (most - self.least) / 255 or 1.0
        self.values = _mapped(np.round((values - self.least) / self.step).astype(np.uint8), self.file)

    def find(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The value of each pair, 0 for one that the trie doesn't hold."""
        out = np.zeros(len(words))
        if not self.before.size:
            return out
        word = np.minimum(self.words.successor(words), self.words.size - 1)
        wanted = (word.astype(np.uint64) << np.uint64(32)) | before
        at = self.before.successor(wanted)
        inside = np.flatnonzero((self.words[word] == words) & (at < self.pointers[word + 1].astype(np.int64)))
        inside = inside[self.before[at[inside]] == wanted[inside]]
        out[inside] = self.values[at[inside]] * self.step + self.least
        return out
