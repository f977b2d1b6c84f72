"""Name the language of texts with a bidirectional gated recurrent network over bytes.

Two small networks read each stretch of bytes, one forwards and one
backwards. At every position both states together give probabilities of the
languages, and a document's probabilities are the mean over all its bytes.
The network is trained here, by backpropagation through time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ridestream.llm.words import pieces

#: Bytes that are read from a zero state; longer texts are cut into such stretches.
STRETCH = 128
UNDETERMINED = "und"
_STRETCHES_AT_ONCE = 2048
_PAD = 0x20


class GatedReader:
    """One direction: what each byte adds to the two gates and the new state, and the recurrent weights."""

    def __init__(self, size: int, rng: np.random.Generator):
        self.byte = (rng.standard_normal((3, 256, size)) * 0.3).astype(np.float32)
        self.state = (rng.standard_normal((3, size, size)) * 0.3).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.byte, self.state]

    def forward(self, text: np.ndarray, keep: bool = False):
        """States after each byte; ``text`` is time by stretch. With ``keep``, also what training needs."""
        steps, many = text.shape
        size = self.state.shape[-1]
        states = np.zeros((steps + 1, many, size), np.float32)
        kept = np.zeros((3, steps, many, size), np.float32) if keep else None
        for t, seen in enumerate(text):
            h = states[t]
            update = _gate(self.byte[0].take(seen, 0) + h @ self.state[0])
            reset = _gate(self.byte[1].take(seen, 0) + h @ self.state[1])
            new = np.tanh(self.byte[2].take(seen, 0) + (reset * h) @ self.state[2])
            np.add(h, update * (new - h), out=states[t + 1])
            if keep:
                kept[0, t], kept[1, t], kept[2, t] = update, reset, new
        return (states, kept) if keep else states[1:]

    def backward(self, text: np.ndarray, states: np.ndarray, kept: np.ndarray, error: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weights, given the loss's gradient at each state."""
        state = np.zeros_like(self.state)
        inputs = np.zeros_like(kept)
        later = np.zeros_like(error[0])
        for t in range(len(text) - 1, -1, -1):
            h, (update, reset, new) = states[t], kept[:, t]
            at = error[t] + later
            into = [at * (new - h) * update * (1 - update), None, at * update * (1 - new * new)]
            through = into[2] @ self.state[2].T
            into[1] = through * h * reset * (1 - reset)
            later = at * (1 - update) + through * reset + into[0] @ self.state[0].T + into[1] @ self.state[1].T
            for k, source in enumerate((h, h, reset * h)):
                inputs[k, t] = into[k]
                state[k] += source.T @ into[k]
        which = (text.reshape(-1) == np.arange(256)[:, None]).astype(np.float32)
        return [which @ inputs.reshape(3, text.size, -1), state]


def _gate(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class LanguageNetwork:
    def __init__(self, languages: list[str], size: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = [GatedReader(size, rng), GatedReader(size, rng)]
        self.out = (rng.standard_normal((2 * size + 1, len(languages))) * 0.3).astype(np.float32)

    def probabilities(self, text: np.ndarray) -> np.ndarray:
        """Language by time by stretch."""
        onwards, back = self.readers
        return self._label(onwards.forward(text), back.forward(text[::-1])[::-1])

    def _label(self, onwards: np.ndarray, back: np.ndarray) -> np.ndarray:
        size = onwards.shape[-1]
        score = self.out[:size].T @ onwards.reshape(-1, size).T
        score += self.out[size:-1].T @ back.reshape(-1, size).T
        score += self.out[-1][:, None]
        score -= score.max(0)
        np.exp(score, out=score)
        score /= score.sum(0)
        return score.reshape(-1, *onwards.shape[:2])

    def step(self, text: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions."""
        onwards, back = self.readers
        (a, kept_a), (b, kept_b) = onwards.forward(text, True), back.forward(text[::-1], True)
        states = np.concatenate([a[1:], b[1:][::-1], np.ones((*text.shape, 1), np.float32)], -1)
        error = np.moveaxis(self._label(a[1:], b[1:][::-1]), 0, -1).copy()
        error[:, np.arange(text.shape[1]), language] -= 1
        error /= text.size
        size = a.shape[-1]
        below = error @ self.out[:-1].T
        out = np.einsum("tmi,tmc->ic", states, error)
        return [*onwards.backward(text, a, kept_a, below[..., :size]), *back.backward(text[::-1], b, kept_b, below[::-1, :, size:]), out]

    def train(self, stretches: np.ndarray, language: np.ndarray, *, steps: int, batch: int = 192, rate: float = 0.02, seed: int = 0) -> None:
        """Adam over random batches; ``stretches`` is one row of bytes per sample."""
        rng = np.random.default_rng(seed)
        weights = [w for reader in self.readers for w in reader.weights()] + [self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for n in range(1, steps + 1):
            chosen = rng.integers(0, len(stretches), batch)
            slower = rate * min(1.0, 2 * (1 - n / (steps + 1)))
            for w, gradient, mean, square in zip(weights, self.step(stretches[chosen].T, language[chosen]), means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                w -= slower * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-7)


def _stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of STRETCH, the text of each row, and how many bytes of it count."""
    lengths = np.array([len(t) for t in texts])
    rows = -(-lengths // STRETCH)
    joined = b"".join(t.ljust(n * STRETCH, bytes([_PAD])) for t, n in zip(texts, rows.tolist()))
    owner = np.repeat(np.arange(len(texts)), rows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    return np.frombuffer(joined, np.uint8).reshape(-1, STRETCH), owner, np.minimum(lengths[owner] - place * STRETCH, STRETCH)


def _predict(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = network.value
        for batch in batches:
            for part in pieces(batch):
                texts = [(t or "").lower().encode() for t in part.column("text").to_pylist()]
                rows, owner, used = _stretches(texts)
                total = np.zeros((len(texts), len(model.languages)))
                for at in range(0, len(rows), _STRETCHES_AT_ONCE):
                    many = slice(at, at + _STRETCHES_AT_ONCE)
                    p = model.probabilities(np.ascontiguousarray(rows[many].T))
                    p *= np.arange(STRETCH)[:, None] < used[many]
                    np.add.at(total, owner[many], p.sum(1).T)
                total /= np.maximum([[len(t)] for t in texts], 1)
                best = total.argmax(1)
                names = pa.array(np.array(model.languages, object)[best], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, names, pa.array(np.clip(total.max(1), 0, 1))], [*part.schema.names, "lang_pred", "score"])

    return run


def fit_language_network(labelled: DataFrame, *, per_language: int = 1000, steps: int = 300) -> LanguageNetwork:
    """Train on ``text, lang`` rows, at most ``per_language`` of each language, one random stretch of each.

    Copies of a text count once. Hashes of texts are even, so a bound on them
    leaves about four times the wanted number of texts of each language to
    shuffle, however large the corpus is. Rows with a null text or language are
    left out. Without any, the network calls every text undetermined.
    """
    middle = F.greatest(F.lit(1), F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - STRETCH, F.lit(1))).cast("int"))
    stretches = labelled.where("text is not null and lang is not null").select(
        "lang", F.xxhash64("text").alias("order"), F.substr("text", middle, F.lit(STRETCH)).alias("text")
    )
    texts = stretches.groupBy("lang").agg(F.approx_count_distinct("order").alias("texts"))
    place = F.shiftrightunsigned("order", 1) / F.lit(float(1 << 63))
    candidates = stretches.join(F.broadcast(texts), "lang").where(place * F.col("texts") < 4 * per_language).select("lang", "order", "text").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    sample: pd.DataFrame = candidates.withColumn("n", rank).where(F.col("n") <= per_language).toPandas().sort_values(["lang", "n"])
    if sample.empty:
        return LanguageNetwork([UNDETERMINED])
    languages = sorted(sample["lang"].unique())
    texts = [t.lower().encode()[:STRETCH] for t in sample["text"]]
    rows = np.stack([np.frombuffer(t.ljust(STRETCH, bytes([_PAD])), np.uint8) for t in texts])[:, : STRETCH // 2]
    network = LanguageNetwork(languages)
    network.train(rows, np.searchsorted(languages, sample["lang"]), steps=steps)
    return network


def identify_languages(spark: SparkSession, documents: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the network's mean probability of that language over all bytes.

    A text that is null or has no letter gets ``und`` and 0. All other columns
    are kept; existing ones of these names are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        kept.mapInArrow(_predict(spark.sparkContext.broadcast(network)), schema)
        .withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(known, F.col("score")).otherwise(0.0))
    )


def share_of_documents(key: Column, parts: int, part: int) -> Column:
    """A fixed share of rows, chosen by a checksum of their key as text."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part
