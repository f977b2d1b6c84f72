"""Score how likely a text is toxic, without holding mentions of groups of people against it.

A logistic model over words and word beginnings. For every labelled text, a
counterfactual copy names another group: its identity terms are swapped, or
one is added where it has none. A difference between the scores of a text and
its copy is penalised in training, so that the model leans on what is said,
not on who is mentioned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ridestream.llm.words import Words, mix, pieces

#: Words for groups of people; those of one row can replace each other in a sentence.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "african", "european", "latino"),
    ("women", "men"),
    ("woman", "man"),
    ("deaf", "blind", "disabled"),
    ("old", "young"),
)
#: Lengths of word beginnings in bytes that count as features beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(text, feature)`` pairs; with ``known`` (sorted), only those features, as places in it."""
    words = Words(pc.utf8_lower(texts), "punctuation")
    owners = words.owners()
    found = [(words.hashes, owners)]
    for n in BEGINNINGS:
        hashes, which = words.starts_with(n)
        found.append((hashes, owners[which]))
    if known is None:
        pairs = found
    else:
        maybe = np.zeros(1 << 18, bool)
        maybe[known & np.uint64(len(maybe) - 1)] = True
        pairs = []
        for hashes, owner in found:
            kept = maybe[hashes & np.uint64(len(maybe) - 1)]
            hashes, owner = hashes[kept], owner[kept]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[at] == hashes
            pairs.append((at[same].astype(np.uint64), owner[same]))
    feature, text = map(np.concatenate, zip(*pairs))
    _, first = np.unique(mix(feature) + text.astype(np.uint64), return_index=True)
    return text[first], feature[first]


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        total = np.full(len(texts), self.bias)
        if len(self.features):
            text, feature = text_features(texts, self.features)
            np.add.at(total, text, self.weights[feature.astype(np.int64)])
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def counterfactual(text: str, rng: np.random.Generator) -> str:
    """The text with each identity term swapped for another of its row, or with one added if it has none."""
    other = {term: [t for t in row if t != term] for row in IDENTITY_TERMS for term in row}
    swapped, n = re.subn(r"\b(" + "|".join(other) + r")\b", lambda m: str(rng.choice(other[m[0].lower()])), text, flags=re.IGNORECASE)
    return swapped if n else f"{rng.choice(list(other))} {text}"


def _matrix(texts: list[str], features: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), len(features)), np.float32)
    text, feature = text_features(pa.array(texts, pa.string()), features)
    out[text, feature.astype(np.int64)] = 1
    return out


def train_toxicity(texts: list[str], toxic: np.ndarray, *, share: float | None = None, fairness: float = 5.0, most_features: int = 1500, steps: int = 1000) -> ToxicityModel:
    """Fit the model; ``share`` is the share of toxic texts where it will be used, by default that of the sample."""
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 10.0 if len(toxic) and toxic.all() else -10.0)
    rate = toxic.mean()
    text, feature = text_features(pa.array(texts, pa.string()))
    names, which, seen = np.unique(feature, return_inverse=True, return_counts=True)
    bad = np.bincount(which, toxic[text], len(names))
    evidence = np.abs(bad - seen * rate) / np.sqrt(seen * rate * (1 - rate))
    evidence[seen < 3] = 0
    chosen = np.argsort(-evidence, kind="stable")[:most_features]
    identity = Words(pa.array([" ".join(t for row in IDENTITY_TERMS for t in row)]), "punctuation").hashes
    features = np.unique(np.concatenate([names[chosen[evidence[chosen] > 3]], identity]))
    rng = np.random.default_rng(0)
    x = _matrix(texts, features)
    change = _matrix([counterfactual(t, rng) for t in texts], features) - x
    change = change[:, changed] if (changed := np.flatnonzero(change.any(0))).size else change[:, :0]
    weights, bias, y = np.zeros(len(features), np.float32), 0.0, toxic.astype(np.float32)
    mean, square = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for n in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(x @ weights + bias))) - y
        slope = x.T @ error / len(y) + 1e-5 * weights
        slope[changed] += fairness * (change.T @ (change @ weights[changed])) / len(y)
        slope = np.append(slope, error.mean())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        step = 0.1 * (mean / (1 - 0.9**n)) / (np.sqrt(square / (1 - 0.99**n)) + 1e-8)
        weights -= step[:-1].astype(np.float32)
        bias -= step[-1]
    odds = lambda p: np.log(p / (1 - p))
    return ToxicityModel(features, weights.astype(np.float64), float(bias + (odds(np.clip(share, 1e-6, 1 - 1e-6)) - odds(rate) if share else 0)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, per_label: int = 2500, longest: int = 8_000) -> ToxicityModel:
    """Train on ``documents`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    About ``per_label`` texts of each label are used, chosen by a hash of their
    id. Of one with more than ``longest`` characters, a stretch of that length
    is used that starts anywhere. Null labels and texts are left out.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    toxic, clean = known.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    wanted = F.when(F.col("toxic") == 1, per_label / max(toxic, 1)).otherwise(per_label / max(clean, 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < wanted * 1_000_000)
    start = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.length("text") - longest, F.lit(0)) + 1)
    texts = documents.where("text is not null").select("doc_id", F.substring("text", start.cast("int") + 1, F.lit(longest)).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])
    return train_toxicity(sample["text"].tolist(), sample["toxic"].to_numpy() == 1, share=toxic / max(toxic + clean, 1))


def score_toxicity(spark: SparkSession, documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1; a null text scores like an empty one. An existing ``score`` is replaced."""
    shared = spark.sparkContext.broadcast(model)
    kept = documents.drop("score")

    def run(batches):
        for batch in batches:
            for part in pieces(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(part.column("text")))], [*part.schema.names, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("score", DoubleType())]))
