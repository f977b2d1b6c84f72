"""Score texts with a bigram model whose trie is spread over the cluster.

Every occurrence of a word, with the word before it, goes to the task that
owns the word. There all that is known of the word comes together: its count,
the words seen before it, and the texts that wait for a score. The task builds
the trie of its words, looks the occurrences up and sends back one sum per
text, so no machine holds the whole model. Words that are too frequent for one
task are split by the word before them; their counts are known beforehand.

A word's probability after another mixes the counts of the pair with the
word's overall frequency (Dirichlet smoothing).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm.trie import BigramTrie
from ridestream.llm.words import Words, as_long, mix, pieces
from ridestream.sources.storage import materialize

#: Occurrences of words that one task looks up.
TOKENS_PER_TASK = 3_000_000
#: Words that are known by count in every task, at most; words that could fill a task come first.
FREQUENT_WORDS = 1_000_000
#: Bytes of text whose tokens travel together.
PART_BYTES = 1 << 22
#: Weight of a word's overall frequency, in occurrences of the word before it.
SMOOTHING = 50.0
END, START = np.uint64(1), np.uint64(2)
_SUMS = np.dtype([("text", "<u4"), ("base", "<f8"), ("score", "<f4"), ("known", "<u4")])
_NO_ID = -(1 << 63)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token its hash, that of the word before it and its text; every text ends with END."""
    words = Words(texts)
    many = len(texts)
    token = np.insert(words.hashes, words.bounds[1:], END)
    text = np.repeat(np.arange(many), words.counts() + 1)
    before = np.append(START, token[:-1])[: len(token)]
    before[before == END] = START
    return token, before, text


def _count(batches):
    for batch in batches:
        for part in pieces(batch):
            part = part.filter(part.column("learn"))
            words, counts = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([as_long(words), pa.array(counts, pa.int64())], ["word", "seen"])


def _route(tasks: int, frequent):
    """Cut the tokens of some texts by the task that owns them; within a task they are sorted by word."""

    def run(batches):
        split, _ = frequent.value
        number = TaskContext.get().partitionId() << 32  # names the parts, whatever rows they hold
        for batch in batches:
            for part in pieces(batch, size=PART_BYTES):
                token, before, text = _tokens(part.column("text"))
                ids = part.column("doc_id").to_numpy()
                key = token.copy()
                if len(split):
                    often = split[np.minimum(np.searchsorted(split, token), len(split) - 1)] == token
                    key[often] = mix(token[often] ^ mix(before[often]))
                task = (key % np.uint64(tasks)).astype(np.int64)
                order = np.lexsort((token, task))
                token, before, text, task = token[order], (before[order] >> np.uint64(32)).astype(np.uint32), text[order].astype(np.uint32), task[order]
                learn = part.column("learn").to_numpy(zero_copy_only=False)
                head = np.stack([ids, np.bincount(text, minlength=len(ids)), learn]).tobytes()
                learn = np.packbits(learn).tobytes()
                cuts = np.flatnonzero(np.diff(task, prepend=-1))
                rows = []
                for a, b in zip(cuts, [*cuts[1:], len(task)]):
                    begins = np.flatnonzero(np.diff(token[a:b], prepend=0))
                    repeats = np.diff(begins, append=b - a).astype(np.uint32)
                    rows.append((task[a], token[a:b][begins].tobytes(), repeats.tobytes(), before[a:b].tobytes(), text[a:b].tobytes(), learn, head if not rows else None))
                number += 1
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array([number] * len(rows), pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    ["task", "part", "words", "repeats", "before", "text", "learn", "head"],
                )

    return run


def _score(total: int, distinct: int, smoothing: float, frequent):
    """Build the trie of one task's words and sum up what they add to each text."""

    def run(table: pa.Table) -> pa.Table:
        split, split_counts = frequent.value

        def parts():
            """One part of the corpus after the other, so that only the pairs to learn are held for all."""
            for row in zip(*(table.column(name) for name in ("words", "repeats", "before", "text", "learn"))):
                words, repeats, before, text, learn = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, ("<u8", "<u4", "<u4", "<u4", "u1")))
                yield words, repeats, before, text, (np.unpackbits(learn) == 1)[text]

        names = np.unique(np.concatenate([words for words, *_ in parts()]))
        counts, pairs = np.zeros(len(names)), []
        for words, repeats, before, _, learnt in parts():
            place = np.searchsorted(names, words)
            which = np.repeat(np.arange(len(words)), repeats)[learnt]
            counts[place] += np.bincount(which, minlength=len(words))
            pairs.append((place[which].astype(np.uint64) << np.uint64(32)) | before[learnt])
        if len(split):
            at = np.minimum(np.searchsorted(split, names), len(split) - 1)
            counts = np.where(split[at] == names, split_counts[at], counts)
        share = (counts + 1) / (total + distinct + 1)
        pairs, seen = np.unique(np.concatenate(pairs), return_counts=True)
        word_of_pair = (pairs >> np.uint64(32)).astype(np.int64)
        gain = np.log10(1 + seen / (smoothing * share[word_of_pair]))
        trie = BigramTrie(names, word_of_pair, pairs & np.uint64(0xFFFFFFFF), gain)
        del pairs, seen, word_of_pair, gain
        alone = np.log10(share) + np.where(names == END, 0, np.log10(smoothing / (counts + smoothing)))
        base = np.log10(counts + 1)
        sums = []
        for words, repeats, before, text, _ in parts():
            which = np.repeat(np.searchsorted(names, words), repeats)
            score = trie.find(np.repeat(words, repeats), before) + alone[which]
            held, place = np.unique(text, return_inverse=True)
            sums.append(np.rec.fromarrays([held, *(np.bincount(place, x) for x in (base[which], score, counts[which] > 0))], dtype=_SUMS).tobytes())
        return pa.table({"part": table.column("part"), "sums": pa.array(sums, pa.binary()), "head": table.column("head")})

    return run


def _gather(table: pa.Table) -> pa.Table:
    """Add up what all tasks found for the same texts."""
    (head,) = table.column("head").drop_null().to_pylist()
    ids, tokens, learnt = np.frombuffer(head, np.int64).reshape(3, -1)
    sums = np.frombuffer(b"".join(table.column("sums").to_pylist()), _SUMS)
    base, score, known = (np.bincount(sums["text"], sums[name], len(ids)) for name in ("base", "score", "known"))
    return pa.table({"doc_id": ids, "learnt": learnt == 1, "n_tokens": tokens, "n_known": np.round(known).astype(np.int64), "base": base, "score": score})


def score_texts(spark: SparkSession, documents: DataFrame, learn: Column, *, smoothing: float = SMOOTHING) -> DataFrame:
    """Learn from the rows where ``learn`` holds and score every row of ``doc_id`` (an integer) and ``text``.

    Tokens are words separated by white space, A-Z in lower case, and an end
    after each text; a null text is an empty one. Returns ``doc_id, learnt,
    n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words, one added to each
    count) and ``score`` (log10 probability by the bigram model).
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    texts = materialize(spark, texts, "texts")  # a task that runs again has to cut the same parts
    counts = materialize(spark, texts.mapInArrow(_count, "word bigint, seen bigint").groupBy("word").agg(F.sum("seen").alias("seen")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    tasks = -(-total // TOKENS_PER_TASK) or 1
    top = counts.where(F.col("seen") > TOKENS_PER_TASK // 20).orderBy(F.desc("seen"), "word").limit(FREQUENT_WORDS).toArrow()
    words, seen = top.column("word").to_numpy().view(np.uint64), top.column("seen").to_numpy().astype(np.float64)
    order = np.argsort(words)
    frequent = spark.sparkContext.broadcast((words[order], seen[order]))
    starts = counts.where(F.col("word") == int(END)).select("seen").first()
    opening = float(np.log10(smoothing / ((starts[0] if starts else 0) + smoothing)))
    routed = texts.mapInArrow(_route(tasks, frequent), "task bigint, part bigint, words binary, repeats binary, before binary, text binary, learn binary, head binary")
    sums = routed.groupBy("task").applyInArrow(_score(total, distinct, smoothing, frequent), "part bigint, sums binary, head binary")
    found = sums.groupBy("part").applyInArrow(_gather, "doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, base double, score double")
    return found.select(
        F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"),
        "learnt",
        "n_tokens",
        "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + opening).alias("score"),
    )
