"""Pack tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: a document goes where the sum of the squared numbers
of open sequences per remaining gap becomes smallest. That keeps gaps of all
sizes in stock, so that most later documents find one that they fill up.

Each task packs the documents it reads. Sequences that are full are done; the
few that are still open at its end are packed again together with those of
other tasks.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import defaultdict
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.sources.storage import materialize

#: Characters of the words whose tokens a task remembers before it starts afresh.
CACHED_CHARACTERS = 5_000_000
#: Tokens of unfinished sequences that one task of the second round packs.
TOKENS_PER_TASK = 16_000_000

#: A single space between two other characters; no token reaches across its left side.
_BREAK = re.compile(r"(?<=\S) (?=\S)")
_RARE_SPACE = re.compile(r"[^\S \n]")


def _words(text: str) -> list[str]:
    """Cut a text at every such space."""
    if "  " in text or " \n" in text or "\n " in text or text[0] == " " or text[-1] == " " or _RARE_SPACE.search(text):
        return _BREAK.split(text)
    return text.split(" ")


#: How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _added(tokenizer_json: str) -> list[str]:
    """Tokens that the file adds to the vocabulary, such as the end of a text; they are found before a text is split."""
    return [token["content"] for token in json.loads(tokenizer_json).get("added_tokens") or []]


def _ranks(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary by bytes; the file writes bytes that don't print as characters from U+0100 on."""
    model, added = json.loads(tokenizer_json)["model"], {*_added(tokenizer_json)}
    if model["type"] != "BPE":
        raise ValueError("a byte-level BPE tokenizer is needed")
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(0x100 + k): b for k, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if all(c in byte_of for c in token) and token not in added}


class _Encoder(dict):
    """Token ids of a word as little-endian 32-bit numbers, each word encoded once.

    tiktoken is faster and gives the same ids as the tokenizers library, except
    for added tokens; texts that hold one are encoded by that library.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self.tokenizer_json, self.characters = tokenizer_json, 0
        added = _added(tokenizer_json)
        self.holds_added = re.compile("|".join(map(re.escape, added))).search if added else lambda text: None
        self.encode = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=_ranks(tokenizer_json), special_tokens={}).encode_ordinary

    @cached_property
    def whole(self):
        """The tokenizers library's own encoder, loaded for the first text that holds an added token."""
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(self.tokenizer_json)
        whole.no_truncation()
        whole.no_padding()
        return whole

    def forget(self) -> None:
        self.clear()
        self.characters = 0

    def __missing__(self, text: str) -> bytes:
        if self.characters >= CACHED_CHARACTERS:
            self.forget()
        packed = struct.pack(f"<{len(ids := self.encode(text))}I", *ids)
        if len(text) < 32:
            self[text] = packed
            self.characters += len(text)
        return packed

    def document(self, text: str) -> bytes:
        if not text:
            return b""
        if self.holds_added(text):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = _words(text)
        return self[first] + b"".join([self[word] for word in map(" ".__add__, rest)])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """One encoder for all tasks of a process; each task forgets its words at the end."""
    return _Encoder(tokenizer_json)


class SumOfSquares:
    """Open sequences by remaining gap, and the rule that picks one for a length."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: defaultdict[int, list] = defaultdict(list)

    def place(self, length: int) -> int | None:
        """The gap to use, or None to start a new sequence."""
        with_gap = self.counts[length:]
        after = self.counts[: len(with_gap)].copy()
        after[0] = -1  # a sequence that becomes full is open no more
        change = np.where(with_gap > 0, after - with_gap + 1, np.iinfo(np.int64).max)
        best = int(np.argmin(change))
        return None if change[best] > self.counts[self.capacity - length] else best + length


def _tokenise(encoder_json, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = _encoder(encoder_json.value)
        for batch in batches:
            rows, size = [], 0
            for k, text in enumerate(batch.column("text")):
                ids = encoder.document(text.as_py() or "") + end
                n = len(ids) // 4
                first = n % capacity or capacity
                starts = [0, *range(first, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((k, piece, a, b - a, ids[4 * a : 4 * b]))
                size += len(ids)
                if size > 1 << 23 or k == batch.num_rows - 1:
                    at, *rest = zip(*rows)
                    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), *map(pa.array, rest, types)], ["doc_id", "piece", "start", "length", "ids"])
                    rows, size = [], 0
        encoder.forget()

    return run


def _pack(capacity: int, last_round: bool):
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "full"]

    def run(batches):
        number = (TaskContext.get().partitionId() * 2 + last_round) << 32
        rule = SumOfSquares(capacity)
        schema = None
        for batch in batches:
            schema = schema or batch.schema
            done = []
            lengths = batch.column("length").to_numpy()
            # Rows are copied: a slice of the batch would keep all of it in memory for each open sequence.
            rows = [*zip(*(column.to_pylist() for column in batch.columns))]
            for k in np.argsort(-lengths, kind="stable").tolist():  # long pieces first leave fewer gaps
                length = int(lengths[k])
                gap = rule.place(length)
                if gap is None:
                    number, gap, members = number + 1, capacity, []
                    sequence = (number, members)
                else:
                    sequence = rule.open[gap].pop()
                    rule.counts[gap] -= 1
                row = (*rows[k], sequence[0], capacity - gap)
                if gap == length:
                    done += [*sequence[1], row]
                else:
                    sequence[1].append(row)
                    rule.open[gap - length].append(sequence)
                    rule.counts[gap - length] += 1
            if done:
                yield _rows(done, schema, names, True)
        left = [row for sequences in rule.open.values() for sequence in sequences for row in sequence[1]]
        for at in range(0, len(left), 1000):
            yield _rows(left[at : at + 1000], schema, names, last_round)

    return run


def _rows(rows, schema, names, full: bool) -> pa.RecordBatch:
    types = [*schema.types, pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), types), pa.array([full] * len(rows))], names)


def pack_documents(spark: SparkSession, documents: DataFrame, *, tokenizer_file: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise ``doc_id, text`` and place every document in a sequence of at most ``capacity`` tokens.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Each document
    ends with ``end_id``; a null text is an empty one. A document longer than
    ``capacity`` is cut from its end, so only its first piece is shorter.

    Returns a row per piece: ``doc_id, piece, start`` (its place in the
    document), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place there). Other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()
    placed = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint, full boolean"
    tokenise, pack = _tokenise(tokenizer, capacity, end_id), _pack(capacity, False)
    # Both steps share a Python worker; two calls of mapInArrow would start two for each task.
    first = materialize(spark, documents.select("doc_id", "text").mapInArrow(lambda batches: pack(tokenise(batches)), placed), "packed")
    unfinished = first.where(~F.col("full"))
    tasks = -(-(unfinished.agg(F.sum("length")).first()[0] or 0) // TOKENS_PER_TASK) or 1
    again = unfinished.select("doc_id", "piece", "start", "length", "ids").repartition(tasks).sortWithinPartitions(F.desc("length")).mapInArrow(_pack(capacity, True), placed)
    return first.where("full").unionByName(again).drop("full")
