"""Encode texts as SentencePiece ids and decode them again.

In the usual models no piece reaches across the start of a word, so a text can
be cut before every such place and its words encoded one by one. Each task
keeps a table of the distinct words it has met, segments each of them once,
and puts the ids of a text together from the table by position. The table of
one task covers most of its words, so nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridestream.llm.words import pieces

#: The character that stands for a space in pieces.
MARK = "▁"
#: Characters of the words that a task remembers before it starts a new table.
TABLE_CHARACTERS = 4_000_000
#: Texts decoded at a time.
DECODED_ROWS = 256

_WORD_START = re.compile(f"(?<=[^{MARK}])(?={MARK})")


def _load(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def splits_at_words(model: bytes) -> bool:
    """Whether words can be encoded on their own: texts are taken as they are and no piece holds the start of a next word."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    parsed = ModelProto.FromString(model)
    rules = parsed.normalizer_spec
    plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.add_dummy_prefix and rules.escape_whitespaces
    alone = any(piece.piece == MARK and piece.type == piece.NORMAL for piece in parsed.pieces)
    bpe = parsed.trainer_spec.model_type == parsed.trainer_spec.BPE
    return plain and alone and bpe and not any(_WORD_START.search(piece.piece) for piece in parsed.pieces)


class WordTable(dict):
    """Ids of marked words as 32-bit numbers; every word is segmented once."""

    def __init__(self, model: bytes):
        self.library = _load(model)
        self.size = 0
        # The library puts a mark before each text, so a mark alone can't be asked for.
        self.mark = np.array([self.library.piece_to_id(MARK)], np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Segment those words that the table lacks."""
        if self.size > TABLE_CHARACTERS:
            self.clear()
            self.size = 0
        new = [word for word in words if word not in self]
        for word, ids in zip(new, self.library.encode([word[1:] for word in new], num_threads=1)):
            self[word] = np.array(ids, np.int32).tobytes() if len(word) > 1 else self.mark
            self.size += len(word)


def marked_words(text: str) -> list[str]:
    """A text cut before each run of spaces, with marks for spaces and one more in front."""
    return _WORD_START.split(MARK + text.replace(" ", MARK)) if text else []


def _encode(model: Broadcast, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.value)
        for batch in batches:
            for part in pieces(batch, text_column):
                texts = [marked_words(text or "") for text in part.column(text_column).to_pylist()]
                table.learn({word for words in texts for word in words})
                ids = [b"".join([table[word] for word in words]) for words in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                joined = pa.array(np.frombuffer(b"".join(ids), np.int32))
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined)
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "ids"])

    return run


def _encode_whole(model: Broadcast, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _load(model.value)
        for batch in batches:
            for part in pieces(batch, text_column):
                ids = library.encode([text or "" for text in part.column(text_column).to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32()))], [*part.schema.names, "ids"])

    return run


def _decode(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _load(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = [library.decode(ids) if ids else "" for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return run


def model_bytes(model_file: str | None = None) -> bytes:
    """A SentencePiece model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(spark: SparkSession, documents: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` and the text's SentencePiece ``ids`` (int array), without ids for its begin and end.

    The ids are those of the library for the whole text. A null text is an
    empty one and has no ids; repeated rows are encoded each. Other columns are
    ignored. A model whose pieces may hold the start of a next word, or that
    rewrites texts first, encodes each text as a whole.
    """
    model = model_bytes(model_file)
    encode = _encode if splits_at_words(model) else _encode_whole
    texts = documents.select("doc_id", "text")
    schema = T.StructType([*texts.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return texts.mapInArrow(encode(spark.sparkContext.broadcast(model), "text"), schema)


def decode_ids(spark: SparkSession, encoded: DataFrame, *, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the text that these ids stand for, as ``decoded``; null or no ids give an empty text."""
    ids = encoded.select("doc_id", "ids")
    schema = T.StructType([*ids.schema.fields, T.StructField("decoded", T.StringType())])
    return ids.mapInArrow(_decode(spark.sparkContext.broadcast(model_bytes(model_file))), schema)
