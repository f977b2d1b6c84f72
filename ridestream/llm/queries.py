"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and runs one operator over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm.decontamination import benchmark_overlaps
from ridestream.llm.jaccard_join import jaccard_groups
from ridestream.llm.language_id import fit_language_network, identify_languages, share_of_documents
from ridestream.llm.language_model import score_texts
from ridestream.llm.license_scan import count_words, phrase_places, scan_licenses
from ridestream.llm.line_dedup import drop_boilerplate
from ridestream.llm.nn_descent import near_duplicate_vectors
from ridestream.llm.packing import pack_documents
from ridestream.llm.piece_tokens import decode_ids, encode_texts
from ridestream.llm.suffix_dedup import repeated_passages
from ridestream.llm.toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return benchmark_overlaps(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 90%."""
    return jaccard_groups(spark, _table(spark, data_dir, "documents"), n=3, percent=90)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    held_out = share_of_documents(F.col("doc_id"), 4, 2)
    documents = _table(spark, data_dir, "documents")
    network = fit_language_network(documents.where(~held_out).select("text", "lang"))
    found = identify_languages(spark, documents.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(spark, _table(spark, data_dir, "documents"), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on over a tenth of its pages."""
    return drop_boilerplate(spark, _table(spark, data_dir, "documents")).select("doc_id", "text", "lines", "lines_dropped")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model learnt from six sevenths of them."""
    held_out = share_of_documents(F.col("doc_id"), 7, 2)
    scored = score_texts(spark, _table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that stand in several documents."""
    return repeated_passages(spark, _table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    held_out = share_of_documents(F.col("doc_id"), 5, 0)
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(spark, documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Phrases that are always reported, with their labels.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure a match of each priority is, from identifiers to single phrases.
CERTAINTY = (1.0, 0.95, 0.9, 0.7, 0.5)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and where the best-known phrases stand."""
    scanned = scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words, labels = F.col("words"), F.transform("matches", lambda m: m["label"])
    base = F.array_compact(F.array(*(F.when(F.contains(words, F.lit(f" {p} ")), F.lit(label)) for p, label in LICENSE_PHRASES.items())))
    n_base, first_word, last_word = phrase_places(words, list(LICENSE_PHRASES))
    sure = F.array_max(F.transform("matches", lambda m: F.element_at(F.array(*map(F.lit, CERTAINTY)), m["priority"] + 1)))
    return scanned.select(
        "doc_id",
        count_words(words).alias("n_words"),
        n_base.alias("n_base"),
        first_word.alias("first_word"),
        last_word.alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, labels)), ",").alias("labels"),
        F.coalesce(sure, F.when(F.size(base) > 0, CERTAINTY[-1]), F.lit(0.0)).alias("score"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; the first of each group is kept."""
    found = near_duplicate_vectors(spark, _table(spark, data_dir, "embeddings"), similarity=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded as SentencePiece ids and decoded again: number of ids, and digests of ids and text."""
    found = decode_ids(spark, encode_texts(spark, _table(spark, data_dir, "documents")))
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
