"""Turn raw documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before
it kept. All but the last return the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.llm.decontamination import benchmark_overlaps
from ridestream.llm.jaccard_join import jaccard_groups
from ridestream.llm.language_id import fit_language_network, identify_languages
from ridestream.llm.line_dedup import drop_boilerplate
from ridestream.llm.packing import pack_documents
from ridestream.sources.storage import materialize

#: Mean probability under which a text counts as no language that was learnt.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble none of the corpus's languages."""
    network = fit_language_network(docs.select("text", "lang"))
    scored = identify_languages(spark, docs, network)
    return scored.where(F.col("score") >= LEAST_LANGUAGE_SCORE).select(docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a source repeats across its pages."""
    clean = drop_boilerplate(spark, docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose 5-word shingles agree to 80%, directly or through others, keep the one with the smallest id."""
    groups = jaccard_groups(spark, docs, n=5, percent=80)
    copies = materialize(spark, groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    overlaps = benchmark_overlaps(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = materialize(spark, overlaps.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", remove_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
