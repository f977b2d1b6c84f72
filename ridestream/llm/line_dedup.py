"""Remove the lines that a site repeats on many of its pages.

How common a line is counts relative to its site: the pages of a host that
hold the line, divided by all pages of the host. Menus and footers stand on
a large share of a site's pages, while a sentence of an article does not,
however large the site is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestream.sources.storage import materialize


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ only in the white space around them; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _letters(lines: Column) -> Column:
    """Number of characters that aren't white space."""
    return F.length(F.translate(F.array_join(lines, ""), " \t\r", ""))


def boilerplate_lines(documents: DataFrame, host: str, *, ratio: float, min_pages: int) -> DataFrame:
    """Per host, the hashes of the lines that stand on more than ``ratio`` of its pages."""
    hashes = F.array_compact(F.array_distinct(F.transform(_lines(F.col("text")), _line_hash)))
    pages = documents.select(F.col(host).alias("host"), hashes.alias("hashes"))
    totals = documents.groupBy(F.col(host).alias("of_host")).agg(F.count("*").alias("pages"))
    return (
        pages.select("host", F.explode("hashes").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("seen"))
        .where(F.col("seen") >= min_pages)
        .join(totals, F.col("host").eqNullSafe(F.col("of_host")))
        .where(F.col("seen") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(spark: SparkSession, documents: DataFrame, *, host: str = "source", ratio: float = 0.1, min_pages: int = 4, copied: float = 8 / 9) -> DataFrame:
    """``documents`` without the lines found on more than ``ratio`` of their host's pages.

    A line counts once per page and has to stand on ``min_pages`` pages at
    least, so that a few copies of a page don't make its text common on a small
    site. A page of whose text such lines make up the share ``copied`` or more
    is a copy of other pages, not boilerplate, and keeps its text for the
    removal of duplicates to judge: by default, two such pages agree to 80% of
    all that they hold. Blank lines stay. Null texts stay null; pages without a
    host count as one host. All columns are kept, and ``lines`` and
    ``lines_dropped`` are added (replaced if they exist).

    The list of a host is bounded by its mean number of lines per page
    divided by ``ratio``.
    """
    found = materialize(spark, boilerplate_lines(documents, host, ratio=ratio, min_pages=min_pages), "boilerplate")
    found = found.select(F.col("host").alias("_site"), F.col("boilerplate").alias("_site_lines"))
    lines = _lines(F.col("text"))
    common = F.coalesce(F.col("_site_lines"), F.array().cast("array<bigint>"))
    own = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(common, _line_hash(line)), F.lit(False)))
    joined = documents.join(found, documents[host].eqNullSafe(found["_site"]), "left")
    with_own = joined.withColumn("_own", F.when(F.size(common) > 0, own).otherwise(lines))
    enough_left = _letters(F.col("_own")) > (1 - copied) * _letters(lines)
    kept = F.when((F.size("_own") == F.size(lines)) | enough_left, F.col("_own")).otherwise(lines)
    return (
        with_own.withColumn("_own", kept)
        .withColumn("lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
        .withColumn("lines_dropped", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size("_own")))
        .withColumn("text", F.when(F.size("_own") < F.size(lines), F.array_join("_own", "\n")).otherwise(F.col("text")))
        .drop("_site", "_site_lines", "_own")
    )
