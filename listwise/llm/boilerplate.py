"""Boilerplate lines: lines that too many pages of one site share.

For every site the pages that hold a line are counted and divided by the site's
pages; a line over the allowed share is dropped from all of the site's pages.
Pages with the same text count once, so that a document does not lose its lines
for having been copied.
Lines are counted by a 64-bit hash without white space at their ends, so no text
is shuffled to count it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.session import cut_lineage

MOST_SHARE = 0.01
LEAST_PAGES = 5  # a line on fewer pages is no boilerplate, however small the site


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, site: str = "source", text: str = "text", most_share: float = MOST_SHARE,
                least_pages: int = LEAST_PAGES) -> DataFrame:
    """(site, keys): hashes of the lines that stand on more than ``most_share`` of a site's pages.

    A line counts once for a page, a page once for a text, and blank lines never. A site's lines over a
    share are at most the mean number of lines on its pages divided by that share, however large the site.
    Pages without a site form one site of their own.
    """
    texts = pages.select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"),
        F.array_append(  # null stands for the page itself
            F.array_distinct(F.transform(F.filter(_lines(F.coalesce(text, F.lit(""))), lambda x: F.trim(x) != ""), _key)),
            F.lit(None).cast("long")).alias("keys")).distinct()
    lines = texts.select("site", F.explode("keys").alias("key"))
    counts = cut_lineage(lines.groupBy("site", "key").agg(F.count(F.lit(1)).alias("pages")))
    totals = counts.where(F.col("key").isNull()).select(F.col("site").alias("of"), F.col("pages").alias("total"))
    return (
        counts.where(F.col("key").isNotNull() & (F.col("pages") >= least_pages))
        .join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("pages") > most_share * F.col("total"))
        .groupBy("site").agg(F.collect_list("key").alias("keys"))
    )


def without_boilerplate(pages: DataFrame, site: str = "source", text: str = "text", most_share: float = MOST_SHARE,
                        least_pages: int = LEAST_PAGES, dropped: str | None = None) -> DataFrame:
    """``pages`` without their sites' boilerplate lines; every page stays, if need be with an empty text.

    A null text stays null. ``dropped`` names an extra column for the number of lines dropped.
    """
    found = cut_lineage(boilerplate(pages, site, text, most_share, least_pages))
    joined = pages.join(found, pages[site].eqNullSafe(found["site"]), "left")
    whole, keys = pages[text], found["keys"]
    kept = F.filter(_lines(whole), lambda x: ~F.array_contains(keys, _key(x)) | (F.trim(x) == ""))
    clean = F.when(keys.isNull(), whole).otherwise(F.array_join(kept, "\n"))
    columns = [clean.alias(c) if c == text else pages[c] for c in pages.columns if c != dropped]
    if dropped:
        lines = F.coalesce(F.size(_lines(whole)) - F.size(kept), F.lit(0))
        columns.append(F.when(keys.isNull() | whole.isNull(), 0).otherwise(lines).alias(dropped))
    return joined.select(*columns)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many lines it lost."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return without_boilerplate(docs.select("doc_id", "source", "text"), dropped="dropped_lines")
