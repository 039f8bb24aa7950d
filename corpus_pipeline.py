"""Turn a documents table into the token ids of a training mix.

The stages run in order. Each reads what the one before it wrote, takes
(spark, docs, tables_dir) and returns the documents it keeps in the columns of
the documents table; the last one returns token ids.

In every stage a null text counts as empty, rows with the same or no doc_id are
rows of their own, further columns pass through whatever their names are, and no
documents in means none out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.llm import boilerplate, bpe, mixing, near_copies, quality
from listwise.session import cut_lineage


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    score = "_quality" + "_" * max(map(len, docs.columns))  # longer than any column's name
    scored = quality.with_quality(docs, quality.train(docs, labels), score)
    return scored.where(F.col(score) >= quality.KEEP_FROM).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop each source's boilerplate lines."""
    return boilerplate.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def single_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: texts whose SimHashes of 3-word shingles differ in 3 bits or fewer."""
    return near_copies.without_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take parts of documents until the sources have their target weights."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every part of the mix."""
    encoded = bpe.with_token_ids(docs.select("doc_id", "source", "text"), bpe.word_vocabulary())
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("boilerplate", own_lines),
    ("near_copies", single_copies),
    ("mix", source_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each written as Parquet before the next one reads it."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
