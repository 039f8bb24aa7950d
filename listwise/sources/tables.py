"""Access to the Parquet tables of one data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select the columns they need by name, so Catalyst prunes the rest at
the scan and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


class Tables:
    """The tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def entries(self) -> DataFrame:
        return self.read("entries")

    @property
    def format_entries(self) -> DataFrame:
        return self.read("format_entries")

    @property
    def list_responses(self) -> DataFrame:
        return self.read("list_responses")

    @property
    def overview_responses(self) -> DataFrame:
        return self.read("overview_responses")

    @property
    def entry_snapshots(self) -> DataFrame:
        return self.read("entry_snapshots")

    @property
    def list_genres(self) -> DataFrame:
        return self.read("list_genres")

    @property
    def sentiment_lexicon(self) -> DataFrame:
        return self.read("sentiment_lexicon")
