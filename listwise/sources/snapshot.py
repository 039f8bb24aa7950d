"""Snapshot exports of the history: every field kept as text.

A snapshot is read into typed entry rows: bad dates and numbers become
null, ISBNs stay text, and ``fetched_at`` is taken from ISO text or from a
``{"$date": ...}`` wrapper. Repeated rows are kept; the store identifier
``_id`` is dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.columns import parse_date, parse_int, parse_price, parse_timestamp
from listwise.schema import SNAPSHOT_SCHEMA

SNAPSHOT_ENTRY_COLUMNS = [
    "list_name", "bestsellers_date", "published_date", "rank", "rank_last_week", "weeks_on_list",
    "title", "author", "publisher", "description", "price", "primary_isbn10", "primary_isbn13",
    "amazon_product_url", "fetched_at",
]


def read_json_snapshot(spark, path: str, multiline: bool = True) -> DataFrame:
    """Read a JSON export (one array, or JSON Lines with ``multiline=False``) as text."""
    return spark.read.schema(SNAPSHOT_SCHEMA).option("multiLine", multiline).json(path)


def in_file_order(snapshot: DataFrame) -> DataFrame:
    """A snapshot read from files, sorted as it was exported: by file name, then by place in the file.

    Scans take large files first, so the order in which rows arrive is no guide. A frame that does not
    come straight from files keeps its order.
    """
    try:
        place = snapshot.metadataColumn("_metadata")
        placed = snapshot.select("*", place.getField("file_path").alias("__file"), place.getField("file_block_start").alias("__block"),
                                 F.monotonically_increasing_id().alias("__row"))
        placed.schema
    except AnalysisException:
        return snapshot
    return placed.sort("__file", "__block", "__row").select(*snapshot.columns)


def typed_snapshot(snapshot: DataFrame) -> DataFrame:
    """Typed entry rows of a text snapshot, without ingest_seq."""
    return snapshot.select(
        F.col("list_name"),
        parse_date("bestsellers_date").alias("bestsellers_date"),
        parse_date("published_date").alias("published_date"),
        parse_int("rank").alias("rank"),
        parse_int("rank_last_week").alias("rank_last_week"),
        parse_int("weeks_on_list").alias("weeks_on_list"),
        "title", "author", "publisher", "description",
        parse_price("price").alias("price"),
        "primary_isbn10", "primary_isbn13", "amazon_product_url",
        parse_timestamp("fetched_at").alias("fetched_at"),
    )
