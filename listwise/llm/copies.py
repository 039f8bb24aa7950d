"""Exact copies, found through a cuckoo-filter index of text digests.

Digests are dealt into buckets, and every bucket keeps a cuckoo filter of its
live digests beside the digests themselves. A digest that the filter does not
know is new without any further look; a hit may be a false one and is verified
against the stored digests. A filter that overflows is built anew, twice as
large, from the stored digests. Digests can be withdrawn again.

Each task first folds the rows it reads, so a text copied a million times leaves
a task as one row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.session import cut_lineage

SLOTS = 4  # short marks in one cell of the filter
MOST_MOVES = 200


class CuckooIndex:
    """Live digests with what is known of them; membership is asked of a cuckoo filter first."""

    def __init__(self, cells: int = 1 << 10):
        self.live: dict[bytes, list] = {}
        self._build(cells)

    def _build(self, cells: int) -> None:
        """An empty filter of ``cells`` (a power of two), filled from the stored digests."""
        while True:
            self.cells, self.table = cells, [[] for _ in range(cells)]
            if all(self._place(digest) for digest in self.live):
                return
            cells *= 2

    def _marks(self, digest: bytes) -> tuple[int, int]:
        """The digest's short mark, never 0, and the first of its two cells."""
        return int.from_bytes(digest[:2], "big") or 1, int.from_bytes(digest[2:10], "big") & (self.cells - 1)

    def _other(self, cell: int, mark: int) -> int:
        """The second cell of a mark, from either of them."""
        return cell ^ (mark * 0x5BD1E995 & (self.cells - 1))

    def _place(self, digest: bytes) -> bool:
        mark, cell = self._marks(digest)
        for at in (cell, self._other(cell, mark)):
            if len(self.table[at]) < SLOTS:
                self.table[at].append(mark)
                return True
        for move in range(MOST_MOVES):  # push another mark to its other cell
            mark, self.table[cell][move % SLOTS] = self.table[cell][move % SLOTS], mark
            cell = self._other(cell, mark)
            if len(self.table[cell]) < SLOTS:
                self.table[cell].append(mark)
                return True
        return False

    def get(self, digest: bytes) -> list | None:
        """What is stored of a live digest; a hit of the filter is verified against the stored digests."""
        mark, cell = self._marks(digest)
        if mark in self.table[cell] or mark in self.table[self._other(cell, mark)]:
            return self.live.get(digest)
        return None

    def insert(self, digest: bytes, known: list) -> None:
        """Store a digest that is not live."""
        self.live[digest] = known
        if not self._place(digest):
            self._build(self.cells * 2)

    def delete(self, digest: bytes) -> bool:
        """Withdraw a digest; False if it was not live."""
        if self.get(digest) is None:
            return False
        mark, cell = self._marks(digest)
        at = cell if mark in self.table[cell] else self._other(cell, mark)
        self.table[at].remove(mark)
        del self.live[digest]
        return True


_INDEX = "digest binary, keep_id long, group_size long"


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each digest: its largest id and its number of texts. Sizes below 1 withdraw a digest."""
    index, withdrawn = CuckooIndex(), set()
    for rows in batches:
        for digest, doc_id, n in zip(rows["digest"], rows["keep_id"], rows["group_size"]):
            doc_id = None if pd.isna(doc_id) else int(doc_id)
            if n < 1:
                index.delete(digest)
                withdrawn.add(digest)
            elif digest not in withdrawn:
                known = index.get(digest)
                if known is None:
                    index.insert(digest, [doc_id, n])
                else:
                    known[0] = doc_id if known[0] is None else known[0] if doc_id is None else max(known[0], doc_id)
                    known[1] += n
    live = list(index.live.items())
    for at in range(0, len(live), 10_000):
        part = live[at:at + 10_000]
        yield pd.DataFrame({"digest": [d for d, _ in part], "keep_id": pd.array([k[0] for _, k in part], "Int64"),
                            "group_size": [k[1] for _, k in part]})


def _merged(rows: DataFrame) -> DataFrame:
    return rows.repartition("digest").mapInPandas(_fold, _INDEX)


def digest_index(docs: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of the distinct texts of ``docs(doc_id, text)``.

    Texts are equal when identical without any change; null counts as empty. ``keep_id`` is the
    largest doc_id among equal texts, null only if none has an id.
    """
    rows = docs.select(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                       F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return _merged(rows.mapInPandas(_fold, _INDEX))


def extended(index: DataFrame, docs: DataFrame) -> DataFrame:
    """A digest index with the texts of further documents."""
    return _merged(index.unionByName(digest_index(docs)))


def withdrawn(index: DataFrame, texts: DataFrame) -> DataFrame:
    """A digest index without the given ``texts(text)``, as after a takedown."""
    gone = texts.select(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")).distinct()
    return _merged(index.unionByName(gone.select("digest", F.lit(None).cast("long").alias("keep_id"),
                                                 F.lit(0).cast("long").alias("group_size"))))


def with_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs(doc_id, text)`` the document that stays of its equals, and whether it is that one.

    A row without an id stays only if no equal text has one.
    """
    marked = cut_lineage(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
                         .withColumn("digest", F.unhex("text_sha256")))
    index = cut_lineage(_merged(marked.select(
        "digest", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    ).mapInPandas(_fold, _INDEX)).where("group_size > 1"))
    return marked.join(index, "digest", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of each group of equal documents; of equal texts, the largest doc_id."""
    return with_copies(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
