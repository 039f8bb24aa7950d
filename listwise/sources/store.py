"""The entry history as a Parquet table at a path the caller names.

Writes assume one writer at a time, as a check-then-insert store does.
Appends add new files; readers list the files when a frame is created, so a
frame read before an append never sees that append's rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.operators.history import repeated_entries
from listwise.operators.ingest import select_new_rows
from listwise.operators.relational import dense_index
from listwise.schema import ENTRY_COLUMNS, ENTRY_SCHEMA
from listwise.session import cut_lineage, replace_tables
from listwise.sources.responses import flatten_list_responses
from listwise.sources.snapshot import in_file_order, typed_snapshot


class EntryStore:
    """Append-only entry history with replace and clear operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    # -- reading -----------------------------------------------------------
    def exists(self) -> bool:
        try:
            self.spark.read.schema(ENTRY_SCHEMA).parquet(self.path)
            return True
        except AnalysisException:
            return False

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], ENTRY_SCHEMA)
        return self.spark.read.schema(ENTRY_SCHEMA).parquet(self.path).select(*ENTRY_COLUMNS)

    def count(self) -> int:
        return self.read().count()

    def max_seq(self) -> int:
        found = self.read().agg(F.max("ingest_seq")).first()[0]
        return int(found) if found is not None else 0

    # -- writing -----------------------------------------------------------
    def _write(self, df: DataFrame, mode: str) -> None:
        """Write rows sorted by week within each file (row-group statistics then prune by week)."""
        df.select(*ENTRY_COLUMNS).sortWithinPartitions("bestsellers_date", "list_name").write.mode(mode).parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Put other rows in the table's place, in files that cover narrow ranges of weeks.

        The old table is left as it was if this fails; see ``replace_tables``.
        """
        rows = rows.select(*ENTRY_COLUMNS).repartitionByRange("bestsellers_date", "list_name")
        replace_tables(self.spark, {self.path: rows.sortWithinPartitions("bestsellers_date", "list_name")})

    def create_from(self, rows: DataFrame) -> None:
        """Create (or replace) the table with typed entry rows that carry ingest_seq."""
        self._write(rows, "overwrite")

    def clear(self) -> int:
        """Empty the table, keep its schema; returns the rows removed."""
        removed = self.count()
        self._write(self.spark.createDataFrame([], ENTRY_SCHEMA), "overwrite")
        return removed

    def append_new(self, candidates: DataFrame, order: str = "response_id",
                   before_append=None) -> tuple[DataFrame, int]:
        """Append the candidates that are new under the first-arrival rule.

        ``candidates`` carry the typed entry fields plus ``response_id`` and
        ``position`` (and ``order`` when it is another column). New rows get
        fetched_at = now and dense ingest_seq values above the stored
        maximum, ordered by (order, response_id, position). Returns the
        appended rows (with response_id and position, materialised) and
        their number. Re-running with the same candidates appends nothing, or
        what is missing if the run before was interrupted.
        ``before_append`` is called with the new rows before they are written
        (for an audit log that must never miss an appended row).
        """
        stored = self.read()
        base = self.max_seq()
        new = select_new_rows(candidates, stored, order)
        sort_cols = [order, "response_id", "position"] if order != "response_id" else [
            "response_id", "position"]
        numbered, added = dense_index(new.sort(*sort_cols), "__n", "bigint")
        numbered = numbered.withColumn("ingest_seq", F.col("__n") + F.lit(base)).withColumn(
            "fetched_at", F.current_timestamp()).drop("__n")
        if added:
            if before_append is not None:
                before_append(numbered)
            # all rows of a key go to one file, so that a commit that stops half way stores all of them or none
            self._write(numbered.repartitionByRange("bestsellers_date", "list_name", "primary_isbn13"), "append")
        return numbered, added

    def ingest_responses(self, responses: DataFrame, before_append=None) -> tuple[DataFrame, int]:
        """Flatten valid list responses and append the new rows; see ``append_new``."""
        return self.append_new(flatten_list_responses(responses), before_append=before_append)

    def reload(self, snapshot: DataFrame) -> tuple[int, int]:
        """Replace the history with a text snapshot, repeats kept; returns (before, after).

        The snapshot is read in full (and must parse as the snapshot schema)
        before the table is touched, so an unreadable snapshot leaves the
        history as it was. Fresh ingest_seq values follow the snapshot's
        order: file by file, and row by row.
        """
        typed = typed_snapshot(in_file_order(snapshot))
        numbered, rows = dense_index(typed, "ingest_seq", "bigint")  # reads the whole snapshot
        before = self.count() if self.exists() else 0
        self.replace(numbered)
        return before, self.count()

    def remove_repeats(self) -> DataFrame:
        """Remove rows that repeat another one in everything but ``ingest_seq`` and ``fetched_at``.

        The row with the lowest ingest_seq stays. Returns the removed rows' ingest_seq and
        kept_ingest_seq. Without repeats the table is not written.
        """
        removed = cut_lineage(repeated_entries(self.read()))
        if not removed.isEmpty():
            self.replace(self.read().join(removed, "ingest_seq", "left_anti"))
        return removed
