"""Debut counts per list week, kept current as entries arrive.

Entries are read as a stream; rows for any past week may arrive at any
time, so no week is ever closed and there is no watermark: the state is one
running count per list week (it grows with lists x weeks, not with rows).
Each micro-batch emits the weeks whose count changed (update mode) into an
append-only change log tagged with the batch id; the current table is the
latest count per week. Replaying a batch after a restart writes the same
counts under the same batch id, so reading the latest per week stays
correct. The crowded/quiet label is applied when reading, so the threshold
can change without reprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listwise.functions.columns import competition_level, is_debut
from listwise.schema import ENTRY_SCHEMA


def start_competition_stream(spark: SparkSession, entries_path: str, changes_path: str,
                             checkpoint_location: str, max_files_per_trigger: int | None = None,
                             available_now: bool = False) -> StreamingQuery:
    reader = spark.readStream.schema(ENTRY_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    counts = (
        reader.load(entries_path)
        .where(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull())
        .groupBy("list_name", "bestsellers_date")
        .agg(F.sum(is_debut("rank_last_week")).cast("bigint").alias("debut_count"))
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes_path)

    writer = (
        counts.writeStream.outputMode("update").foreachBatch(record)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_competition_scores(spark: SparkSession, changes_path: str,
                               threshold: int = 5) -> DataFrame:
    """The latest debut count per list week, labelled Crowded or Quiet."""
    latest = spark.read.parquet(changes_path).groupBy("list_name", "bestsellers_date").agg(
        F.max_by("debut_count", "batch_id").alias("debut_count"))
    return latest.withColumn("competition_level", competition_level("debut_count", threshold))
