"""Continuous ingest of landed list responses into the entry history.

Landed response files are read as a stream with the fixed all-text schema.
Each micro-batch is ingested with the batch rules (invalid responses
dropped, first response wins per key, several rows of one response with one
key all kept) against everything already stored, so earlier batches win
over later ones.

Restarts: the stream's checkpoint records which files each batch holds, so
a restart neither skips nor re-reads a file. A batch interrupted half way
is replayed with the same files; its rows already in the store are then
skipped by the key check, so nothing is appended twice. Every appended row
is first recorded in an append-only ingest log (response_id, position, key,
rank, ingest_seq). A replay records a row again only if it had not been
stored, so readers of the log keep the last record per (response_id, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listwise.schema import LIST_RESPONSE_SCHEMA
from listwise.sources.store import EntryStore

LOG_COLUMNS = ["response_id", "position", "list_name", "bestsellers_date", "primary_isbn13",
               "rank", "ingest_seq"]


def read_response_stream(spark: SparkSession, landing_path: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LIST_RESPONSE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_path)


def start_ingest_stream(spark: SparkSession, landing_path: str, store_path: str,
                        log_path: str, checkpoint_location: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Start appending landed responses to the store as their files arrive."""
    store = EntryStore(spark, store_path)

    def record(rows: DataFrame, batch_id: int) -> None:
        rows.select(*LOG_COLUMNS).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "append").parquet(log_path)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        store.ingest_responses(batch, before_append=lambda rows: record(rows, batch_id))

    writer = (
        read_response_stream(spark, landing_path, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingest_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per appended row, whatever replays recorded it more than once."""
    log = spark.read.parquet(log_path)
    row = F.max_by(F.struct(*LOG_COLUMNS[2:]), F.struct("batch_id", "ingest_seq")).alias("row")  # whole, so that no two attempts mix
    return log.groupBy("response_id", "position").agg(row).select("response_id", "position", "row.*")
