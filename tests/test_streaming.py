"""Streams reach the batch results across restarts and replays."""

import datetime as dt
import os

from pyspark.sql import functions as F

from listwise.plans import competition, ingest
from listwise.schema import LIST_RESPONSE_SCHEMA
from listwise.streaming.competition_stream import current_competition_scores, start_competition_stream
from listwise.streaming.departures_stream import list_week_meetings, start_departures_stream
from listwise.streaming.ingest_stream import read_ingest_log, start_ingest_stream
from tests.oracle import assert_same


def _land_in_chunks(df, order_col, path, chunks):
    """Write ``df`` as ``chunks`` successive files, in ``order_col`` order."""
    bounds = df.approxQuantile(order_col, [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None] + bounds + [None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col(order_col) > lo)
        if hi is not None:
            part = part.where(F.col(order_col) <= hi)
        part.coalesce(1).write.mode("append").parquet(path)


def test_ingest_stream_with_restart_equals_batch(spark, sf_mid, scratch):
    responses = spark.read.parquet(os.path.join(sf_mid, "list_responses.parquet"))
    store = os.path.join(scratch, "entries")
    spark.read.parquet(os.path.join(sf_mid, "entries.parquet")).write.parquet(store)
    landing, log, ckpt = (os.path.join(scratch, n) for n in ("landing", "log", "ckpt"))
    first = responses.where(F.col("response_id") <= 300)
    rest = responses.where(F.col("response_id") > 300)
    _land_in_chunks(first, "response_id", landing, 2)
    q = start_ingest_stream(spark, landing, store, log, ckpt, max_files_per_trigger=1,
                            available_now=True)
    q.awaitTermination(300)
    # restart on the same checkpoint once more files have landed
    _land_in_chunks(rest, "response_id", landing, 3)
    q = start_ingest_stream(spark, landing, store, log, ckpt, max_files_per_trigger=1,
                            available_now=True)
    q.awaitTermination(300)
    # a third start with nothing new appends nothing
    q = start_ingest_stream(spark, landing, store, log, ckpt, available_now=True)
    q.awaitTermination(300)
    got = sorted((r.response_id, r.position) for r in read_ingest_log(spark, log).collect())
    want = sorted((r.response_id, r.position) for r in ingest.new_entries(spark, sf_mid).collect())
    assert got == want
    stored = spark.read.parquet(store)
    base = spark.read.parquet(os.path.join(sf_mid, "entries.parquet")).count()
    assert stored.count() == base + len(want)
    assert stored.select("ingest_seq").distinct().count() == base + len(want)


def test_competition_stream_equals_batch(spark, sf_mid, scratch):
    entries = spark.read.parquet(os.path.join(sf_mid, "entries.parquet"))
    landing, changes, ckpt = (os.path.join(scratch, n) for n in ("landing", "changes", "ckpt"))
    _land_in_chunks(entries.where(F.col("ingest_seq") <= 5000), "ingest_seq", landing, 2)
    q = start_competition_stream(spark, landing, changes, ckpt, max_files_per_trigger=1,
                                 available_now=True)
    q.awaitTermination(300)
    _land_in_chunks(entries.where(F.col("ingest_seq") > 5000), "ingest_seq", landing, 2)
    q = start_competition_stream(spark, landing, changes, ckpt, max_files_per_trigger=1,
                                 available_now=True)
    q.awaitTermination(300)
    got = sorted(tuple(r) for r in current_competition_scores(spark, changes).select(
        "list_name", "bestsellers_date", "debut_count", "competition_level").collect())
    want = sorted(tuple(r) for r in competition.competition_scores(spark, sf_mid).collect())
    assert got == want


def test_departures_with_restarts_equal_the_batch_result(spark, data_root, scratch):
    for folder in ("odd", "sf0.01"):
        base = os.path.join(data_root, folder)
        responses = spark.read.parquet(f"{base}/list_responses.parquet")
        landing, found, ckpt = (os.path.join(scratch, folder, n) for n in ("landing", "departures", "ckpt"))
        for part in (F.col("response_id") <= 400, F.col("response_id") > 400):
            _land_in_chunks(responses.where(part), "response_id", landing, 2)
            start_departures_stream(spark, landing, found, ckpt, max_files_per_trigger=1, available_now=True).awaitTermination(300)
        start_departures_stream(spark, landing, found, ckpt, available_now=True).awaitTermination(300)
        assert_same(spark.read.parquet(found), ingest.LIST_DEPARTURES_SQL, base)


def test_weeks_that_land_in_any_order(spark, scratch):
    """Made-up responses: a later week lands first, a repeat of a week is ignored, and a book leaves twice."""
    def response(number, week, books):
        listed = [(str(rank), None, None, None, None, None, None, None, None, book, None) for rank, book in enumerate(books, 1)]
        return (number, "a", "x", dt.datetime(2020, 1, 1), "OK", ("a", week, week, listed))

    landed = [response(1, "2020-01-11", ["b"]), response(2, "2020-01-04", ["a", "b", "a"]), response(3, "2020-01-11", ["a"]),
              response(4, "2020-01-25", ["c"]), response(5, "2020-01-18", ["c", "b", "a"])]
    landing, found, ckpt = (os.path.join(scratch, n) for n in ("landing", "departures", "ckpt"))
    for one in landed:
        spark.createDataFrame([one], LIST_RESPONSE_SCHEMA).write.mode("append").parquet(landing)
        start_departures_stream(spark, landing, found, ckpt, available_now=True).awaitTermination(300)
    got = sorted((r.primary_isbn13, str(r.last_week), r.last_rank, r.known_from) for r in spark.read.parquet(found).collect())
    assert got == [("a", "2020-01-04", 1, 2), ("a", "2020-01-18", 3, 5), ("b", "2020-01-18", 2, 5)]


def test_books_of_a_response_travel_in_one_row(spark):
    """Made-up responses: one with three books, of which one has no ISBN-13, and one without books."""
    listed = [(rank, None, None, None, None, None, None, None, None, book, None) for rank, book in (("2", "a"), ("x", "b"), ("1", None))]
    landed = [(n, "a", "x", dt.datetime(2020, 1, 1), "OK", ("a", "2020-01-11", None, books)) for n, books in ((1, listed), (2, []))]
    got = list_week_meetings(spark.createDataFrame(landed, LIST_RESPONSE_SCHEMA)).collect()
    assert sorted((str(r.week), r.following, r.response_id, r.books, r.ranks) for r in got) == [
        ("2020-01-04", True, 1, ["a", "b"], [2, None]), ("2020-01-11", False, 1, ["a", "b"], [2, None])]
