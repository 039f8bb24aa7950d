"""Runs that begin with a debut, on a small made-up history."""

import datetime as dt

from listwise.operators import competition, sentiment

SHAPE = "ingest_seq long, list_name string, bestsellers_date date, primary_isbn13 string, rank int, rank_last_week int"


def _history(spark, stays):
    """One row for each (book, week, rank, rank last week) of one list."""
    week = [dt.date(2020, 1, 4) + dt.timedelta(7 * i) for i in range(5)]
    return spark.createDataFrame([(i, "fiction", week[w], book, rank, before) for i, (book, w, rank, before) in enumerate(stays)], SHAPE)


def test_only_debuts_begin_runs_and_open_runs_have_no_length(spark):
    entries = _history(spark, [
        ("under way", 0, 1, 3), ("under way", 1, 2, 1),
        ("two weeks", 1, 4, 0), ("two weeks", 2, 2, 4),
        ("four weeks", 0, 5, None), ("four weeks", 1, 5, 5), ("four weeks", 2, 5, 5), ("four weeks", 3, 1, 5),
        ("still there", 3, 3, 0), ("still there", 4, 1, 3)])
    assert [tuple(r) for r in competition.debut_run_length_by_competition(entries).collect()] == [("Quiet", 2, 3.0, 3.0)]
    path = {r.run_week: (r.runs, r.avg_rank) for r in competition.debut_rank_trajectory(entries).collect()}
    assert path == {1: (3, 4.0), 2: (3, 8 / 3), 3: (1, 5.0), 4: (1, 1.0)}


def test_history_without_debuts_has_no_new_runs(spark):
    entries = _history(spark, [(book, w, 1, 1) for book in "abc" for w in range(3)])
    assert competition.debut_run_length_by_competition(entries).count() == 0


def test_texts_without_words_are_neutral_rows(spark):
    texts = ["a good book", None, "", " 12 ", "a good book"]
    entries = spark.createDataFrame(list(enumerate(texts)), "ingest_seq long, description string")
    lexicon = spark.createDataFrame([("good", 0.7, 0.6, 1.0)], "word string, polarity double, subjectivity double, intensity double")
    got = {r.ingest_seq: (r.polarity, r.sentiment_category) for r in sentiment.with_sentiment(entries, lexicon).collect()}
    assert got == {0: (0.7, "Positive"), 4: (0.7, "Positive")} | {i: (0.0, "Neutral") for i in (1, 2, 3)}
