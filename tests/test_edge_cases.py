"""Hand-built edge cases with hand-computed results (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listwise.operators import authorship, competition, seasonality, sentiment
from listwise.operators.relational import grouped_exact_median

ENTRY_DDL = ("ingest_seq long, list_name string, bestsellers_date date, published_date date, "
             "rank int, rank_last_week int, weeks_on_list int, title string, author string, "
             "publisher string, description string, primary_isbn13 string")


def _entries(spark, rows):
    return spark.createDataFrame(rows, ENTRY_DDL)


def _row(seq, lst="l", d=dt.date(2024, 1, 6), rank=1, rlw=0, weeks=1, title="T", author="A",
         desc="good", isbn="9780000000019"):
    return (seq, lst, d, d, rank, rlw, weeks, title, author, "P", desc, isbn)


def test_crowded_needs_threshold_debuts(spark):
    week4 = [_row(i, lst="a", rlw=0) for i in range(4)]
    week5 = [_row(10 + i, lst="b", rlw=None if i % 2 else 0) for i in range(5)]
    scores = {r.list_name: r for r in competition.competition_scores(
        _entries(spark, week4 + week5 + [_row(20, lst="b", rlw=3)])).collect()}
    assert (scores["a"].debut_count, scores["a"].competition_level) == (4, "Quiet")
    assert (scores["b"].debut_count, scores["b"].competition_level) == (5, "Crowded")
    with pytest.raises(ValueError):
        competition.competition_scores(_entries(spark, week4), threshold=11)


def test_debut_median_interpolates(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), ("y", 1), ("y", 2)], "g string, v int")
    got = {r.g: r.median for r in grouped_exact_median(df, ["g"], "v").collect()}
    assert got == {"x": 1.5, "y": 2.0}


def test_genre_without_rows_keeps_its_row(spark):
    genres = spark.createDataFrame([("fic", "Fiction"), ("non", "Nonfiction")],
                                   "list_name string, genre string")
    lexicon = spark.createDataFrame([("good", 0.7, 0.6, 1.0)],
                                    "word string, polarity double, subjectivity double, "
                                    "intensity double")
    e = _entries(spark, [_row(1, lst="fic"), _row(2, lst="fic", desc=None)])
    out = {r.genre: r for r in sentiment.sentiment_genre_summary(e, genres, lexicon).collect()}
    nf = out["Nonfiction"]
    assert nf.total_books == 0 and nf.avg_polarity is None
    assert (nf.positive_pct, nf.neutral_pct, nf.negative_pct) == (0.0, 0.0, 0.0)
    f = out["Fiction"]
    assert f.total_books == 2 and f.positive_pct == 50.0 and f.neutral_pct == 50.0


def test_latest_author_and_alphabetical_seasons(spark):
    e = _entries(spark, [
        _row(1, d=dt.date(2024, 1, 13), author="X", weeks=3),
        _row(2, d=dt.date(2024, 10, 12), author="Y", weeks=5),
        _row(3, d=dt.date(2024, 11, 2), author=None, weeks=2),
    ])
    top = seasonality.multi_season_books(e).collect()
    assert len(top) == 1
    assert (top[0].author, top[0].seasons_appeared, top[0].num_seasons, top[0].max_weeks) == \
        ("Y", "Fall, Winter", 2, 5)
    per_title = seasonality.seasons_per_title(e).collect()
    assert per_title[0].seasons_appeared == "Fall, Winter"


def test_missing_season_and_missing_type_keep_rows(spark):
    e = _entries(spark, [_row(1, d=dt.date(2024, 1, 6)), _row(2, d=dt.date(2023, 4, 1),
                                                              author="A and B")])
    seasons = {r.season: r for r in seasonality.seasonal_stats(e).collect()}
    assert list(sorted(seasons)) == ["Fall", "Spring", "Summer", "Winter"]
    assert seasons["Summer"].total_entries is None and seasons["Summer"].avg_rank is None
    years = {(r.year, r.author_type): r for r in authorship.authorship_by_year(e, 2023, 2024).collect()}
    assert len(years) == 4
    assert years[(2024, "Co-Authored")].average_rank is None
    assert years[(2023, "Co-Authored")].average_rank == 1.0


def test_density_skips_degenerate_genres(spark):
    genres = spark.createDataFrame([("fic", "Fiction"), ("non", "Nonfiction")],
                                   "list_name string, genre string")
    e = _entries(spark, [_row(1, lst="fic", weeks=4)]
                 + [_row(10 + i, lst="non", weeks=7) for i in range(3)])
    assert sentiment.weeks_density(e, genres).count() == 0
