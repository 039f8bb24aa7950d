"""Survival of debuting books on hand-made lists, and the test between the two levels."""

import datetime as dt

import pytest

from listwise.operators.survival import chart_survival, debut_runs

WEEK = dt.timedelta(days=7)
START = dt.date(2020, 1, 4)


def _entries(spark, runs, last_week=None):
    """Made-up rows from (book, first week, weeks, rank_last_week of the first row) on one list."""
    rows = [("a", START + (first + i) * WEEK, book, (before if i == 0 else 3))
            for book, first, weeks, before in runs for i in range(weeks)]
    return spark.createDataFrame(rows, "list_name string, bestsellers_date date, primary_isbn13 string, rank_last_week int")


def test_runs_that_go_on_count_as_long_as_they_were_watched(spark):
    entries = _entries(spark, [("old", 0, 6, 2), ("short", 1, 1, 0), ("long", 1, 3, None), ("open", 4, 2, 0), ("back", 1, 1, 0), ("back", 3, 1, 0)])
    runs = sorted(tuple(r) for r in debut_runs(entries).collect())
    assert runs == [("Quiet", 1, True)] * 3 + [("Quiet", 2, False), ("Quiet", 3, True)]
    got = {r.week: r for r in chart_survival(entries).collect()}
    assert {w: (r.at_risk, r.left_list) for w, r in got.items()} == {1: (5, 3), 2: (1, 0), 3: (1, 1)}
    assert [got[w].survival for w in (1, 2, 3)] == pytest.approx([0.4, 0.4, 0])
    assert got[1].log_rank is None  # one level alone


def test_crowded_debuts_that_leave_at_once(spark):
    crowded = [(f"c{i}", 0, 1, 0) for i in range(6)]
    quiet = [(f"q{i}", 2 * i + 1, 3, 0) for i in range(6)]
    rows = chart_survival(_entries(spark, crowded + quiet + [("always", 0, 20, 2)])).collect()
    assert {(r.competition_level, r.week): r.survival for r in rows} == {("Crowded", 1): 0, ("Quiet", 1): 1, ("Quiet", 2): 1, ("Quiet", 3): 0}
    # all 6 of the 12 that left in week 1 were crowded: expected 3, variance 6 * 1/4 * 6/11
    assert {round(r.log_rank, 6) for r in rows} == {round(9 / (6 / 4 * 6 / 11), 6)}


def test_without_debuts(spark):
    assert chart_survival(_entries(spark, [("old", 0, 3, 2)])).count() == 0
    assert chart_survival(_entries(spark, [("old", 0, 3, 2)]).limit(0)).count() == 0
