"""Approximate counts stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from listwise.operators.competition import with_competition
from listwise.plans import competition, publishers, seasonality
from listwise.sources.tables import Tables


def test_unique_books_by_season_within_5_percent(spark, sf_mid):
    approx = {r.season: r.approx_unique_books
              for r in seasonality.approx_unique_books_by_season(spark, sf_mid).collect()}
    exact = {r.season: r.unique_books for r in seasonality.seasonal_stats(spark, sf_mid).collect()
             if r.unique_books is not None}
    assert approx.keys() == exact.keys()
    for s, n in exact.items():
        assert abs(approx[s] - n) <= 0.05 * n


def test_publisher_titles_within_5_percent(spark, sf_mid):
    approx = {r.publisher: r for r in publishers.approx_publisher_unique_titles(spark, sf_mid).collect()}
    e = Tables(spark, sf_mid).entries.where("rank <= 5 AND publisher IS NOT NULL")
    exact = {r.publisher: r for r in e.groupBy("publisher").agg(
        F.count("rank").alias("a"), F.count_distinct("title").alias("u")).collect()}
    assert approx.keys() == exact.keys()
    for p, r in exact.items():
        assert approx[p].appearances == r.a
        assert abs(approx[p].approx_unique_books - r.u) <= max(0.05 * r.u, 0)


def test_median_weeks_rank_within_1_percent(spark, sf_mid):
    got = {r.competition_level: r for r in
           competition.approx_median_weeks_by_competition(spark, sf_mid).collect()}
    rows = with_competition(Tables(spark, sf_mid).entries).where(
        "competition_level IS NOT NULL AND weeks_on_list IS NOT NULL")
    for level, r in got.items():
        vals = sorted(x[0] for x in rows.where(F.col("competition_level") == level)
                      .select("weeks_on_list").collect())
        n = len(vals)
        assert r.total_book_entries == n
        lo = sum(1 for v in vals if v < r.approx_median_weeks)
        hi = sum(1 for v in vals if v <= r.approx_median_weeks)
        mid = (n - 1) / 2
        assert lo - 0.01 * n <= mid <= hi + 0.01 * n
