"""Hand-computed cases for the column rules, sentiment scoring and statistics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from listwise.functions import columns as C
from listwise.functions.distributions import f_upper_p, t_quantile_two_sided, t_two_sided_p
from listwise.operators import seasonality, sentiment

# A small made-up lexicon for the scoring rules.
LEXICON = [("good", 0.7, 0.6, 1.0), ("bad", -0.7, 0.67, 1.0), ("very", 0.2, 0.3, 1.3),
           ("happy", 0.8, 1.0, 1.0), ("slightly", 0.0, 0.3, 0.5)]


@pytest.fixture()
def lexicon(spark):
    return spark.createDataFrame(
        LEXICON, "word string, polarity double, subjectivity double, intensity double"
    ).select("word", *[F.col(c).cast("decimal(6,3)").alias(c)
                       for c in ("polarity", "subjectivity", "intensity")])


def _scores(spark, lexicon, texts):
    df = spark.createDataFrame([(t,) for t in texts], "description string")
    return {r["description"]: r for r in sentiment.score_texts(df, lexicon).collect()}


def test_sentiment_rules(spark, lexicon):
    # made-up description texts for the test
    s = _scores(spark, lexicon, [
        "good", "very good", "not good", "not very good", "very", "Very very GOOD!",
        "nothing here", "", "   ", "isn't bad", "good and bad", "slightly happy",
    ])
    assert s["good"]["polarity"] == pytest.approx(0.7)
    # modifier multiplies, then clamps subjectivity at 1 only when above it
    assert s["very good"]["polarity"] == pytest.approx(0.91)
    assert s["very good"]["subjectivity"] == pytest.approx(0.78)
    assert s["not good"]["polarity"] == pytest.approx(-0.35)
    assert s["not very good"]["polarity"] == pytest.approx(-0.455)
    # a modifier with nothing after it is an ordinary lexicon word
    assert s["very"]["polarity"] == pytest.approx(0.2)
    # chained: first 'very' modifies the second, which modifies 'good'
    assert s["Very very GOOD!"]["polarity"] == pytest.approx(0.91)
    assert s["nothing here"]["polarity"] == 0.0 and s["nothing here"]["subjectivity"] == 0.0
    assert s[""]["sentiment_category"] == "Neutral"
    assert s["isn't bad"]["polarity"] == pytest.approx(0.35)
    assert s["good and bad"]["polarity"] == pytest.approx(0.0)
    assert s["slightly happy"]["polarity"] == pytest.approx(0.4)
    assert s["good"]["sentiment_category"] == "Positive"
    assert s["not good"]["sentiment_category"] == "Negative"


def test_category_boundaries(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.1004,)], "p double")
    got = [r[0] for r in df.select(C.sentiment_category("p")).collect()]
    assert got == ["Neutral", "Neutral", "Positive"]


def test_calendar_rules(spark):
    dates = [dt.date(2020, 12, 19), dt.date(2020, 12, 20), dt.date(2021, 1, 5),
             dt.date(2021, 1, 6), None]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = df.select(C.holiday_period("d").alias("p"), C.season_of("d").alias("s")).collect()
    assert [r.p for r in rows] == ["Regular Period", "Holiday Season", "Holiday Season",
                                   "Regular Period", "Regular Period"]
    assert [r.s for r in rows] == ["Winter", "Winter", "Winter", "Winter", "Fall"]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("Love and MURDER", "A AND B", 0), ("an award", "A with B", None),
         ("prehistoric", "Sandy", 3), ("", None, 5), (None, "x & y", -1)],
        "d string, a string, w int")
    rows = df.select(C.keyword_genre("d").alias("g"), C.author_type("a").alias("t"),
                     C.is_debut(F.col("w")).alias("deb"), C.weeks_bin("w").alias("b")).collect()
    assert [r.g for r in rows] == ["crime", "war", "historical", "other", "other"]
    assert [r.t for r in rows] == ["Co-Authored"] + ["Single-Authored"] * 4
    assert [r.deb for r in rows] == [1, 1, 0, 0, 0]
    assert [r.b for r in rows] == ["0-5 weeks", "Other", "0-5 weeks", "5-10 weeks", "Other"]


def test_parsers(spark):
    df = spark.createDataFrame(
        [("", " 12 ", "0.00", "2024-07-18T03:49:37.581924"),
         ("2019-02-30", "x", "free", '{"$date": "2025-03-02T08:55:21.249Z"}'),
         ("2024-01-06", "n/a", "12", None)],
        "d string, i string, p string, t string")
    rows = df.select(C.parse_date("d").alias("d"), C.parse_int("i").alias("i"),
                     C.parse_price("p").alias("p"), C.parse_timestamp("t").alias("t")).collect()
    assert [r.d for r in rows] == [None, None, dt.date(2024, 1, 6)]
    assert [r.i for r in rows] == [12, None, None]
    assert [None if r.p is None else float(r.p) for r in rows] == [0.0, None, 12.0]
    assert rows[0].t == dt.datetime(2024, 7, 18, 3, 49, 37, 581924)
    assert rows[1].t == dt.datetime(2025, 3, 2, 8, 55, 21, 249000)
    assert rows[2].t is None


def test_anova_example(spark):
    df = spark.createDataFrame(
        [(g, float(v)) for g, vals in [("a", [1, 2, 3]), ("b", [2, 3, 4]), ("c", [3, 4, 5])]
         for v in vals], "g string, v double")
    row = seasonality.one_way_anova(df, "g", "v").collect()[0]
    assert row.groups == 3 and row.n == 9
    assert row.f_stat == pytest.approx(3.0)
    assert row.p_value == pytest.approx(0.125)
    assert row.significant is False


def test_anova_degenerate(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "g string, v double")
    row = seasonality.one_way_anova(df, "g", "v").collect()[0]
    assert row.f_stat is None and row.p_value is None and row.significant is False


def test_distributions():
    # t with 1 df is Cauchy: P(|T| >= 1) = 0.5
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5)
    assert t_quantile_two_sided(0.05, 10) == pytest.approx(2.228138852, rel=1e-7)
    # F(2, 6) upper tail at 3: (1 + 2*3/6) ** -3
    assert f_upper_p(3.0, 2, 6) == pytest.approx(0.125)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert math.isclose(t_quantile_two_sided(0.05, 1e6), 1.959966, rel_tol=1e-5)


def test_linear_fit_guards(spark):
    rows = [("Fiction", 0.5, 1.0), ("Fiction", 0.5, 4.0),  # constant x: no fit
            ("Nonfiction", 0.1, 3.0), ("Nonfiction", 0.2, 3.0), ("Nonfiction", 0.3, 3.0)]
    df = spark.createDataFrame(rows, "genre string, x double, y double")
    fits = {f["genre"]: f for f in sentiment.linear_fit(df, "genre", "x", "y")}
    assert fits["Fiction"]["fitted"] is False and fits["Fiction"]["slope"] is None
    nf = fits["Nonfiction"]
    assert nf["fitted"] is True and nf["slope"] == pytest.approx(0.0, abs=1e-12)
    assert nf["r"] is None and nf["significant"] is False


def test_linear_fit_matches_closed_form(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = 2.0 * x + rng.normal(size=200)
    df = spark.createDataFrame([("g", float(a), float(b)) for a, b in zip(x, y)],
                               "genre string, x double, y double")
    fit = sentiment.linear_fit(df, "genre", "x", "y")[0]
    slope, intercept = np.polyfit(x, y, 1)
    assert fit["slope"] == pytest.approx(slope)
    assert fit["intercept"] == pytest.approx(intercept)
    assert fit["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert fit["significant"] is True


def test_sample_per_genre_is_exact_and_partition_independent(spark, sf_mid):
    from listwise.plans import genres
    a = genres.sample_per_genre(spark, sf_mid, n=50, seed=3)
    counts = {r.genre: r["count"] for r in a.groupBy("genre").count().collect()}
    assert counts == {"Fiction": 50, "Nonfiction": 50}
    assert a.select("ingest_seq").distinct().count() == 100
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = genres.sample_per_genre(spark, sf_mid, n=50, seed=3)
        assert sorted(r[0] for r in a.select("ingest_seq").collect()) == \
            sorted(r[0] for r in b.select("ingest_seq").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_density_integrates_to_about_one(spark, sf_mid):
    from listwise.plans import genres
    rows = genres.weeks_density(spark, sf_mid).where("genre = 'Fiction'").orderBy("j").collect()
    assert len(rows) == 500
    step = rows[1].x - rows[0].x
    mass = sum(r.density for r in rows) * step
    assert 0.8 < mass < 1.05


def test_timestamps_without_zone_are_utc(spark):
    df = spark.createDataFrame([("2024-07-18T03:49:37.581924",), ("2024-07-18T03:49:37Z",),
                                ("2024-07-18T05:49:37+02:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(F.unix_timestamp(C.parse_timestamp("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1721274577, 1721274577, 1721274577]


def test_drop_cut_only_removes_its_own_tables(spark, scratch):
    import os

    from listwise.session import cut_lineage_at, drop_cut
    outside = os.path.join(scratch, "keep")
    spark.range(3).write.parquet(outside)
    drop_cut(spark, outside)  # not under the table area: left alone
    assert spark.read.parquet(outside).count() == 3
    df, path = cut_lineage_at(spark.range(5))
    assert df.count() == 5
    drop_cut(spark, path)
    with pytest.raises(Exception):
        spark.read.parquet(path).count()
