"""Do seasons and holidays matter: calendar aggregates of the list week.

Season, month and holiday period come from ``bestsellers_date``; a null date
falls through to Fall and Regular Period. Distinct books are ISBN-13s here.
Calendar domains (4 seasons, 12 months) are fixed tables joined by
broadcast, so a missing member still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions import columns as C
from listwise.functions.distributions import f_upper_p
from listwise.operators.relational import top_n_with_position
from listwise.operators.sentiment import with_genre


def with_calendar(entries: DataFrame) -> DataFrame:
    d = F.col("bestsellers_date")
    return entries.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        C.month_name(d).alias("month_name"),
        C.season_of(d).alias("season"),
        C.holiday_period(d).alias("period"),
        C.season_of("published_date").alias("publish_season"),
        C.iso_date_text(d).alias("week_text"),
    )


def entry_calendar_attributes(entries: DataFrame) -> DataFrame:
    return with_calendar(entries).select(
        "ingest_seq", "year", "month", "month_name", "season", "period", "publish_season",
        "week_text",
    )


def _season_domain(spark) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(C.SEASON_ORDER)], "season_order int, season string")


def _month_domain(spark) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, m) for i, m in enumerate(C.MONTH_ORDER)], "month_order int, month_name string")


def _book_stats(df: DataFrame, key: str, with_rank: bool = True) -> DataFrame:
    aggs = [
        F.count("title").alias("total_entries"),
        F.count_distinct("primary_isbn13").alias("unique_books"),
        F.avg("weeks_on_list").alias("avg_weeks_on_list"),
    ]
    if with_rank:
        aggs.append(F.avg("rank").alias("avg_rank"))
    return df.groupBy(key).agg(*aggs)


def seasonal_stats(entries: DataFrame) -> DataFrame:
    stats = _book_stats(with_calendar(entries), "season")
    return (
        F.broadcast(_season_domain(entries.sparkSession))  # 4 fixed rows
        .join(stats, "season", "left")
        .select("season_order", "season", "total_entries", "unique_books",
                "avg_weeks_on_list", "avg_rank")
    )


def season_by_year(entries: DataFrame) -> DataFrame:
    cal = with_calendar(entries).where(F.col("bestsellers_date").isNotNull())
    return cal.groupBy("year", "season").agg(F.count_distinct("primary_isbn13").alias("unique_books"))


def month_stats(entries: DataFrame) -> DataFrame:
    cal = with_calendar(entries).where(F.col("bestsellers_date").isNotNull())
    stats = _book_stats(cal, "month_name", with_rank=False)
    return (
        F.broadcast(_month_domain(entries.sparkSession))  # 12 fixed rows
        .join(stats, "month_name", "left")
        .select("month_order", "month_name", "total_entries", "unique_books", "avg_weeks_on_list")
    )


def period_stats(entries: DataFrame) -> DataFrame:
    stats = _book_stats(with_calendar(entries), "period")
    # at most seven periods reach this window
    w = Window.orderBy(F.desc("unique_books"), F.asc("period"))
    return stats.withColumn("position", F.row_number().over(w).cast("int")).select(
        "period", "total_entries", "unique_books", "avg_weeks_on_list", "avg_rank", "position"
    )


def period_by_year(entries: DataFrame) -> DataFrame:
    cal = with_calendar(entries).where(F.col("bestsellers_date").isNotNull())
    return cal.groupBy("year", "period").agg(F.count_distinct("primary_isbn13").alias("unique_books"))


def season_top_books(entries: DataFrame, per_season: int = 10) -> DataFrame:
    """Per season the title-author pairs with the best mean rank.

    The per-season window is preceded by a partial top-k in every task
    (WindowGroupLimit), so only ``per_season`` rows per task and season
    reach the shuffle.
    """
    groups = (
        with_calendar(entries)
        .where(F.col("title").isNotNull() & F.col("author").isNotNull())
        .groupBy("season", "title", "author")
        .agg(F.avg("rank").alias("avg_rank"),
             F.max("weeks_on_list").alias("max_weeks"),
             F.count("bestsellers_date").alias("appearances"))
    )
    w = Window.partitionBy("season").orderBy(
        F.asc_nulls_last("avg_rank"), F.asc("title"), F.asc("author"))
    return (
        groups.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= per_season)
        .select("season", "position", "title", "author",
                C.round_half_even("avg_rank", 1).alias("avg_rank"), "max_weeks", "appearances")
    )


def _title_seasons(entries: DataFrame) -> DataFrame:
    cal = with_calendar(entries).where(F.col("title").isNotNull())
    latest_author = F.max_by(
        "author",
        F.when(F.col("author").isNotNull(),
               F.struct(F.col("bestsellers_date"), (-F.col("ingest_seq")).alias("s"))),
    )
    return cal.groupBy("title").agg(
        F.count_distinct("season").alias("num_seasons"),
        F.array_join(F.array_sort(F.collect_set("season")), ", ").alias("seasons_appeared"),
        F.max("weeks_on_list").alias("max_weeks"),
        F.avg("rank").alias("avg_rank"),
        latest_author.alias("author"),
    )


def seasons_per_title(entries: DataFrame) -> DataFrame:
    cal = with_calendar(entries).where(F.col("title").isNotNull())
    # a title has at most four seasons: the set is bounded
    return cal.groupBy("title").agg(
        F.array_join(F.array_sort(F.collect_set("season")), ", ").alias("seasons_appeared"))


def multi_season_books(entries: DataFrame, n: int = 20) -> DataFrame:
    rows = _title_seasons(entries).where(F.col("num_seasons") > 1)
    order = [F.desc("num_seasons"), F.desc_nulls_last("max_weeks"), F.asc("title")]
    return top_n_with_position(rows, order, n).select(
        "position", "title", "num_seasons", "seasons_appeared", "max_weeks",
        C.round_half_even("avg_rank", 1).alias("avg_rank"), "author",
    )


def seasonal_highlights(entries: DataFrame) -> DataFrame:
    """Four headline facts over the season and period tables (each at most 7 rows)."""
    seasons = seasonal_stats(entries)
    periods = period_stats(entries)

    def pick(df, label, measure, order, name):
        rows = df.where(F.col(measure).isNotNull())
        best = top_n_with_position(rows, order, 1)
        return best.select(F.lit(name).alias("highlight"), F.col(label).alias("label"),
                           F.col(measure).cast("double").alias("value"))

    return (
        pick(seasons, "season", "unique_books",
             [F.desc("unique_books"), F.asc("season_order")], "most_books_season")
        .unionByName(pick(seasons, "season", "avg_weeks_on_list",
                          [F.desc("avg_weeks_on_list"), F.asc("season_order")],
                          "longest_stay_season"))
        .unionByName(pick(periods, "period", "unique_books",
                          [F.desc("unique_books"), F.asc("period")], "most_books_period"))
        .unionByName(pick(periods, "period", "avg_rank",
                          [F.asc("avg_rank"), F.asc("period")], "best_rank_period"))
    )


def one_way_anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way ANOVA of ``value`` across ``group``: groups, n, F, p and p < 0.05.

    One distributed pass gives per-group count, mean and population
    variance; only those (one row per group) reach the driver.
    """
    per_group = (
        df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(value).alias("n"), F.avg(value).alias("mean"),
             F.var_pop(value).alias("var"))
        .collect()
    )
    k = len(per_group)
    n_total = sum(r["n"] for r in per_group)
    f_stat = p_value = None
    if k >= 2 and n_total > k:
        grand = sum(r["n"] * r["mean"] for r in per_group) / n_total
        between = sum(r["n"] * (r["mean"] - grand) ** 2 for r in per_group) / (k - 1)
        within = sum(r["n"] * r["var"] for r in per_group) / (n_total - k)
        if within > 0:
            f_stat = between / within
            p_value = f_upper_p(f_stat, k - 1, n_total - k)
    significant = p_value is not None and p_value < 0.05
    return df.sparkSession.createDataFrame(
        [(k, n_total, f_stat, p_value, significant)],
        "groups int, n bigint, f_stat double, p_value double, significant boolean",
    )


def season_anova(entries: DataFrame) -> DataFrame:
    return one_way_anova(with_calendar(entries), "season", "weeks_on_list")


def approx_unique_books_by_season(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct ISBN-13 count per season (about 1 percent error)."""
    return with_calendar(entries).groupBy("season").agg(
        F.approx_count_distinct("primary_isbn13", rsd).alias("approx_unique_books"))


def genre_rank_by_season(entries: DataFrame, list_genres: DataFrame, top_k: int = 10) -> DataFrame:
    """Per list genre (Fiction, Nonfiction) and season of the list week, over top-k entries:
    entries, mean rank and mean weeks on list."""
    rows = with_genre(with_calendar(entries), list_genres).where(
        F.col("genre").isNotNull() & (F.col("rank") <= top_k))
    return rows.groupBy("genre", "season").agg(
        F.count(F.lit(1)).alias("entries"), F.avg("rank").alias("avg_rank"),
        F.avg("weeks_on_list").alias("avg_weeks_on_list"))
