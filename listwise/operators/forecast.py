"""Next week's rank of every listed book, by least squares on what is known the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.operators.rank_model import fit_ols
from listwise.session import cut_lineage

BACKTEST_DAYS = 364
FACTS = ["previous_rank", "rise", "weeks", "seen"]


def next_week_rank_forecast(entries: DataFrame) -> DataFrame:
    """Forecasts for the week after each list's newest one, and for each week of the last year as a backtest.

    A forecast rests on the book's rank the week before, its rise from the week before that and its
    weeks on the list so far (the last two only where that week is stored). The model learns from weeks
    before the backtest alone; without such weeks the previous rank is the forecast. A list's newest week
    has no forecast if it is older than the backtest. Rows without list, week, ISBN-13 or rank take no
    part, and of a repeated key the row stored first counts.
    """
    key = ["list_name", "primary_isbn13", "bestsellers_date"]
    stored = (entries.dropna(subset=[*key, "rank"]).groupBy(*key)
              .agg(F.min_by(F.struct("rank", "rank_last_week", "weeks_on_list"), "ingest_seq").alias("now")))
    weeks = Window.partitionBy("list_name", "primary_isbn13").orderBy("bestsellers_date")  # a row for each week at most
    last = F.lag(F.struct("bestsellers_date", "now")).over(weeks)
    rows = cut_lineage(stored.withColumn("last", last).select(
        *key, "now", F.when(F.col("last.bestsellers_date") == F.date_sub("bestsellers_date", 7), F.col("last.now")).alias("last")))

    newest = rows.groupBy("list_name").agg(F.max("bestsellers_date").alias("bestsellers_date"))
    end = newest.agg(F.max("bestsellers_date")).first()[0]
    in_backtest = F.col("bestsellers_date") > F.date_sub(F.lit(end).cast("date"), BACKTEST_DAYS)

    def known(week: str, previous: str) -> list:
        """What the stored row of the week before tells, next to the previous rank itself."""
        before = F.col(f"{week}.rank_last_week")
        return [F.col(previous).alias("previous_rank"),
                F.when(before >= 1, before - F.col(previous)).otherwise(0).alias("rise"),
                F.log1p(F.greatest(F.coalesce(f"{week}.weeks_on_list", F.lit(0)), F.lit(0))).alias("weeks"),
                F.when(F.col(week).isNotNull(), 1).otherwise(0).alias("seen")]

    stayed = rows.where(F.col("now.rank_last_week") >= 1).select(
        *key, F.col("bestsellers_date").alias("target_week"), F.col("now.rank").alias("actual_rank"),
        *known("last", "now.rank_last_week"))
    coming = rows.join(newest, ["list_name", "bestsellers_date"], "left_semi").select(
        *key, F.date_add("bestsellers_date", 7).alias("target_week"), F.lit(None).cast("int").alias("actual_rank"),
        *known("now", "now.rank"))

    fit = fit_ols(stayed.where(~in_backtest), "actual_rank", FACTS)
    forecast = F.lit(fit.coef["const"])
    for fact in FACTS:
        if fact not in fit.dropped:
            forecast += F.lit(fit.coef[fact]) * F.col(fact)
    forecast = F.greatest(forecast, F.lit(1.0)) if fit.n else F.col("previous_rank").cast("double")
    return stayed.unionByName(coming).where(in_backtest).select(
        "list_name", "target_week", "primary_isbn13", "previous_rank", forecast.alias("predicted_rank"), "actual_rank")
