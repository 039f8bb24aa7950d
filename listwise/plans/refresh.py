"""The weekly run: bring the history up to date, then recompute the figures behind the analyses, and forecast ranks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from listwise.operators import authorship, competition, forecast, publishers, rank_model, seasonality, sentiment, stay
from listwise.session import replace_tables
from listwise.sources.store import EntryStore
from listwise.sources.tables import Tables

_PLACES = {"position", "season_order"}  # numbers that only give the order of rows


def as_figures(analysis: str, result: DataFrame, item: str) -> DataFrame:
    """One row for each number in a result: (analysis, item, measure, value)."""
    measures = [f.name for f in result.schema if isinstance(f.dataType, NumericType) and f.name not in _PLACES]
    figures = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    return (result.select(F.col(item).alias("item"), figures.alias("figure"))
            .select(F.lit(analysis).alias("analysis"), "item", "figure.measure", "figure.value"))


def analysis_figures(entries: DataFrame, genres: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The figures of the seven standing analyses of a history."""
    rows, features = rank_model.rank_features(entries, lexicon)
    terms = rank_model.ols_table(entries.sparkSession, rank_model.fit_ols(rows, "rank", features))
    return reduce(DataFrame.unionByName, [
        as_figures("publisher_stability", publishers.publisher_stability(entries), "publisher"),
        as_figures("seasonal_stats", seasonality.seasonal_stats(entries), "season"),
        as_figures("competition_debut_rank", competition.competition_debut_rank(entries), "competition_level"),
        as_figures("competition_persistence", competition.competition_persistence(entries), "competition_level"),
        as_figures("authorship_overall", authorship.authorship_overall(entries), "author_type"),
        as_figures("sentiment_genre_summary", sentiment.sentiment_genre_summary(entries, genres, lexicon), "genre"),
        as_figures("significant_features", rank_model.significant_features(terms), "term"),
    ])


def weekly_refresh(spark: SparkSession, tables_dir: str, store_path: str, figures_path: str) -> DataFrame:
    """Append the landed list responses to the store, then recompute and store all figures; returns them.

    A second run on the same responses appends nothing and stores the same figures again.
    """
    tables, store = Tables(spark, tables_dir), EntryStore(spark, store_path)
    store.ingest_responses(tables.list_responses)
    replace_tables(spark, {figures_path: analysis_figures(store.read(), tables.list_genres, tables.sentiment_lexicon)})
    return spark.read.parquet(figures_path)


def next_week_rank_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each listed book will rank next week, with a backtest over the last year."""
    return forecast.next_week_rank_forecast(Tables(spark, tables_dir).entries)


def stay_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each listed book is to be on its list again next week, with a backtest over the last year."""
    return stay.stay_probability(Tables(spark, tables_dir).entries)
