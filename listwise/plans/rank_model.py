"""Rank-driver jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.operators import rank_model as ops
from listwise.sources.tables import Tables

COLS = ["ingest_seq", "bestsellers_date", "published_date", "rank", "rank_last_week",
        "weeks_on_list", "title", "author", "publisher", "description"]


def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.entries.select(*COLS), t.sentiment_lexicon


def fit_rank_model(spark: SparkSession, tables_dir: str) -> ops.RankModel:
    """Features, fit, predictions and side outputs (incomplete rows, dropped terms)."""
    return ops.rank_driver_model(*_inputs(spark, tables_dir))


def rank_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rank_features(*_inputs(spark, tables_dir))[0]


def rank_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, names = ops.rank_features(*_inputs(spark, tables_dir))
    return ops.ols_table(spark, ops.fit_ols(rows, "rank", names))


def rank_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, names = ops.rank_features(*_inputs(spark, tables_dir))
    return ops.predictions(rows, ops.fit_ols(rows, "rank", names))


def significant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.significant_features(rank_ols(spark, tables_dir))


def rank_model_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.residual_series(rank_predictions(spark, tables_dir))


def rank_driver_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms significant at 5 percent; see ``fit_rank_model`` for the side outputs."""
    return fit_rank_model(spark, tables_dir).significant
