"""Co-authored against single-authored books.

An entry is Co-Authored when its lower-cased author contains ' and '
(with blanks); everything else, null authors included, is Single-Authored.
The per-year table is built wide (one conditional aggregate per author type)
and turned back to long form with both types present for every year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.columns import CO_AUTHORED, SINGLE_AUTHORED, author_type


def _typed(entries: DataFrame) -> DataFrame:
    return entries.select(
        F.year("bestsellers_date").alias("year"), author_type("author").alias("author_type"),
        "rank", "weeks_on_list")


def authorship_pivot(entries: DataFrame) -> DataFrame:
    """Year by author type, wide: co_rank, single_rank, co_weeks, single_weeks."""
    rows = _typed(entries).where(F.col("year").isNotNull())
    co = F.col("author_type") == CO_AUTHORED
    single = F.col("author_type") == SINGLE_AUTHORED
    return rows.groupBy("year").agg(
        F.avg(F.when(co, F.col("rank"))).alias("co_rank"),
        F.avg(F.when(single, F.col("rank"))).alias("single_rank"),
        F.avg(F.when(co, F.col("weeks_on_list"))).alias("co_weeks"),
        F.avg(F.when(single, F.col("weeks_on_list"))).alias("single_weeks"),
    )


def authorship_by_year(entries: DataFrame, start_year: int = 2015, end_year: int = 2025) -> DataFrame:
    """Long form over a year range: two rows per year with data, null cells kept."""
    wide = authorship_pivot(
        entries.where(F.year("bestsellers_date").between(start_year, end_year)))
    long = wide.select(
        "year",
        F.explode(F.array(
            F.struct(F.lit(CO_AUTHORED).alias("author_type"),
                     F.col("co_rank").alias("average_rank"),
                     F.col("co_weeks").alias("average_weeks_on_list")),
            F.struct(F.lit(SINGLE_AUTHORED).alias("author_type"),
                     F.col("single_rank").alias("average_rank"),
                     F.col("single_weeks").alias("average_weeks_on_list")),
        )).alias("t"),
    )
    return long.select("year", "t.author_type", "t.average_rank", "t.average_weeks_on_list")


def authorship_overall(entries: DataFrame) -> DataFrame:
    return _typed(entries).groupBy("author_type").agg(
        F.avg("rank").alias("avg_rank"), F.avg("weeks_on_list").alias("avg_weeks_on_list"),
        F.count(F.lit(1)).alias("entries"))
