"""Publisher jobs over a data folder: each takes (spark, tables_dir, **params).

The SQL constants state the same results for DuckDB over views named after
the tables; tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.operators import publishers as ops
from listwise.operators import turning_points
from listwise.sources.tables import Tables

ENTRY_COLS = ["ingest_seq", "list_name", "bestsellers_date", "rank", "weeks_on_list",
              "title", "publisher"]


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).entries.select(*ENTRY_COLS)


def publisher_stability(spark: SparkSession, tables_dir: str, top_k: int = 5,
                        min_appearances: int = 5) -> DataFrame:
    return ops.publisher_stability(_entries(spark, tables_dir), top_k, min_appearances)


def publisher_stats_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.publisher_stats_top10(_entries(spark, tables_dir))


def publisher_stability_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.publisher_stability_map(publisher_stability(spark, tables_dir))


def top10_publisher_extremes(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ops.top10_publisher_extremes(publisher_stats_top10(spark, tables_dir), n)


def publisher_top10_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.publisher_top10_counts(_entries(spark, tables_dir))


def rank_publishers(spark: SparkSession, tables_dir: str, metric: str = "rank_std",
                    n: int = 10) -> DataFrame:
    return ops.rank_publishers(publisher_stability(spark, tables_dir), metric, n)


def most_stable_publishers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.most_stable_publishers(publisher_stability(spark, tables_dir), n)


def most_fluctuating_publishers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.most_fluctuating_publishers(publisher_stability(spark, tables_dir), n)


def most_frequent_publishers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ops.most_frequent_publishers(publisher_stability(spark, tables_dir), n)


def top_publisher_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_publisher_timeline(_entries(spark, tables_dir))


def top_ranked_entries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return ops.top_ranked_entries(_entries(spark, tables_dir), k).select(
        "ingest_seq", "list_name", "bestsellers_date", "rank", "title", "publisher"
    )


_STABILITY_CTE = """
WITH s AS (
  SELECT publisher,
         avg(rank) AS avg_rank, stddev_samp(rank) AS rank_std, count(rank) AS appearances,
         min(rank) AS best_rank, max(rank) AS worst_rank,
         avg(weeks_on_list) AS avg_weeks, max(weeks_on_list) AS max_weeks,
         count(DISTINCT title) AS unique_books
  FROM entries WHERE rank <= 5 AND publisher IS NOT NULL
  GROUP BY publisher),
stab AS (
  SELECT publisher,
         round_even(avg_rank * 100, 0) / 100 AS avg_rank,
         round_even(rank_std * 100, 0) / 100 AS rank_std,
         appearances, best_rank, worst_rank,
         round_even(avg_weeks * 100, 0) / 100 AS avg_weeks,
         max_weeks, unique_books
  FROM s WHERE appearances >= 5)
"""

PUBLISHER_STABILITY_SQL = _STABILITY_CTE + "SELECT * FROM stab"

PUBLISHER_STATS_TOP10_SQL = """
SELECT publisher,
       round_even(avg(rank) * 100, 0) / 100 AS avg_rank,
       round_even(stddev_samp(rank) * 100, 0) / 100 AS rank_std,
       min(rank) AS best_rank, max(rank) AS worst_rank,
       round_even(avg(weeks_on_list) * 100, 0) / 100 AS avg_weeks,
       max(weeks_on_list) AS max_weeks, count(title) AS num_books
FROM entries WHERE rank <= 10 AND publisher IS NOT NULL
GROUP BY publisher
"""

PUBLISHER_TOP10_COUNTS_SQL = """
SELECT publisher, entries,
       CAST(row_number() OVER (ORDER BY entries DESC, publisher) AS INTEGER) AS position
FROM (SELECT publisher, count(*) AS entries FROM entries
      WHERE rank <= 10 AND publisher IS NOT NULL GROUP BY publisher)
"""

RANK_PUBLISHERS_SQL = _STABILITY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rank_std ASC NULLS LAST, publisher) AS INTEGER) AS position,
       publisher, avg_rank, rank_std, appearances, unique_books
FROM stab ORDER BY rank_std ASC NULLS LAST, publisher LIMIT 10
"""

MOST_STABLE_PUBLISHERS_SQL = _STABILITY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rank_std ASC NULLS LAST, publisher) AS INTEGER) AS position,
       publisher, rank_std, avg_rank, appearances
FROM stab ORDER BY rank_std ASC NULLS LAST, publisher LIMIT 10
"""

MOST_FLUCTUATING_PUBLISHERS_SQL = _STABILITY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY rank_std DESC, publisher) AS INTEGER) AS position,
       publisher, rank_std, avg_rank, appearances
FROM stab WHERE rank_std IS NOT NULL ORDER BY rank_std DESC, publisher LIMIT 10
"""

MOST_FREQUENT_PUBLISHERS_SQL = _STABILITY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY appearances DESC, rank_std ASC NULLS LAST, publisher)
            AS INTEGER) AS position,
       publisher, appearances, rank_std
FROM stab ORDER BY appearances DESC, rank_std ASC NULLS LAST, publisher LIMIT 5
"""

TOP_PUBLISHER_TIMELINE_SQL = _STABILITY_CTE + """,
top AS (SELECT publisher FROM stab
        ORDER BY appearances DESC, rank_std ASC NULLS LAST, publisher LIMIT 5)
SELECT ingest_seq, publisher, bestsellers_date, rank, title
FROM entries WHERE rank <= 5 AND publisher IN (SELECT publisher FROM top)
"""

TOP_RANKED_ENTRIES_SQL = """
SELECT ingest_seq, list_name, bestsellers_date, rank, title, publisher
FROM entries WHERE rank <= 10
"""


def approx_publisher_unique_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_publisher_unique_titles(_entries(spark, tables_dir))


def publisher_stability_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.publisher_stability_normalised(_entries(spark, tables_dir))


PUBLISHER_STABILITY_NORMALISED_SQL = _STABILITY_CTE.replace(
    "FROM entries WHERE rank <= 5 AND publisher IS NOT NULL",
    "FROM (SELECT * REPLACE (trim(regexp_replace(lower(trim(publisher)), '[,]?\\s+inc\\.?$', ''))"
    " AS publisher) FROM entries) WHERE rank <= 5 AND publisher IS NOT NULL"
) + """
SELECT publisher AS publisher_key, avg_rank, rank_std, appearances, best_rank, worst_rank,
       avg_weeks, max_weeks, unique_books
FROM stab
"""


def publisher_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.publisher_share_by_year(_entries(spark, tables_dir))


PUBLISHER_SHARE_BY_YEAR_SQL = """
WITH r AS (SELECT CAST(year(bestsellers_date) AS INTEGER) AS year, publisher FROM entries
           WHERE rank <= 5 AND publisher IS NOT NULL AND bestsellers_date IS NOT NULL),
p AS (SELECT year, publisher, count(*) AS appearances FROM r GROUP BY year, publisher),
t AS (SELECT year, count(*) AS total FROM r GROUP BY year),
s AS (SELECT p.year, p.publisher, p.appearances, p.appearances / t.total AS share
      FROM p JOIN t USING (year))
SELECT year, publisher, appearances, share,
       share - lag(share) OVER (PARTITION BY publisher ORDER BY year) AS share_change
FROM s
"""


def publisher_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When did a publisher's place at the top change for good?"""
    return turning_points.publisher_turning_points(_entries(spark, tables_dir))
