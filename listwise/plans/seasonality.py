"""Seasonality jobs over a data folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.operators import seasonality as ops
from listwise.sources.tables import Tables

COLS = ["ingest_seq", "bestsellers_date", "published_date", "rank", "weeks_on_list",
        "title", "author", "primary_isbn13"]


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).entries.select(*COLS)


def entry_calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.entry_calendar_attributes(_entries(spark, tables_dir))


def seasonal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seasonal_stats(_entries(spark, tables_dir))


def season_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.season_by_year(_entries(spark, tables_dir))


def month_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.month_stats(_entries(spark, tables_dir))


def period_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.period_stats(_entries(spark, tables_dir))


def period_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.period_by_year(_entries(spark, tables_dir))


def season_top_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.season_top_books(_entries(spark, tables_dir))


def multi_season_books(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return ops.multi_season_books(_entries(spark, tables_dir), n)


def seasons_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seasons_per_title(_entries(spark, tables_dir))


def seasonal_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.seasonal_highlights(_entries(spark, tables_dir))


def season_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.season_anova(_entries(spark, tables_dir))


def genre_rank_by_season(spark: SparkSession, tables_dir: str, top_k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.genre_rank_by_season(t.entries.select(*COLS, "list_name"), t.list_genres, top_k)


def approx_unique_books_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_unique_books_by_season(_entries(spark, tables_dir))


# Calendar columns in DuckDB, mirroring listwise.functions.columns.
CALENDAR_CTE = """
WITH cal AS (
  SELECT *,
    CAST(year(bestsellers_date) AS INTEGER) AS year,
    CASE WHEN month(bestsellers_date) IN (12, 1, 2) THEN 'Winter'
         WHEN month(bestsellers_date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(bestsellers_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
    CASE WHEN month(bestsellers_date) * 100 + day(bestsellers_date) >= 1220
           OR month(bestsellers_date) * 100 + day(bestsellers_date) <= 105 THEN 'Holiday Season'
         WHEN month(bestsellers_date) * 100 + day(bestsellers_date) BETWEEN 207 AND 214
           THEN 'Valentine''s Day'
         WHEN month(bestsellers_date) * 100 + day(bestsellers_date) BETWEEN 501 AND 514
           THEN 'Mother''s Day'
         WHEN month(bestsellers_date) * 100 + day(bestsellers_date) BETWEEN 614 AND 621
           THEN 'Father''s Day'
         WHEN month(bestsellers_date) * 100 + day(bestsellers_date) BETWEEN 901 AND 915
           THEN 'Back to School'
         WHEN month(bestsellers_date) * 100 + day(bestsellers_date) BETWEEN 1120 AND 1130
           THEN 'Thanksgiving'
         ELSE 'Regular Period' END AS period,
    CASE WHEN month(published_date) IN (12, 1, 2) THEN 'Winter'
         WHEN month(published_date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(published_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS publish_season
  FROM entries)
"""

ENTRY_CALENDAR_ATTRIBUTES_SQL = CALENDAR_CTE + """
SELECT ingest_seq, year, CAST(month(bestsellers_date) AS INTEGER) AS month,
       strftime(bestsellers_date, '%B') AS month_name, season, period, publish_season,
       strftime(bestsellers_date, '%Y-%m-%d') AS week_text
FROM cal
"""

SEASONAL_STATS_SQL = CALENDAR_CTE + """,
dom AS (SELECT * FROM (VALUES (1, 'Winter'), (2, 'Spring'), (3, 'Summer'), (4, 'Fall'))
        AS t(season_order, season)),
s AS (SELECT season, count(title) AS total_entries,
             count(DISTINCT primary_isbn13) AS unique_books,
             avg(weeks_on_list) AS avg_weeks_on_list, avg(rank) AS avg_rank
      FROM cal GROUP BY season)
SELECT CAST(dom.season_order AS INTEGER) AS season_order, dom.season, s.total_entries,
       s.unique_books, s.avg_weeks_on_list, s.avg_rank
FROM dom LEFT JOIN s USING (season)
"""

SEASON_BY_YEAR_SQL = CALENDAR_CTE + """
SELECT year, season, count(DISTINCT primary_isbn13) AS unique_books
FROM cal WHERE bestsellers_date IS NOT NULL GROUP BY year, season
"""

MONTH_STATS_SQL = CALENDAR_CTE + """,
dom AS (SELECT CAST(m AS INTEGER) AS month_order,
               strftime(make_date(2000, CAST(m AS INTEGER), 1), '%B') AS month_name
        FROM range(1, 13) t(m)),
s AS (SELECT strftime(bestsellers_date, '%B') AS month_name, count(title) AS total_entries,
             count(DISTINCT primary_isbn13) AS unique_books,
             avg(weeks_on_list) AS avg_weeks_on_list
      FROM cal WHERE bestsellers_date IS NOT NULL GROUP BY 1)
SELECT dom.month_order, dom.month_name, s.total_entries, s.unique_books, s.avg_weeks_on_list
FROM dom LEFT JOIN s USING (month_name)
"""

PERIOD_STATS_SQL = CALENDAR_CTE + """
SELECT period, count(title) AS total_entries, count(DISTINCT primary_isbn13) AS unique_books,
       avg(weeks_on_list) AS avg_weeks_on_list, avg(rank) AS avg_rank,
       CAST(row_number() OVER (ORDER BY count(DISTINCT primary_isbn13) DESC, period) AS INTEGER)
         AS position
FROM cal GROUP BY period
"""

PERIOD_BY_YEAR_SQL = CALENDAR_CTE + """
SELECT year, period, count(DISTINCT primary_isbn13) AS unique_books
FROM cal WHERE bestsellers_date IS NOT NULL GROUP BY year, period
"""

SEASON_TOP_BOOKS_SQL = CALENDAR_CTE + """,
g AS (SELECT season, title, author, avg(rank) AS avg_rank, max(weeks_on_list) AS max_weeks,
             count(bestsellers_date) AS appearances
      FROM cal WHERE title IS NOT NULL AND author IS NOT NULL GROUP BY season, title, author),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY season
                      ORDER BY avg_rank ASC NULLS LAST, title, author) AS INTEGER) AS position
      FROM g)
SELECT season, position, title, author, round_even(avg_rank * 10, 0) / 10 AS avg_rank,
       max_weeks, appearances
FROM r WHERE position <= 10
"""

SEASONS_PER_TITLE_SQL = CALENDAR_CTE + """
SELECT title, array_to_string(list_sort(list_distinct(list(season))), ', ') AS seasons_appeared
FROM cal WHERE title IS NOT NULL GROUP BY title
"""

MULTI_SEASON_BOOKS_SQL = CALENDAR_CTE + """,
la AS (SELECT title, author FROM (
         SELECT title, author, row_number() OVER (PARTITION BY title
                  ORDER BY bestsellers_date DESC NULLS LAST, ingest_seq) AS rn
         FROM cal WHERE title IS NOT NULL AND author IS NOT NULL) WHERE rn = 1),
t AS (SELECT title, count(DISTINCT season) AS num_seasons,
             array_to_string(list_sort(list_distinct(list(season))), ', ') AS seasons_appeared,
             max(weeks_on_list) AS max_weeks, avg(rank) AS avg_rank
      FROM cal WHERE title IS NOT NULL GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY num_seasons DESC, max_weeks DESC NULLS LAST, t.title)
            AS INTEGER) AS position,
       t.title, num_seasons, seasons_appeared, max_weeks,
       round_even(avg_rank * 10, 0) / 10 AS avg_rank, la.author
FROM t LEFT JOIN la USING (title)
WHERE num_seasons > 1
ORDER BY num_seasons DESC, max_weeks DESC NULLS LAST, t.title LIMIT 20
"""

SEASONAL_HIGHLIGHTS_SQL = CALENDAR_CTE + """,
s AS (SELECT season, count(DISTINCT primary_isbn13) AS unique_books,
             avg(weeks_on_list) AS avg_weeks_on_list,
             CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 ELSE 4 END
               AS season_order
      FROM cal GROUP BY season),
p AS (SELECT period, count(DISTINCT primary_isbn13) AS unique_books, avg(rank) AS avg_rank
      FROM cal GROUP BY period)
SELECT * FROM (SELECT 'most_books_season' AS highlight, season AS label,
                      CAST(unique_books AS DOUBLE) AS value
               FROM s WHERE unique_books IS NOT NULL
               ORDER BY unique_books DESC, season_order LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'longest_stay_season', season, avg_weeks_on_list FROM s
               WHERE avg_weeks_on_list IS NOT NULL
               ORDER BY avg_weeks_on_list DESC, season_order LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'most_books_period', period, CAST(unique_books AS DOUBLE) FROM p
               WHERE unique_books IS NOT NULL ORDER BY unique_books DESC, period LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'best_rank_period', period, avg_rank FROM p
               WHERE avg_rank IS NOT NULL ORDER BY avg_rank, period LIMIT 1)
"""

GENRE_RANK_BY_SEASON_SQL = CALENDAR_CTE + """,
g AS (SELECT cal.*, CASE WHEN lg.genre IN ('Fiction', 'Nonfiction') THEN lg.genre END AS genre
      FROM cal LEFT JOIN list_genres lg ON cal.list_name = lg.list_name)
SELECT genre, season, count(*) AS entries, avg(rank) AS avg_rank,
       avg(weeks_on_list) AS avg_weeks_on_list
FROM g WHERE genre IS NOT NULL AND rank <= 10 GROUP BY genre, season
"""
