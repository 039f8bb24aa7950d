"""Competition and authorship jobs over a data folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.operators import authorship as auth
from listwise.operators import competition as ops
from listwise.operators import survival
from listwise.sources.tables import Tables

COLS = ["ingest_seq", "list_name", "bestsellers_date", "rank", "rank_last_week",
        "weeks_on_list", "author"]


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).entries.select(*COLS)


def competition_scores(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    return ops.competition_scores(_entries(spark, tables_dir), threshold)


def entries_with_competition(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    return ops.entries_with_competition(_entries(spark, tables_dir), threshold)


def competition_debut_rank(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    return ops.competition_debut_rank(_entries(spark, tables_dir), threshold)


def competition_persistence(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    return ops.competition_persistence(_entries(spark, tables_dir), threshold)


def approx_median_weeks_by_competition(spark: SparkSession, tables_dir: str,
                                       threshold: int = 5) -> DataFrame:
    return ops.approx_median_weeks_by_competition(_entries(spark, tables_dir), threshold)


def debut_run_length_by_competition(spark: SparkSession, tables_dir: str,
                                    threshold: int = 5) -> DataFrame:
    return ops.debut_run_length_by_competition(
        Tables(spark, tables_dir).entries.select(*COLS, "primary_isbn13"), threshold)


def debut_rank_trajectory(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    return ops.debut_rank_trajectory(
        Tables(spark, tables_dir).entries.select(*COLS, "primary_isbn13"), threshold)


def authorship_by_year(spark: SparkSession, tables_dir: str, start_year: int = 2015,
                       end_year: int = 2025) -> DataFrame:
    return auth.authorship_by_year(_entries(spark, tables_dir), start_year, end_year)


def authorship_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return auth.authorship_pivot(_entries(spark, tables_dir))


def authorship_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return auth.authorship_overall(_entries(spark, tables_dir))


_WEEKS_CTE = """
WITH e AS (
  SELECT *, CASE WHEN coalesce(rank_last_week, 0) = 0 THEN 1 ELSE 0 END AS is_debut FROM entries),
w AS (
  SELECT list_name, bestsellers_date, CAST(sum(is_debut) AS BIGINT) AS debut_count,
         CASE WHEN sum(is_debut) >= 5 THEN 'Crowded' ELSE 'Quiet' END AS competition_level
  FROM e WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL
  GROUP BY list_name, bestsellers_date),
ec AS (
  SELECT e.*, w.debut_count, w.competition_level
  FROM e LEFT JOIN w ON e.list_name = w.list_name AND e.bestsellers_date = w.bestsellers_date)
"""

COMPETITION_SCORES_SQL = _WEEKS_CTE + "SELECT * FROM w"

ENTRIES_WITH_COMPETITION_SQL = _WEEKS_CTE + """
SELECT ingest_seq, CAST(is_debut AS INTEGER) AS is_debut, debut_count, competition_level FROM ec
"""

COMPETITION_DEBUT_RANK_SQL = _WEEKS_CTE + """
SELECT competition_level, 'Initial Rank' AS metric, avg(rank) AS avg_initial_rank,
       median(CAST(rank AS DOUBLE)) AS median_initial_rank, count(rank) AS debut_count
FROM ec WHERE is_debut = 1 AND competition_level IS NOT NULL GROUP BY competition_level
"""

COMPETITION_PERSISTENCE_SQL = _WEEKS_CTE + """
SELECT competition_level, 'Persistence' AS metric, avg(weeks_on_list) AS avg_weeks_on_list,
       median(CAST(weeks_on_list AS DOUBLE)) AS median_weeks_on_list,
       count(weeks_on_list) AS total_book_entries
FROM ec WHERE competition_level IS NOT NULL GROUP BY competition_level
"""

_AUTHOR_CTE = """
WITH a AS (
  SELECT CAST(year(bestsellers_date) AS INTEGER) AS year,
         CASE WHEN lower(author) LIKE '% and %' THEN 'Co-Authored' ELSE 'Single-Authored' END
           AS author_type,
         rank, weeks_on_list
  FROM entries)
"""

AUTHORSHIP_PIVOT_SQL = _AUTHOR_CTE + """
SELECT year,
       avg(rank) FILTER (WHERE author_type = 'Co-Authored') AS co_rank,
       avg(rank) FILTER (WHERE author_type = 'Single-Authored') AS single_rank,
       avg(weeks_on_list) FILTER (WHERE author_type = 'Co-Authored') AS co_weeks,
       avg(weeks_on_list) FILTER (WHERE author_type = 'Single-Authored') AS single_weeks
FROM a WHERE year IS NOT NULL GROUP BY year
"""

AUTHORSHIP_BY_YEAR_SQL = _AUTHOR_CTE + """,
y AS (SELECT year, unnest(['Co-Authored', 'Single-Authored']) AS author_type
      FROM (SELECT DISTINCT year FROM a WHERE year BETWEEN 2015 AND 2025)),
m AS (SELECT year, author_type, avg(rank) AS average_rank,
             avg(weeks_on_list) AS average_weeks_on_list
      FROM a WHERE year BETWEEN 2015 AND 2025 GROUP BY year, author_type)
SELECT y.year, y.author_type, m.average_rank, m.average_weeks_on_list
FROM y LEFT JOIN m ON m.year = y.year AND m.author_type = y.author_type
"""

AUTHORSHIP_OVERALL_SQL = _AUTHOR_CTE + """
SELECT author_type, avg(rank) AS avg_rank, avg(weeks_on_list) AS avg_weeks_on_list,
       count(*) AS entries
FROM a GROUP BY author_type
"""

# Weeks of runs that begin with a debut, and whether the run ended before the list's last stored week.
_NEW_RUNS_CTE = _WEEKS_CTE + """,
r AS (SELECT * FROM entries WHERE primary_isbn13 IS NOT NULL AND list_name IS NOT NULL
        AND bestsellers_date IS NOT NULL),
wk AS (SELECT list_name, bestsellers_date,
              row_number() OVER (PARTITION BY list_name ORDER BY bestsellers_date) AS week_no,
              max(bestsellers_date) OVER (PARTITION BY list_name) AS last_week
       FROM (SELECT DISTINCT list_name, bestsellers_date FROM r)),
k AS (SELECT primary_isbn13, list_name, bestsellers_date, min(rank) AS best_rank,
             bool_or(coalesce(rank_last_week, 0) = 0) AS debut
      FROM r GROUP BY primary_isbn13, list_name, bestsellers_date),
i AS (SELECT k.*, wk.week_no, wk.last_week, wk.week_no - row_number() OVER (
                    PARTITION BY primary_isbn13, k.list_name ORDER BY wk.week_no) AS island
      FROM k JOIN wk USING (list_name, bestsellers_date)),
runs AS (SELECT primary_isbn13, list_name, island, min(bestsellers_date) AS start, min(week_no) AS first_no,
                count(*) AS run_weeks, arg_min(debut, week_no) AS new, max(bestsellers_date) < max(last_week) AS ended
         FROM i GROUP BY primary_isbn13, list_name, island),
lab AS (SELECT runs.*, w.competition_level FROM runs
        JOIN w ON w.list_name = runs.list_name AND w.bestsellers_date = runs.start WHERE new)
"""

DEBUT_RUN_LENGTH_BY_COMPETITION_SQL = _NEW_RUNS_CTE + """
SELECT competition_level, count(*) AS runs, avg(run_weeks) AS avg_run_weeks,
       median(CAST(run_weeks AS DOUBLE)) AS median_run_weeks
FROM lab WHERE ended GROUP BY competition_level
"""

DEBUT_RANK_TRAJECTORY_SQL = _NEW_RUNS_CTE + """
SELECT competition_level, CAST(week_no - first_no + 1 AS INTEGER) AS run_week, count(*) AS runs,
       avg(best_rank) AS avg_rank
FROM lab JOIN i USING (primary_isbn13, list_name, island) GROUP BY ALL
"""


def chart_survival(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Do crowded debut weeks shorten a book's life on the list?"""
    return survival.chart_survival(Tables(spark, tables_dir).entries.select(*COLS, "primary_isbn13"), threshold)


# The chance of still being listed after n weeks, by following every run week by week.
CHART_SURVIVAL_SQL = """
WITH w AS (
  SELECT list_name, bestsellers_date AS d,
         CASE WHEN count(*) FILTER (coalesce(rank_last_week, 0) = 0) >= 5 THEN 'Crowded' ELSE 'Quiet' END AS competition_level
  FROM entries WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL GROUP BY ALL),
b AS (SELECT list_name, primary_isbn13 AS book, bestsellers_date AS d, bool_or(coalesce(rank_last_week, 0) = 0) AS debut
      FROM entries WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL AND primary_isbn13 IS NOT NULL GROUP BY ALL),
walk AS (
  WITH RECURSIVE r(list_name, book, d, level, week) AS (
    SELECT b.list_name, b.book, b.d, w.competition_level, 1 FROM b JOIN w USING (list_name, d)
    WHERE b.debut AND NOT EXISTS (FROM b p WHERE p.list_name = b.list_name AND p.book = b.book AND p.d = b.d - 7)
    UNION ALL
    SELECT b.list_name, b.book, b.d, r.level, r.week + 1
    FROM r JOIN b ON b.list_name = r.list_name AND b.book = r.book AND b.d = r.d + 7)
  SELECT * FROM r),
t AS (
  SELECT level AS competition_level, week, count(*) AS at_risk, count(*) FILTER (n.book IS NULL) AS left_list
  FROM walk LEFT JOIN b n ON n.list_name = walk.list_name AND n.book = walk.book AND n.d = walk.d + 7
  WHERE (walk.list_name, walk.d + 7) IN (SELECT (list_name, d) FROM b) GROUP BY ALL),
k AS (SELECT week, sum(at_risk) AS n, sum(left_list) AS gone,
             coalesce(sum(at_risk) FILTER (competition_level = 'Crowded'), 0) AS a,
             coalesce(sum(left_list) FILTER (competition_level = 'Crowded'), 0) AS gone_a
      FROM t GROUP BY week),
x AS (SELECT sum(gone_a - gone * a / n) AS more,
             sum(CASE WHEN n > 1 THEN gone * (a / n) * (1 - a / n) * (n - gone) / (n - 1) ELSE 0 END) AS variance FROM k)
SELECT competition_level, CAST(week AS INTEGER) AS week, at_risk, left_list,
       product(1 - left_list / at_risk) OVER (PARTITION BY competition_level ORDER BY week) AS survival,
       (SELECT CASE WHEN variance > 0 THEN more * more / variance END FROM x) AS log_rank
FROM t
"""
