"""History lookup and profile jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.operators import details
from listwise.operators import history as ops
from listwise.schema import ENTRY_COLUMNS
from listwise.sources.snapshot import typed_snapshot
from listwise.sources.tables import Tables

# List looked up when none is named: one of the four lists the backfills track.
DEFAULT_LIST = "hardcover-fiction"


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).entries


def count_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.count_entries(_entries(spark, tables_dir))


def distinct_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.distinct_lists(_entries(spark, tables_dir))


def entries_per_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.entries_per_list(_entries(spark, tables_dir))


def entries_by_list(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    return ops.entries_by_list(_entries(spark, tables_dir), list_name)


def entries_by_date(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    return ops.entries_by_date(_entries(spark, tables_dir), date)


def book_history(spark: SparkSession, tables_dir: str, isbn13: str | None = None) -> DataFrame:
    return ops.book_history(_entries(spark, tables_dir), isbn13)


def entries_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.entries_newest_first(_entries(spark, tables_dir))


def longest_running_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.longest_running_entries(_entries(spark, tables_dir))


def preview_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.preview_entries(_entries(spark, tables_dir).select(*ENTRY_COLUMNS))


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dataset_profile(_entries(spark, tables_dir))


COUNT_ENTRIES_SQL = "SELECT count(*) AS entries FROM entries"

DISTINCT_LISTS_SQL = "SELECT DISTINCT list_name FROM entries WHERE list_name IS NOT NULL"

ENTRIES_PER_LIST_SQL = """
SELECT list_name, count(*) AS entries FROM entries WHERE list_name IS NOT NULL GROUP BY list_name
"""

ENTRIES_BY_LIST_SQL = """
SELECT ingest_seq, bestsellers_date, rank, title, author, primary_isbn13
FROM entries WHERE list_name = 'hardcover-fiction'
"""

ENTRIES_BY_DATE_SQL = """
SELECT ingest_seq, list_name, rank, title, author, publisher
FROM entries WHERE bestsellers_date = (SELECT max(bestsellers_date) FROM entries)
"""

BOOK_HISTORY_SQL = """
WITH b AS (SELECT primary_isbn13 FROM entries WHERE primary_isbn13 IS NOT NULL
           GROUP BY primary_isbn13 ORDER BY count(*) DESC, primary_isbn13 LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY bestsellers_date ASC NULLS LAST, ingest_seq) AS INTEGER)
         AS position,
       ingest_seq, list_name, bestsellers_date, rank, rank_last_week, weeks_on_list
FROM entries WHERE primary_isbn13 = (SELECT primary_isbn13 FROM b)
"""

ENTRIES_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY bestsellers_date DESC NULLS LAST, ingest_seq) AS position,
       ingest_seq, list_name, bestsellers_date, rank, title
FROM entries
"""

LONGEST_RUNNING_ENTRIES_SQL = """
SELECT row_number() OVER (ORDER BY weeks_on_list DESC NULLS LAST, ingest_seq) AS position,
       ingest_seq, title, author, weeks_on_list, list_name, rank
FROM entries
"""

PREVIEW_ENTRIES_SQL = """
SELECT ingest_seq, list_name, bestsellers_date, published_date, rank, rank_last_week, weeks_on_list, title, author,
       publisher, description, price, primary_isbn10, primary_isbn13, amazon_product_url, fetched_at
FROM entries ORDER BY ingest_seq LIMIT 5
"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       count(DISTINCT bestsellers_date) AS distinct_weeks,
       min(bestsellers_date) AS first_week, max(bestsellers_date) AS last_week,
       count(DISTINCT publisher) AS distinct_publishers,
       count(*) FILTER (WHERE rank <= 5) AS top5_rows,
       count(DISTINCT publisher) FILTER (WHERE rank <= 5) AS top5_publishers,
       count(DISTINCT list_name) AS distinct_lists
FROM entries
"""


def duplicate_entry_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_entry_keys(_entries(spark, tables_dir))


def missing_list_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.missing_list_weeks(_entries(spark, tables_dir))


def book_list_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.book_list_runs(_entries(spark, tables_dir))


DUPLICATE_ENTRY_KEYS_SQL = """
SELECT list_name, bestsellers_date, primary_isbn13, count(*) AS copies,
       count(DISTINCT rank) AS distinct_ranks, min(ingest_seq) AS first_seq,
       max(ingest_seq) AS last_seq
FROM entries GROUP BY list_name, bestsellers_date, primary_isbn13 HAVING count(*) > 1
"""

MISSING_LIST_WEEKS_SQL = """
WITH w AS (SELECT DISTINCT list_name, bestsellers_date FROM entries
           WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL),
s AS (SELECT list_name, min(bestsellers_date) AS f, max(bestsellers_date) AS l FROM w
      GROUP BY list_name),
c AS (SELECT list_name, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE)
             AS bestsellers_date
      FROM s)
SELECT c.list_name, c.bestsellers_date AS missing_week FROM c
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.list_name = c.list_name
                  AND w.bestsellers_date = c.bestsellers_date)
"""

BOOK_LIST_RUNS_SQL = """
WITH r AS (SELECT * FROM entries WHERE primary_isbn13 IS NOT NULL AND list_name IS NOT NULL
             AND bestsellers_date IS NOT NULL),
wk AS (SELECT list_name, bestsellers_date,
              row_number() OVER (PARTITION BY list_name ORDER BY bestsellers_date) AS week_no
       FROM (SELECT DISTINCT list_name, bestsellers_date FROM r)),
k AS (SELECT primary_isbn13, list_name, bestsellers_date, min(rank) AS best_rank
      FROM r GROUP BY primary_isbn13, list_name, bestsellers_date),
i AS (SELECT k.*, wk.week_no - row_number() OVER (PARTITION BY primary_isbn13, k.list_name
                                                    ORDER BY wk.week_no) AS island
      FROM k JOIN wk USING (list_name, bestsellers_date))
SELECT primary_isbn13, list_name, min(bestsellers_date) AS run_start,
       max(bestsellers_date) AS run_end, count(*) AS run_weeks, min(best_rank) AS best_rank
FROM i GROUP BY primary_isbn13, list_name, island
"""


def publisher_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.publisher_name_variants(_entries(spark, tables_dir))


def title_variants_per_isbn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.title_variants_per_isbn(_entries(spark, tables_dir))


PUBLISHER_NAME_VARIANTS_SQL = """
WITH k AS (SELECT publisher,
                  trim(regexp_replace(lower(trim(publisher)), '[,]?\\s+inc\\.?$', '')) AS publisher_key
           FROM entries WHERE publisher IS NOT NULL),
g AS (SELECT publisher_key, list_sort(list_distinct(list(publisher))) AS sp, count(*) AS entries
      FROM k GROUP BY publisher_key)
SELECT publisher_key, CAST(len(sp) AS INTEGER) AS variants, array_to_string(sp, ' | ') AS spellings,
       entries
FROM g WHERE len(sp) > 1
"""

TITLE_VARIANTS_PER_ISBN_SQL = """
WITH g AS (SELECT primary_isbn13, list_sort(list_distinct(list(title))) AS t,
                  min(bestsellers_date) AS first_week, max(bestsellers_date) AS last_week
           FROM entries WHERE primary_isbn13 IS NOT NULL AND title IS NOT NULL
           GROUP BY primary_isbn13)
SELECT primary_isbn13, CAST(len(t) AS INTEGER) AS variants, array_to_string(t, ' | ') AS titles,
       first_week, last_week
FROM g WHERE len(t) > 1
"""


def list_week_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.list_week_coverage(_entries(spark, tables_dir))


LIST_WEEK_COVERAGE_SQL = """
WITH w AS (SELECT DISTINCT list_name, bestsellers_date FROM entries
           WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL),
s AS (SELECT list_name, min(bestsellers_date) AS f, max(bestsellers_date) AS l FROM w
      GROUP BY list_name),
c AS (SELECT list_name, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE)
             AS bestsellers_date
      FROM s)
SELECT c.list_name, CAST(year(c.bestsellers_date) AS INTEGER) AS year,
       count(*) AS weeks_expected, count(w.list_name) AS weeks_stored,
       count(*) - count(w.list_name) AS weeks_missing
FROM c LEFT JOIN w ON w.list_name = c.list_name AND w.bestsellers_date = c.bestsellers_date
GROUP BY c.list_name, year(c.bestsellers_date)
"""


def list_depth_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.list_depth_changes(_entries(spark, tables_dir))


LIST_DEPTH_CHANGES_SQL = """
WITH d AS (SELECT list_name, bestsellers_date, max(rank) AS depth FROM entries
           WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL
           GROUP BY list_name, bestsellers_date),
l AS (SELECT *, lag(depth) OVER (PARTITION BY list_name ORDER BY bestsellers_date)
                  AS previous_depth FROM d)
SELECT * FROM l WHERE previous_depth IS NOT NULL AND depth IS DISTINCT FROM previous_depth
"""


def list_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.list_turnover(_entries(spark, tables_dir))


LIST_TURNOVER_SQL = """
WITH b AS (SELECT list_name, bestsellers_date, primary_isbn13, min(rank) AS rank FROM entries
           WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL AND primary_isbn13 IS NOT NULL GROUP BY ALL),
w AS (SELECT list_name, bestsellers_date, count(*) AS books FROM b GROUP BY ALL),
s AS (SELECT n.list_name, n.bestsellers_date, count(*) AS stayed, avg(abs(n.rank - o.rank)) AS avg_move
      FROM b n JOIN b o ON o.list_name = n.list_name AND o.primary_isbn13 = n.primary_isbn13
                       AND o.bestsellers_date + 7 = n.bestsellers_date GROUP BY ALL)
SELECT w.list_name, w.bestsellers_date, w.books - coalesce(stayed, 0) AS entered, coalesce(stayed, 0) AS stayed,
       p.books - coalesce(stayed, 0) AS left_list, avg_move
FROM w JOIN w p ON p.list_name = w.list_name AND p.bestsellers_date + 7 = w.bestsellers_date
LEFT JOIN s ON s.list_name = w.list_name AND s.bestsellers_date = w.bestsellers_date
"""


def book_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.book_performance(_entries(spark, tables_dir))


BOOK_PERFORMANCE_SQL = """
WITH e AS (SELECT *, row_number() OVER (ORDER BY bestsellers_date DESC NULLS LAST, ingest_seq) AS age FROM entries)
SELECT primary_isbn13, arg_min(title, age) AS title, arg_min(author, age) AS author, arg_min(publisher, age) AS publisher,
       min(bestsellers_date) AS first_week, max(bestsellers_date) AS last_week,
       count(DISTINCT bestsellers_date) AS weeks_charted,
       count(DISTINCT bestsellers_date) FILTER (rank = 1) AS weeks_at_one,
       min(rank) AS peak_rank, max(weeks_on_list) AS longest_stay, count(DISTINCT list_name) AS lists
FROM e WHERE primary_isbn13 IS NOT NULL GROUP BY primary_isbn13
"""


def cross_list_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books on several lists in one week, over the main history and that of the format lists."""
    tables = Tables(spark, tables_dir)
    columns = ["list_name", "bestsellers_date", "primary_isbn13", "rank"]
    return ops.cross_list_books(tables.entries.select(*columns).unionByName(tables.format_entries.select(*columns)))


CROSS_LIST_BOOKS_SQL = """
WITH a AS (SELECT list_name, bestsellers_date, primary_isbn13, rank FROM entries
           UNION ALL SELECT list_name, bestsellers_date, primary_isbn13, rank FROM format_entries),
b AS (SELECT list_name, bestsellers_date, primary_isbn13, min(rank) AS rank FROM a
      WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL AND primary_isbn13 IS NOT NULL GROUP BY ALL)
SELECT b.list_name, b.bestsellers_date, b.primary_isbn13, b.rank, list(o.list_name ORDER BY o.list_name) AS other_lists
FROM b JOIN b o ON o.bestsellers_date = b.bestsellers_date AND o.primary_isbn13 = b.primary_isbn13
               AND o.list_name <> b.list_name
GROUP BY ALL
"""


def release_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.release_timing(Tables(spark, tables_dir).format_entries)


RELEASE_TIMING_SQL = """
WITH b AS (SELECT arg_min(book_published_date, ingest_seq) FILTER (book_published_date IS NOT NULL) AS release,
                  min(rank) AS peak, count(DISTINCT bestsellers_date) AS weeks, min(bestsellers_date) AS first_week
           FROM format_entries WHERE primary_isbn13 IS NOT NULL GROUP BY primary_isbn13)
SELECT CAST(month(release) AS INTEGER) AS release_month, CAST(month(release) >= 10 AS INTEGER) AS holiday_release,
       count(*) AS books, avg(peak) AS avg_peak_rank, avg(weeks) AS avg_weeks_charted,
       median(CAST(first_week - release AS DOUBLE)) AS median_days_to_chart
FROM b WHERE release IS NOT NULL GROUP BY month(release)
"""


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return ops.snapshot_changes(tables.entries, typed_snapshot(tables.entry_snapshots))


def details_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every appearance with the book's details as known in its week."""
    return details.details_as_of(_entries(spark, tables_dir))


def source_claims_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose own counts the stored history contradicts."""
    return details.source_claims_check(_entries(spark, tables_dir))


# Each detail looked up on its own among all rows of the book up to the entry's week.
DETAILS_AS_OF_SQL = """
WITH e AS (SELECT * FROM entries WHERE primary_isbn13 IS NOT NULL AND bestsellers_date IS NOT NULL),
k AS (SELECT DISTINCT primary_isbn13, bestsellers_date FROM e),
v AS (SELECT k.*, """ + ", ".join(
    f"arg_min(p.{c}, (-epoch(p.bestsellers_date), p.ingest_seq)) FILTER (trim(p.{c}, ' ') <> '') AS {c}"
    for c in details.DETAILS) + """
      FROM k JOIN e p ON p.primary_isbn13 = k.primary_isbn13 AND p.bestsellers_date <= k.bestsellers_date
      GROUP BY k.primary_isbn13, k.bestsellers_date)
SELECT e.ingest_seq, e.primary_isbn13, e.bestsellers_date, v.title, v.author, v.publisher, v.description
FROM e JOIN v USING (primary_isbn13, bestsellers_date)
"""

SOURCE_CLAIMS_CHECK_SQL = """
WITH e AS (SELECT * FROM entries
           WHERE list_name IS NOT NULL AND primary_isbn13 IS NOT NULL AND bestsellers_date IS NOT NULL),
r AS (SELECT e.ingest_seq, e.rank_last_week AS stated, count(p.ingest_seq) AS there, min(p.rank) AS stored,
             coalesce(bool_or(p.rank = e.rank_last_week), false) AS matched
      FROM e LEFT JOIN e p ON p.list_name = e.list_name AND p.primary_isbn13 = e.primary_isbn13
                          AND p.bestsellers_date = e.bestsellers_date - 7
      WHERE e.rank_last_week IS NOT NULL AND (e.list_name, e.bestsellers_date - 7) IN (SELECT (list_name, bestsellers_date) FROM e)
      GROUP BY ALL),
w AS (SELECT e.ingest_seq, e.weeks_on_list AS stated, e.bestsellers_date - max(p.bestsellers_date) AS days,
             max((p.bestsellers_date, p.weeks_on_list))[2] AS stored
      FROM e JOIN e p ON p.list_name = e.list_name AND p.primary_isbn13 = e.primary_isbn13
                     AND p.bestsellers_date < e.bestsellers_date AND p.weeks_on_list IS NOT NULL
      WHERE e.weeks_on_list IS NOT NULL GROUP BY e.ingest_seq, e.weeks_on_list, e.bestsellers_date)
SELECT ingest_seq, 'rank_last_week' AS claim, stated, coalesce(stored, 0) AS stored FROM r
WHERE CASE WHEN there = 0 THEN stated <> 0 ELSE stored IS NOT NULL AND NOT matched END
UNION ALL
SELECT ingest_seq, 'weeks_on_list', stated, stored FROM w WHERE stated - stored < 1 OR stated - stored > days / 7
"""
