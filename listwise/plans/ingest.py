"""Ingest jobs: landed responses and snapshots into the entry history.

Read-only jobs take (spark, tables_dir). Jobs that change the history also
take ``store_path``, the location of the entry table they write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.functions.columns import parse_date
from listwise.functions.frames import stringify_nested
from listwise.operators import publisher_figures
from listwise.operators.ingest import select_new_rows
from listwise.operators.relational import small_side_join
from listwise.schema import ENTRY_COLUMNS
from listwise.session import cut_lineage
from listwise.sources import responses as resp
from listwise.sources.snapshot import typed_snapshot
from listwise.sources.store import EntryStore
from listwise.sources.tables import Tables

# Lists the backfills track when none are named.
DEFAULT_LISTS = ["hardcover-fiction", "hardcover-nonfiction", "trade-fiction-paperback",
                 "paperback-nonfiction"]
WEEKLY_START, WEEKLY_END = "2010-01-02", "2025-10-13"
MONTHLY_START, MONTHLY_END = "2019-01-06", "2025-11-01"


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def request_calendar(spark: SparkSession, lists, start, end, step: str) -> DataFrame:
    """(list_idx, list_name, request_date) for each list and each date start, start+step, ... <= end.

    No weekday snapping; a start after the end gives no dates.
    """
    s, e = _date(start), _date(end)
    base = spark.createDataFrame([(i, name) for i, name in enumerate(lists)],
                                 "list_idx int, list_name string")
    if s > e:
        return base.select("list_idx", "list_name", F.lit(None).cast("date").alias("request_date")).limit(0)
    dates = F.sequence(F.lit(s), F.lit(e), F.expr(f"INTERVAL {step}"))
    return base.select("list_idx", "list_name", F.explode(dates).alias("request_date"))


def pair_responses(calendar: DataFrame, responses: DataFrame) -> DataFrame:
    """Per calendar (list, date) with a valid response, the lowest response_id and its book count."""
    valid = resp.valid_responses(responses).select(
        F.col("requested_list").alias("list_name"),
        parse_date("requested_date").alias("request_date"),
        "response_id", resp.book_count().alias("books"))
    joined = small_side_join(valid, calendar, on=["list_name", "request_date"], how="inner")
    return joined.groupBy("list_idx", "list_name", "request_date").agg(
        F.min(F.struct("response_id", "books")).alias("r")
    ).select("list_idx", "list_name", "request_date", "r.response_id", "r.books")


# -- read-only jobs -------------------------------------------------------------

def flatten_list_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resp.flatten_list_responses(Tables(spark, tables_dir).list_responses)


def current_list_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resp.current_list_responses(Tables(spark, tables_dir).list_responses)


def list_response_on_date(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LISTS[0], date=None) -> DataFrame:
    """One list as it was answered for a date, or the current one."""
    return resp.list_response_for_date(Tables(spark, tables_dir).list_responses, list_name, date)


def overview_on_date(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """The directory of all lists as it was answered for a date, or the current one."""
    return resp.overview_for_date(Tables(spark, tables_dir).overview_responses, date).drop("requested_date")


def list_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resp.list_catalog(Tables(spark, tables_dir).overview_responses)


def read_entries_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_snapshot(Tables(spark, tables_dir).entry_snapshots)


def new_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    new = select_new_rows(resp.flatten_list_responses(t.list_responses), t.entries)
    return new.select("response_id", "position", "list_name", "bestsellers_date",
                      "primary_isbn13", "rank", "title")


def backfill_coverage(spark: SparkSession, tables_dir: str, lists=None, start=WEEKLY_START,
                      end=WEEKLY_END, step: str = "7 DAYS") -> DataFrame:
    """Per list: calendar dates tried, dates with a valid response, rows they would add.

    Lists are taken in the given order and dates in calendar order; a key
    added by an earlier (list, date) is not added again later.
    """
    t = Tables(spark, tables_dir)
    lists = list(lists or DEFAULT_LISTS)
    cal = request_calendar(spark, lists, start, end, step)
    pairs = pair_responses(cal, t.list_responses)
    chosen = pairs.select("response_id", "list_idx", "request_date")
    candidates = (
        resp.flatten_list_responses(t.list_responses)
        .join(chosen, "response_id", "inner")
        .withColumn("__order", F.struct("list_idx", "request_date"))
    )
    added = (
        select_new_rows(candidates, t.entries, "__order")
        .groupBy("list_idx").agg(F.count(F.lit(1)).alias("books_added"))
    )
    tried = cal.groupBy("list_idx").agg(F.count(F.lit(1)).alias("weeks_tried"))
    found = pairs.groupBy("list_idx").agg(F.count(F.lit(1)).alias("weeks_found"))
    names = spark.createDataFrame([(i, n) for i, n in enumerate(lists)],
                                  "list_idx int, list_name string")
    return (
        names.join(tried, "list_idx", "left").join(found, "list_idx", "left")
        .join(added, "list_idx", "left")
        .select("list_name",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("weeks_tried", "weeks_found", "books_added")])
    )


# -- jobs that write the history ---------------------------------------------------

def ingest_list_responses(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Append the new rows of the landed list responses to the store; one row: rows_added."""
    store = EntryStore(spark, store_path)
    _, added = store.ingest_responses(Tables(spark, tables_dir).list_responses)
    return spark.createDataFrame([(added,)], "rows_added bigint")


def quarantine_landed_values(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    """Set aside what ingesting the landed responses drops or blanks; returns the whole quarantine table.

    Faults that the table already holds are not stored again.
    """
    found = cut_lineage(resp.landed_faults(Tables(spark, tables_dir).list_responses))
    try:
        stored = spark.read.schema(found.schema).parquet(quarantine_path)
    except AnalysisException:  # no table yet
        stored = found.limit(0)
    same = [found[c].eqNullSafe(stored[c]) for c in ("response_id", "position", "field")]
    found.join(stored, same, "left_anti").write.mode("append").parquet(quarantine_path)
    return spark.read.schema(found.schema).parquet(quarantine_path)


def _backfill(spark, tables_dir, store_path, lists, start, end, step) -> DataFrame:
    t = Tables(spark, tables_dir)
    cal = request_calendar(spark, list(lists or DEFAULT_LISTS), start, end, step)
    # the pairs depend on the landed responses only, so the appends below do not change them
    pairs = pair_responses(cal, t.list_responses).select(
        "list_name", "request_date", "response_id", "books")
    chosen = t.list_responses.join(pairs.select("response_id"), "response_id", "left_semi")
    EntryStore(spark, store_path).ingest_responses(chosen)
    return pairs


def weekly_backfill(spark: SparkSession, tables_dir: str, store_path: str, lists=None,
                    start=WEEKLY_START, end=WEEKLY_END) -> DataFrame:
    """Pair each list with its response for every 7th day and append their new entries."""
    return _backfill(spark, tables_dir, store_path, lists, start, end, "7 DAYS")


def monthly_backfill(spark: SparkSession, tables_dir: str, store_path: str, lists=None,
                     start=MONTHLY_START, end=MONTHLY_END) -> DataFrame:
    """As weekly_backfill on a calendar one month apart (same day of month)."""
    return _backfill(spark, tables_dir, store_path, lists, start, end, "1 MONTH")


def reload_entries_from_snapshot(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Replace the history with the snapshot export; one row: rows_before, rows_after."""
    before, after = EntryStore(spark, store_path).reload(Tables(spark, tables_dir).entry_snapshots)
    return spark.createDataFrame([(before, after)], "rows_before bigint, rows_after bigint")


def remove_repeated_entries(spark: SparkSession, store_path: str) -> DataFrame:
    """Remove repeated rows from the history; one row for each removed one, with the row that stayed."""
    return EntryStore(spark, store_path).remove_repeats()


def clear_entries(spark: SparkSession, store_path: str) -> DataFrame:
    """Empty the history table, keeping its schema; one row: rows_removed."""
    removed = EntryStore(spark, store_path).clear()
    return spark.createDataFrame([(removed,)], "rows_removed bigint")


# -- reference SQL (DuckDB) ---------------------------------------------------------
# Text parsing as in listwise.functions.columns: digits-only integers, yyyy-MM-dd dates,
# numeric prices; anything else null.

def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END"


def _date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(trim({x}) AS DATE) END")


def _price(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(trim({x}) AS DECIMAL(10,2)) END")


_FLAT_CTE = f"""
WITH v AS (SELECT * FROM list_responses WHERE status = 'OK' AND results IS NOT NULL),
x AS (SELECT response_id,
             coalesce(nullif(requested_list, ''), results.list_name, '') AS list_name,
             results.bestsellers_date AS bd, results.published_date AS pd,
             unnest(results.books) AS b,
             unnest(generate_series(0, len(results.books) - 1)) AS position
      FROM v),
flat AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, list_name,
         {_date_sql('bd')} AS bestsellers_date, {_date_sql('pd')} AS published_date,
         {_int('b.rank')} AS rank, {_int('b.rank_last_week')} AS rank_last_week,
         {_int('b.weeks_on_list')} AS weeks_on_list,
         b.title AS title, b.author AS author, b.publisher AS publisher,
         b.description AS description, {_price('b.price')} AS price,
         b.primary_isbn10 AS primary_isbn10, b.primary_isbn13 AS primary_isbn13,
         b.amazon_product_url AS amazon_product_url
  FROM x)
"""

FLATTEN_LIST_RESPONSES_SQL = _FLAT_CTE + "SELECT * FROM flat"

_NEW_CTE = _FLAT_CTE + """,
unseen AS (
  SELECT f.* FROM flat f
  WHERE NOT EXISTS (SELECT 1 FROM entries e
                    WHERE e.list_name IS NOT DISTINCT FROM f.list_name
                      AND e.bestsellers_date IS NOT DISTINCT FROM f.bestsellers_date
                      AND e.primary_isbn13 IS NOT DISTINCT FROM f.primary_isbn13)),
firsts AS (
  SELECT *, min(response_id) OVER (PARTITION BY list_name, bestsellers_date, primary_isbn13)
              AS first_id
  FROM unseen)
"""

NEW_ENTRIES_SQL = _NEW_CTE + """
SELECT response_id, position, list_name, bestsellers_date, primary_isbn13, rank, title
FROM firsts WHERE response_id = first_id
"""

INGEST_LIST_RESPONSES_SQL = _NEW_CTE + """
SELECT count(*) AS rows_added FROM firsts WHERE response_id = first_id
"""

_BOOK_TEXTS = {"rank": _int, "rank_last_week": _int, "weeks_on_list": _int, "price": _price}

QUARANTINE_LANDED_VALUES_SQL = f"""
WITH v AS (SELECT * FROM list_responses WHERE status = 'OK' AND results IS NOT NULL),
b AS (SELECT response_id, unnest(results.books) AS b,
             CAST(unnest(generate_series(0, len(results.books) - 1)) AS INTEGER) AS position FROM v)
SELECT response_id, CAST(NULL AS INTEGER) AS position, 'status' AS field, status AS value
FROM list_responses WHERE status IS DISTINCT FROM 'OK'
UNION ALL SELECT response_id, NULL, 'results', NULL FROM list_responses WHERE status = 'OK' AND results IS NULL
UNION ALL SELECT response_id, NULL, 'books', NULL FROM v WHERE coalesce(len(results.books), 0) = 0
""" + "".join(
    f"UNION ALL SELECT response_id, NULL, '{c}', results.{c} FROM v WHERE results.{c} IS NOT NULL AND {_date_sql(f'results.{c}')} IS NULL\n"
    for c in ("bestsellers_date", "published_date")) + "".join(
    f"UNION ALL SELECT response_id, position, '{c}', b.{c} FROM b WHERE b.{c} IS NOT NULL AND {parsed(f'b.{c}')} IS NULL\n"
    for c, parsed in _BOOK_TEXTS.items())

CURRENT_LIST_RESPONSES_SQL = f"""
WITH v AS (SELECT *, {_date_sql('requested_date')} AS request_date FROM list_responses
           WHERE status = 'OK' AND results IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY requested_list
                                   ORDER BY request_date DESC NULLS LAST, response_id) AS rn
      FROM v)
SELECT requested_list AS list_name, request_date, response_id,
       results.list_name AS results_list_name,
       {_date_sql('results.bestsellers_date')} AS bestsellers_date,
       {_date_sql('results.published_date')} AS published_date,
       CAST(coalesce(len(results.books), 0) AS INTEGER) AS books
FROM r WHERE rn = 1
"""

LIST_CATALOG_SQL = f"""
WITH v AS (SELECT *, {_date_sql('requested_date')} AS d FROM overview_responses
           WHERE status = 'OK' AND results IS NOT NULL),
n AS (SELECT * FROM v WHERE d = (SELECT max(d) FROM v)),
l AS (SELECT response_id, unnest(results.lists) AS l,
             unnest(generate_series(0, len(results.lists) - 1)) AS pos FROM n),
r AS (SELECT l.list_name_encoded AS list_name_encoded, l.list_name AS list_name,
             row_number() OVER (PARTITION BY l.list_name_encoded ORDER BY response_id, pos) AS rn
      FROM l WHERE l.list_name_encoded IS NOT NULL)
SELECT list_name_encoded, list_name FROM r WHERE rn = 1
"""

READ_ENTRIES_SNAPSHOT_SQL = f"""
SELECT list_name, {_date_sql('bestsellers_date')} AS bestsellers_date,
       {_date_sql('published_date')} AS published_date, {_int('rank')} AS rank,
       {_int('rank_last_week')} AS rank_last_week, {_int('weeks_on_list')} AS weeks_on_list,
       title, author, publisher, description, {_price('price')} AS price,
       primary_isbn10, primary_isbn13, amazon_product_url,
       TRY_CAST(CASE WHEN starts_with(trim(fetched_at), '{{')
                     THEN json_extract_string(trim(fetched_at), '$."$date"')
                     ELSE trim(fetched_at) END AS TIMESTAMP) AS fetched_at
FROM entry_snapshots
"""


def _calendar_sql(start: str, end: str, step: str) -> str:
    lists = ", ".join(f"({i}, '{n}')" for i, n in enumerate(DEFAULT_LISTS))
    return f"""
WITH names AS (SELECT * FROM (VALUES {lists}) AS t(list_idx, list_name)),
cal AS (SELECT list_idx, list_name,
               CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL {step})) AS DATE)
                 AS request_date
        FROM names),
v AS (SELECT requested_list, {_date_sql('requested_date')} AS request_date, response_id,
             CAST(coalesce(len(results.books), 0) AS INTEGER) AS books
      FROM list_responses WHERE status = 'OK' AND results IS NOT NULL),
pairs AS (SELECT c.list_idx, c.list_name, c.request_date,
                 min(v.response_id) AS response_id,
                 arg_min(v.books, v.response_id) AS books
          FROM cal c JOIN v ON v.requested_list = c.list_name AND v.request_date = c.request_date
          GROUP BY c.list_idx, c.list_name, c.request_date)
"""


WEEKLY_BACKFILL_SQL = _calendar_sql(WEEKLY_START, WEEKLY_END, "7 DAY") + """
SELECT list_name, request_date, response_id, books FROM pairs
"""

MONTHLY_BACKFILL_SQL = _calendar_sql(MONTHLY_START, MONTHLY_END, "1 MONTH") + """
SELECT list_name, request_date, response_id, books FROM pairs
"""

BACKFILL_COVERAGE_SQL = _calendar_sql(WEEKLY_START, WEEKLY_END, "7 DAY") + "," + _FLAT_CTE.replace(
    "WITH v AS", "vv AS").replace("FROM v)", "FROM vv)") + """,
cand AS (SELECT f.*, p.list_idx, p.request_date FROM flat f JOIN pairs p USING (response_id)),
unseen AS (
  SELECT c.* FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM entries e
                    WHERE e.list_name IS NOT DISTINCT FROM c.list_name
                      AND e.bestsellers_date IS NOT DISTINCT FROM c.bestsellers_date
                      AND e.primary_isbn13 IS NOT DISTINCT FROM c.primary_isbn13)),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY list_name, bestsellers_date, primary_isbn13
                               ORDER BY list_idx, request_date) AS dr
  FROM unseen),
added AS (SELECT list_idx, count(*) AS books_added FROM ranked WHERE dr = 1 GROUP BY list_idx),
tried AS (SELECT list_idx, count(*) AS weeks_tried FROM cal GROUP BY list_idx),
found AS (SELECT list_idx, count(*) AS weeks_found FROM pairs GROUP BY list_idx)
SELECT names.list_name, coalesce(weeks_tried, 0) AS weeks_tried,
       coalesce(weeks_found, 0) AS weeks_found, coalesce(books_added, 0) AS books_added
FROM names LEFT JOIN tried USING (list_idx) LEFT JOIN found USING (list_idx)
     LEFT JOIN added USING (list_idx)
"""

RELOAD_ENTRIES_FROM_SNAPSHOT_SQL = """
SELECT (SELECT count(*) FROM entries) AS rows_before,
       (SELECT count(*) FROM entry_snapshots) AS rows_after
"""

CLEAR_ENTRIES_SQL = "SELECT count(*) AS rows_removed FROM entries"

LIST_RESPONSE_ON_DATE_SQL = _FLAT_CTE + f""",
one AS (SELECT response_id FROM v WHERE requested_list = '{DEFAULT_LISTS[0]}' AND {_date_sql('requested_date')} IS NOT NULL
        ORDER BY {_date_sql('requested_date')} DESC, response_id LIMIT 1)
SELECT response_id, position, bestsellers_date, published_date, rank, rank_last_week, weeks_on_list,
       title, author, publisher, primary_isbn13
FROM flat WHERE response_id IN (SELECT response_id FROM one)
"""

OVERVIEW_ON_DATE_SQL = f"""
WITH v AS (SELECT *, {_date_sql('requested_date')} AS asked FROM overview_responses WHERE results IS NOT NULL),
x AS (SELECT response_id, results, unnest(results.lists) AS l, unnest(generate_series(0, len(results.lists) - 1)) AS position
      FROM v WHERE asked = (SELECT max(asked) FROM v))
SELECT response_id, CAST(position AS INTEGER) AS position, l.list_name, l.display_name, l.list_name_encoded, l.updated,
       {_date_sql('results.bestsellers_date')} AS bestsellers_date, {_date_sql('results.published_date')} AS published_date
FROM x
"""

# The first row of each set of equal ones, and the others.
REMOVE_REPEATED_ENTRIES_SQL = f"""
WITH e AS (SELECT ingest_seq, min(ingest_seq) OVER (
             PARTITION BY {', '.join(c for c in ENTRY_COLUMNS if c not in ('ingest_seq', 'fetched_at'))}) AS kept_ingest_seq
           FROM entries)
SELECT * FROM e WHERE ingest_seq <> kept_ingest_seq
"""


def responses_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses for tools without nested columns: the results of each as one line of JSON, with nothing lost."""
    return stringify_nested(Tables(spark, tables_dir).list_responses)


def publisher_figures_incremental(spark: SparkSession, tables_dir: str, store_path: str, figures_path: str) -> DataFrame:
    """Append the landed responses to the history, and bring the stored publisher figures up to date with the new rows alone.

    The first run stores the figures of the history as it was before. A rerun appends and counts nothing.
    """
    store = EntryStore(spark, store_path)
    publisher_figures.update_publisher_figures(store.read(), figures_path)
    store.ingest_responses(Tables(spark, tables_dir).list_responses)
    publisher_figures.update_publisher_figures(store.read(), figures_path)
    return publisher_figures.read_publisher_figures(spark, figures_path)


# The same figures from all rows at once; the number of titles is exact here and estimated in the job.
PUBLISHER_FIGURES_INCREMENTAL_SQL = _NEW_CTE + """,
a AS (SELECT publisher, rank, weeks_on_list, title, 0 AS new FROM entries
      UNION ALL SELECT publisher, rank, weeks_on_list, title, 1 FROM firsts WHERE response_id = first_id)
SELECT publisher, count(*) AS appearances, count(*) FILTER (new = 1) AS new_appearances, avg(rank) AS avg_rank,
       stddev_samp(rank) AS rank_std, min(rank) AS best_rank, max(rank) AS worst_rank, avg(weeks_on_list) AS avg_weeks,
       max(weeks_on_list) AS max_weeks, count(DISTINCT title) AS approx_unique_books
FROM a WHERE rank <= 5 AND publisher IS NOT NULL GROUP BY publisher HAVING count(*) >= 5
"""


# Books that leave a list from one stored week to the next, from all responses at once.
LIST_DEPARTURES_SQL = _FLAT_CTE + """,
b AS (SELECT list_name, bestsellers_date AS week, primary_isbn13, rank, response_id,
             min(response_id) OVER (PARTITION BY list_name, bestsellers_date) AS first_id
      FROM flat WHERE bestsellers_date IS NOT NULL AND primary_isbn13 IS NOT NULL),
k AS (SELECT list_name, week, primary_isbn13, first_id, min(rank) AS last_rank FROM b WHERE response_id = first_id GROUP BY ALL),
w AS (SELECT DISTINCT list_name, week, first_id FROM k)
SELECT k.list_name, k.primary_isbn13, k.week AS last_week, k.last_rank, greatest(k.first_id, w.first_id) AS known_from
FROM k JOIN w ON w.list_name = k.list_name AND w.week = k.week + 7
WHERE NOT EXISTS (FROM k n WHERE n.list_name = k.list_name AND n.week = k.week + 7 AND n.primary_isbn13 = k.primary_isbn13)
"""
