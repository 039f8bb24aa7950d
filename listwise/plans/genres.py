"""Genre and sentiment jobs over a data folder, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.operators import search
from listwise.operators import sentiment as ops
from listwise.sources.tables import Tables

COLS = ["ingest_seq", "list_name", "weeks_on_list", "title", "description"]


def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.entries.select(*COLS), t.list_genres, t.sentiment_lexicon


def entries_with_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, g, _ = _inputs(spark, tables_dir)
    return ops.entries_with_genre(e, g)


def sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, lex = _inputs(spark, tables_dir)
    return ops.score_texts(e, lex).drop("k1", "k2")


def sentiment_genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sentiment_genre_summary(*_inputs(spark, tables_dir))


def genre_weeks_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, g, _ = _inputs(spark, tables_dir)
    return ops.genre_weeks_summary(e, g)


def sentiment_by_weeks_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, _, lex = _inputs(spark, tables_dir)
    return ops.sentiment_by_weeks_bin(e, lex)


def sentiment_longevity_regression(spark: SparkSession, tables_dir: str,
                                   sample_n: int | None = None, seed: int = 42) -> DataFrame:
    return ops.sentiment_longevity_regression(*_inputs(spark, tables_dir), sample_n, seed)


def sample_per_genre(spark: SparkSession, tables_dir: str, n: int = 300, seed: int = 42) -> DataFrame:
    e, g, _ = _inputs(spark, tables_dir)
    return ops.sample_per_genre(e, g, n, seed)


def weeks_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    e, g, _ = _inputs(spark, tables_dir)
    return ops.weeks_density(e, g)


_GENRE_CTE = """
WITH eg AS (
  SELECT e.*, CASE WHEN g.genre IN ('Fiction', 'Nonfiction') THEN g.genre END AS genre
  FROM entries e LEFT JOIN list_genres g ON e.list_name = g.list_name)
"""

ENTRIES_WITH_GENRE_SQL = _GENRE_CTE + """
SELECT ingest_seq, list_name, genre,
       CAST(CASE genre WHEN 'Fiction' THEN 1 WHEN 'Nonfiction' THEN 2 END AS INTEGER) AS genre_order
FROM eg
"""

# Distinct descriptions scored token by token; mirrors listwise.operators.sentiment.
_SCORES_CTE = """
WITH d AS (SELECT DISTINCT description FROM entries WHERE description IS NOT NULL),
t AS (SELECT description,
             unnest(regexp_extract_all(lower(description), '[a-z'']+')) AS tok,
             unnest(generate_series(1, len(regexp_extract_all(lower(description), '[a-z'']+'))))
               AS pos
      FROM d),
m AS (SELECT t.description, t.pos, l.polarity AS pol, l.subjectivity AS subj,
             l.intensity AS inten, l.word IS NOT NULL AS is_lex,
             (t.tok IN ('not', 'no', 'never') OR t.tok LIKE '%n''t') AS is_neg
      FROM t LEFT JOIN sentiment_lexicon l ON l.word = t.tok),
w AS (SELECT *,
             coalesce(lead(is_lex) OVER win, false) AS next_lex,
             coalesce(lag(is_lex) OVER win, false) AS prev_lex,
             lag(inten) OVER win AS prev_inten,
             coalesce(lag(is_neg, 1) OVER win, false) AS neg1,
             coalesce(lag(is_neg, 2) OVER win, false) AS neg2
      FROM m WINDOW win AS (PARTITION BY description ORDER BY pos)),
s AS (SELECT description, is_lex, inten, next_lex, prev_inten, neg1, neg2, pol, subj,
             (is_lex AND prev_lex AND prev_inten <> 1) AS prev_mod
      FROM w),
v AS (SELECT description,
             greatest(least(pol * CASE WHEN prev_mod THEN prev_inten ELSE 1 END, 1), -1)
               * CASE WHEN (CASE WHEN prev_mod THEN neg2 ELSE neg1 END) THEN -0.5 ELSE 1 END AS p,
             greatest(least(subj * CASE WHEN prev_mod THEN prev_inten ELSE 1 END, 1), 0) AS s
      FROM s WHERE is_lex AND NOT (inten <> 1 AND next_lex)),
agg AS (SELECT description, sum(p) AS sum_p, sum(s) AS sum_s, count(*) AS n
        FROM v GROUP BY description),
scores AS (
  SELECT d.description,
         coalesce(CAST(agg.sum_p AS DOUBLE) / agg.n, 0.0) AS polarity,
         coalesce(CAST(agg.sum_s AS DOUBLE) / agg.n, 0.0) AS subjectivity,
         CASE WHEN agg.n IS NULL THEN 'Neutral'
              WHEN agg.sum_p > agg.n * 0.1 THEN 'Positive'
              WHEN agg.sum_p < agg.n * -0.1 THEN 'Negative' ELSE 'Neutral' END
           AS sentiment_category
  FROM d LEFT JOIN agg USING (description))
"""

SENTIMENT_SCORES_SQL = _SCORES_CTE + "SELECT * FROM scores"

SENTIMENT_GENRE_SUMMARY_SQL = _SCORES_CTE + """,
eg AS (
  SELECT e.title, e.description,
         CASE WHEN g.genre IN ('Fiction', 'Nonfiction') THEN g.genre END AS genre
  FROM entries e LEFT JOIN list_genres g ON e.list_name = g.list_name),
r AS (SELECT eg.genre, eg.title,
             coalesce(sc.polarity, 0.0) AS polarity, coalesce(sc.subjectivity, 0.0) AS subjectivity,
             coalesce(sc.sentiment_category, 'Neutral') AS cat
      FROM eg LEFT JOIN scores sc ON eg.description = sc.description
      WHERE eg.genre IS NOT NULL),
st AS (SELECT genre,
              round_even(avg(round_even(polarity * 1000, 0) / 1000) * 1000, 0) / 1000 AS avg_polarity,
              round_even(avg(round_even(subjectivity * 1000, 0) / 1000) * 1000, 0) / 1000
                AS avg_subjectivity,
              count(title) AS total_books,
              round_even(count(*) FILTER (WHERE cat = 'Positive') / count(*) * 100 * 10, 0) / 10
                AS positive_pct,
              round_even(count(*) FILTER (WHERE cat = 'Neutral') / count(*) * 100 * 10, 0) / 10
                AS neutral_pct,
              round_even(count(*) FILTER (WHERE cat = 'Negative') / count(*) * 100 * 10, 0) / 10
                AS negative_pct
       FROM r GROUP BY genre),
dom AS (SELECT * FROM (VALUES ('Fiction'), ('Nonfiction')) AS t(genre))
SELECT dom.genre, avg_polarity, avg_subjectivity, coalesce(total_books, 0) AS total_books,
       coalesce(positive_pct, 0.0) AS positive_pct, coalesce(neutral_pct, 0.0) AS neutral_pct,
       coalesce(negative_pct, 0.0) AS negative_pct
FROM dom LEFT JOIN st USING (genre)
"""

GENRE_WEEKS_SUMMARY_SQL = _GENRE_CTE + """
SELECT genre, avg(weeks_on_list) AS mean_weeks,
       median(CAST(weeks_on_list AS DOUBLE)) AS median_weeks, count(weeks_on_list) AS n
FROM eg WHERE genre IS NOT NULL AND weeks_on_list IS NOT NULL GROUP BY genre
"""

SENTIMENT_BY_WEEKS_BIN_SQL = _SCORES_CTE + """,
r AS (SELECT e.weeks_on_list AS w, coalesce(sc.sentiment_category, 'Neutral') AS cat
      FROM entries e LEFT JOIN scores sc ON e.description = sc.description)
SELECT CASE WHEN w >= 0 AND w < 5 THEN '0-5 weeks' WHEN w >= 5 AND w < 10 THEN '5-10 weeks'
            WHEN w >= 10 AND w < 15 THEN '10-15 weeks' WHEN w >= 15 AND w < 30 THEN '15-30 weeks'
            WHEN w >= 30 AND w < 50 THEN '30-50 weeks' WHEN w >= 50 AND w < 100 THEN '50-100 weeks'
            WHEN w >= 100 THEN '100+ weeks' ELSE 'Other' END AS weeks_bin,
       cat AS sentiment_category, count(*) AS entries
FROM r WHERE cat IN ('Positive', 'Negative') GROUP BY 1, 2
"""

WEEKS_DENSITY_SQL = _GENRE_CTE + """,
v AS (SELECT genre, CAST(weeks_on_list AS DOUBLE) AS v FROM eg
      WHERE genre IS NOT NULL AND weeks_on_list IS NOT NULL),
st AS (SELECT genre, count(*) AS n, stddev_samp(v) AS sd, max(v) AS vmax FROM v GROUP BY genre
       HAVING count(*) >= 2 AND stddev_samp(v) > 0),
gj AS (SELECT genre, vmax, sd, n, unnest(generate_series(0, 499)) AS j FROM st),
g AS (SELECT genre, CAST(j AS INTEGER) AS j, j * greatest(vmax + 10, 50.0) / 499 AS x,
             sd * pow(n, -0.2) AS h, n
      FROM gj)
SELECT g.genre, g.j, g.x,
       sum(exp(-((g.x - v.v) / g.h) * ((g.x - v.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi()))
         AS density
FROM g JOIN v ON g.genre = v.genre GROUP BY g.genre, g.j, g.x, g.n, g.h
"""


def description_search(spark: SparkSession, tables_dir: str, text: str = "detective investigates a murder in a coastal village",
                       k: int = 10) -> DataFrame:
    """The books whose description fits a search text best."""
    entries = Tables(spark, tables_dir).entries
    return search.description_search(entries.select("ingest_seq", "primary_isbn13", "title", "description"), text, k)


DESCRIPTION_SEARCH_SQL = r"""
WITH b AS (SELECT primary_isbn13, arg_min(struct_pack(t := title, d := description), ingest_seq) AS x
           FROM entries WHERE primary_isbn13 IS NOT NULL AND description IS NOT NULL GROUP BY ALL),
w AS (SELECT *, regexp_extract_all(lower(x.d), '[\p{L}\p{Nd}]+') AS words FROM b),
n AS (SELECT *, len(words) AS l, count(*) OVER () AS n, avg(len(words)) OVER () AS a FROM w WHERE len(words) > 0),
q AS (SELECT DISTINCT unnest(regexp_extract_all('detective investigates a murder in a coastal village', '[\p{L}\p{Nd}]+')) AS word),
f AS (SELECT n.*, q.word, len(list_filter(words, lambda v: v = q.word)) AS f FROM n, q WHERE list_contains(words, q.word)),
d AS (SELECT *, count(*) OVER (PARTITION BY word) AS d FROM f),
s AS (SELECT primary_isbn13, any_value(x) AS x,
             round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) AS score FROM d GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, primary_isbn13) AS INTEGER) AS position, primary_isbn13,
       x.t AS title, x.d AS description, score
FROM s WHERE score > 0 ORDER BY position LIMIT 10
"""
