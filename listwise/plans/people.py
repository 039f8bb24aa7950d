"""Jobs over a data folder that take authors as people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listwise.operators import communities, editions, names
from listwise.operators import people as ops
from listwise.sources.tables import Tables


def author_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each person performs as an author, alone and with others."""
    return ops.author_performance(Tables(spark, tables_dir).entries)


def coauthor_distance(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """The fewest joint books between one author and everyone connected to them."""
    return ops.coauthor_distance(Tables(spark, tables_dir).entries, start)


AUTHOR_PERFORMANCE_SQL = r"""
WITH named AS (
  SELECT primary_isbn13, rank, list_distinct(list_filter(
           list_transform(string_split(regexp_replace(regexp_replace(
             replace(' ' || regexp_replace(lower(author), '\s+', ' ', 'g') || ' ', ' ', '  '),
             ' (and|with|&) ', ',', 'g'), ' +', ' ', 'g'), ','), lambda p: trim(p)), lambda p: p <> '')) AS people
  FROM entries WHERE author IS NOT NULL),
p AS (SELECT unnest(people) AS author, people, len(people) > 1 AS joint, primary_isbn13, rank FROM named),
o AS (SELECT author, count(DISTINCT other) AS coauthors
      FROM (SELECT author, unnest(people) AS other FROM p) WHERE other <> author GROUP BY author)
SELECT author, count(DISTINCT primary_isbn13) AS books,
       count(DISTINCT primary_isbn13) FILTER (WHERE joint) AS joint_books,
       coalesce(any_value(coauthors), 0) AS coauthors, min(rank) AS best_rank,
       avg(rank) FILTER (WHERE NOT joint) AS solo_avg_rank, avg(rank) FILTER (WHERE joint) AS joint_avg_rank
FROM p LEFT JOIN o USING (author) GROUP BY author
"""


def book_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ISBNs of both stored histories are editions of one work."""
    tables, columns = Tables(spark, tables_dir), ["primary_isbn13", "title", "author"]
    return editions.book_editions(tables.entries.select(*columns).unionByName(tables.format_entries.select(*columns)))


# Links between all editions that share a title and a person, followed to the smallest ISBN-13.
BOOK_EDITIONS_SQL = r"""
WITH RECURSIVE a AS (SELECT primary_isbn13, title, author FROM entries UNION SELECT primary_isbn13, title, author FROM format_entries),
p AS (SELECT DISTINCT primary_isbn13 AS isbn, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS title,
             trim(unnest(string_split(regexp_replace(regexp_replace(
               replace(' ' || regexp_replace(lower(author), '\s+', ' ', 'g') || ' ', ' ', '  '),
               ' (and|with|&) ', ',', 'g'), ' +', ' ', 'g'), ','))) AS person
      FROM a WHERE primary_isbn13 IS NOT NULL),
l AS (SELECT DISTINCT x.isbn AS a, y.isbn AS b FROM p x JOIN p y USING (title, person)
      WHERE title <> '' AND person <> '' AND x.isbn <> y.isbn),
walk(isbn, near) AS (
  SELECT primary_isbn13, primary_isbn13 FROM a WHERE primary_isbn13 IS NOT NULL
  UNION SELECT walk.isbn, l.b FROM walk JOIN l ON l.a = walk.near)
SELECT isbn AS primary_isbn13, min(near) AS work, count(DISTINCT near) AS editions FROM walk GROUP BY isbn
"""


def author_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that may be different spellings of one author."""
    return names.author_name_matches(Tables(spark, tables_dir).entries)


def coauthor_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The circles of authors who write with each other."""
    return communities.communities(ops.coauthor_links(Tables(spark, tables_dir).entries))
