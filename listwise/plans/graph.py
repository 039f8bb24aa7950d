"""Graph jobs over a data folder, with reference SQL.

``graph_rebuild`` also takes ``graph_path``, the folder holding the stored
``vertices`` and ``edges`` tables it replaces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.operators import graph as ops
from listwise.operators import importance
from listwise.session import cut_lineage, replace_tables
from listwise.sources.tables import Tables

COLS = ["ingest_seq", "list_name", "bestsellers_date", "published_date", "rank",
        "weeks_on_list", "title", "author", "publisher", "primary_isbn13"]


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_export_rows(Tables(spark, tables_dir).entries.select(*COLS))


def _graph(spark: SparkSession, tables_dir: str):
    export = _export(spark, tables_dir)
    return ops.graph_vertices(export), ops.graph_edges(export)


def graph_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir)


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir)[0]


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir)[1]


def graph_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_key_audit(graph_vertices(spark, tables_dir))


def graph_node_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_node_counts(graph_vertices(spark, tables_dir))


def graph_edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_edge_counts(graph_edges(spark, tables_dir))


def graph_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.graph_schema(graph_edges(spark, tables_dir))


def _first_books_graph(spark: SparkSession, tables_dir: str, limit: int, rel_types=None):
    """Vertices and edges of the first ``limit`` books by id that have an edge of the wanted types.

    Each of these books has at least one such edge, so the first ``limit`` edges are all among theirs.
    """
    export = _export(spark, tables_dir)
    linked = F.col("isbn13").isNotNull()
    if rel_types is not None and "PUBLISHED_IN" not in rel_types:  # every book has a season
        linked &= F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull()
    books = export.where(linked).select("isbn13").distinct().orderBy("isbn13").limit(limit)
    rows = cut_lineage(export.join(F.broadcast(books), "isbn13", "left_semi"))  # at most 500 books
    return ops.graph_vertices(rows), ops.graph_edges(rows)


def book_neighborhood(spark: SparkSession, tables_dir: str, limit: int = 350,
                      direction: str = "out") -> DataFrame:
    v, e = _first_books_graph(spark, tables_dir, limit)
    return ops.book_neighborhood(v, e, limit, direction)


def neighborhood_nodes(spark: SparkSession, tables_dir: str, limit: int = 350,
                       direction: str = "out") -> DataFrame:
    v, e = _first_books_graph(spark, tables_dir, limit)
    return ops.neighborhood_nodes(v, ops.book_neighborhood(v, e, limit, direction))


def typed_paths(spark: SparkSession, tables_dir: str,
                rel_types=("APPEARED_ON", "PUBLISHED_IN"), limit: int = 200) -> DataFrame:
    v, e = _first_books_graph(spark, tables_dir, limit, rel_types)
    return ops.book_neighborhood(v, e, limit, "out", list(rel_types)).select(
        "position", "book_id", "rel_type", "neighbour_id", "neighbour_label")


def author_publisher_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    v, e = _graph(spark, tables_dir)
    return ops.author_publisher_components(v, e)


def author_graph_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.author_graph_degree(graph_edges(spark, tables_dir))


def graph_rebuild(spark: SparkSession, tables_dir: str, graph_path: str) -> DataFrame:
    """Rebuild and replace the stored graph; one row of counts.

    Node keys are checked before anything is written: a duplicate id stops
    the job and the stored graph stays as it was, as it does if a write fails.
    """
    export = _export(spark, tables_dir)
    skipped = export.where(F.col("isbn13").isNull()).count()
    # built once: checked for duplicate keys, then written from the same rows
    vertices, edges = cut_lineage(ops.graph_vertices(export)), ops.graph_edges(export)
    dups = ops.duplicate_keys(vertices)
    if dups:
        raise ValueError(f"{dups} vertex ids occur more than once; stored graph left unchanged")
    replace_tables(spark, {os.path.join(graph_path, "vertices"): vertices, os.path.join(graph_path, "edges"): edges})
    n_v = spark.read.parquet(os.path.join(graph_path, "vertices")).count()
    n_e = spark.read.parquet(os.path.join(graph_path, "edges")).count()
    return spark.createDataFrame([(n_v, n_e, skipped, dups)],
                                 "vertices bigint, edges bigint, skipped_rows bigint, "
                                 "duplicate_keys bigint")


_SEASON = """CASE WHEN month(published_date) IN (12, 1, 2) THEN 'Winter'
                  WHEN month(published_date) IN (3, 4, 5) THEN 'Spring'
                  WHEN month(published_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END"""

_EXPORT_CTE = f"""
WITH x AS (
  SELECT ingest_seq, primary_isbn13 AS isbn13, title, author, publisher, list_name,
         strftime(bestsellers_date, '%Y-%m-%d') AS bestsellers_date,
         strftime(published_date, '%Y-%m-%d') AS published_date,
         {_SEASON} AS season, rank, weeks_on_list
  FROM entries WHERE rank IS NOT NULL),
r AS (SELECT * FROM x WHERE isbn13 IS NOT NULL),
vert AS (
  SELECT 'Book:' || isbn13 AS id, 'Book' AS label, NULL AS name, isbn13,
         arg_min(struct_pack(t := title), ingest_seq).t AS title,
         arg_min(struct_pack(p := published_date), ingest_seq).p AS published_date,
         NULL AS list_name, NULL AS bestsellers_date
  FROM r GROUP BY isbn13
  UNION ALL SELECT DISTINCT 'Author:' || author, 'Author', author, NULL, NULL, NULL, NULL, NULL
  FROM r WHERE author IS NOT NULL
  UNION ALL SELECT DISTINCT 'Publisher:' || publisher, 'Publisher', publisher, NULL, NULL, NULL,
         NULL, NULL
  FROM r WHERE publisher IS NOT NULL
  UNION ALL SELECT DISTINCT 'Season:' || season, 'Season', season, NULL, NULL, NULL, NULL, NULL
  FROM r
  UNION ALL SELECT DISTINCT 'ListWeek:' || list_name || ':' || bestsellers_date, 'ListWeek', NULL,
         NULL, NULL, NULL, list_name, bestsellers_date
  FROM r WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL),
e AS (
  SELECT 'Author:' || author AS src, 'Book:' || isbn13 AS dst, 'WROTE' AS rel_type,
         CAST(NULL AS INTEGER) AS rank, CAST(NULL AS INTEGER) AS weeks_on_list, ingest_seq
  FROM r WHERE author IS NOT NULL
  UNION ALL SELECT 'Publisher:' || publisher, 'Book:' || isbn13, 'PUBLISHED', NULL, NULL, ingest_seq
  FROM r WHERE publisher IS NOT NULL
  UNION ALL SELECT 'Book:' || isbn13, 'ListWeek:' || list_name || ':' || bestsellers_date,
         'APPEARED_ON', rank, weeks_on_list, ingest_seq
  FROM r WHERE list_name IS NOT NULL AND bestsellers_date IS NOT NULL
  UNION ALL SELECT 'Book:' || isbn13, 'Season:' || season, 'PUBLISHED_IN', NULL, NULL, ingest_seq
  FROM r),
edg AS (
  SELECT src, dst, rel_type, arg_min(struct_pack(r := rank), ingest_seq).r AS rank,
         arg_min(struct_pack(w := weeks_on_list), ingest_seq).w AS weeks_on_list
  FROM e GROUP BY src, dst, rel_type)
"""

GRAPH_EXPORT_ROWS_SQL = _EXPORT_CTE + "SELECT * FROM x"
GRAPH_VERTICES_SQL = _EXPORT_CTE + "SELECT * FROM vert"
GRAPH_EDGES_SQL = _EXPORT_CTE + "SELECT * FROM edg"
GRAPH_KEY_AUDIT_SQL = _EXPORT_CTE + """
SELECT label, count(*) AS nodes, count(DISTINCT id) AS distinct_ids,
       count(*) = count(DISTINCT id) AS ok
FROM vert GROUP BY label
"""
GRAPH_NODE_COUNTS_SQL = _EXPORT_CTE + "SELECT label, count(*) AS nodes FROM vert GROUP BY label"
GRAPH_EDGE_COUNTS_SQL = _EXPORT_CTE + "SELECT rel_type, count(*) AS edges FROM edg GROUP BY rel_type"
GRAPH_SCHEMA_SQL = _EXPORT_CTE + """
SELECT DISTINCT s.label AS src_label, edg.rel_type, d.label AS dst_label
FROM edg JOIN vert s ON s.id = edg.src JOIN vert d ON d.id = edg.dst
"""

_NEIGHBOURS = _EXPORT_CTE + """,
tr AS (
  SELECT src AS book_id, rel_type, dst AS neighbour_id, rank, weeks_on_list FROM edg
  WHERE src LIKE 'Book:%'),
cut AS (SELECT *, CAST(row_number() OVER (ORDER BY book_id, rel_type, neighbour_id) AS INTEGER)
                    AS position
        FROM tr {where} ORDER BY book_id, rel_type, neighbour_id LIMIT {limit})
"""

BOOK_NEIGHBORHOOD_SQL = _NEIGHBOURS.format(where="", limit=350) + """
SELECT cut.position, cut.book_id, b.title AS book_title, cut.rel_type, cut.neighbour_id,
       n.label AS neighbour_label, cut.rank, cut.weeks_on_list
FROM cut LEFT JOIN vert b ON b.id = cut.book_id LEFT JOIN vert n ON n.id = cut.neighbour_id
"""

TYPED_PATHS_SQL = _NEIGHBOURS.format(
    where="WHERE rel_type IN ('APPEARED_ON', 'PUBLISHED_IN')", limit=200) + """
SELECT cut.position, cut.book_id, cut.rel_type, cut.neighbour_id, n.label AS neighbour_label
FROM cut LEFT JOIN vert n ON n.id = cut.neighbour_id
"""

# Smallest id per connected cluster, by a recursive walk over undirected author/publisher edges.
AUTHOR_PUBLISHER_COMPONENTS_SQL = _EXPORT_CTE + """,
v AS (SELECT id, label FROM vert WHERE label IN ('Book', 'Author', 'Publisher')),
u AS (SELECT src AS a, dst AS b FROM edg WHERE rel_type IN ('WROTE', 'PUBLISHED')
      UNION SELECT dst, src FROM edg WHERE rel_type IN ('WROTE', 'PUBLISHED')),
reach AS (
  WITH RECURSIVE walk(start, node) AS (
    SELECT id, id FROM v
    UNION SELECT walk.start, u.b FROM walk JOIN u ON u.a = walk.node)
  SELECT start, min(node) AS component FROM walk GROUP BY start)
SELECT v.id, v.label, reach.component FROM v JOIN reach ON reach.start = v.id
"""

AUTHOR_GRAPH_DEGREE_SQL = _EXPORT_CTE + """,
w AS (SELECT src AS author_id, dst AS book FROM edg WHERE rel_type = 'WROTE'),
p AS (SELECT src AS publisher_id, dst AS book FROM edg WHERE rel_type = 'PUBLISHED')
SELECT w.author_id, count(DISTINCT w.book) AS books,
       count(DISTINCT p.publisher_id) AS publishers
FROM w LEFT JOIN p USING (book) GROUP BY w.author_id
"""


def graph_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which authors, publishers, books and weeks matter most in the graph."""
    vertices, edges = _graph(spark, tables_dir)
    # every edge has a book at one end: all lead from there, as their direction doesn't matter here
    from_book = ops.label_of("src") == "Book"
    return importance.graph_importance(vertices, edges.select(
        F.when(from_book, F.col("src")).otherwise(F.col("dst")).alias("src"),
        F.when(from_book, F.col("dst")).otherwise(F.col("src")).alias("dst")))
