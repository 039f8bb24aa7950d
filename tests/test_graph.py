"""Graph tables against reference SQL, plus structural properties."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from listwise.operators import graph as ops
from listwise.operators.components import connected_components
from listwise.operators import importance
from listwise.operators.importance import graph_importance
from listwise.plans import graph
from tests.oracle import assert_same

CASES = [
    ("graph_export_rows", graph.GRAPH_EXPORT_ROWS_SQL),
    ("graph_vertices", graph.GRAPH_VERTICES_SQL),
    ("graph_edges", graph.GRAPH_EDGES_SQL),
    ("graph_key_audit", graph.GRAPH_KEY_AUDIT_SQL),
    ("graph_node_counts", graph.GRAPH_NODE_COUNTS_SQL),
    ("graph_edge_counts", graph.GRAPH_EDGE_COUNTS_SQL),
    ("graph_schema", graph.GRAPH_SCHEMA_SQL),
    ("book_neighborhood", graph.BOOK_NEIGHBORHOOD_SQL),
    ("typed_paths", graph.TYPED_PATHS_SQL),
    ("author_graph_degree", graph.AUTHOR_GRAPH_DEGREE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_graph_matches_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(graph, name)(spark, d), sql, d)


def test_components_match_sql(spark, sf_small):
    assert_same(graph.author_publisher_components(spark, sf_small),
                graph.AUTHOR_PUBLISHER_COMPONENTS_SQL, sf_small)


def test_components_on_a_chain(spark):
    # a path a0 - a1 - ... - a40 and an isolated vertex
    ids = [f"n{i:02d}" for i in range(41)] + ["z"]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(40)], "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert all(got[i] == "n00" for i in ids[:41]) and got["z"] == "z"


def test_every_edge_end_is_a_vertex(spark, sf_mid):
    v, e = graph._graph(spark, sf_mid)
    ends = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id"))).distinct()
    assert ends.join(v, "id", "left_anti").count() == 0
    assert ops.duplicate_keys(v) == 0


def _one_entry(spark):
    # made-up entries for the test: one ISBN under two titles, a null ISBN, a null rank
    import datetime as dt
    rows = [(1, "l", dt.date(2024, 1, 6), dt.date(2024, 1, 21), 1, 4, "T", "A", "P",
             "9780000000019"),
            (2, "l", dt.date(2024, 1, 6), dt.date(2024, 1, 21), 2, 4, "T2", "A", "P",
             "9780000000019"),
            (3, "l", dt.date(2024, 1, 6), dt.date(2024, 1, 21), 3, 4, "X", "B", "P", None),
            (4, "l", dt.date(2024, 1, 6), dt.date(2024, 1, 21), None, 4, "Y", "C", "P", "978x")]
    return spark.createDataFrame(
        rows, "ingest_seq long, list_name string, bestsellers_date date, published_date date, "
              "rank int, weeks_on_list int, title string, author string, publisher string, "
              "primary_isbn13 string")


def test_first_row_wins_and_missing_keys(spark):
    export = ops.graph_export_rows(_one_entry(spark))
    v, e = ops.graph_vertices(export), ops.graph_edges(export)
    assert v.count() == 5 and e.count() == 4
    book = v.where("label = 'Book'").first()
    assert book.title == "T"
    assert e.where("rel_type = 'APPEARED_ON'").first().rank == 1
    out = ops.book_neighborhood(v, e, 50, "out").count()
    both = ops.book_neighborhood(v, e, 50, "both").count()
    assert (out, both) == (2, 4)
    nodes = {r.id: r for r in ops.neighborhood_nodes(v, ops.book_neighborhood(v, e, 50, "both"))
             .collect()}
    assert nodes["Book:9780000000019"].display == "T"
    assert nodes["ListWeek:l:2024-01-06"].display == "l (2024-01-06)"
    assert nodes["Author:A"].props == {"Author": "A"}


def test_rebuild_replaces_graph(spark, sf_mid, scratch):
    out = graph.graph_rebuild(spark, sf_mid, scratch).first()
    again = graph.graph_rebuild(spark, sf_mid, scratch).first()
    assert out == again and out.duplicate_keys == 0
    v, e = graph._graph(spark, sf_mid)
    assert out.vertices == v.count() and out.edges == e.count()
    skipped = graph.graph_export_rows(spark, sf_mid).where("isbn13 IS NULL").count()
    assert out.skipped_rows == skipped


def test_importance_settles_at_the_exact_solution(spark, data_root):
    vertices, edges = graph.graph_vertices(spark, os.path.join(data_root, "odd")), graph.graph_edges(spark, os.path.join(data_root, "odd"))
    got = graph.graph_importance(spark, os.path.join(data_root, "odd")).collect()
    assert len(got) == vertices.count()
    place = {r.id: i for i, r in enumerate(got)}
    ends = np.array([(place[r.src], place[r.dst]) for r in edges.collect()])
    src, dst = np.concatenate((ends, ends[:, ::-1])).T
    share, exact = 1 / np.bincount(src), np.full(len(got), 1 / len(got))
    for _ in range(300):
        exact = 0.15 / len(got) + 0.85 * np.bincount(dst, (exact * share)[src], len(got))
    assert np.abs(np.array([r.importance for r in got]) / exact - 1).max() < 1e-3


def test_importance_of_a_star(spark):
    vertices = spark.createDataFrame([(c, "x") for c in "abcd"], "id string, label string")
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "d")], "src string, dst string")
    got = {r.id: r.importance for r in graph_importance(vertices, edges).collect()}
    centre = (0.15 / 4 + 0.85 * 3 * 0.15 / 4) / (1 - 0.85 ** 2)
    assert got == pytest.approx({"a": centre} | dict.fromkeys("bcd", (1 - centre) / 3), rel=1e-3)
    assert graph_importance(vertices, edges.limit(0)).count() == 0


def test_importance_where_edges_close_a_triangle(spark):
    """Three nodes that link each other, and one that hangs on the first."""
    vertices = spark.createDataFrame([(c, "x") for c in "abcd"], "id string, label string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "d")], "src string, dst string")
    flow = 0.85 * np.array([[0, 1 / 2, 1 / 2, 1], [1 / 3, 0, 1 / 2, 0], [1 / 3, 1 / 2, 0, 0], [1 / 3, 0, 0, 0]])
    exact = np.linalg.solve(np.eye(4) - flow, np.full(4, 0.15 / 4))
    got = {r.id: r.importance for r in graph_importance(vertices, edges).collect()}
    assert got == pytest.approx(dict(zip("abcd", exact)), rel=1e-3)


def test_a_round_of_importance_renews_one_kind_of_node(spark, monkeypatch):
    rounds, write = [], importance.cut_lineage_at

    def noted(df):
        written, path = write(df)
        if "now" in df.columns:
            rounds.append({r.edges for r in written.select("edges").collect()})
        return written, path

    monkeypatch.setattr(importance, "cut_lineage_at", noted)
    vertices = spark.createDataFrame([(c, "x") for c in "abcd"], "id string, label string")
    graph_importance(vertices, spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "d")], "src string, dst string"))
    assert rounds[:4] == [{1}, {3}, {1}, {3}]
