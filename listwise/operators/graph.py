"""How books, authors, publishers and list weeks connect, as vertex and edge tables.

Five node labels (Book, Author, Publisher, ListWeek, Season) and four edge
types (WROTE Author->Book, PUBLISHED Publisher->Book, APPEARED_ON
Book->ListWeek, PUBLISHED_IN Book->Season). A vertex id is its label and key
joined by ':' (a ListWeek key is list_name:date), so edges are built from
the rows directly, without a lookup join, and an id names its label.

Rows without an ISBN-13 make no node or edge; a null name makes no
Author/Publisher node. Book properties, and an APPEARED_ON edge's rank and
weeks, come from the lowest-ingest_seq row (``min_by``, partially
aggregated, so a hot key never gathers in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.columns import iso_date_text, season_of
from listwise.operators.components import connected_components
from listwise.session import cut_lineage

LABELS = ["Book", "Author", "Publisher", "ListWeek", "Season"]
EDGE_TYPES = ["WROTE", "PUBLISHED", "APPEARED_ON", "PUBLISHED_IN"]
VERTEX_COLUMNS = ["id", "label", "name", "isbn13", "title", "published_date", "list_name",
                  "bestsellers_date"]


def graph_export_rows(entries: DataFrame) -> DataFrame:
    """The rows that feed the graph: ranked entries, dates as text, season of the list's publication."""
    return entries.where(F.col("rank").isNotNull()).select(
        "ingest_seq",
        F.col("primary_isbn13").alias("isbn13"),
        "title", "author", "publisher", "list_name",
        iso_date_text("bestsellers_date").alias("bestsellers_date"),
        iso_date_text("published_date").alias("published_date"),
        season_of("published_date").alias("season"),
        "rank", "weeks_on_list",
    )


def _id(label: str, *keys) -> F.Column:
    return F.concat_ws(":", F.lit(label), *keys)


def graph_vertices(export: DataFrame) -> DataFrame:
    rows = export.where(F.col("isbn13").isNotNull())
    books = rows.groupBy("isbn13").agg(
        F.min_by(F.struct("title", "published_date"), "ingest_seq").alias("p")
    ).select(_id("Book", "isbn13").alias("id"), F.lit("Book").alias("label"), "isbn13",
             "p.title", "p.published_date")

    def named(label, col):
        return rows.where(F.col(col).isNotNull()).select(col).distinct().select(
            _id(label, col).alias("id"), F.lit(label).alias("label"), F.col(col).alias("name"))

    weeks = (
        rows.where(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull())
        .select("list_name", "bestsellers_date").distinct()
        .select(_id("ListWeek", "list_name", "bestsellers_date").alias("id"),
                F.lit("ListWeek").alias("label"), "list_name", "bestsellers_date")
    )
    out = books
    for part in (named("Author", "author"), named("Publisher", "publisher"),
                 named("Season", "season"), weeks):
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*VERTEX_COLUMNS)


def graph_edges(export: DataFrame) -> DataFrame:
    rows = export.where(F.col("isbn13").isNotNull())
    book = _id("Book", "isbn13")
    none_int = F.lit(None).cast("int")

    def edge(cond, src, dst, rel, rank=none_int, weeks=none_int):
        e = F.struct(src.alias("src"), dst.alias("dst"), F.lit(rel).alias("rel_type"),
                     rank.alias("rank"), weeks.alias("weeks_on_list"))
        return F.when(cond, e)

    edges = F.array(
        edge(F.col("author").isNotNull(), _id("Author", "author"), book, "WROTE"),
        edge(F.col("publisher").isNotNull(), _id("Publisher", "publisher"), book, "PUBLISHED"),
        edge(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull(), book,
             _id("ListWeek", "list_name", "bestsellers_date"), "APPEARED_ON",
             F.col("rank"), F.col("weeks_on_list")),
        edge(F.lit(True), book, _id("Season", "season"), "PUBLISHED_IN"),
    )
    exploded = rows.select("ingest_seq", F.explode(edges).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy("e.src", "e.dst", "e.rel_type").agg(
        F.min_by(F.struct("e.rank", "e.weeks_on_list"), "ingest_seq").alias("p")
    ).select("src", "dst", "rel_type", "p.rank", "p.weeks_on_list")


def label_of(id_col) -> F.Column:
    """The label an id starts with."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.substring_index(c, ":", 1)


def graph_key_audit(vertices: DataFrame) -> DataFrame:
    return vertices.groupBy("label").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_distinct("id").alias("distinct_ids")
    ).withColumn("ok", F.col("nodes") == F.col("distinct_ids"))


def duplicate_keys(vertices: DataFrame) -> int:
    """Number of vertex ids that occur more than once."""
    return vertices.groupBy("id").count().where(F.col("count") > 1).count()


def graph_node_counts(vertices: DataFrame) -> DataFrame:
    return vertices.groupBy("label").agg(F.count(F.lit(1)).alias("nodes"))


def graph_edge_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy("rel_type").agg(F.count(F.lit(1)).alias("edges"))


def graph_schema(edges: DataFrame) -> DataFrame:
    """Distinct (source label, edge type, target label); labels read from the ids."""
    return edges.select(label_of("src").alias("src_label"), "rel_type",
                        label_of("dst").alias("dst_label")).distinct()


def _check_limit(limit: int) -> None:
    if not 50 <= limit <= 500:
        raise ValueError("limit must be between 50 and 500")


def book_neighborhood(vertices: DataFrame, edges: DataFrame, limit: int = 350,
                      direction: str = "out", rel_types=None) -> DataFrame:
    """Book, edge and neighbour triples, first ``limit`` by (book_id, rel_type, neighbour_id)."""
    _check_limit(limit)
    if direction not in ("out", "both"):
        raise ValueError("direction must be 'out' or 'both'")
    out = edges.where(label_of("src") == "Book").select(
        F.col("src").alias("book_id"), "rel_type", F.col("dst").alias("neighbour_id"),
        "rank", "weeks_on_list")
    if direction == "both":
        out = out.unionByName(edges.where(label_of("dst") == "Book").select(
            F.col("dst").alias("book_id"), "rel_type", F.col("src").alias("neighbour_id"),
            "rank", "weeks_on_list"))
    if rel_types is not None:
        out = out.where(F.col("rel_type").isin(*rel_types))
    order = ["book_id", "rel_type", "neighbour_id"]
    cut = out.orderBy(*order).limit(limit)
    # at most 500 rows, referenced four times below: materialised once
    cut = cut_lineage(
        cut.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")))
    # the cut holds at most 500 rows: the vertex table is only filtered by broadcasts of its ids
    book_ids = F.broadcast(cut.select(F.col("book_id").alias("id")).distinct())
    nbr_ids = F.broadcast(cut.select(F.col("neighbour_id").alias("id")).distinct())
    books = vertices.join(book_ids, "id", "left_semi").select(
        F.col("id").alias("book_id"), F.col("title").alias("book_title"))
    nbrs = vertices.join(nbr_ids, "id", "left_semi").select(
        F.col("id").alias("neighbour_id"), F.col("label").alias("neighbour_label"))
    return cut.join(books, "book_id", "left").join(nbrs, "neighbour_id", "left").select(
        "position", "book_id", "book_title", "rel_type", "neighbour_id", "neighbour_label",
        "rank", "weeks_on_list")


def neighborhood_nodes(vertices: DataFrame, triples: DataFrame) -> DataFrame:
    """Distinct nodes of a neighbourhood view with group, display label and properties."""
    ids = triples.select(F.col("book_id").alias("id")).unionByName(
        triples.select(F.col("neighbour_id").alias("id"))).distinct()
    v = vertices.join(F.broadcast(ids), "id", "left_semi")  # at most 1000 ids

    def nonempty(c):
        return F.when(F.col(c) != "", F.col(c))

    label = F.col("label")
    display = (
        F.when(label == "Book", F.coalesce(nonempty("title"), F.lit("Book")))
        .when(label == "ListWeek", F.concat(F.col("list_name"), F.lit(" ("),
                                            F.col("bestsellers_date"), F.lit(")")))
        .otherwise(F.coalesce(nonempty("name"), nonempty("title"), nonempty("list_name"), label))
    )

    def props(*pairs):
        entries = F.array(*[F.struct(F.lit(k).alias("k"), F.col(c).alias("v")) for k, c in pairs])
        return F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))

    properties = (
        F.when(label == "Book", props(("Title", "title"), ("Published date", "published_date"),
                                      ("ISBN13", "isbn13")))
        .when(label == "Author", props(("Author", "name")))
        .when(label == "Publisher", props(("Publisher", "name")))
        .when(label == "Season", props(("Season", "name")))
        .otherwise(props(("List name", "list_name"), ("Bestsellers date", "bestsellers_date")))
    )
    return v.select("id", F.col("label").alias("group"), display.alias("display"),
                    properties.alias("props"))


def author_publisher_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    v = vertices.where(F.col("label").isin("Book", "Author", "Publisher")).select("id", "label")
    e = edges.where(F.col("rel_type").isin("WROTE", "PUBLISHED")).select("src", "dst")
    comp = connected_components(v, e)
    return v.join(comp, "id", "left").select("id", "label", "component")


def author_graph_degree(edges: DataFrame) -> DataFrame:
    """Per author: books written, and distinct publishers of those books.

    WROTE and PUBLISHED edges meet on the book (a book key is never hot), then
    the publishers are counted per author with partial aggregation.
    """
    wrote = edges.where(F.col("rel_type") == "WROTE").select(
        F.col("src").alias("author_id"), F.col("dst").alias("book"))
    published = edges.where(F.col("rel_type") == "PUBLISHED").select(
        F.col("src").alias("publisher_id"), F.col("dst").alias("book"))
    books = wrote.groupBy("author_id").agg(F.count(F.lit(1)).alias("books"))
    pubs = wrote.join(published, "book").groupBy("author_id").agg(
        F.count_distinct("publisher_id").alias("publishers"))
    return books.join(pubs, "author_id", "left").select(
        "author_id", "books", F.coalesce("publishers", F.lit(0)).cast("bigint").alias("publishers"))
