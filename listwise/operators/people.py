"""Authors as people: how each performs alone and with others, and who is connected to whom.

An author text may name several people. They are told apart at commas and at
'and', 'with' and '&' between blanks; upper and lower case don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.session import cut_lineage_at, drop_cut

_BETWEEN_PEOPLE = ",|(?<= )(?:and|with|&)(?= )"


def people_named(author: Column | str) -> Column:
    """The distinct people that an author text names, in lower case; null for a null text."""
    text = F.regexp_replace(F.lower(F.col(author) if isinstance(author, str) else author), r"\s+", " ")
    parts = F.transform(F.split(text, _BETWEEN_PEOPLE), lambda p: F.trim(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def coauthor_links(entries: DataFrame) -> DataFrame:
    """(author, other) once for each two people that some author text names together, in both directions."""
    people = entries.select("author").distinct().select(people_named("author").alias("people")).where(F.size("people") > 1)
    return (people.select("people", F.explode("people").alias("author"))
            .select("author", F.explode("people").alias("other")).where(F.col("author") != F.col("other")).distinct())


def author_performance(entries: DataFrame) -> DataFrame:
    """One row for each person: books, books written with others, co-authors, best rank and mean ranks.

    Repeated rows count in the means. Rows are first added up by author text and book, so that a
    person with very many rows reaches the shuffle with few.
    """
    texts = (entries.where(F.col("author").isNotNull()).groupBy("author", "primary_isbn13")
             .agg(F.min("rank").alias("best"), F.sum("rank").alias("ranks"), F.count("rank").alias("ranked"))
             .withColumn("people", people_named("author")))
    joint = F.col("joint")
    books = (texts.select(F.explode("people").alias("author"), (F.size("people") > 1).alias("joint"),
                          "primary_isbn13", "best", "ranks", "ranked")
             .groupBy("author", "primary_isbn13").agg(
                 F.max("joint").alias("joint"), F.min("best").alias("best"),
                 *[F.sum(F.when(rows, F.col(c))).alias(f"{kind}_{c}")
                   for kind, rows in (("joint", joint), ("solo", ~joint)) for c in ("ranks", "ranked")]))
    totals = books.groupBy("author").agg(
        F.count("primary_isbn13").alias("books"),
        F.count(F.when(joint, F.col("primary_isbn13"))).alias("joint_books"),
        F.min("best").alias("best_rank"),
        *[F.try_divide(F.sum(f"{kind}_ranks").cast("double"), F.sum(f"{kind}_ranked")).alias(f"{kind}_avg_rank")
          for kind in ("solo", "joint")])
    others = coauthor_links(entries).groupBy("author").agg(F.count(F.lit(1)).alias("coauthors"))
    return totals.join(others, "author", "left").select(
        "author", "books", "joint_books", F.coalesce("coauthors", F.lit(0)).cast("bigint").alias("coauthors"),
        "best_rank", "solo_avg_rank", "joint_avg_rank")


def coauthor_distance(entries: DataFrame, start: str | None = None) -> DataFrame:
    """The fewest co-authorship steps from ``start`` to everyone who can be reached, ``start`` included.

    Without a ``start``, the person with most co-authors counts (ties to the first name). A start
    that no row names reaches nobody. Each round looks at the people found by the one before: their
    links lead one step further, or to people of the last two rounds.
    """
    spark = entries.sparkSession
    links, links_path = cut_lineage_at(coauthor_links(entries))
    if start is None:
        most = links.groupBy("author").count().orderBy(F.desc("count"), "author").first()
        start = most and most["author"]
    people = entries.select(F.explode(people_named("author")).alias("author"))
    first = people.where(F.col("author") == start) if start is not None else people.orderBy("author")
    found, path = cut_lineage_at(first.limit(1).withColumn("distance", F.lit(0)))
    paths, before = [path], found.limit(0)
    while not found.isEmpty():
        following = (links.join(found.select("author"), "author").select(F.col("other").alias("author")).distinct()
                     .join(found.unionByName(before).select("author"), "author", "left_anti")
                     .withColumn("distance", F.lit(len(paths))))
        before = found
        found, path = cut_lineage_at(following)
        paths.append(path)
    drop_cut(spark, links_path)
    return spark.read.schema(found.schema).parquet(*paths)
