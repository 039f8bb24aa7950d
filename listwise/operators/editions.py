"""Which ISBNs are editions of one work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.operators.components import connected_components
from listwise.operators.people import people_named
from listwise.session import cut_lineage


def book_editions(rows: DataFrame) -> DataFrame:
    """One row for each ISBN-13 of ``rows(primary_isbn13, title, author)``: its work and the number of editions of that.

    Two ISBN-13s are editions of one work if some rows of theirs have the same title (case and blanks aside) and
    name a person in common, directly or over other ISBN-13s. ``work`` is the smallest ISBN-13 among them. All books
    of one title and person are linked to the smallest of them only, so their links are as few as the books.
    """
    title = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " "))
    books = rows.where(F.col("primary_isbn13").isNotNull()).select("primary_isbn13", "title", "author").distinct()
    signed = cut_lineage(books.where(title != "").select(
        title.alias("title"), F.explode(people_named("author")).alias("person"), F.col("primary_isbn13").alias("src")).distinct())
    first = signed.groupBy("title", "person").agg(F.min("src").alias("dst"))
    links = signed.join(first, ["title", "person"]).select("src", "dst")
    works = cut_lineage(connected_components(books.select(F.col("primary_isbn13").alias("id")).distinct(), links))
    sizes = works.groupBy("component").agg(F.count(F.lit(1)).alias("editions"))
    return works.join(sizes, "component").select(
        F.col("id").alias("primary_isbn13"), F.col("component").alias("work"), "editions")
