"""Names that may be different spellings of one author.

Two names are compared when they share a piece. A name is cut into one piece
more than the edits it allows, so that any name within reach has one of the
pieces unchanged, close to where it stood. The pieces are joined by their text;
length, place and letters rule most pairs out before the edit distance is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.operators.people import people_named
from listwise.session import cut_lineage

PIECE_LENGTHS = (2, 5)  # shortest and longest piece: a name allows one edit for each five characters


def _edits(length: Column) -> Column:
    return F.floor(length / 5).cast("int")


def _letters(name: str) -> Column:
    """The characters of a name as bits of one number; an edit changes two of them at most."""
    places = F.array_distinct(F.transform(F.split(name, ""), lambda c: F.pmod(F.hash(c), F.lit(62))))
    return F.aggregate(places, F.lit(0).cast("bigint"), lambda bits, place: bits + F.pow(F.lit(2.0), place).cast("bigint"))


def close_names(names: DataFrame) -> DataFrame:
    """(author_a, author_b, distance) for each two of the distinct ``names(name)`` within a fifth of the longer one's length."""
    size = F.length("name")
    kept = cut_lineage(names.where(size >= 4).select("name", size.alias("size"), _letters("name").alias("letters")))
    edits = _edits(F.col("size"))
    start = F.floor(F.col("piece_no") * F.col("size") / (edits + 1)).cast("int")
    end = F.floor((F.col("piece_no") + 1) * F.col("size") / (edits + 1)).cast("int")
    pieces = (kept.where("size >= 5").withColumn("piece_no", F.explode(F.sequence(F.lit(0), edits)))
              .select(F.col("name").alias("long"), F.col("size").alias("long_size"), F.col("letters").alias("long_letters"),
                      edits.alias("edits"), start.alias("long_at"), F.substring("name", start + 1, end - start).alias("piece")))
    least, most = PIECE_LENGTHS
    parts = (kept.withColumn("length", F.explode(F.sequence(F.lit(least), F.lit(most))))
             .where("length <= size").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("size") - F.col("length"))))
             .select("name", "size", "letters", "at", F.substring("name", F.col("at") + 1, F.col("length")).alias("piece")))
    longer, moved = F.col("long_size") - F.col("size"), F.col("long_at") - F.col("at")
    found = pieces.join(parts, "piece").where(
        longer.between(0, F.col("edits")) & ((longer > 0) | (F.col("name") < F.col("long")))
        & (F.abs(moved) + F.abs(longer - moved) <= F.col("edits"))
        & (F.bit_count(F.col("letters").bitwiseXOR(F.col("long_letters"))) <= 2 * F.col("edits"))
        & (F.levenshtein("name", "long") <= F.col("edits")))
    return found.select(F.least("name", "long").alias("author_a"), F.greatest("name", "long").alias("author_b")).distinct().withColumn(
        "distance", F.levenshtein("author_a", "author_b"))


def author_name_matches(entries: DataFrame) -> DataFrame:
    """Names at most a fifth of their length apart, with the books of each and those they share. Nothing is merged."""
    books = cut_lineage(entries.select("author", "primary_isbn13").distinct().select(
        F.explode(people_named("author")).alias("name"), "primary_isbn13").distinct())
    pairs = cut_lineage(close_names(books.select("name").distinct()))
    counts = books.groupBy("name").agg(F.count("primary_isbn13").alias("books"))

    def of(side: str) -> DataFrame:
        return counts.select(F.col("name").alias(f"author_{side}"), F.col("books").alias(f"books_{side}"))

    shared = (pairs.join(books.withColumnRenamed("name", "author_a"), "author_a")
              .join(books.withColumnRenamed("name", "author_b"), ["author_b", "primary_isbn13"])
              .groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("shared_books")))
    return pairs.join(of("a"), "author_a").join(of("b"), "author_b").join(shared, ["author_a", "author_b"], "left").select(
        "author_a", "author_b", "distance", "books_a", "books_b", F.coalesce("shared_books", F.lit(0)).cast("bigint").alias("shared_books"))
