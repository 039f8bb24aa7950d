"""Search in book descriptions: an index of words, and the books that fit a text best.

The index has a row for each word of each book, sorted by word. A search reads
only the rows of its own words, as their filter skips the other parts of the
files. Scores follow the usual BM25 rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.operators.relational import top_n_with_position
from listwise.session import cut_lineage

REPEATS, LENGTH_SHARE = 1.2, 0.75  # how fast repeats of a word count less, and how much a long text counts against it


def words_of(text: Column | str) -> Column:
    """Runs of letters and decimal digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def described_books(entries: DataFrame) -> DataFrame:
    """(primary_isbn13, title, description) of each book's first stored row that has a description."""
    rows = entries.where(F.col("primary_isbn13").isNotNull() & F.col("description").isNotNull())
    first = rows.groupBy("primary_isbn13").agg(F.min_by(F.struct("title", "description"), "ingest_seq").alias("first"))
    return first.select("primary_isbn13", "first.*")


def word_index(books: DataFrame) -> DataFrame:
    """(word, primary_isbn13, times, length) for each word of each book's description, in files sorted by word."""
    words = books.select("primary_isbn13", words_of("description").alias("words"))
    counted = (words.select("primary_isbn13", F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy("word", "primary_isbn13").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length")))
    return cut_lineage(counted.repartitionByRange("word", "primary_isbn13").sortWithinPartitions("word"))


def best_matches(index: DataFrame, text: str, k: int = 10) -> DataFrame:
    """(position, primary_isbn13, score) of the k books of an index that fit ``text`` best, ties to the smaller ISBN-13."""
    spark = index.sparkSession
    asked = spark.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    whole = index.agg(F.count_distinct("primary_isbn13").alias("books"), F.sum("times").alias("words")).first()
    found = index.where(F.col("word").isin(asked))
    holding = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}  # a row for each word asked for
    if not holding:
        return spark.createDataFrame([], "position int, primary_isbn13 string, score double")
    rarity = F.create_map(*[x for word, n in holding.items() for x in (
        F.lit(word), F.log(F.lit(1 + (whole["books"] - n + 0.5) / (n + 0.5))))])
    length = F.col("length") * (whole["books"] / whole["words"])
    weight = F.col("times") * (REPEATS + 1) / (F.col("times") + REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * length))
    scores = found.groupBy("primary_isbn13").agg(F.round(F.sum(rarity[F.col("word")] * weight), 6).alias("score"))
    return top_n_with_position(scores.where("score > 0"), [F.desc("score"), F.asc("primary_isbn13")], k).select("position", "primary_isbn13", "score")


def description_search(entries: DataFrame, text: str, k: int = 10) -> DataFrame:
    """The k books whose description fits ``text`` best, with their scores."""
    books = described_books(entries)
    best = cut_lineage(best_matches(word_index(books), text, k))
    return books.join(F.broadcast(best), "primary_isbn13").select("position", "primary_isbn13", "title", "description", "score")  # k rows
