"""Fixed schemas of the entry history and of the landed raw responses.

Raw responses are read with every leaf as text so that nothing is inferred
(ISBNs keep leading zeros, an empty string stays an empty string); the typed
entry schema is applied afterwards by explicit, null-on-failure parsing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed columns of one stored appearance, in storage order.
ENTRY_FIELDS: list[T.StructField] = [
    T.StructField("ingest_seq", T.LongType(), False),
    T.StructField("list_name", T.StringType()),
    T.StructField("bestsellers_date", T.DateType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("rank_last_week", T.IntegerType()),
    T.StructField("weeks_on_list", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("primary_isbn10", T.StringType()),
    T.StructField("primary_isbn13", T.StringType()),
    T.StructField("amazon_product_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]
ENTRY_SCHEMA = T.StructType(ENTRY_FIELDS)
ENTRY_COLUMNS = [f.name for f in ENTRY_FIELDS]

# The identity of one appearance: a book on one list in one week.
ENTRY_KEY = ["list_name", "bestsellers_date", "primary_isbn13"]

# Book-level fields as a list response carries them (all text).
BOOK_TEXT_FIELDS = [
    "rank", "rank_last_week", "weeks_on_list", "title", "author", "publisher",
    "description", "price", "primary_isbn10", "primary_isbn13", "amazon_product_url",
]

_BOOK_TEXT = T.StructType([T.StructField(n, T.StringType()) for n in BOOK_TEXT_FIELDS])

LIST_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("requested_list", T.StringType(), False),
    T.StructField("requested_date", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("status", T.StringType()),
    T.StructField("results", T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("bestsellers_date", T.StringType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("books", T.ArrayType(_BOOK_TEXT)),
    ])),
])

OVERVIEW_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("requested_date", T.StringType(), False),
    T.StructField("status", T.StringType()),
    T.StructField("results", T.StructType([
        T.StructField("bestsellers_date", T.StringType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("lists", T.ArrayType(T.StructType([
            T.StructField("list_name", T.StringType()),
            T.StructField("display_name", T.StringType()),
            T.StructField("list_name_encoded", T.StringType()),
            T.StructField("updated", T.StringType()),
        ]))),
    ])),
])

# A snapshot export keeps every field as text, plus the store identifier.
SNAPSHOT_TEXT_FIELDS = [
    "list_name", "bestsellers_date", "published_date", *BOOK_TEXT_FIELDS, "fetched_at",
]
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType(), False)]
    + [T.StructField(n, T.StringType()) for n in SNAPSHOT_TEXT_FIELDS]
)

LIST_GENRE_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType(), False),
    T.StructField("genre", T.StringType(), False),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("polarity", T.DecimalType(6, 3), False),
    T.StructField("subjectivity", T.DecimalType(6, 3), False),
    T.StructField("intensity", T.DecimalType(6, 3), False),
])
