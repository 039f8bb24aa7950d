"""Landed raw responses: list responses and list-directory (overview) responses.

Every leaf arrives as text. A response is valid when its status is 'OK' and
it carries results; anything else is dropped without error. Books are
flattened with ``posexplode`` in the task that holds the response, and
numbers and dates are parsed null-on-failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.functions.columns import parse_date, parse_int, parse_price
from listwise.schema import LIST_RESPONSE_SCHEMA, OVERVIEW_RESPONSE_SCHEMA


def read_landed_json(spark, path: str, kind: str = "list") -> DataFrame:
    """Read landed JSON response files with the fixed all-text schema (no inference)."""
    schema = LIST_RESPONSE_SCHEMA if kind == "list" else OVERVIEW_RESPONSE_SCHEMA
    return spark.read.schema(schema).json(path)


def is_valid(responses: DataFrame):
    return (F.col("status") == "OK") & F.col("results").isNotNull()


def valid_responses(responses: DataFrame) -> DataFrame:
    return responses.where(is_valid(responses))


def book_count(books="results.books"):
    """Number of books in a response; 0 for an empty or missing array."""
    b = F.col(books) if isinstance(books, str) else books
    return F.when(b.isNull(), F.lit(0)).otherwise(F.size(b))


def resolved_list_name():
    """The requested slug, else the response's own list name, else ''."""
    return F.coalesce(F.nullif(F.col("requested_list"), F.lit("")),
                      F.col("results.list_name"), F.lit(""))


def flatten_list_responses(responses: DataFrame) -> DataFrame:
    """One typed row per listed book of every valid response, list-level fields repeated."""
    exploded = valid_responses(responses).select(
        "response_id",
        resolved_list_name().alias("list_name"),
        parse_date("results.bestsellers_date").alias("bestsellers_date"),
        parse_date("results.published_date").alias("published_date"),
        F.posexplode("results.books").alias("position", "b"),
    )
    return exploded.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "list_name", "bestsellers_date", "published_date",
        parse_int("b.rank").alias("rank"),
        parse_int("b.rank_last_week").alias("rank_last_week"),
        parse_int("b.weeks_on_list").alias("weeks_on_list"),
        F.col("b.title").alias("title"),
        F.col("b.author").alias("author"),
        F.col("b.publisher").alias("publisher"),
        F.col("b.description").alias("description"),
        parse_price("b.price").alias("price"),
        F.col("b.primary_isbn10").alias("primary_isbn10"),
        F.col("b.primary_isbn13").alias("primary_isbn13"),
        F.col("b.amazon_product_url").alias("amazon_product_url"),
    )


def _unparsed(parsers: dict, of: str):
    """One row (field, value) for each non-null text of the struct ``of`` that its parser turns into null."""
    found = []
    for name, parse in parsers.items():
        text = F.col(f"{of}.{name}")
        found.append(F.when(text.isNotNull() & parse(text).isNull(),
                            F.struct(F.lit(name).alias("field"), text.alias("value"))))
    return F.explode(F.array_compact(F.array(*found))).alias("fault")


def landed_faults(responses: DataFrame) -> DataFrame:
    """What ``flatten_list_responses`` drops or blanks: (response_id, position, field, value).

    A response that is not 'OK' has the fault ``status``, one without results the fault ``results``,
    and neither has others. A response without books has the fault ``books``. A date or number that
    can't be read has the name of its field and its text as it landed; ``position`` tells which book
    it belongs to.
    """
    nowhere, nothing = F.lit(None).cast("int").alias("position"), F.lit(None).cast("string")
    failed = ~F.col("status").eqNullSafe("OK")
    whole = responses.select(
        "response_id", nowhere,
        F.when(failed, "status").when(F.col("results").isNull(), "results")
        .when(book_count() == 0, "books").alias("field"),
        F.when(failed, F.col("status")).otherwise(nothing).alias("value")).where(F.col("field").isNotNull())
    valid = valid_responses(responses)
    dates = valid.select("response_id", nowhere, _unparsed(
        {"bestsellers_date": parse_date, "published_date": parse_date}, "results"))
    books = valid.select("response_id", F.posexplode("results.books").alias("position", "book")).select(
        "response_id", "position", _unparsed(
            {"rank": parse_int, "rank_last_week": parse_int, "weeks_on_list": parse_int, "price": parse_price}, "book"))
    return whole.unionByName(dates.unionByName(books).select("response_id", "position", "fault.field", "fault.value"))


def current_list_responses(responses: DataFrame) -> DataFrame:
    """Per requested list, its newest valid response (ties to the lowest response_id)."""
    # only list-level fields and the book count travel through the aggregation, not the books
    v = valid_responses(responses).select(
        "requested_list",
        F.struct(
            parse_date("requested_date").alias("request_date"),
            F.col("response_id"),
            F.col("results.list_name").alias("results_list_name"),
            parse_date("results.bestsellers_date").alias("bestsellers_date"),
            parse_date("results.published_date").alias("published_date"),
            book_count().alias("books"),
        ).alias("n"),
    )
    newest = v.groupBy("requested_list").agg(
        F.max_by("n", F.struct(F.col("n.request_date"), (-F.col("n.response_id")).alias("r")))
        .alias("n"))
    return newest.select(F.col("requested_list").alias("list_name"), "n.*")


def list_catalog(overviews: DataFrame) -> DataFrame:
    """Slugs and display names of the lists in the newest valid overview(s)."""
    v = valid_responses(overviews).withColumn("d", parse_date("requested_date"))
    newest = v.agg(F.max("d").alias("d"))  # one row: a bounded broadcast
    lists = (
        v.join(F.broadcast(newest), "d", "left_semi")
        .select("response_id", F.posexplode("results.lists").alias("pos", "l"))
        .where(F.col("l.list_name_encoded").isNotNull())
    )
    return lists.groupBy(F.col("l.list_name_encoded").alias("list_name_encoded")).agg(
        F.min_by(F.col("l.list_name"), F.struct("response_id", "pos")).alias("list_name"))


def list_response_for_date(responses: DataFrame, list_name: str, date=None) -> DataFrame:
    """The books of one list as it was answered for a requested date, or for its newest one, in the order received.

    Of several valid responses the one with the lowest response_id counts.
    """
    asked = parse_date("requested_date")
    found = (F.col("requested_list") == list_name) & asked.isNotNull()
    if date is not None:
        found &= asked == F.lit(date).cast("date")
    one = valid_responses(responses).where(found).orderBy(asked.desc(), "response_id").limit(1)
    return flatten_list_responses(one).select(
        "response_id", "position", "bestsellers_date", "published_date", "rank", "rank_last_week", "weeks_on_list",
        "title", "author", "publisher", "primary_isbn13")


def overview_for_date(overviews: DataFrame, date=None) -> DataFrame:
    """List-directory entries of the overview(s) for one requested date (the newest if none), in the order received.

    No status check is made, as the directory is read whatever it reports;
    a response without results doesn't count.
    """
    asked = parse_date("requested_date")
    rows = overviews.where(F.col("results").isNotNull())
    if date is not None:
        rows = rows.where(asked == F.lit(date).cast("date"))
    else:
        newest = rows.agg(F.max(asked).alias("__d"))  # one row: a bounded broadcast
        rows = rows.join(F.broadcast(newest), asked == F.col("__d"), "left_semi")
    return rows.select(
        "response_id", "requested_date", F.posexplode("results.lists").alias("position", "l"),
        parse_date("results.bestsellers_date").alias("bestsellers_date"),
        parse_date("results.published_date").alias("published_date"),
    ).select("response_id", "requested_date", "position", "l.list_name", "l.display_name", "l.list_name_encoded", "l.updated",
             "bestsellers_date", "published_date")
