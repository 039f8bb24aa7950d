"""Report books as they leave a list, as soon as the landed responses show it.

A departure takes two weeks of one list: one with the book, and the one 7 days
later without it. They may land in any order and years apart. So every list week
is sent to two places, to meet the week after it and the week before it, and each
such meeting keeps a small state: the books of the week that landed first, until
the other one is there. Half a year of a list's meetings are looked after together,
as a group takes far longer to set up than to work on. Nothing is ever held for a
whole list.

Only the first response with books for a list week counts. A meeting that has
reported keeps only a mark, so later responses for its weeks change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from listwise.functions.columns import parse_date, parse_int
from listwise.sources.responses import resolved_list_name, valid_responses
from listwise.streaming.ingest_stream import read_response_stream

DEPARTURES = "list_name string, primary_isbn13 string, last_week date, last_rank int, known_from bigint"
_WEEK = "struct<response_id: bigint, books: array<string>, ranks: array<int>>"
_STATE = f"meetings array<struct<day: int, reported: boolean, week: {_WEEK}, following: {_WEEK}>>"
_SPAN = 182  # days of meetings in a group
_EPOCH = dt.date(1970, 1, 1)


def list_week_meetings(responses: DataFrame) -> DataFrame:
    """Every response with its books at both meetings of its list week: with the week after it, and as that of the week before."""
    weeks = valid_responses(responses).select(
        "response_id", resolved_list_name().alias("list_name"), parse_date("results.bestsellers_date").alias("date"),
        F.filter("results.books", lambda b: b["primary_isbn13"].isNotNull()).alias("listed"))
    return weeks.where(F.col("date").isNotNull() & (F.size("listed") > 0)).select(
        "list_name", "response_id", F.col("listed.primary_isbn13").alias("books"),
        F.transform("listed.rank", parse_int).alias("ranks"), F.explode(F.array(
            F.struct(F.col("date").alias("week"), F.lit(False).alias("following")),
            F.struct(F.date_sub("date", 7).alias("week"), F.lit(True).alias("following")))).alias("at")).select(
        "list_name", "at.*", "response_id", "books", "ranks")


def _first_response(landed: list[tuple]) -> tuple | None:
    """(response_id, books, ranks) of the first response for a list week; a book listed twice has its best rank."""
    if not landed:
        return None
    first, best = min(number for number, _, _ in landed), {}
    for number, books, ranks in landed:
        if number == first:
            for book, rank in zip(books, ranks):
                known = rank is not None and rank == rank
                best[book] = min(best.get(book, inf), rank if known else inf)
    return int(first), list(best), [None if rank == inf else int(rank) for rank in best.values()]


def departures(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What meetings of two weeks of a list report, each once both weeks are there."""
    meetings = {day: rest for day, *rest in state.get[0]} if state.exists else {}
    landed, left = {}, []
    for rows in batches:
        for day, second, *response in zip(*(rows[c].array for c in ("day", "following", "response_id", "books", "ranks"))):
            landed.setdefault(int(day), ([], []))[bool(second)].append(response)
    for day, (here, after) in landed.items():
        reported, week, following = meetings.get(day, (False, None, None))
        if reported:
            continue
        week, following = week or _first_response(here), following or _first_response(after)
        if week is None or following is None:
            meetings[day] = False, week, following
            continue
        meetings[day] = True, None, None
        still, last_week, known_from = set(following[1]), _EPOCH + dt.timedelta(day), max(week[0], following[0])
        left += [(key[0], book, last_week, rank, known_from) for book, rank in zip(week[1], week[2]) if book not in still]
    state.update(([(day, *rest) for day, rest in meetings.items()],))
    if left:
        found = pd.DataFrame(left, columns=["list_name", "primary_isbn13", "last_week", "last_rank", "known_from"])
        yield found.astype({"last_rank": "Int32"})


def start_departures_stream(spark: SparkSession, landing_path: str, departures_path: str, checkpoint_location: str,
                            fmt: str = "parquet", max_files_per_trigger: int | None = None,
                            available_now: bool = False) -> StreamingQuery:
    """Start writing departures to a Parquet table as response files land.

    The table's own log lists the files of each finished batch, so after a restart readers see every
    departure once.
    """
    meetings = list_week_meetings(read_response_stream(spark, landing_path, fmt, max_files_per_trigger)).withColumn("day", F.unix_date("week"))
    found = meetings.drop("week").withColumn("span", F.floor(F.col("day") / _SPAN)).groupBy(
        "list_name", "span").applyInPandasWithState(departures, DEPARTURES, _STATE, "append", GroupStateTimeout.NoTimeout)
    writer = (found.writeStream.format("parquet").outputMode("append").option("path", departures_path)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
