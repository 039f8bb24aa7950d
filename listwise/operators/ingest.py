"""Choosing which landed rows are new to the history.

The key of an appearance is (list_name, bestsellers_date, primary_isbn13),
compared null-safely (two null ISBNs are the same key). A candidate is new
when no stored row has its key and no candidate that comes earlier (lower
response_id, or an explicit order) has it; several candidates of the same
response sharing a key are all new.

The stored side is first narrowed to the candidates' week range (a filter
pushed into the Parquet scan) and then, map-side, to the list weeks the
candidates touch (a size-checked broadcast of those weeks), so a replay
against a very large history reads and shuffles only the relevant keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.operators.relational import BROADCAST_ROW_LIMIT
from listwise.schema import ENTRY_KEY
from listwise.session import cut_lineage


def _null_safe(left: DataFrame, right: DataFrame, cols) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _week_bounds(weeks: DataFrame):
    """One pass over the candidate weeks: their number, date range and whether any is null."""
    return weeks.agg(F.count(F.lit(1)).alias("n"),
                     F.min("bestsellers_date").alias("lo"), F.max("bestsellers_date").alias("hi"),
                     F.count_if(F.col("bestsellers_date").isNull()).alias("nulls")).first()


def _week_range_filter(bounds):
    """A scan filter keeping stored rows whose week could match a candidate's.

    It is pushed into the Parquet reader, so a week-clustered store skips the
    row groups outside the candidates' weeks.
    """
    in_range = (F.lit(False) if bounds["lo"] is None
                else F.col("bestsellers_date").between(bounds["lo"], bounds["hi"]))
    return in_range | F.col("bestsellers_date").isNull() if bounds["nulls"] else in_range


def unseen_candidates(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose key no stored row has (null-safe)."""
    # the week set is read for its bounds and by the semi join: built once
    weeks = cut_lineage(candidates.select("list_name", "bestsellers_date").distinct())
    bounds = _week_bounds(weeks)
    keys = stored.where(_week_range_filter(bounds)).select(*ENTRY_KEY)
    if bounds["n"] <= BROADCAST_ROW_LIMIT:
        w = F.broadcast(weeks.alias("w"))
        keys = keys.alias("k").join(
            w, _null_safe(keys.alias("k"), w, ["list_name", "bestsellers_date"]), "left_semi")
    keys = keys.distinct()
    c, k = candidates.alias("c"), keys.alias("k")
    return c.join(k, _null_safe(c, k, ENTRY_KEY), "left_anti")


def first_arrivals(candidates: DataFrame, order: str = "response_id") -> DataFrame:
    """Keep, per key, every candidate of the earliest ``order`` value.

    The earliest value per key is a partially aggregated ``min`` (null key
    parts group together, as the null-safe rule requires), joined back
    null-safely; a key shared by very many candidates is then a skewed join
    partition that adaptive execution splits, not a window partition that
    one task must hold.
    """
    firsts = candidates.groupBy(*ENTRY_KEY).agg(F.min(order).alias("__first"))
    c, f = candidates.alias("c"), firsts.alias("f")
    cond = _null_safe(c, f, ENTRY_KEY) & (F.col(f"c.{order}") == F.col("f.__first"))
    return c.join(f, cond, "left_semi")


def select_new_rows(candidates: DataFrame, stored: DataFrame, order: str = "response_id") -> DataFrame:
    return first_arrivals(unseen_candidates(candidates, stored), order)
