"""What the history itself says about an entry: details known by its week, and the source's counts held against earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ["title", "author", "publisher", "description"]


def details_as_of(entries: DataFrame) -> DataFrame:
    """Every entry of a known book and week with the book's details as known in that week.

    Each detail is the newest one that is not blank, of any list, up to the entry's own week (ties to the
    row stored first), so a gap is filled from an earlier week and later weeks change nothing. Rows are
    reduced to one for each book and week before anything is carried forward.
    """
    key = ["primary_isbn13", "bestsellers_date"]
    rows = entries.dropna(subset=key)

    def first_given(detail: str) -> F.Column:
        return F.min_by(detail, F.when(F.trim(detail) != "", F.col("ingest_seq"))).alias(detail)

    so_far = Window.partitionBy("primary_isbn13").orderBy("bestsellers_date")  # a row for each week at most
    known = rows.groupBy(*key).agg(*[first_given(d) for d in DETAILS]).select(
        *key, *[F.last(d, ignorenulls=True).over(so_far).alias(d) for d in DETAILS])
    return rows.select("ingest_seq", *key).join(known, key).select("ingest_seq", *key, *DETAILS)


def source_claims_check(entries: DataFrame) -> DataFrame:
    """Entries whose stated last-week rank or weeks on list the stored history contradicts: one row for each wrong claim.

    A last-week rank is held against the same list exactly 7 days before, if that week is stored: it must be
    a rank the book had then, or 0 if the book was not listed. Weeks on list must have grown by at least 1, and
    by no more than the weeks that passed, since the book's latest earlier week that states them. Where the
    history can't tell, nothing is reported. ``stored`` is what the history says.
    """
    key = ["list_name", "primary_isbn13", "bestsellers_date"]
    rows = entries.dropna(subset=key)
    day = F.unix_date("bestsellers_date")
    week_before = F.date_add("bestsellers_date", 7).alias("bestsellers_date")
    followed = rows.select("list_name", week_before, F.lit(True).alias("checked")).distinct()
    book = Window.partitionBy("list_name", "primary_isbn13").orderBy(day)  # a row for each week at most
    weeks = rows.groupBy(*key).agg(
        F.collect_set("rank").alias("ranks"),
        F.max(F.when(F.col("weeks_on_list").isNotNull(), F.struct("weeks_on_list", "bestsellers_date"))).alias("stated"))
    before = weeks.select(
        *key, F.first("ranks").over(book.rangeBetween(-7, -7)).alias("ranks"),
        F.last("stated", ignorenulls=True).over(book.rangeBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    known = rows.select("ingest_seq", *key, "rank_last_week", "weeks_on_list").join(before, key).join(
        followed, ["list_name", "bestsellers_date"], "left")

    rank, growth = F.col("rank_last_week"), F.col("weeks_on_list") - F.col("earlier.weeks_on_list")
    wrong_rank = F.col("checked") & F.when(F.col("ranks").isNull(), rank != 0).otherwise(
        (F.size("ranks") > 0) & ~F.array_contains("ranks", rank))
    wrong_weeks = (growth < 1) | (growth * 7 > F.date_diff("bestsellers_date", "earlier.bestsellers_date"))

    def claim(wrong: F.Column, name: str, stored: F.Column) -> F.Column:
        return F.when(wrong, F.struct(F.lit(name).alias("claim"), F.col(name).alias("stated"), stored.alias("stored")))

    return known.select("ingest_seq", F.explode(F.array_compact(F.array(
        claim(rank.isNotNull() & wrong_rank, "rank_last_week", F.coalesce(F.array_min("ranks"), F.lit(0))),
        claim(wrong_weeks, "weeks_on_list", F.col("earlier.weeks_on_list"))))).alias("c")).select("ingest_seq", "c.*")
