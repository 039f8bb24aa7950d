"""Lookups and profiles of the entry history.

Point lookups are plain filters, pushed into the Parquet scan. Whole-table
orderings are numbered with a distributed range sort
(``with_global_position``), never a single-partition window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.columns import publisher_key
from listwise.operators.relational import grouped_exact_median, with_global_position
from listwise.session import cut_lineage


def count_entries(entries: DataFrame) -> DataFrame:
    return entries.agg(F.count(F.lit(1)).alias("entries"))


def distinct_lists(entries: DataFrame) -> DataFrame:
    return entries.select("list_name").where(F.col("list_name").isNotNull()).distinct()


def entries_per_list(entries: DataFrame) -> DataFrame:
    return (
        entries.where(F.col("list_name").isNotNull())
        .groupBy("list_name").agg(F.count(F.lit(1)).alias("entries"))
    )


def entries_by_list(entries: DataFrame, list_name: str) -> DataFrame:
    """All stored weeks of one list, best rank first (nulls last)."""
    return (
        entries.where(F.col("list_name") == F.lit(list_name))
        .select("ingest_seq", "bestsellers_date", "rank", "title", "author", "primary_isbn13")
        .orderBy(F.asc_nulls_last("rank"), F.asc("ingest_seq"))
    )


def latest_week(entries: DataFrame) -> DataFrame:
    """One-row frame with the newest list week (its own aggregate, no driver round trip)."""
    return entries.agg(F.max("bestsellers_date").alias("bestsellers_date"))


def entries_by_date(entries: DataFrame, date: str | dt.date | None = None) -> DataFrame:
    """All lists' entries for one list week; the newest week when no date is given."""
    cols = ["ingest_seq", "list_name", "rank", "title", "author", "publisher"]
    if date is not None:
        return entries.where(F.col("bestsellers_date") == F.lit(date).cast("date")).select(*cols)
    # one row: a bounded broadcast
    return entries.join(F.broadcast(latest_week(entries)), "bestsellers_date", "left_semi").select(*cols)


def most_listed_isbn(entries: DataFrame) -> DataFrame:
    """One-row frame with the ISBN-13 seen most often (ties to the smallest text)."""
    counts = (
        entries.where(F.col("primary_isbn13").isNotNull())
        .groupBy("primary_isbn13").agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy(F.desc("n"), F.asc("primary_isbn13")).limit(1).select("primary_isbn13")


def book_history(entries: DataFrame, isbn13: str | None = None) -> DataFrame:
    """One book's appearances, oldest first; the most listed book when no ISBN is given."""
    if isbn13 is not None:
        rows = entries.where(F.col("primary_isbn13") == F.lit(isbn13))
    else:
        rows = entries.join(F.broadcast(most_listed_isbn(entries)), "primary_isbn13", "left_semi")
    # one book's rows (bounded by the list weeks it appeared in) form one window group
    w = Window.partitionBy("primary_isbn13").orderBy(
        F.asc_nulls_last("bestsellers_date"), F.asc("ingest_seq"))
    return rows.select(
        F.row_number().over(w).cast("int").alias("position"), "ingest_seq", "list_name",
        "bestsellers_date", "rank", "rank_last_week", "weeks_on_list")


def entries_newest_first(entries: DataFrame) -> DataFrame:
    rows = entries.select("ingest_seq", "list_name", "bestsellers_date", "rank", "title")
    return with_global_position(
        rows, [F.desc_nulls_last("bestsellers_date"), F.asc("ingest_seq")]
    ).select("position", "ingest_seq", "list_name", "bestsellers_date", "rank", "title")


def longest_running_entries(entries: DataFrame) -> DataFrame:
    rows = entries.select("ingest_seq", "title", "author", "weeks_on_list", "list_name", "rank")
    return with_global_position(
        rows, [F.desc_nulls_last("weeks_on_list"), F.asc("ingest_seq")]
    ).select("position", "ingest_seq", "title", "author", "weeks_on_list", "list_name", "rank")


def preview_entries(entries: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` entries in the order they were stored, with all their columns."""
    return entries.orderBy("ingest_seq").limit(n)


def dataset_profile(entries: DataFrame, top_k: int = 5) -> DataFrame:
    """One-row profile; every distinct count is exact and partially aggregated per task."""
    top = F.col("rank") <= top_k
    return entries.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("bestsellers_date").alias("distinct_weeks"),
        F.min("bestsellers_date").alias("first_week"),
        F.max("bestsellers_date").alias("last_week"),
        F.count_distinct("publisher").alias("distinct_publishers"),
        F.count_if(top).cast("bigint").alias("top5_rows"),
        F.count_distinct(F.when(top, F.col("publisher"))).alias("top5_publishers"),
        F.count_distinct("list_name").alias("distinct_lists"),
    )


def duplicate_entry_keys(entries: DataFrame) -> DataFrame:
    """Appearance keys stored more than once (null parts grouped together), with their copies.

    Reloads without deduplication and responses that list a book twice both
    show up here; ``distinct_ranks`` > 1 marks the second kind.
    """
    keys = ["list_name", "bestsellers_date", "primary_isbn13"]
    return (
        entries.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("rank").alias("distinct_ranks"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"))
        .where(F.col("copies") > 1)
    )


def missing_list_weeks(entries: DataFrame, step_days: int = 7) -> DataFrame:
    """Per list, the weeks between its first and last stored week that hold no rows.

    The calendar is built per list from its own span (lists x weeks rows,
    small next to the history) and anti-joined with the stored list weeks.
    """
    weeks = (
        entries.where(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull())
        .select("list_name", "bestsellers_date").distinct()
    )
    spans = weeks.groupBy("list_name").agg(
        F.min("bestsellers_date").alias("first"), F.max("bestsellers_date").alias("last"))
    calendar = spans.select(
        "list_name",
        F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {step_days} DAYS"))).alias(
            "bestsellers_date"))
    return calendar.join(weeks, ["list_name", "bestsellers_date"], "left_anti").select(
        "list_name", F.col("bestsellers_date").alias("missing_week"))


def book_list_runs(entries: DataFrame) -> DataFrame:
    """Runs of consecutive stored weeks per (book, list): start, end, length and best rank.

    Weeks are numbered per list over the weeks the history holds for it, so a
    week missing from the history does not break a run, while a book that
    leaves a list and returns starts a new one (whatever its cumulative
    weeks-on-list says). Rows without an ISBN-13, list or date are left out.
    Window partitions are one list's weeks, then one book on one list.
    """
    rows = entries.where(
        F.col("primary_isbn13").isNotNull() & F.col("list_name").isNotNull()
        & F.col("bestsellers_date").isNotNull())
    weeks = rows.select("list_name", "bestsellers_date").distinct()
    week_no = weeks.withColumn(
        "week_no", F.row_number().over(Window.partitionBy("list_name").orderBy("bestsellers_date")))
    per_book = rows.groupBy("primary_isbn13", "list_name", "bestsellers_date").agg(
        F.min("rank").alias("best_rank")).join(week_no, ["list_name", "bestsellers_date"])
    w = Window.partitionBy("primary_isbn13", "list_name").orderBy("week_no")
    island = F.col("week_no") - F.row_number().over(w)
    return per_book.withColumn("__island", island).groupBy(
        "primary_isbn13", "list_name", "__island").agg(
        F.min("bestsellers_date").alias("run_start"),
        F.max("bestsellers_date").alias("run_end"),
        F.count(F.lit(1)).alias("run_weeks"),
        F.min("best_rank").alias("best_rank"),
    ).drop("__island")


def publisher_name_variants(entries: DataFrame) -> DataFrame:
    """Publishers written more than one way (case, blanks, a trailing Inc.), with their spellings.

    The key lower-cases, trims and drops a trailing "inc"/"inc."; each key's
    spellings are a small set, gathered after per-task partial aggregation.
    """
    rows = entries.where(F.col("publisher").isNotNull()).withColumn(
        "publisher_key", publisher_key("publisher"))
    return (
        rows.groupBy("publisher_key").agg(
            F.array_sort(F.collect_set("publisher")).alias("spellings"),
            F.count(F.lit(1)).alias("entries"))
        .where(F.size("spellings") > 1)
        .select("publisher_key", F.size("spellings").alias("variants"),
                F.array_join("spellings", " | ").alias("spellings"), "entries")
    )


def title_variants_per_isbn(entries: DataFrame) -> DataFrame:
    """ISBN-13s stored under more than one exact title, with the titles and their span of weeks."""
    rows = entries.where(F.col("primary_isbn13").isNotNull() & F.col("title").isNotNull())
    return (
        rows.groupBy("primary_isbn13").agg(
            F.array_sort(F.collect_set("title")).alias("titles"),
            F.min("bestsellers_date").alias("first_week"),
            F.max("bestsellers_date").alias("last_week"))
        .where(F.size("titles") > 1)
        .select("primary_isbn13", F.size("titles").alias("variants"),
                F.array_join("titles", " | ").alias("titles"), "first_week", "last_week")
    )


def list_week_coverage(entries: DataFrame, step_days: int = 7) -> DataFrame:
    """Per list and calendar year: weeks expected between the list's first and last stored
    week, weeks stored, and weeks missing."""
    weeks = (
        entries.where(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull())
        .select("list_name", "bestsellers_date").distinct()
    )
    spans = weeks.groupBy("list_name").agg(
        F.min("bestsellers_date").alias("first"), F.max("bestsellers_date").alias("last"))
    calendar = spans.select(
        "list_name",
        F.explode(F.sequence("first", "last", F.expr(f"INTERVAL {step_days} DAYS"))).alias(
            "bestsellers_date"))
    marked = calendar.join(weeks.withColumn("stored", F.lit(1)),
                           ["list_name", "bestsellers_date"], "left")
    return marked.groupBy("list_name", F.year("bestsellers_date").alias("year")).agg(
        F.count(F.lit(1)).alias("weeks_expected"),
        F.count("stored").alias("weeks_stored"),
    ).withColumn("weeks_missing", F.col("weeks_expected") - F.col("weeks_stored"))


def list_depth_changes(entries: DataFrame) -> DataFrame:
    """List weeks whose depth (highest stored rank) differs from the list's previous stored week.

    Depth per list week is a partially aggregated max; the comparison is a
    window over one list's weeks.
    """
    depth = (
        entries.where(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull())
        .groupBy("list_name", "bestsellers_date").agg(F.max("rank").alias("depth"))
    )
    w = Window.partitionBy("list_name").orderBy("bestsellers_date")
    return depth.withColumn("previous_depth", F.lag("depth").over(w)).where(
        F.col("previous_depth").isNotNull() & ~F.col("depth").eqNullSafe(F.col("previous_depth")))


def list_turnover(entries: DataFrame) -> DataFrame:
    """Per list week that follows another one after 7 days: books that entered, stayed and left.

    ``avg_move`` is how far the books that stayed moved in rank. Each book of a week is sent to its own
    week and to the next one, so one aggregation by book compares the two weeks without a join.
    """
    week = ["list_name", "bestsellers_date"]
    books = (entries.dropna(subset=[*week, "primary_isbn13"]).groupBy(*week, "primary_isbn13")
             .agg(F.min("rank").alias("rank")))
    at = F.array(F.struct(F.col("bestsellers_date").alias("week"), F.lit(True).alias("now")),
                 F.struct(F.date_add("bestsellers_date", 7).alias("week"), F.lit(False).alias("now")))
    both = (books.select("list_name", "primary_isbn13", "rank", F.explode(at).alias("at"))
            .groupBy("list_name", F.col("at.week").alias("bestsellers_date"), "primary_isbn13")
            .agg(F.bool_or("at.now").alias("now"), F.bool_or(~F.col("at.now")).alias("before"),
                 F.max(F.when(F.col("at.now"), F.col("rank"))).alias("rank"),
                 F.max(F.when(~F.col("at.now"), F.col("rank"))).alias("rank_before")))
    now, before = F.col("now"), F.col("before")
    return (both.groupBy(*week)
            .agg(F.count_if(now & ~before).alias("entered"), F.count_if(now & before).alias("stayed"),
                 F.count_if(before & ~now).alias("left_list"),
                 F.avg(F.abs(F.col("rank") - F.col("rank_before"))).alias("avg_move"))
            .where((F.col("entered") + F.col("stayed") > 0) & (F.col("left_list") + F.col("stayed") > 0)))


def book_performance(entries: DataFrame) -> DataFrame:
    """The career of every book: when it charted, how high, for how long and on how many lists.

    Title, author and publisher are the latest that are known, each on its own.
    """
    age = F.struct("bestsellers_date", -F.col("ingest_seq"))
    week = F.col("bestsellers_date")

    def latest(name):
        return F.max_by(name, F.when(F.col(name).isNotNull(), age)).alias(name)

    return entries.where(F.col("primary_isbn13").isNotNull()).groupBy("primary_isbn13").agg(
        latest("title"), latest("author"), latest("publisher"),
        F.min(week).alias("first_week"), F.max(week).alias("last_week"),
        F.count_distinct(week).alias("weeks_charted"),
        F.count_distinct(F.when(F.col("rank") == 1, week)).alias("weeks_at_one"),
        F.min("rank").alias("peak_rank"), F.max("weeks_on_list").alias("longest_stay"),
        F.count_distinct("list_name").alias("lists"))


def cross_list_books(entries: DataFrame) -> DataFrame:
    """Books that are on several lists in one week: a row for each of those lists, naming the others.

    The lists of one book in one week are few, so they are gathered in one array and taken apart again.
    """
    placed = (entries.dropna(subset=["list_name", "bestsellers_date", "primary_isbn13"])
              .groupBy("primary_isbn13", "bestsellers_date", "list_name").agg(F.min("rank").alias("rank")))
    weeks = placed.groupBy("primary_isbn13", "bestsellers_date").agg(
        F.sort_array(F.collect_list(F.struct("list_name", "rank"))).alias("on")).where(F.size("on") > 1)
    return weeks.select("*", F.explode("on").alias("one")).select(
        "one.list_name", "bestsellers_date", "primary_isbn13", "one.rank",
        F.array_remove(F.col("on.list_name"), F.col("one.list_name")).alias("other_lists"))


def release_timing(entries: DataFrame) -> DataFrame:
    """How books chart by the calendar month in which they came out, October to December marked as holiday releases.

    ``entries`` carry the book's own publication date; the first one known for a book is its release.
    """
    released = F.col("book_published_date")
    books = entries.where(F.col("primary_isbn13").isNotNull()).groupBy("primary_isbn13").agg(
        F.min_by(released, F.when(released.isNotNull(), F.col("ingest_seq"))).alias("release"),
        F.min("rank").alias("peak"), F.count_distinct("bestsellers_date").alias("weeks"),
        F.min("bestsellers_date").alias("first_week"),
    ).where(F.col("release").isNotNull()).select(
        F.month("release").alias("release_month"), "peak", "weeks", F.datediff("first_week", "release").alias("wait"))
    books = cut_lineage(books)  # read for the means and for the median
    means = books.groupBy("release_month").agg(
        F.count(F.lit(1)).alias("books"), F.avg("peak").alias("avg_peak_rank"), F.avg("weeks").alias("avg_weeks_charted"))
    waits = grouped_exact_median(books, ["release_month"], "wait", "median_days_to_chart")
    return means.join(waits, "release_month", "left").select(
        "release_month", (F.col("release_month") >= 10).cast("int").alias("holiday_release"),
        "books", "avg_peak_rank", "avg_weeks_charted", "median_days_to_chart")


def repeated_entries(entries: DataFrame) -> DataFrame:
    """Rows that repeat an earlier one in all but ``ingest_seq`` and ``fetched_at``, and the row that they repeat.

    What is repeated is found by counting and written, so that the join can split a row with very many repeats.
    """
    same = [c for c in entries.columns if c not in ("ingest_seq", "fetched_at")]
    sets = entries.groupBy(*same).agg(F.min("ingest_seq").alias("kept_ingest_seq"), F.count(F.lit(1)).alias("n"))
    sets = cut_lineage(sets.where(F.col("n") > 1).select(F.xxhash64(*same).alias("key"), "kept_ingest_seq", F.struct(*same).alias("row")))
    rows = entries.select("ingest_seq", F.xxhash64(*same).alias("key"), F.struct(*same).alias("same"))
    return rows.join(sets, "key").where(
        (F.col("same") == F.col("row")) & (F.col("ingest_seq") != F.col("kept_ingest_seq"))).select("ingest_seq", "kept_ingest_seq")


def snapshot_changes(entries: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Appearances that replacing the history with a (typed) snapshot would add, lose or change.

    An appearance is a list, week and book, and null parts are equal. Each distinct row content is counted on both sides
    first, so repeats of a row are no change and a much repeated one is no burden.
    """
    key = ["list_name", "bestsellers_date", "primary_isbn13"]
    content = [c for c in snapshot.columns if c not in ("ingest_seq", "fetched_at")]
    sides = entries.select(*content, F.lit(1).alias("h"), F.lit(0).alias("s")).unionByName(
        snapshot.select(*content, F.lit(0).alias("h"), F.lit(1).alias("s")))
    counted = sides.groupBy(*content).agg(F.sum("h").alias("h"), F.sum("s").alias("s"))
    change = F.when(F.col("history_rows") == 0, "added").when(F.col("snapshot_rows") == 0, "lost").otherwise("changed")
    return (counted.groupBy(*key)
            .agg(F.sum("h").alias("history_rows"), F.sum("s").alias("snapshot_rows"),
                 F.bool_or((F.col("h") == 0) | (F.col("s") == 0)).alias("differs"))
            .where("differs").select(*key, change.alias("change"), "history_rows", "snapshot_rows"))
