"""Do crowded debut weeks hurt a book?

A row is a debut when it was not on the list the week before (rank last
week 0 or null), so a return after a gap counts too. A list week is Crowded
when it has at least ``threshold`` debuts. The week's count is attached to
each row with a window partitioned by list week (groups of list depth), so
the per-entry view costs one shuffle and no join. Medians are exact and
computed from (level, value) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.columns import competition_level, is_debut
from listwise.operators.relational import grouped_exact_median

WEEK = ["list_name", "bestsellers_date"]


def _check_threshold(threshold: int) -> None:
    if not 1 <= threshold <= 10:
        raise ValueError("threshold must be between 1 and 10")


def competition_scores(entries: DataFrame, threshold: int = 5) -> DataFrame:
    _check_threshold(threshold)
    rows = entries.where(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull())
    return (
        rows.groupBy(*WEEK)
        .agg(F.sum(is_debut("rank_last_week")).cast("bigint").alias("debut_count"))
        .withColumn("competition_level", competition_level("debut_count", threshold))
    )


def with_competition(entries: DataFrame, threshold: int = 5) -> DataFrame:
    """Every entry with is_debut, its week's debut_count and competition_level."""
    _check_threshold(threshold)
    keyed = F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull()
    # rows missing a list or week get no count; giving each its own partition key
    # keeps them from piling into one window partition
    week = Window.partitionBy(*WEEK, F.when(~keyed, F.col("ingest_seq")))
    count = F.when(keyed, F.sum(is_debut("rank_last_week")).over(week).cast("bigint"))
    return (
        entries.withColumn("is_debut", is_debut("rank_last_week"))
        .withColumn("debut_count", count)
        .withColumn("competition_level",
                    F.when(keyed, competition_level("debut_count", threshold)))
    )


def entries_with_competition(entries: DataFrame, threshold: int = 5) -> DataFrame:
    return with_competition(entries, threshold).select(
        "ingest_seq", "is_debut", "debut_count", "competition_level")


def competition_debut_rank(entries: DataFrame, threshold: int = 5) -> DataFrame:
    debuts = (
        with_competition(entries, threshold)
        .where((F.col("is_debut") == 1) & F.col("competition_level").isNotNull())
    )
    stats = debuts.groupBy("competition_level").agg(
        F.avg("rank").alias("avg_initial_rank"), F.count("rank").alias("debut_count"))
    med = grouped_exact_median(debuts, ["competition_level"], "rank", "median_initial_rank")
    return stats.join(med, "competition_level", "left").select(
        "competition_level", F.lit("Initial Rank").alias("metric"), "avg_initial_rank",
        "median_initial_rank", "debut_count")


def competition_persistence(entries: DataFrame, threshold: int = 5) -> DataFrame:
    rows = with_competition(entries, threshold).where(F.col("competition_level").isNotNull())
    stats = rows.groupBy("competition_level").agg(
        F.avg("weeks_on_list").alias("avg_weeks_on_list"),
        F.count("weeks_on_list").alias("total_book_entries"))
    med = grouped_exact_median(rows, ["competition_level"], "weeks_on_list", "median_weeks_on_list")
    return stats.join(med, "competition_level", "left").select(
        "competition_level", F.lit("Persistence").alias("metric"), "avg_weeks_on_list",
        "median_weeks_on_list", "total_book_entries")


def approx_median_weeks_by_competition(entries: DataFrame, threshold: int = 5,
                                       accuracy: int = 10_000) -> DataFrame:
    """Median weeks per level from a mergeable quantile sketch (rank error 1/accuracy)."""
    rows = with_competition(entries, threshold).where(F.col("competition_level").isNotNull())
    return rows.groupBy("competition_level").agg(
        F.percentile_approx("weeks_on_list", 0.5, accuracy).cast("int").alias("approx_median_weeks"),
        F.count("weeks_on_list").alias("total_book_entries"))


def _new_runs(entries: DataFrame, threshold: int) -> DataFrame:
    """Every week of the runs that begin with a debut, with the competition level of the run's first week.

    A run is consecutive stored weeks of one book on one list. One that was
    already under way when the history begins has no debut and is left out.
    ``ended`` tells whether the book had left before the list's last stored week.
    """
    rows = entries.where(
        F.col("primary_isbn13").isNotNull() & F.col("list_name").isNotNull()
        & F.col("bestsellers_date").isNotNull())
    by_date = Window.partitionBy("list_name").orderBy("bestsellers_date")
    weeks = rows.select(*WEEK).distinct().select(
        *WEEK, F.row_number().over(by_date).alias("week_no"),
        F.lead("bestsellers_date").over(by_date).isNotNull().alias("followed"))
    per_book = rows.groupBy("primary_isbn13", *WEEK).agg(
        F.min("rank").alias("best_rank"), F.max(is_debut("rank_last_week")).alias("debut")).join(weeks, WEEK)
    book = Window.partitionBy("primary_isbn13", "list_name").orderBy("week_no")
    run = Window.partitionBy("primary_isbn13", "list_name", "__island")
    placed = per_book.withColumn("__island", F.col("week_no") - F.row_number().over(book)).select(
        "list_name", "best_rank",
        F.min("bestsellers_date").over(run).alias("bestsellers_date"),
        F.row_number().over(run.orderBy("week_no")).cast("int").alias("run_week"),
        F.count(F.lit(1)).over(run).alias("run_weeks"),
        F.min("followed").over(run).alias("ended"),
        F.first("debut").over(run.orderBy("week_no")).alias("debut"))
    levels = competition_scores(entries, threshold).select(*WEEK, "competition_level")
    return placed.where(F.col("debut") == 1).join(levels, WEEK)


def debut_run_length_by_competition(entries: DataFrame, threshold: int = 5) -> DataFrame:
    """How long a debuting book stays on a list when it arrives in a crowded or a quiet week.

    Per competition level of the debut week: number of runs, mean and exact
    median run length in weeks. Runs that go on in the list's last stored
    week are left out, because their length is not known yet.
    """
    runs = _new_runs(entries, threshold).where((F.col("run_week") == 1) & F.col("ended"))
    stats = runs.groupBy("competition_level").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("run_weeks").alias("avg_run_weeks"))
    med = grouped_exact_median(runs, ["competition_level"], "run_weeks", "median_run_weeks")
    return stats.join(med, "competition_level", "left").select(
        "competition_level", "runs", "avg_run_weeks", "median_run_weeks")


def debut_rank_trajectory(entries: DataFrame, threshold: int = 5) -> DataFrame:
    """Mean rank in the 1st, 2nd, 3rd ... week after a debut, by the competition level of the debut week.

    Runs that go on in the list's last stored week count with the weeks they have.
    """
    return _new_runs(entries, threshold).groupBy("competition_level", "run_week").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("best_rank").alias("avg_rank"))
