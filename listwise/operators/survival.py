"""How long debuting books stay on a list, with the runs that are not over yet.

A run is a book on one list in weeks that follow each other every 7 days,
beginning with a debut. Its length is only known once the list's next week is
stored without the book. Leaving out the others would favour short runs, so
every run counts as at risk of leaving for as many weeks as it was watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.columns import competition_level, is_debut
from listwise.session import cut_lineage

LEVELS = ["Crowded", "Quiet"]


def debut_runs(entries: DataFrame, threshold: int = 5) -> DataFrame:
    """One row for each run: competition_level of its first week, its weeks, and whether the book was seen to leave.

    ``left`` is false while the week after the run's last one is not stored. Rows without a list, week
    or ISBN-13 belong to no run, but count among the debuts that make a week crowded.
    """
    day = F.unix_date("bestsellers_date")
    weeks = cut_lineage(
        entries.where(F.col("list_name").isNotNull() & F.col("bestsellers_date").isNotNull())
        .groupBy("list_name", day.alias("day")).agg(
            F.sum(is_debut("rank_last_week")).alias("debuts"), F.count("primary_isbn13").alias("books"))
        .select("list_name", "day", competition_level("debuts", threshold).alias("competition_level"),
                (F.col("books") > 0).alias("stored")))
    present = (entries.dropna(subset=["list_name", "bestsellers_date", "primary_isbn13"])
               .groupBy("list_name", "primary_isbn13", day.alias("day"))
               .agg(F.max(is_debut("rank_last_week")).alias("debut")))
    # days that are whole weeks apart share a weekday, and within it their week numbers
    one = ["list_name", "primary_isbn13", "weekday"]
    placed = (present.withColumn("weekday", F.pmod("day", F.lit(7)))
              .withColumn("run", F.col("day") - 7 * F.row_number().over(Window.partitionBy(*one).orderBy("day"))))
    runs = placed.groupBy(*one, "run").agg(
        F.min("day").alias("day"), F.count(F.lit(1)).alias("weeks"), F.min_by("debut", "day").alias("debut"))
    after = weeks.where("stored").select("list_name", (F.col("day") - 7).alias("last"), F.lit(True).alias("left"))
    return (runs.where(F.col("debut") == 1)
            .withColumn("last", (F.col("day") + 7 * (F.col("weeks") - 1)).cast("int"))
            .join(weeks.select("list_name", "day", "competition_level"), ["list_name", "day"])
            .join(after, ["list_name", "last"], "left")
            .select("competition_level", F.col("weeks").cast("int").alias("weeks"), F.coalesce("left", F.lit(False)).alias("left")))


def log_rank(table: DataFrame) -> float | None:
    """The log-rank chi-square between the two levels of a survival table; None without variance."""
    def of(level: str, count: str):
        return F.sum(F.when(F.col("competition_level") == level, F.col(count)).otherwise(0)).cast("double")

    week = table.groupBy("week").agg(of(LEVELS[0], "at_risk").alias("a"), of(LEVELS[1], "at_risk").alias("b"),
                                     of(LEVELS[0], "left_list").alias("left_a"), F.sum("left_list").alias("left"))
    n = F.col("a") + F.col("b")
    found = week.agg(
        F.sum(F.col("left_a") - F.col("left") * F.col("a") / n).alias("more"),
        F.sum(F.when(n > 1, F.col("left") * F.col("a") * F.col("b") * (n - F.col("left")) / (n * n * (n - 1)))
              .otherwise(0.0)).alias("variance")).first()
    return found["more"] ** 2 / found["variance"] if found["variance"] else None


def chart_survival(entries: DataFrame, threshold: int = 5) -> DataFrame:
    """Per competition level of the debut week and week n of a run, the chance of still being listed after n weeks.

    The runs are counted by level and length first; all that follows works on those counts, which are
    as many as a run can have weeks.
    """
    counts = cut_lineage(debut_runs(entries, threshold).groupBy("competition_level", "weeks").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("left").alias("left_list")))
    longest = counts.groupBy("competition_level").agg(F.max("weeks").alias("longest"))
    grid = longest.select("competition_level", F.explode(F.sequence(F.lit(1), "longest")).alias("weeks"))
    later = Window.partitionBy("competition_level").orderBy(F.desc("weeks")).rowsBetween(Window.unboundedPreceding, -1)
    risk = F.coalesce(F.sum("runs").over(later), F.lit(0)) + F.col("left_list")
    table = cut_lineage(
        grid.join(counts, ["competition_level", "weeks"], "left").fillna(0, ["runs", "left_list"])
        .withColumn("at_risk", risk).where(F.col("at_risk") > 0)
        .select("competition_level", F.col("weeks").alias("week"), "at_risk", "left_list"))
    so_far = Window.partitionBy("competition_level").orderBy("week")
    return table.select("*", F.product(1 - F.col("left_list") / F.col("at_risk")).over(so_far).alias("survival"),
                        F.lit(log_rank(table)).cast("double").alias("log_rank"))
