"""Publisher analyses: who holds the top of the lists steadily, who fluctuates.

Publisher names are compared exactly (case and blanks matter) and a null
publisher is not a group. One publisher may own a large share of all rows;
every aggregate here is algebraic (partial aggregation before the shuffle)
and the distinct title count is planned by Catalyst on (publisher, title),
so that hot publisher is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.columns import publisher_key, round_half_even
from listwise.operators.relational import top_n_with_position, with_global_position

# Metrics rank_publishers can sort on, with True where ascending is better.
RANKING_METRICS = {"rank_std": True, "avg_rank": True, "appearances": False, "unique_books": False}


def top_ranked_entries(entries: DataFrame, k: int = 10) -> DataFrame:
    """Entries ranked k or better (a null rank is not ranked)."""
    return entries.where(F.col("rank") <= k)


def publisher_stability(entries: DataFrame, top_k: int = 5, min_appearances: int = 5) -> DataFrame:
    """Per publisher rank statistics over top-k entries, for publishers seen at least min_appearances times."""
    rows = top_ranked_entries(entries, top_k).where(F.col("publisher").isNotNull())
    stats = rows.groupBy("publisher").agg(
        F.avg("rank").alias("avg_rank"),
        F.stddev_samp("rank").alias("rank_std"),
        F.count("rank").alias("appearances"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.avg("weeks_on_list").alias("avg_weeks"),
        F.max("weeks_on_list").alias("max_weeks"),
        F.count_distinct("title").alias("unique_books"),
    )
    return stats.where(F.col("appearances") >= min_appearances).select(
        "publisher",
        round_half_even("avg_rank", 2).alias("avg_rank"),
        round_half_even("rank_std", 2).alias("rank_std"),
        "appearances", "best_rank", "worst_rank",
        round_half_even("avg_weeks", 2).alias("avg_weeks"),
        "max_weeks", "unique_books",
    )


def publisher_stats_top10(entries: DataFrame, top_k: int = 10) -> DataFrame:
    """Per publisher statistics over top-k entries; num_books counts title rows, not distinct books."""
    rows = top_ranked_entries(entries, top_k).where(F.col("publisher").isNotNull())
    return rows.groupBy("publisher").agg(
        round_half_even(F.avg("rank"), 2).alias("avg_rank"),
        round_half_even(F.stddev_samp("rank"), 2).alias("rank_std"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        round_half_even(F.avg("weeks_on_list"), 2).alias("avg_weeks"),
        F.max("weeks_on_list").alias("max_weeks"),
        F.count("title").alias("num_books"),
    )


def publisher_top10_counts(entries: DataFrame, top_k: int = 10) -> DataFrame:
    """Top-k entries per publisher, most first, with their 1-based place."""
    counts = (
        top_ranked_entries(entries, top_k).where(F.col("publisher").isNotNull())
        .groupBy("publisher").agg(F.count(F.lit(1)).alias("entries"))
    )
    return with_global_position(
        counts, [F.desc("entries"), F.asc("publisher")], name="position", dtype="int"
    ).select("publisher", "entries", "position")


def rank_publishers(stability: DataFrame, metric: str = "rank_std", n: int = 10) -> DataFrame:
    """Top n rows of the stability table by ``metric`` in its better direction, nulls last."""
    if metric not in RANKING_METRICS:
        raise ValueError(f"metric must be one of {sorted(RANKING_METRICS)}")
    if not 5 <= n <= 20:
        raise ValueError("n must be between 5 and 20")
    key = F.asc_nulls_last(metric) if RANKING_METRICS[metric] else F.desc_nulls_last(metric)
    return top_n_with_position(stability, [key, F.asc("publisher")], n).select(
        "position", "publisher", "avg_rank", "rank_std", "appearances", "unique_books"
    )


def most_stable_publishers(stability: DataFrame, n: int = 10) -> DataFrame:
    order = [F.asc_nulls_last("rank_std"), F.asc("publisher")]
    return top_n_with_position(stability, order, n).select(
        "position", "publisher", "rank_std", "avg_rank", "appearances"
    )


def most_fluctuating_publishers(stability: DataFrame, n: int = 10) -> DataFrame:
    rows = stability.where(F.col("rank_std").isNotNull())
    order = [F.desc("rank_std"), F.asc("publisher")]
    return top_n_with_position(rows, order, n).select(
        "position", "publisher", "rank_std", "avg_rank", "appearances"
    )


def publisher_stability_map(stability: DataFrame, min_appearances: int = 15, label_above: int = 30) -> DataFrame:
    """Average rank against spread for publishers seen often enough, with those to name on the map marked."""
    return stability.where(F.col("appearances") >= min_appearances).select(
        "publisher", "avg_rank", "rank_std", "appearances", (F.col("appearances") > label_above).alias("labelled"))


def top10_publisher_extremes(stats: DataFrame, n: int = 5, min_books: int = 2) -> DataFrame:
    """The n steadiest and the n most fluctuating publishers of the top-10 table; one may be in both groups."""
    rows = stats.where(F.col("num_books") >= min_books)
    groups = [top_n_with_position(rows, [order, F.asc("publisher")], n).select(
        F.lit(kind).alias("kind"), "position", "publisher", "rank_std", "avg_rank", "num_books")
        for kind, order in (("Stable", F.asc_nulls_last("rank_std")), ("Fluctuating", F.desc_nulls_last("rank_std")))]
    return groups[0].unionByName(groups[1])


def most_frequent_publishers(stability: DataFrame, n: int = 5) -> DataFrame:
    order = [F.desc("appearances"), F.asc_nulls_last("rank_std"), F.asc("publisher")]
    return top_n_with_position(stability, order, n).select(
        "position", "publisher", "appearances", "rank_std"
    )


def top_publisher_timeline(entries: DataFrame, top_k: int = 5, n_publishers: int = 5,
                           min_appearances: int = 5) -> DataFrame:
    """Every top-k entry of the n publishers with the most top-k appearances."""
    leaders = most_frequent_publishers(
        publisher_stability(entries, top_k, min_appearances), n_publishers
    ).select("publisher")
    # at most n_publishers rows: a bounded broadcast
    return (
        top_ranked_entries(entries, top_k)
        .join(F.broadcast(leaders), "publisher", "left_semi")
        .select("ingest_seq", "publisher", "bestsellers_date", "rank", "title")
    )


def approx_publisher_unique_titles(entries: DataFrame, top_k: int = 5, rsd: float = 0.01) -> DataFrame:
    """Top-k appearances per publisher with a HyperLogLog++ distinct title estimate.

    The sketch merges per task, so no (publisher, title) shuffle is needed.
    """
    rows = top_ranked_entries(entries, top_k).where(F.col("publisher").isNotNull())
    return rows.groupBy("publisher").agg(
        F.count("rank").alias("appearances"),
        F.approx_count_distinct("title", rsd).alias("approx_unique_books"))


def publisher_stability_normalised(entries: DataFrame, top_k: int = 5,
                                   min_appearances: int = 5) -> DataFrame:
    """The stability table over normalised publisher keys (case, blanks and Inc. merged)."""
    keyed = entries.withColumn("publisher", publisher_key("publisher"))
    return publisher_stability(keyed, top_k, min_appearances).withColumnRenamed(
        "publisher", "publisher_key")


def publisher_share_by_year(entries: DataFrame, top_k: int = 5) -> DataFrame:
    """Per year and publisher: top-k appearances, share of the year's top-k rows, and the
    change in share from the publisher's previous year with rows (null for its first).

    The year totals are one row per year (a bounded broadcast); the change is a
    window over one publisher's years, a few dozen rows however hot the publisher.
    """
    rows = top_ranked_entries(entries, top_k).where(
        F.col("publisher").isNotNull() & F.col("bestsellers_date").isNotNull()
    ).withColumn("year", F.year("bestsellers_date"))
    per = rows.groupBy("year", "publisher").agg(F.count(F.lit(1)).alias("appearances"))
    totals = rows.groupBy("year").agg(F.count(F.lit(1)).alias("__total"))
    shares = per.join(F.broadcast(totals), "year").withColumn(
        "share", F.col("appearances") / F.col("__total"))
    w = Window.partitionBy("publisher").orderBy("year")
    return shares.select(
        "year", "publisher", "appearances", "share",
        (F.col("share") - F.lag("share").over(w)).alias("share_change"))
