"""Publisher figures that later rows can be added to.

What is stored for a publisher are sums, extremes and a sketch of its titles,
all of which merge: the figures of old and new rows together come from the stored
ones and the new rows alone. The table also holds the newest ``ingest_seq`` it has
seen, in the same files, so a row counts once whatever is run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.session import replace_tables

SKETCH_BITS = 14  # 2**14 registers: title counts are off by about 0.8 %

_SUMS = ["appearances", "new_appearances", "ranks", "squares", "weeks", "weeks_known"]


def _sums(rows: DataFrame, top_k: int, new: bool) -> DataFrame:
    """The mergeable figures of some history rows, by publisher."""
    rank, one = F.col("rank").cast("bigint"), F.lit(1)
    return rows.where((F.col("rank") <= top_k) & F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(one).alias("appearances"), (F.count(one) if new else F.lit(0).cast("bigint")).alias("new_appearances"),
        F.sum(rank).alias("ranks"), F.sum(rank * rank).alias("squares"),
        F.coalesce(F.sum(F.col("weeks_on_list").cast("bigint")), F.lit(0).cast("bigint")).alias("weeks"),
        F.count("weeks_on_list").alias("weeks_known"), F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"),
        F.max("weeks_on_list").alias("max_weeks"), F.hll_sketch_agg("title", F.lit(SKETCH_BITS)).alias("titles"))


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("publisher").agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.min("best_rank").alias("best_rank"), F.max("worst_rank").alias("worst_rank"),
        F.max("max_weeks").alias("max_weeks"), F.hll_union_agg("titles").alias("titles"))


def update_publisher_figures(entries: DataFrame, path: str, top_k: int = 5) -> int:
    """Bring the figures stored at ``path`` up to date with a history; returns the number of rows added.

    Only rows above the newest ``ingest_seq`` counted so far are read. The first call counts the whole
    history; rows that later calls add are told apart as new appearances. The stored table stays as it
    was if this fails, see ``replace_tables``.
    """
    spark = entries.sparkSession
    try:
        stored = spark.read.parquet(path)
        through = stored.agg(F.max("through")).first()[0]
        stored = stored.where(F.col("publisher").isNotNull()).drop("through")
    except AnalysisException:  # nothing stored yet
        stored, through = None, None
    rows = entries if through is None else entries.where(F.col("ingest_seq") > through)
    found = rows.agg(F.max("ingest_seq").alias("through"), F.count(F.lit(1)).alias("rows")).first()
    if found["rows"]:
        figures = _sums(rows.where(F.col("ingest_seq") <= found["through"]), top_k, new=stored is not None)
        if stored is not None:
            figures = _merged(stored.unionByName(figures))
        # one more row, without a publisher, keeps the mark even where no publisher has figures
        none = spark.range(1).select(*[F.lit(None).cast(kind).alias(c) for c, kind in figures.dtypes])
        replace_tables(spark, {path: figures.unionByName(none).withColumn("through", F.lit(found["through"]).cast("bigint"))})
    return found["rows"]


def read_publisher_figures(spark: SparkSession, path: str, min_appearances: int = 5) -> DataFrame:
    """The stored figures as statistics, for publishers seen at least ``min_appearances`` times."""
    n, ranks = F.col("appearances"), F.col("ranks")
    return spark.read.parquet(path).where(F.col("publisher").isNotNull() & (n >= min_appearances)).select(
        "publisher", "appearances", "new_appearances", (ranks / n).alias("avg_rank"),
        F.sqrt(F.try_divide((n * F.col("squares") - ranks * ranks).cast("double"), (n * (n - 1)).cast("double"))).alias("rank_std"),
        "best_rank", "worst_rank", F.try_divide(F.col("weeks").cast("double"), F.col("weeks_known")).alias("avg_weeks"),
        "max_weeks", F.hll_sketch_estimate("titles").alias("approx_unique_books"))
