"""Reusable relational building blocks.

* ``small_side_join``: broadcast a lookup side only after its row count is
  checked against a bound; beyond it, a shuffled join (with adaptive skew
  splitting) is planned instead.
* ``dense_index`` / ``with_global_position``: consecutive numbers in the
  current partition order, or 1-based positions over a total order, without
  a single-partition window: a distributed range sort, per-partition counts
  (one small row per partition) and offsets.
* ``top_n_with_position``: ordered limit (planned as a partial top-k per
  partition), numbered after the cut.
* ``grouped_exact_median``: exact interpolated median per group computed
  from (group, value) counts, so a group with billions of rows never has
  to be buffered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwise.session import cut_lineage

# Largest number of rows a lookup side may have to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                    max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a lookup ``small``, broadcasting it only if its size is proven small."""
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on=on, how=how)


def dense_index(df: DataFrame, name: str = "position", dtype: str = "bigint",
                start: int = 1) -> tuple[DataFrame, int]:
    """Number rows ``start, start+1, ...`` in their current partition order.

    The distributed form of zipWithIndex: rows are tagged with their
    partition and in-partition index, each partition is counted (one small
    row per partition reaches the driver), and the row's number is its
    partition's offset plus its index. Returns the numbered frame and the
    row count.
    """
    spark = df.sparkSession
    pid, mid = "__pid", "__mid"
    staged = cut_lineage(
        df.withColumn(pid, F.spark_partition_id())
        .withColumn(mid, F.monotonically_increasing_id())
    )
    counts = staged.groupBy(pid).count().collect()  # one row per partition
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[pid]):
        offsets.append((row[pid], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{pid} int, __offset bigint")
    local = F.col(mid) - F.shiftleft(F.col(pid).cast("bigint"), 33)
    numbered = (
        staged.join(F.broadcast(offset_df), pid, "left")  # one row per partition
        .withColumn(name, (F.col("__offset") + local + F.lit(start)).cast(dtype))
        .drop(pid, mid, "__offset")
    )
    return numbered, running


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         dtype: str = "bigint") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows by ``order``.

    ``order`` must be a total order (end it with a unique column). The frame
    is range-partitioned and sorted in parallel, then numbered by
    ``dense_index``; no single-partition window is involved.
    """
    return dense_index(df.sort(*order), name, dtype)[0]


def top_n_with_position(df: DataFrame, order: Sequence[Column], n: int,
                        name: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order`` (a total order), numbered 1..n."""
    cut = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)  # at most n rows reach this window
    return cut.withColumn(name, F.row_number().over(w).cast("int"))


def grouped_exact_median(df: DataFrame, group_cols: Sequence[str], value: str,
                         out: str = "median") -> DataFrame:
    """Exact median of non-null ``value`` per group, averaging the two middle values.

    Works on the (group, value) histogram, which is as small as the number
    of distinct values per group (ranks and weeks have few).
    """
    g = list(group_cols)
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*g, value).agg(F.count(F.lit(1)).alias("__c"))
    )
    w_cum = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*g)
    h = (
        hist.withColumn("__hi", F.sum("__c").over(w_cum))
        .withColumn("__lo", F.col("__hi") - F.col("__c") + 1)
        .withColumn("__n", F.sum("__c").over(w_all))
    )
    # 1-based middle positions: (n+1) div 2 and n div 2 + 1
    m1 = F.floor((F.col("__n") + 1) / 2)
    m2 = F.floor(F.col("__n") / 2) + 1
    picks = h.where(
        ((F.col("__lo") <= m1) & (F.col("__hi") >= m1))
        | ((F.col("__lo") <= m2) & (F.col("__hi") >= m2))
    ).withColumn(
        "__w",
        F.when((F.col("__lo") <= m1) & (F.col("__hi") >= m1), 1).otherwise(0)
        + F.when((F.col("__lo") <= m2) & (F.col("__hi") >= m2), 1).otherwise(0),
    )
    return picks.groupBy(*g).agg(
        (F.sum(F.col(value).cast("double") * F.col("__w")) / F.sum("__w")).alias(out)
    )
