"""How likely a listed book is to be on its list again next week, by logistic regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listwise.session import cut_lineage

BACKTEST_DAYS = 364
MOST_ROUNDS = 30
RIDGE = 1e-3  # keeps the weights finite where a fact decides every outcome
FACTS = ["rank", "depth", "rank_last_week", "weeks_on_list"]


def _terms() -> list[Column]:
    """What the model weighs: a constant, place on the list, how new the book is, and how far it fell."""
    rank, before, weeks = F.col("rank"), F.col("rank_last_week"), F.greatest(F.coalesce("weeks_on_list", F.lit(0)), F.lit(0))
    depth = F.greatest(F.coalesce("depth", F.lit(1)), F.lit(1))
    return [F.lit(1.0), F.coalesce(rank / depth, F.lit(0.5)), F.log1p(weeks), F.when(weeks <= 1, 1.0).otherwise(0.0),
            F.when(F.coalesce(before, F.lit(0)) == 0, 1.0).otherwise(0.0),
            F.when(before > 0, F.coalesce((rank - before) / depth, F.lit(0.0))).otherwise(0.0)]


def fit_logistic(counted: DataFrame) -> np.ndarray:
    """Weights of ``terms`` from rows with the same terms counted together: (terms array, rows, stayed).

    Iteratively reweighted least squares: in each round every task adds up the gradient and curvature of its
    rows, and only those few numbers reach the driver.
    """
    size = len(_terms())
    weights = np.zeros(size)
    for _ in range(MOST_ROUNDS):
        def part(batches: Iterator[pd.DataFrame], now: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                terms, rows = np.stack(batch["terms"]), batch["rows"].to_numpy()
                chance = 1 / (1 + np.exp(-np.clip(terms @ now, -30, 30)))
                total[0] += terms.T @ (batch["stayed"].to_numpy() - rows * chance)
                total[1:] += (terms * (rows * chance * (1 - chance))[:, None]).T @ terms
            yield pd.DataFrame({"total": [total.ravel()]})

        parts = [np.array(r[0]).reshape(size + 1, size) for r in counted.mapInPandas(part, "total array<double>").collect()]
        total = sum(parts, np.zeros((size + 1, size)))
        step = np.linalg.solve(total[1:] + RIDGE * np.eye(size), total[0] - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def stay_probability(entries: DataFrame) -> DataFrame:
    """For each list, week and book of the last year, the chance that the book is listed again 7 days later.

    ``stayed`` tells what happened, as far as that week is stored. A chance rests on the book's row of the week
    and the list's depth in it, and the model on outcomes known before the year began, so the year is a fair
    backtest. Of repeated rows the best rank and the most weeks count.
    """
    key = ["list_name", "bestsellers_date", "primary_isbn13"]
    usable = entries.dropna(subset=key)
    lists = usable.groupBy("list_name", "bestsellers_date").agg(F.max("rank").alias("depth"))
    following = lists.select("list_name", F.date_sub("bestsellers_date", 7).alias("bestsellers_date"), F.lit(True).alias("known"))
    book = Window.partitionBy("list_name", "primary_isbn13").orderBy(F.unix_date("bestsellers_date"))  # a row for each week at most
    books = usable.groupBy(*key).agg(
        F.min("rank").alias("rank"), F.min("rank_last_week").alias("rank_last_week"), F.max("weeks_on_list").alias("weeks_on_list"))
    rows = cut_lineage(
        books.withColumn("again", F.count(F.lit(1)).over(book.rangeBetween(7, 7)) > 0)
        .join(lists.join(following, ["list_name", "bestsellers_date"], "left"), ["list_name", "bestsellers_date"])
        .select(*key, *FACTS, F.when(F.col("known"), F.col("again")).alias("stayed")))
    end = F.lit(rows.agg(F.max("bestsellers_date")).first()[0]).cast("date")
    learnt = cut_lineage(
        rows.where(F.col("stayed").isNotNull() & (F.date_add("bestsellers_date", 7) <= F.date_sub(end, BACKTEST_DAYS)))
        .groupBy(F.array(*_terms()).alias("terms")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("stayed").alias("stayed")))
    odds = sum((F.lit(float(w)) * term for w, term in zip(fit_logistic(learnt), _terms())), F.lit(0.0))
    chance = 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))  # never 0 or 1
    return rows.where(F.col("bestsellers_date") > F.date_sub(end, BACKTEST_DAYS)).select(*key, "stayed", chance.alias("probability"))
