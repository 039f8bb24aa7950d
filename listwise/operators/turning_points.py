"""When a publisher's place at the top changed for good: its weekly ranks cut into periods of steady rank."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WEEKS = 26
TIE = 1e-9  # totals this close, relative to the series' own spread, count as equal


def steady_periods(values: np.ndarray, least: int = LEAST_WEEKS) -> list[tuple[int, int]]:
    """The cutting of a series into periods of at least ``least`` values that describes it best, as (start, end) pairs.

    Best is the lowest total of squared differences from each period's mean, plus 2 v ln(n) for each cut, where
    v is half the mean squared difference of neighbouring values. Ties go to fewer cuts, then to earlier ones.
    Found from the end: the best cutting of what follows a cut doesn't depend on what comes before it.
    """
    n = len(values)
    if n < 2 * least:
        return [(0, n)] if n else []
    x = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    close = TIE * (squares[-1] + price)
    total, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    total[n], cuts[n] = -price, -1  # the last period ends without a cut
    for i in range(n - least, -1, -1):
        ends = np.append(np.arange(i + least, n - least + 1), n)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        found = spread + price + total[ends]
        best = np.flatnonzero(found <= found.min() + close)
        end = ends[best[np.lexsort((ends[best], cuts[ends[best]]))[0]]]
        total[i], cuts[i], following[i] = found.min(), cuts[end] + 1, end
    periods, start = [], 0
    while start < n:
        periods.append((start, int(following[start])))
        start = periods[-1][1]
    return periods


def publisher_turning_points(entries: DataFrame, top_k: int = 5, least: int = LEAST_WEEKS) -> DataFrame:
    """One row for each publisher and period of steady top-k ranks: first and last week, number of weeks, mean rank.

    A publisher's series has one value for each week with top-k rows, their mean rank, so one task holds no more
    of a publisher than there are weeks, however many rows it has.
    """
    series = (entries.where((F.col("rank") <= top_k) & F.col("publisher").isNotNull() & F.col("bestsellers_date").isNotNull())
              .groupBy("publisher", "bestsellers_date").agg(F.avg("rank").alias("rank")))

    def cut(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("bestsellers_date", ignore_index=True)
        values, dates = weeks["rank"].to_numpy(), weeks["bestsellers_date"]
        return pd.DataFrame(
            [(weeks["publisher"][0], dates[a], dates[b - 1], b - a, values[a:b].mean()) for a, b in steady_periods(values, least)],
            columns=["publisher", "period_start", "period_end", "weeks", "avg_rank"])

    return series.groupBy("publisher").applyInPandas(
        cut, "publisher string, period_start date, period_end date, weeks bigint, avg_rank double")
