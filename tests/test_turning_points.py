"""Cutting a publisher's series into steady periods, against every possible cutting."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from listwise.operators.turning_points import publisher_turning_points, steady_periods


def _plain(values, least):
    n, price = len(values), float(np.mean(np.diff(values) ** 2)) * math.log(len(values))
    found = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            borders = [0, *cuts, n]
            if all(b - a >= least for a, b in itertools.pairwise(borders)):
                spread = sum(float(((values[a:b] - values[a:b].mean()) ** 2).sum()) for a, b in itertools.pairwise(borders))
                found.append((round(spread + k * price, 9), k, cuts, borders))
    return list(itertools.pairwise(min(found)[3]))


@pytest.mark.parametrize("seed", range(40))
def test_best_of_all_cuttings(seed):
    rng = np.random.default_rng(seed)
    values = np.repeat(rng.integers(1, 6, 4), rng.integers(1, 6, 4)).astype(float) + (rng.integers(0, 2, 1) * rng.normal(0, 0.3, 1))
    values += rng.integers(0, 2, len(values)) * (seed % 3) / 2
    if len(values) >= 4:
        assert steady_periods(values, 2) == _plain(values, 2)


def test_short_and_constant_series():
    assert steady_periods(np.zeros(0)) == []
    assert steady_periods(np.arange(51.0)) == [(0, 51)]
    assert steady_periods(np.ones(200)) == [(0, 200)]
    assert steady_periods(np.repeat([1.0, 4.0], 30)) == [(0, 30), (30, 60)]


def test_repeated_rows_and_weeks_without_top_ranks(spark):
    day = dt.date(2020, 1, 4)
    rows = [("P", day + dt.timedelta(7 * i), 1 if i < 30 else 5) for i in range(60)] * 2 + [("P", day, 9), (None, day, 1), ("P", None, 1), ("Q", day, 2)]
    entries = spark.createDataFrame(rows, "publisher string, bestsellers_date date, rank int")
    got = sorted(tuple(r) for r in publisher_turning_points(entries).collect())
    assert got == [("P", day, day + dt.timedelta(203), 30, 1.0), ("P", day + dt.timedelta(210), day + dt.timedelta(413), 30, 5.0), ("Q", day, day, 1, 2.0)]
