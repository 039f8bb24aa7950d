"""Stored publisher figures: new rows alone bring them up to date, and a rerun counts nothing twice."""

import math
import os

import pytest
from pyspark.sql import functions as F

from listwise.operators.publisher_figures import read_publisher_figures, update_publisher_figures
from listwise.plans import ingest
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_equal_those_of_all_rows(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    store, figures = f"{scratch}/entries", f"{scratch}/figures"
    spark.read.parquet(f"{base}/entries.parquet").write.parquet(store)
    columns, rows = duck(ingest.PUBLISHER_FIGURES_INCREMENTAL_SQL, base)
    want = {r[0]: r for r in rows}
    for _ in range(2):  # the second run finds nothing new
        got = ingest.publisher_figures_incremental(spark, base, store, figures)
        assert got.columns == columns
        got = {r.publisher: tuple(r) for r in got.collect()}
        assert got.keys() == want.keys()
        for name, row in want.items():
            assert all(a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[name][1:-1], row[1:-1]))
            assert abs(got[name][-1] - row[-1]) <= 0.05 * row[-1]


def test_updates_in_parts(spark, scratch):
    rows = [(i, f"P{i % 3}", i % 7 + 1, None if i % 5 == 0 else i, f"t{i % 11}") for i in range(90)] + [(90, None, 1, 1, "x"), (91, "P0", None, 1, "x")]
    entries = spark.createDataFrame(rows, "ingest_seq long, publisher string, rank int, weeks_on_list int, title string")
    for i, upto in enumerate((0, 20, 21, 60, 200)):
        update_publisher_figures(entries.where(F.col("ingest_seq") < upto), f"{scratch}/parts")
        assert update_publisher_figures(entries.where(F.col("ingest_seq") < upto), f"{scratch}/parts") == 0 if upto else True
    update_publisher_figures(entries, f"{scratch}/whole")
    parts, whole = ([tuple(r) for r in read_publisher_figures(spark, f"{scratch}/{n}").drop("new_appearances").orderBy("publisher").collect()]
                    for n in ("parts", "whole"))
    assert parts == whole and len(whole) == 3
