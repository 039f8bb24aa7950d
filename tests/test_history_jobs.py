"""Clean-up and comparison of the history, and responses looked up by date."""

import os

import pytest
from pyspark.sql import functions as F

from listwise.operators import history as ops
from listwise.plans import ingest
from listwise.session import replace_tables
from listwise.sources.store import EntryStore
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookups_by_date_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(ingest.list_response_on_date(spark, base), ingest.LIST_RESPONSE_ON_DATE_SQL, base)
    assert_same(ingest.overview_on_date(spark, base), ingest.OVERVIEW_ON_DATE_SQL, base)
    assert ingest.list_response_on_date(spark, base, date="1900-01-01").count() == 0


def test_repeats_are_removed_once(spark, data_root, scratch):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "entries.parquet"))
    top = rows.agg(F.max("ingest_seq")).first()[0]
    again = rows.withColumn("ingest_seq", F.col("ingest_seq") + top + 1)  # every row twice, made for this test
    store = EntryStore(spark, f"{scratch}/entries")
    store.create_from(rows.unionByName(again))
    distinct = rows.drop("ingest_seq", "fetched_at").distinct().count()
    removed = store.remove_repeats()
    assert removed.count() == 2 * rows.count() - distinct
    assert removed.where("ingest_seq <= kept_ingest_seq").count() == 0
    assert store.count() == distinct
    assert store.remove_repeats().count() == 0


def test_failed_replacement_keeps_the_old_tables(spark, scratch):
    one, two = f"{scratch}/one", f"{scratch}/two"
    replace_tables(spark, {one: spark.range(3), two: spark.range(4)})
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("string").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        replace_tables(spark, {one: spark.range(9), two: broken})
    assert (spark.read.parquet(one).count(), spark.read.parquet(two).count()) == (3, 4)


def test_snapshot_changes(spark):
    shape = "list_name string, bestsellers_date string, primary_isbn13 string, rank int"
    stored = spark.createDataFrame([
        ("a", "w1", "same", 1), ("a", "w1", "moved", 2), ("a", None, "gone", 3), ("a", None, "gone", 3), ("a", "w1", None, 4)], shape)
    snapshot = spark.createDataFrame([
        ("a", "w1", "same", 1), ("a", "w1", "same", 1), ("a", "w1", "moved", 5), ("b", "w1", "new", None), ("a", "w1", None, 4)], shape)
    got = {r.primary_isbn13: (r.change, r.history_rows, r.snapshot_rows) for r in ops.snapshot_changes(stored, snapshot).collect()}
    assert got == {"moved": ("changed", 1, 1), "gone": ("lost", 2, 0), "new": ("added", 0, 1)}
