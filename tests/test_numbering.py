"""Row numbers and snapshot order, however the rows are partitioned and stored."""

import pytest
from pyspark.sql import functions as F

from listwise import session
from listwise.operators import publishers
from listwise.operators.components import connected_components
from listwise.operators.rank_model import fit_ols
from listwise.operators.relational import with_global_position
from listwise.schema import SNAPSHOT_SCHEMA
from listwise.sources.store import EntryStore


def test_positions_without_a_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: None)
    rows = spark.range(50_000).repartition(40).withColumn("x", F.xxhash64("id") % 1000)
    got = with_global_position(rows, [F.asc("x"), F.asc("id")])
    assert got.agg(F.count("position"), F.count_distinct("position"), F.min("position"), F.max("position")).first() == (
        50_000, 50_000, 1, 50_000)


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: None)
    assert spark.conf.get("spark.sql.warehouse.dir").startswith("file:")
    assert session.new_table_path(spark).startswith("file:")
    assert [session._one_machine(m) for m in ("local", "local[*]", "local-cluster[2,1,1024]", "yarn")] == [True, True, False, False]
    monkeypatch.setattr(session, "_one_machine", lambda master: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_table_path(spark)


def test_reload_keeps_snapshot_order(spark, scratch):
    def part(name, first, n):
        blank = [F.lit(None).cast("string").alias(c) for c in SNAPSHOT_SCHEMA.fieldNames() if c != "title"]
        spark.range(first, first + n, 1, 1).select(F.format_string("%06d", "id").alias("title"), *blank).select(
            *SNAPSHOT_SCHEMA.fieldNames()).write.parquet(f"{scratch}/snapshot/part={name}")

    part("a", 0, 50)
    part("b", 50, 3000)
    store = EntryStore(spark, f"{scratch}/store")
    store.reload(spark.read.parquet(f"{scratch}/snapshot"))
    assert store.read().where(F.col("ingest_seq") != F.col("title").cast("int") + 1).count() == 0


def test_a_constant_fraction_is_dropped(spark):
    rows = spark.range(1000).select((F.col("id") % 7).cast("double").alias("y"), (F.col("id") % 5).cast("double").alias("x"),
                                    F.lit(0.1).alias("same"))
    assert fit_ols(rows, "y", ["x", "same"]).dropped == ["same"]


def test_chains_hubs_and_rings_are_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(900, i) for i in range(200, 400)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    ids = {v for link in links for v in link} | {7}
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(links, "src long, dst long")).collect()}
    want = {i: 100 if 100 <= i <= 160 else 200 if i >= 200 else 1 if i <= 3 else i for i in ids}
    assert got == want


def test_publisher_extremes_and_map(spark):
    rows = [("A", 1.0, 0.5, 40), ("B", 2.0, None, 15), ("C", 3.0, 2.5, 31), ("D", 1.0, 0.5, 2)]
    stats = spark.createDataFrame([(*r[:3], r[3]) for r in rows], "publisher string, avg_rank double, rank_std double, num_books long")
    got = [(r.kind, r.position, r.publisher) for r in publishers.top10_publisher_extremes(stats, 2).orderBy("kind", "position").collect()]
    assert got == [("Fluctuating", 1, "C"), ("Fluctuating", 2, "A"), ("Stable", 1, "A"), ("Stable", 2, "D")]
    marked = publishers.publisher_stability_map(stats.withColumnRenamed("num_books", "appearances")).collect()
    assert {r.publisher: r.labelled for r in marked} == {"A": True, "B": False, "C": True}
