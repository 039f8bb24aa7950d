"""The weekly run: refreshed figures, quarantined values and rank forecasts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from listwise.operators.forecast import next_week_rank_forecast
from listwise.plans import ingest, refresh
from listwise.sources.store import EntryStore
from tests.oracle import assert_same


def test_refresh_appends_once_and_keeps_every_figure(spark, sf_small, scratch):
    store, figures = EntryStore(spark, f"{scratch}/entries"), f"{scratch}/figures"
    store.create_from(spark.read.parquet(f"{sf_small}/entries.parquet"))
    before = store.count()
    runs = []
    for _ in range(2):
        runs.append(sorted(map(tuple, refresh.weekly_refresh(spark, sf_small, store.path, figures).collect()), key=str))
        runs.append(store.count())
    assert runs[1] == runs[3] > before
    assert [r[:3] for r in runs[0]] == [r[:3] for r in runs[2]]
    assert [r[3] for r in runs[0]] == pytest.approx([r[3] for r in runs[2]])
    assert len({r[:3] for r in runs[0]}) == len(runs[0])
    assert len({r[0] for r in runs[0]}) == 7
    rows = store.read().where(F.month("bestsellers_date").isin(12, 1, 2))
    assert ("seasonal_stats", "Winter", "total_entries", float(rows.where("title IS NOT NULL").count())) in runs[0]
    assert {r[2] for r in runs[0] if r[0] == "seasonal_stats"} == {"total_entries", "unique_books", "avg_weeks_on_list", "avg_rank"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_faults_are_stored_once(spark, data_root, folder, scratch):
    base = os.path.join(data_root, folder)
    for _ in range(2):
        assert_same(ingest.quarantine_landed_values(spark, base, f"{scratch}/quarantine"), ingest.QUARANTINE_LANDED_VALUES_SQL, base)


def _errors(entries, forecasts):
    end = entries.agg(F.max("bestsellers_date")).first()[0]
    mean = entries.where(F.col("bestsellers_date") <= end - dt.timedelta(364)).agg(F.avg("rank")).first()[0]
    actual = F.col("actual_rank")
    return forecasts.where("actual_rank IS NOT NULL").agg(
        *[F.sqrt(F.avg((actual - guess) ** 2)) for guess in (F.col("predicted_rank"), F.col("previous_rank"), F.lit(mean))]).first()


def test_forecast_beats_the_previous_rank_and_the_mean(spark, sf_mid):
    entries = spark.read.parquet(f"{sf_mid}/entries.parquet").dropna(subset=["list_name", "bestsellers_date", "primary_isbn13", "rank"])
    found = next_week_rank_forecast(entries)
    ours, previous, mean = _errors(entries, found)
    assert ours < min(previous, mean)
    assert found.where("predicted_rank IS NULL").count() == 0
    assert found.groupBy("list_name", "target_week", "primary_isbn13").count().where("count > 1").count() == 0


def test_forecast_does_not_see_its_own_week(spark, sf_small):
    entries = spark.read.parquet(f"{sf_small}/entries.parquet")
    known = next_week_rank_forecast(entries)
    last = known.where("actual_rank IS NOT NULL").agg(F.max("target_week")).first()[0]
    changed = entries.withColumn("rank", F.when(F.col("bestsellers_date") == last, F.lit(25)).otherwise(F.col("rank")))  # made up
    shape = ["list_name", "primary_isbn13", "predicted_rank"]
    week = (F.col("target_week") == last) & F.col("actual_rank").isNotNull()
    one, two = (sorted(map(tuple, f.where(week).select(*shape).collect())) for f in (known, next_week_rank_forecast(changed)))
    assert one and one == two


def test_forecast_of_a_short_history_is_the_previous_rank(spark):
    week = [dt.date(2024, 1, 6), dt.date(2024, 1, 13)]
    entries = spark.createDataFrame(
        [(1, "a", week[0], "x", 3, 0, 1), (2, "a", week[1], "x", 2, 3, 2), (3, "a", week[1], "x", 9, 9, 9), (4, "a", None, "x", 1, 1, 1)],
        "ingest_seq long, list_name string, bestsellers_date date, primary_isbn13 string, rank int, rank_last_week int, weeks_on_list int")
    got = sorted(tuple(r)[1:] for r in next_week_rank_forecast(entries).collect())
    assert got == [(week[1], "x", 3, 3.0, 2), (dt.date(2024, 1, 20), "x", 2, 2.0, None)]
    assert next_week_rank_forecast(entries.limit(0)).count() == 0
