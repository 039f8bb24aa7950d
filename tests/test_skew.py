"""Results stay whole and exact when one key holds a third of all rows.

The test builds a copy of the sf0.01 tables whose history is made skewed on
purpose: a third of the rows share one publisher and one author, and many
rows lose their ISBN, list or week (null keys group together).
"""

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listwise.operators.rank_model import _with_frequency
from listwise.operators.sentiment import with_sentiment
from listwise.plans import competition, genres, graph, history, ingest, people, publishers, seasonality
from tests.oracle import assert_same

OTHER_TABLES = ["format_entries", "list_responses", "overview_responses", "entry_snapshots", "list_genres",
                "sentiment_lexicon"]


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_mid):
    d = tempfile.mkdtemp(prefix="listwise-skew-", dir="/tmp")
    seq = F.col("ingest_seq")
    e = spark.read.parquet(os.path.join(sf_mid, "entries.parquet"))
    skewed = (
        e.withColumn("publisher", F.when(seq % 3 == 0, F.lit("Hot House")).otherwise(F.col("publisher")))
        .withColumn("author", F.when(seq % 3 == 1, F.lit("Hot Author")).otherwise(F.col("author")))
        .withColumn("primary_isbn13", F.when(seq % 7 == 0, F.lit(None)).otherwise(F.col("primary_isbn13")))
        .withColumn("list_name", F.when(seq % 11 == 0, F.lit(None)).otherwise(F.col("list_name")))
        .withColumn("bestsellers_date",
                    F.when(seq % 13 == 0, F.lit(None)).otherwise(F.col("bestsellers_date")))
    )
    skewed.write.parquet(os.path.join(d, "entries.parquet"))
    for t in OTHER_TABLES:
        spark.read.parquet(os.path.join(sf_mid, f"{t}.parquet")).write.parquet(
            os.path.join(d, f"{t}.parquet"))
    return d


def _reads_only(job) -> bool:
    """Jobs whose only required parameters are (spark, tables_dir); the rest write a store."""
    required = [p for p in inspect.signature(job).parameters.values()
                if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "tables_dir"]


def _cases():
    out = []
    for mod in (history, publishers, seasonality, competition, genres, graph, ingest, people):
        for attr in sorted(dir(mod)):
            name = attr[:-4].lower()
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(mod, name) \
                    and _reads_only(getattr(mod, name)):
                out.append((name, getattr(mod, name), getattr(mod, attr)))
    return out


CASES = [c for c in _cases() if c[0] != "author_publisher_components"]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_skewed_history_matches_sql(spark, skewed_dir, name, job, sql):
    assert_same(job(spark, skewed_dir), sql, skewed_dir)


def test_hot_publisher_is_one_whole_group(spark, skewed_dir):
    stab = {r.publisher: r for r in publishers.publisher_stability(spark, skewed_dir).collect()}
    e = spark.read.parquet(os.path.join(skewed_dir, "entries.parquet"))
    hot = e.where("publisher = 'Hot House' AND rank <= 5").count()
    assert stab["Hot House"].appearances == hot


SPLITTING = {  # no broadcast, and partitions of a few kilobytes count as skewed
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    for k, v in SPLITTING.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_hot_publisher_are_split(spark, splitting):
    i = F.col("id")
    rows = spark.range(0, 60_000, 1, 8).select(
        i.alias("ingest_seq"), F.when(i % 3 == 0, "Hot House").otherwise(F.concat(F.lit("House "), i % 5000)).alias("publisher"))
    assert "skew=true" in _final_plan(_with_frequency(rows, rows, "publisher", "strength"))


def test_rows_of_a_hot_description_are_split_and_empty_ones_spread(spark, splitting):
    i = F.col("id")
    text = F.when(i % 3 == 0, "a good book").when(i % 3 == 2, F.concat(F.lit("good "), F.translate((i % 5000).cast("string"), "0123456789", "abcdefghij")))
    rows = spark.range(0, 60_000, 1, 8).select(i.alias("ingest_seq"), text.alias("description"))
    lexicon = spark.createDataFrame([("good", 0.7, 0.6, 1.0)], "word string, polarity double, subjectivity double, intensity double")
    assert "skew=true" in _final_plan(with_sentiment(rows, lexicon))
    assert "skew=true" not in _final_plan(with_sentiment(rows.withColumn("description", F.lit(None).cast("string")), lexicon))
