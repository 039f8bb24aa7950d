"""The chance of staying on a list: better than the overall share, blind to the outcome it predicts."""

import os

import numpy as np
from pyspark.sql import functions as F

from listwise.operators.stay import fit_logistic, stay_probability
from listwise.plans import refresh


def _loss(chance, stayed):
    return -np.mean(np.log(np.where(stayed, chance, 1 - chance)))


def test_better_than_the_share_that_stayed_before(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    got = refresh.stay_probability(spark, base).toPandas()
    assert not got.duplicated(["list_name", "bestsellers_date", "primary_isbn13"]).any() and got["probability"].between(0, 1, "neither").all()
    known = got[got["stayed"].notna()]
    stayed = known["stayed"].astype(bool)
    assert len(known) >= 1000 and _loss(known["probability"], stayed) < _loss(stayed.mean(), stayed) - 0.005


def test_outcomes_of_the_year_change_no_chance(spark, data_root):
    entries = spark.read.parquet(os.path.join(data_root, "sf0.01", "entries.parquet"))
    last = entries.agg(F.max("bestsellers_date")).first()[0]
    # books near the top vanish from some weeks of the last year, which leaves the lists' depths as they were
    other = entries.where(~((F.col("bestsellers_date") > F.date_sub(F.lit(last), 364)) & (F.col("rank") <= 5)
                            & (F.crc32(F.col("bestsellers_date").cast("string").cast("binary")) % 2 == 0)))
    key = ["list_name", "bestsellers_date", "primary_isbn13"]
    both = stay_probability(entries).join(stay_probability(other).withColumnsRenamed({"probability": "again", "stayed": "other"}), key)
    found = both.toPandas()
    assert (found["stayed"] != found["other"]).any() and np.abs(found["probability"] - found["again"]).max() < 1e-12


def test_weights_of_a_known_model(spark):
    rng = np.random.default_rng(1)
    terms = np.column_stack([np.ones(400), *rng.integers(0, 4, (5, 400))]).astype(float)
    weights = np.array([0.3, -0.5, 0.4, 0.2, -0.3, 0.1])
    rows = [(t.tolist(), 10_000, int(10_000 / (1 + np.exp(-t @ weights)))) for t in terms]
    counted = spark.createDataFrame(rows, "terms array<double>, rows long, stayed long")
    assert np.abs(fit_logistic(counted) - weights).max() < 0.01
    assert (fit_logistic(counted.limit(0)) == 0).all()
