"""The rank model against NumPy least squares, and its handling of degenerate terms."""

import numpy as np
import pytest

from listwise.operators import rank_model as ops
from listwise.plans import rank_model


def test_features_shape(spark, sf_mid):
    rows = rank_model.rank_features(spark, sf_mid)
    assert rows.columns[:2] == ["ingest_seq", "rank"]
    assert rows.columns[2:12] == ops.BASE_FEATURES
    assert all(t == "double" for _, t in rows.dtypes[1:])
    assert rows.count() > 0


def test_fit_matches_numpy(spark, sf_mid):
    m = rank_model.fit_rank_model(spark, sf_mid)
    pdf = m.features.toPandas()
    kept = [t for t in m.feature_names if t not in m.fit.dropped]
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy() for c in kept])
    y = pdf["rank"].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert m.fit.coef["const"] == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
    for c, b in zip(kept, beta[1:]):
        assert m.fit.coef[c] == pytest.approx(b, rel=1e-6, abs=1e-8)
    resid = y - X @ beta
    s2 = resid @ resid / (len(y) - X.shape[1])
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * s2)
    assert m.fit.std_err["const"] == pytest.approx(se[0], rel=1e-5)
    preds = dict((r.ingest_seq, r.predicted_rank) for r in m.predictions.collect())
    fitted = X @ beta
    for seq, f in list(zip(pdf["ingest_seq"], fitted))[:200]:
        assert preds[seq] == pytest.approx(f, rel=1e-6, abs=1e-6)
    assert m.incomplete_rows >= 0


def test_constant_and_duplicated_terms(spark):
    rng = np.random.default_rng(1)
    x1 = rng.normal(size=300)
    x2 = rng.normal(size=300)
    y = 1.0 + 2.0 * x1 - x2 + rng.normal(scale=0.1, size=300)
    rows = [(i, float(y[i]), float(x1[i]), 5.0, float(x1[i]) * 2.0, float(x2[i]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "ingest_seq long, rank double, a double, c double, "
                                     "a2 double, b double")
    fit = ops.fit_ols(df, "rank", ["a", "c", "a2", "b"])
    assert fit.dropped == ["c", "a2"]
    assert fit.coef["a"] == pytest.approx(2.0, abs=0.05)
    assert fit.coef["b"] == pytest.approx(-1.0, abs=0.05)
    table = {r.term: r for r in ops.ols_table(spark, fit).collect()}
    assert table["c"].dropped and table["c"].coef is None
    assert table["a"].p_value < 1e-10
    from listwise.functions.distributions import t_quantile_two_sided
    half = t_quantile_two_sided(0.05, 300 - 3) * table["a"].std_err
    assert table["a"].ci_low == pytest.approx(table["a"].coef - half)
    assert table["a"].ci_high == pytest.approx(table["a"].coef + half)
    X = np.column_stack([np.ones(300), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid / (300 - 3)))
    assert table["a"].std_err == pytest.approx(se[1], rel=1e-6)
    assert table["b"].std_err == pytest.approx(se[2], rel=1e-6)


def test_residual_series_is_numbered(spark, sf_mid):
    res = rank_model.rank_model_residuals(spark, sf_mid)
    n = rank_model.rank_predictions(spark, sf_mid).count()
    assert res.count() == 2 * n
    idx = sorted(r.idx for r in res.where("metric = 'abs_error'").collect())
    assert idx == list(range(1, n + 1))


def test_significant_features_are_ordered(spark, sf_mid):
    sig = rank_model.rank_driver_model(spark, sf_mid).collect()
    coefs = [r.coef for r in sig]
    assert coefs == sorted(coefs)
    assert all(r.p_value < 0.05 and r.term != "const" for r in sig)
