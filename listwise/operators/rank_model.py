"""Which attributes predict rank: feature rows and an ordinary least-squares fit.

Features are computed on every row before incomplete rows are dropped:
author and publisher frequencies (a size-checked join of their counts, not a
window, because one publisher may hold a large share of rows), unrounded
description sentiment, the list's publication lag and quarter, text lengths
and keyword-genre indicators.

The fit is two distributed aggregate passes: column means, then the
centred cross-product matrix (one row of sums, partially aggregated per
task). Only that matrix (at most a few hundred numbers) is solved on the
driver. Terms are taken in order and a constant term, or one that is an
exact linear combination of the intercept and earlier kept terms, is
dropped and reported with null statistics; fitted values do not depend on
which of several aliased terms is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.columns import keyword_genre, text_length
from listwise.functions.distributions import t_quantile_two_sided, t_two_sided_p
from listwise.operators.relational import with_global_position
from listwise.operators.sentiment import with_sentiment
from listwise.session import cut_lineage

BASE_FEATURES = [
    "rank_last_week", "weeks_on_list", "days_since_publication", "sentiment_score",
    "subjectivity", "author_popularity", "publisher_strength", "holiday_release",
    "title_length", "description_length",
]
ALIAS_TOLERANCE = 1e-10


def _with_frequency(df: DataFrame, entries: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with the number of ``entries`` that share its exact ``key`` value (null for a null key).

    The counts are written first. Adaptive execution then broadcasts them
    when they are small, and otherwise splits the rows of a hot key, which it
    can't do beside an aggregate.
    """
    counts = cut_lineage(entries.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)))
    return df.join(counts, on=key, how="left")


def feature_table(entries: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, list[str]]:
    """All entries with label and features (before dropping incomplete rows), and the feature names."""
    described = F.coalesce("description", F.lit(""))
    # descriptions are reduced to numbers before anything is looked up by author or publisher
    df = with_sentiment(entries, lexicon).select(
        "ingest_seq", "rank", "rank_last_week", "weeks_on_list", "author", "publisher",
        F.datediff("bestsellers_date", "published_date").alias("days_since_publication"),
        F.col("polarity").alias("sentiment_score"), "subjectivity",
        F.when(F.month("published_date") >= 10, 1).otherwise(0).alias("holiday_release"),
        text_length("title").alias("title_length"),
        text_length(described).alias("description_length"),
        keyword_genre(described).alias("kw_genre"),
    )
    df = _with_frequency(df, entries, "author", "author_popularity")
    df = _with_frequency(df, entries, "publisher", "publisher_strength").drop("author", "publisher")
    # every later pass (genre domain, both fit passes, predictions) reads this once-built table
    df = cut_lineage(df)
    # the keyword genres form a fixed domain of six labels, so this collect is bounded
    observed = sorted(r[0] for r in df.select("kw_genre").distinct().collect())
    dummies = observed[1:]
    for g in dummies:
        df = df.withColumn(f"genre_{g}", (F.col("kw_genre") == g).cast("int"))
    features = BASE_FEATURES + [f"genre_{g}" for g in dummies]
    return df.drop("kw_genre"), features


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows of a feature table whose label and features are all non-null, as doubles."""
    cols = ["rank"] + features
    complete = df.na.drop(subset=cols)
    return complete.select("ingest_seq", *[F.col(c).cast("double").alias(c) for c in cols])


def rank_features(entries: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, list[str]]:
    """Complete feature rows (every value non-null), all as doubles, and the feature names."""
    df, features = feature_table(entries, lexicon)
    return complete_rows(df, features), features


@dataclass
class OlsFit:
    terms: list[str]
    dropped: list[str]
    coef: dict
    std_err: dict
    t_value: dict
    p_value: dict
    ci: dict
    n: int
    df_resid: int

    def rows(self):
        out = []
        for t in self.terms:
            if t in self.dropped:
                out.append((t, True, None, None, None, None, None, None))
            else:
                lo, hi = self.ci[t]
                out.append((t, False, self.coef[t], self.std_err[t], self.t_value[t],
                            self.p_value[t], lo, hi))
        return out


OLS_SCHEMA = ("term string, dropped boolean, coef double, std_err double, t_value double, "
              "p_value double, ci_low double, ci_high double")


def fit_ols(rows: DataFrame, label: str, features: list[str]) -> OlsFit:
    """Least squares of ``label`` on ``features`` with an intercept, from two aggregate passes."""
    cols = features + [label]
    first = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols],
                     *[(F.min(c) < F.max(c)).alias(f"{c} varies") for c in features]).first()
    n = first["n"]
    means = {c: (first[c] or 0.0) for c in cols}
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    sums = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            sums.append(F.sum(centred[a] * centred[b]).alias(f"{a}*{b}"))
    second = rows.agg(*sums).first()
    k = len(cols)
    S = np.zeros((k, k))
    for i, a in enumerate(cols):
        for j in range(i, k):
            v = second[f"{a}*{cols[j]}"] or 0.0
            S[i, j] = S[j, i] = v
    fx = len(features)
    kept: list[int] = []
    for j in range(fx):
        sjj = S[j, j]
        if sjj <= 0 or not first[f"{features[j]} varies"]:  # rounding leaves a constant some variance
            continue
        if kept:
            Skk = S[np.ix_(kept, kept)]
            skj = S[kept, j]
            resid = sjj - skj @ np.linalg.solve(Skk, skj)
        else:
            resid = sjj
        if resid > ALIAS_TOLERANCE * sjj:
            kept.append(j)
    terms = ["const"] + features
    dropped = [features[j] for j in range(fx) if j not in kept]
    Skk = S[np.ix_(kept, kept)] if kept else np.zeros((0, 0))
    sky = S[kept, fx] if kept else np.zeros(0)
    beta = np.linalg.solve(Skk, sky) if kept else np.zeros(0)
    xbar = np.array([means[features[j]] for j in kept])
    b0 = means[label] - (beta @ xbar if kept else 0.0)
    p = len(kept) + 1
    df_resid = n - p
    rss = max(S[fx, fx] - (beta @ sky if kept else 0.0), 0.0)
    coef, se, tv, pv, ci = {}, {}, {}, {}, {}
    if df_resid > 0:
        s2 = rss / df_resid
        inv = np.linalg.inv(Skk) if kept else np.zeros((0, 0))
        var_b = np.diag(inv) * s2 if kept else np.zeros(0)
        var_b0 = s2 * (1.0 / n + (xbar @ inv @ xbar if kept else 0.0))
        tq = t_quantile_two_sided(0.05, df_resid)
        for name, b, v in [("const", b0, var_b0)] + [
                (features[j], beta[i], var_b[i]) for i, j in enumerate(kept)]:
            s = float(np.sqrt(v))
            coef[name], se[name] = float(b), s
            tv[name] = float(b / s) if s > 0 else None
            pv[name] = t_two_sided_p(tv[name], df_resid) if s > 0 else None
            ci[name] = (float(b - tq * s), float(b + tq * s))
    else:
        for name, b in [("const", b0)] + [(features[j], beta[i]) for i, j in enumerate(kept)]:
            coef[name], se[name], tv[name], pv[name], ci[name] = float(b), None, None, None, (None, None)
    return OlsFit(terms, dropped, coef, se, tv, pv, ci, n, df_resid)


def ols_table(spark, fit: OlsFit) -> DataFrame:
    return spark.createDataFrame(fit.rows(), OLS_SCHEMA)


def predictions(rows: DataFrame, fit: OlsFit, label: str = "rank") -> DataFrame:
    """In-sample fitted values as a column expression of the coefficients (no collect)."""
    pred = F.lit(fit.coef["const"])
    for t in fit.terms[1:]:
        if t not in fit.dropped:
            pred = pred + F.lit(fit.coef[t]) * F.col(t)
    return rows.select("ingest_seq", F.col(label).alias("rank"), pred.alias("predicted_rank")).withColumn(
        "abs_error", F.abs(F.col("rank") - F.col("predicted_rank")))


def significant_features(ols: DataFrame, alpha: float = 0.05) -> DataFrame:
    rows = ols.where((F.col("term") != "const") & ~F.col("dropped") & (F.col("p_value") < alpha))
    w = Window.orderBy("coef", "term")  # at most a few dozen terms reach this window
    return rows.withColumn("position", F.row_number().over(w).cast("int")).select(
        "position", "term", "coef", "std_err", "t_value", "p_value")


def residual_series(preds: DataFrame) -> DataFrame:
    """Rows numbered by (rank, ingest_seq), in long form: predicted_rank and abs_error."""
    numbered = with_global_position(preds, [F.asc("rank"), F.asc("ingest_seq")], "idx")
    return numbered.select("idx", F.explode(F.array(
        F.struct(F.lit("predicted_rank").alias("metric"), F.col("predicted_rank").alias("value")),
        F.struct(F.lit("abs_error").alias("metric"), F.col("abs_error").alias("value")),
    )).alias("m")).select("idx", "m.metric", "m.value")


@dataclass
class RankModel:
    features: DataFrame
    feature_names: list[str]
    fit: OlsFit
    coefficients: DataFrame
    predictions: DataFrame
    significant: DataFrame
    incomplete_rows: int
    dropped_terms: list[str]


def rank_driver_model(entries: DataFrame, lexicon: DataFrame) -> RankModel:
    spark = entries.sparkSession
    table, names = feature_table(entries, lexicon)
    rows = complete_rows(table, names)
    total = entries.count()
    complete = rows.count()
    fit = fit_ols(rows, "rank", names)
    coefs = ols_table(spark, fit)
    preds = predictions(rows, fit)
    return RankModel(rows, names, fit, coefs, preds, significant_features(coefs),
                     total - complete, fit.dropped)

