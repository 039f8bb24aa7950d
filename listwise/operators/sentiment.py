"""How tone relates to genre and longevity.

Descriptions are scored against a word lexicon (word, polarity,
subjectivity, intensity):

1. tokens are maximal runs of ``[a-z']`` in the lower-cased text;
2. a lexicon token whose intensity is not 1 and which is directly followed
   by another lexicon token is a modifier: it is not scored, and multiplies
   the next token's polarity and subjectivity (then clamped to [-1, 1] and
   [0, 1]);
3. a scored token preceded (before its modifier, if any) by not, no, never
   or a token ending in n't has its polarity multiplied by -0.5;
4. a text's scores are the means over its scored tokens, 0 and 0 if none.

Each distinct description is scored once. Tokens are produced in the task
that holds the text, joined to the lexicon by a size-checked broadcast, and
only lexicon and negation tokens are shuffled (by a 96-bit text key) for
the neighbour look-ups. Lexicon values stay decimal, so sums are exact and
the +-0.1 category thresholds are decided exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.functions.columns import round_half_even, weeks_bin
from listwise.functions.distributions import t_two_sided_p
from listwise.operators.relational import grouped_exact_median, small_side_join
from listwise.session import cut_lineage

# Genres the sentiment analyses report, in their display order.
GENRE_ORDER = ["Fiction", "Nonfiction"]
NEGATIONS = ["not", "no", "never"]
TOKEN_PATTERN = "[a-z']+"


def _text_key(c):
    return [F.xxhash64(c).alias("k1"), F.hash(c).alias("k2")]


def score_texts(texts: DataFrame, lexicon: DataFrame, text_col: str = "description") -> DataFrame:
    """Score the distinct non-null texts of ``texts[text_col]``.

    Returns text_col, polarity, subjectivity (doubles), sentiment_category.
    """
    # Scoring is CPU-bound, so the distinct texts are hash-partitioned by their key
    # into spark.sql.shuffle.partitions explicitly (size-based coalescing would
    # crowd them into few tasks). Tokens, the per-text window and the per-text
    # sums all reuse this partitioning: one shuffle for the whole scoring.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (
        texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
        .select("text", *_text_key(F.col("text")))
        .repartition(parts, "k1", "k2")
        .dropDuplicates(["k1", "k2", "text"])
    )
    tokens = distinct.select(
        "k1", "k2",
        F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0))
        .alias("pos", "tok"),
    )
    lex = lexicon.select(
        F.col("word").alias("tok"),
        F.col("polarity").cast("decimal(6,3)").alias("pol"),
        F.col("subjectivity").cast("decimal(6,3)").alias("subj"),
        F.col("intensity").cast("decimal(6,3)").alias("inten"),
    )
    is_neg = F.col("tok").isin(*NEGATIONS) | F.col("tok").endswith("n't")
    marked = (
        small_side_join(tokens, lex, on="tok", how="left")
        .withColumn("is_lex", F.col("pol").isNotNull())
        .withColumn("is_neg", is_neg)
        .where(F.col("is_lex") | F.col("is_neg"))
    )
    w = Window.partitionBy("k1", "k2").orderBy("pos")

    def at(offset, c):
        # the column of the token ``offset`` places before, or null if that token was dropped
        lagged_pos = F.lag("pos", offset).over(w)
        return F.when(lagged_pos == F.col("pos") - offset, F.lag(c, offset).over(w))

    next_is_lex = F.when(F.lead("pos", 1).over(w) == F.col("pos") + 1, F.lead("is_lex", 1).over(w))
    one = F.lit(1).cast("decimal(6,3)")
    prev_is_mod = (
        F.col("is_lex") & F.coalesce(at(1, "is_lex"), F.lit(False)) & (at(1, "inten") != one)
    )
    scored = (
        marked.select(
            "k1", "k2", "pol", "subj", "inten", "is_lex",
            F.coalesce(next_is_lex, F.lit(False)).alias("next_is_lex"),
            F.coalesce(prev_is_mod, F.lit(False)).alias("prev_is_mod"),
            at(1, "inten").alias("prev_inten"),
            F.coalesce(at(1, "is_neg"), F.lit(False)).alias("neg1"),
            F.coalesce(at(2, "is_neg"), F.lit(False)).alias("neg2"),
        )
        .where(F.col("is_lex") & ~((F.col("inten") != one) & F.col("next_is_lex")))
    )
    mult = F.when(F.col("prev_is_mod"), F.col("prev_inten")).otherwise(one)
    negated = F.when(F.col("prev_is_mod"), F.col("neg2")).otherwise(F.col("neg1"))
    pol = F.greatest(F.least(F.col("pol") * mult, F.lit(1)), F.lit(-1))
    pol = F.when(negated, pol * F.lit(-0.5).cast("decimal(2,1)")).otherwise(pol)
    subj = F.greatest(F.least(F.col("subj") * mult, F.lit(1)), F.lit(0))
    sums = scored.select("k1", "k2", pol.alias("p"), subj.alias("s")).groupBy("k1", "k2").agg(
        F.sum("p").alias("sum_p"), F.sum("s").alias("sum_s"), F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    category = (
        F.when(n.isNull(), F.lit("Neutral"))
        .when(F.col("sum_p") > n * F.lit(0.1), "Positive")
        .when(F.col("sum_p") < n * F.lit(-0.1), "Negative")
        .otherwise("Neutral")
    )
    return distinct.join(sums, ["k1", "k2"], "left").select(
        F.col("text").alias(text_col), "k1", "k2",
        F.coalesce(F.col("sum_p").cast("double") / n, F.lit(0.0)).alias("polarity"),
        F.coalesce(F.col("sum_s").cast("double") / n, F.lit(0.0)).alias("subjectivity"),
        category.alias("sentiment_category"),
    )


def with_sentiment(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Entries with the scores of their description; a null or wordless one is 0, 0, Neutral.

    The join is on the 96-bit text key, with the text compared as well. Texts
    without a word match nothing, so their rows get keys of their own and
    spread over all tasks. The scores are written first: adaptive execution
    broadcasts a small table of them, and splits the entries of a hot text
    beside a large one, which it can't do next to an aggregate.
    """
    worded = F.lower("description").rlike(TOKEN_PATTERN)
    scores = cut_lineage(score_texts(entries.where(worded), lexicon)).withColumnRenamed("description", "__text")
    keyed = entries.select("*", *_text_key(F.when(worded, F.col("description")).otherwise(F.col("ingest_seq").cast("string"))))
    cond = ((keyed["k1"] == scores["k1"]) & (keyed["k2"] == scores["k2"])
            & (keyed["description"] == scores["__text"]))
    return keyed.join(scores, cond, "left").select(
        *[keyed[c] for c in entries.columns],
        F.coalesce("polarity", F.lit(0.0)).alias("polarity"),
        F.coalesce("subjectivity", F.lit(0.0)).alias("subjectivity"),
        F.coalesce("sentiment_category", F.lit("Neutral")).alias("sentiment_category"),
    )


def counted_with_sentiment(entries: DataFrame, groups: list, lexicon: DataFrame, *counts) -> DataFrame:
    """Entries counted by ``groups`` and description, with the scores of each description; a null or wordless one is 0, 0, Neutral.

    Only the counts meet the scores: a description that very many entries share is one row for each group by then.
    """
    counted = cut_lineage(entries.groupBy(*groups, "description").agg(*counts))
    scores = score_texts(counted.where(F.lower("description").rlike(TOKEN_PATTERN)), lexicon).drop("k1", "k2")
    return counted.join(scores, "description", "left").drop("description").fillna(
        {"polarity": 0.0, "subjectivity": 0.0, "sentiment_category": "Neutral"})


def with_genre(entries: DataFrame, list_genres: DataFrame) -> DataFrame:
    """Attach the list genre, keeping only Fiction and Nonfiction; rows are never dropped."""
    lookup = list_genres.select("list_name", F.col("genre").alias("__g"))
    joined = small_side_join(entries, lookup, on="list_name", how="left")
    genre = F.when(F.col("__g").isin(*GENRE_ORDER), F.col("__g"))
    order = F.when(genre == GENRE_ORDER[0], 1).when(genre == GENRE_ORDER[1], 2)
    return joined.withColumn("genre", genre).withColumn("genre_order", order).drop("__g")


def entries_with_genre(entries: DataFrame, list_genres: DataFrame) -> DataFrame:
    return with_genre(entries, list_genres).select("ingest_seq", "list_name", "genre", "genre_order")


def _genre_domain(spark) -> DataFrame:
    return spark.createDataFrame([(g,) for g in GENRE_ORDER], "genre string")


def sentiment_genre_summary(entries: DataFrame, list_genres: DataFrame, lexicon: DataFrame) -> DataFrame:
    rows = counted_with_sentiment(
        with_genre(entries, list_genres).where(F.col("genre").isNotNull()), ["genre"], lexicon,
        F.count(F.lit(1)).alias("n"), F.count("title").alias("titles"))
    total = F.sum("n")

    def mean(score):
        return round_half_even(F.sum(F.rint(F.col(score) * 1000) * F.col("n")) / total / 1000, 3)

    def share(label):
        return round_half_even(F.sum(F.when(F.col("sentiment_category") == label, F.col("n")).otherwise(0)) / total * 100, 1)

    stats = rows.groupBy("genre").agg(
        mean("polarity").alias("avg_polarity"),
        mean("subjectivity").alias("avg_subjectivity"),
        F.sum("titles").alias("total_books"),
        share("Positive").alias("positive_pct"),
        share("Neutral").alias("neutral_pct"),
        share("Negative").alias("negative_pct"),
    )
    return (
        F.broadcast(_genre_domain(entries.sparkSession))  # two fixed rows
        .join(stats, "genre", "left")
        .select("genre", "avg_polarity", "avg_subjectivity",
                F.coalesce("total_books", F.lit(0)).cast("bigint").alias("total_books"),
                *[F.coalesce(c, F.lit(0.0)).alias(c)
                  for c in ("positive_pct", "neutral_pct", "negative_pct")])
    )


def genre_weeks_summary(entries: DataFrame, list_genres: DataFrame) -> DataFrame:
    rows = with_genre(entries, list_genres).where(
        F.col("genre").isNotNull() & F.col("weeks_on_list").isNotNull())
    stats = rows.groupBy("genre").agg(
        F.avg("weeks_on_list").alias("mean_weeks"), F.count("weeks_on_list").alias("n"))
    med = grouped_exact_median(rows, ["genre"], "weeks_on_list", "median_weeks")
    return stats.join(med, "genre", "left").select("genre", "mean_weeks", "median_weeks", "n")


def sentiment_by_weeks_bin(entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    rows = counted_with_sentiment(entries, [weeks_bin("weeks_on_list").alias("weeks_bin")], lexicon, F.count(F.lit(1)).alias("n"))
    return rows.where(F.col("sentiment_category").isin("Positive", "Negative")).groupBy("weeks_bin", "sentiment_category").agg(
        F.sum("n").alias("entries"))


def sample_per_genre(entries: DataFrame, list_genres: DataFrame, n: int = 300,
                     seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows per genre, chosen by a seeded hash of ingest_seq.

    The choice depends only on the seed and the row, not on partitioning; the
    per-genre window is preceded by a partial top-n in every task.
    """
    rows = with_genre(entries, list_genres).where(F.col("genre").isNotNull())
    prio = F.xxhash64(F.lit(seed), F.col("ingest_seq"))
    w = Window.partitionBy("genre").orderBy(prio, F.col("ingest_seq"))
    return (
        rows.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
        .select("ingest_seq", "genre", "weeks_on_list")
    )


def linear_fit(df: DataFrame, group: str, x: str, y: str) -> list[dict]:
    """Per-group simple least squares of the complete pairs (x, y)."""
    value = F.col(y).cast("double")
    return counted_fit(df.where(F.col(x).isNotNull() & value.isNotNull()).groupBy(group, F.col(x).alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("y"), F.sum(value * value).alias("yy")), group)


def counted_fit(df: DataFrame, group: str) -> list[dict]:
    """Least squares from counted pairs (x, n, y, yy); the last two are sums over the n rows with that x."""
    n, x = F.sum("n"), F.col("x")
    mean_x, mean_y = F.sum(F.col("n") * x) / n, F.sum("y") / n

    def variance(squares, mean):
        found = squares / n - mean * mean
        return F.when(found > squares / n * 1e-13, found).otherwise(0.0)  # what is left of equal values is rounding

    per_group = (
        df.where("n > 0").groupBy(group).agg(
            n.alias("n"), mean_x.alias("mx"), mean_y.alias("my"),
            variance(F.sum(F.col("n") * x * x), mean_x).alias("vx"),
            variance(F.sum("yy"), mean_y).alias("vy"),
            (F.sum(x * F.col("y")) / n - mean_x * mean_y).alias("cxy"), F.min("x").alias("x_min"), F.max("x").alias("x_max"))
        .collect()
    )
    out = []
    for r in per_group:
        n = r["n"]
        res = {"genre": r[group], "n": n, "fitted": False, "slope": None, "intercept": None,
               "r": None, "r_squared": None, "std_err": None, "p_value": None,
               "significant": False, "x_min": None, "x_max": None, "y_at_min": None,
               "y_at_max": None}
        if n > 1 and r["vx"] is not None and r["vx"] ** 0.5 > 1e-6:
            sxx, syy, sxy = r["vx"] * n, r["vy"] * n, r["cxy"] * n if r["vy"] else 0.0
            slope = sxy / sxx
            intercept = r["my"] - slope * r["mx"]
            corr = sxy / (sxx * syy) ** 0.5 if syy > 0 else None
            res.update(fitted=True, slope=slope, intercept=intercept, r=corr,
                       r_squared=None if corr is None else corr * corr)
            if n > 2:
                resid = max(syy - sxy * sxy / sxx, 0.0)
                se = (resid / ((n - 2) * sxx)) ** 0.5
                res["std_err"] = se
                if se > 0:
                    res["p_value"] = t_two_sided_p(slope / se, n - 2)
                elif slope != 0:
                    res["p_value"] = 0.0
            if res["p_value"] is not None and res["p_value"] < 0.05:
                res.update(significant=True, x_min=r["x_min"], x_max=r["x_max"],
                           y_at_min=intercept + slope * r["x_min"],
                           y_at_max=intercept + slope * r["x_max"])
        out.append(res)
    return out


REGRESSION_SCHEMA = (
    "genre string, n bigint, fitted boolean, slope double, intercept double, r double, "
    "r_squared double, std_err double, p_value double, significant boolean, x_min double, "
    "x_max double, y_at_min double, y_at_max double"
)


def sentiment_longevity_regression(entries: DataFrame, list_genres: DataFrame,
                                   lexicon: DataFrame, sample_n: int | None = None,
                                   seed: int = 42) -> DataFrame:
    """Per genre, weeks on list regressed on polarity (rounded to 3 decimals).

    All complete pairs are used by default; ``sample_n`` restricts each genre
    to a seeded sample of that many rows first.
    """
    rows = with_genre(entries, list_genres).where(F.col("genre").isNotNull())
    if sample_n is not None:
        keep = sample_per_genre(entries, list_genres, sample_n, seed).select("ingest_seq")
        rows = rows.join(keep, "ingest_seq", "left_semi")
    weeks = F.col("weeks_on_list").cast("double")
    pairs = counted_with_sentiment(rows, ["genre"], lexicon, F.count(weeks).alias("n"), F.sum(weeks).alias("y"), F.sum(weeks * weeks).alias("yy"))
    fits = counted_fit(pairs.withColumn("x", round_half_even("polarity", 3)), "genre")
    cols = [c.split()[0] for c in REGRESSION_SCHEMA.split(", ")]
    return entries.sparkSession.createDataFrame(
        [tuple(f[c] for c in cols) for f in fits], REGRESSION_SCHEMA)


def weeks_density(entries: DataFrame, list_genres: DataFrame, points: int = 500) -> DataFrame:
    """Gaussian kernel density of weeks on list per genre on an even grid.

    Values are first reduced to (genre, value) counts; each count is spread
    over the grid and summed per (genre, point).
    """
    rows = with_genre(entries, list_genres).where(
        F.col("genre").isNotNull() & F.col("weeks_on_list").isNotNull())
    hist = rows.groupBy("genre", F.col("weeks_on_list").cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    w = F.col("c")
    stats = hist.groupBy("genre").agg(
        F.sum(w).alias("n"),
        F.sum(w * F.col("v")).alias("sv"),
        F.sum(w * F.col("v") * F.col("v")).alias("svv"),
        F.max("v").alias("vmax"),
    )
    # sample deviation from the counted moments, centred to limit cancellation
    stats = stats.withColumn("mean", F.col("sv") / F.col("n"))
    centred = hist.join(stats.select("genre", "mean"), "genre").groupBy("genre").agg(
        F.sum(F.col("c") * (F.col("v") - F.col("mean")) * (F.col("v") - F.col("mean"))).alias("ss"))
    stats = stats.join(centred, "genre").withColumn(
        "sd", F.sqrt(F.col("ss") / (F.col("n") - 1))).where((F.col("n") >= 2) & (F.col("sd") > 0))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n"), F.lit(-0.2))).withColumn(
        "span", F.greatest(F.col("vmax") + 10, F.lit(50.0)))
    grid = hist.join(stats.select("genre", "n", "h", "span"), "genre").select(
        "genre", "v", "c", "n", "h", "span",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    x = F.col("j") * F.col("span") / F.lit(points - 1)
    z = (x - F.col("v")) / F.col("h")
    contrib = F.col("c") * F.exp(-(z * z) / 2) / (F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))
    return grid.groupBy("genre", "j", "span").agg(F.sum(contrib).alias("density")).select(
        "genre", F.col("j").cast("int").alias("j"), x.alias("x"), "density")
