import pytest

from listwise.plans import publishers as jobs
from tests.oracle import assert_same

CASES = [
    ("publisher_stability", jobs.publisher_stability, jobs.PUBLISHER_STABILITY_SQL),
    ("publisher_stats_top10", jobs.publisher_stats_top10, jobs.PUBLISHER_STATS_TOP10_SQL),
    ("publisher_top10_counts", jobs.publisher_top10_counts, jobs.PUBLISHER_TOP10_COUNTS_SQL),
    ("rank_publishers", jobs.rank_publishers, jobs.RANK_PUBLISHERS_SQL),
    ("most_stable_publishers", jobs.most_stable_publishers, jobs.MOST_STABLE_PUBLISHERS_SQL),
    ("most_fluctuating_publishers", jobs.most_fluctuating_publishers,
     jobs.MOST_FLUCTUATING_PUBLISHERS_SQL),
    ("most_frequent_publishers", jobs.most_frequent_publishers, jobs.MOST_FREQUENT_PUBLISHERS_SQL),
    ("top_publisher_timeline", jobs.top_publisher_timeline, jobs.TOP_PUBLISHER_TIMELINE_SQL),
    ("top_ranked_entries", jobs.top_ranked_entries, jobs.TOP_RANKED_ENTRIES_SQL),
    ("publisher_share_by_year", jobs.publisher_share_by_year, jobs.PUBLISHER_SHARE_BY_YEAR_SQL),
    ("publisher_stability_normalised", jobs.publisher_stability_normalised,
     jobs.PUBLISHER_STABILITY_NORMALISED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    import os
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), sql, d)


def test_stability_rounding_and_support(spark):
    # made-up rows: ranks 1-5 for one publisher, four rows for another, a null publisher
    rows = [(i, "P", r, 1, "T%d" % r) for i, r in enumerate([1, 2, 3, 4, 5])]
    rows += [(10 + i, "Q", 1, 1, "X") for i in range(4)]
    rows += [(20, None, 1, 1, "Y")]
    df = spark.createDataFrame(
        rows, "ingest_seq long, publisher string, rank int, weeks_on_list int, title string")
    from listwise.operators.publishers import publisher_stability
    out = publisher_stability(df).collect()
    assert len(out) == 1
    assert out[0]["publisher"] == "P"
    assert out[0]["avg_rank"] == 3.0 and out[0]["rank_std"] == 1.58
    assert out[0]["unique_books"] == 5


def test_half_even_rounding(spark):
    from listwise.functions.columns import round_half_even
    df = spark.createDataFrame([(2.125,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [2.12, 1.01]


def test_rank_publishers_checks_its_parameters(spark, sf_small):
    with pytest.raises(ValueError):
        jobs.rank_publishers(spark, sf_small, n=4)
    with pytest.raises(ValueError):
        jobs.rank_publishers(spark, sf_small, metric="max_weeks")
    by_books = jobs.rank_publishers(spark, sf_small, metric="unique_books", n=5).collect()
    books = [r.unique_books for r in by_books]
    assert books == sorted(books, reverse=True) and [r.position for r in by_books] == [1, 2, 3, 4, 5]
