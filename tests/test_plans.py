"""Physical plans of the registered jobs: no Python on the rows, no unbounded single-task window."""

import re

import pytest

from listwise.plans import competition, genres, graph, history, ingest, publishers, rank_model, seasonality

JOBS = {
    **{n: getattr(history, n) for n in [
        "count_entries", "distinct_lists", "entries_per_list", "entries_by_list", "entries_by_date",
        "book_history", "entries_newest_first", "longest_running_entries", "preview_entries",
        "dataset_profile", "duplicate_entry_keys", "missing_list_weeks", "book_list_runs",
        "publisher_name_variants", "title_variants_per_isbn", "list_week_coverage",
        "list_depth_changes"]},
    **{n: getattr(publishers, n) for n in [
        "publisher_stability", "publisher_stats_top10", "publisher_top10_counts", "rank_publishers",
        "most_stable_publishers", "most_fluctuating_publishers", "most_frequent_publishers",
        "top_publisher_timeline", "top_ranked_entries", "approx_publisher_unique_titles",
        "publisher_stability_normalised", "publisher_share_by_year"]},
    **{n: getattr(seasonality, n) for n in [
        "entry_calendar_attributes", "seasonal_stats", "season_by_year", "month_stats",
        "period_stats", "period_by_year", "season_top_books", "multi_season_books",
        "seasons_per_title", "seasonal_highlights", "approx_unique_books_by_season",
        "genre_rank_by_season"]},
    **{n: getattr(competition, n) for n in [
        "competition_scores", "entries_with_competition", "competition_debut_rank",
        "competition_persistence", "approx_median_weeks_by_competition",
        "debut_run_length_by_competition", "debut_rank_trajectory", "authorship_by_year",
        "authorship_pivot", "authorship_overall"]},
    **{n: getattr(genres, n) for n in [
        "entries_with_genre", "sentiment_scores", "sentiment_genre_summary", "genre_weeks_summary",
        "sentiment_by_weeks_bin", "sample_per_genre", "weeks_density"]},
    **{n: getattr(rank_model, n) for n in ["rank_features", "rank_predictions", "significant_features"]},
    **{n: getattr(graph, n) for n in [
        "graph_export_rows", "graph_vertices", "graph_edges", "graph_key_audit", "graph_node_counts",
        "graph_edge_counts", "graph_schema", "book_neighborhood", "neighborhood_nodes", "typed_paths",
        "author_graph_degree"]},
    **{n: getattr(ingest, n) for n in [
        "flatten_list_responses", "current_list_responses", "list_catalog", "read_entries_snapshot",
        "new_entries", "backfill_coverage"]},
}

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas"]

# Jobs whose unpartitioned window sees a bounded input: a top-n cut, the seven holiday
# periods, a few dozen model terms, or the neighbourhood cut of at most 500 rows.
BOUNDED_GLOBAL_WINDOWS = {
    "rank_publishers", "most_stable_publishers", "most_fluctuating_publishers",
    "most_frequent_publishers", "top_publisher_timeline", "multi_season_books",
    "seasonal_highlights", "period_stats", "significant_features", "book_neighborhood",
    "neighborhood_nodes", "typed_paths",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_properties(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} runs Python on rows: {node}"
    global_windows = [line for line in plan.splitlines()
                      if re.search(r"\bWindow \[", line) and re.search(r"\], \[\], \[", line)]
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not global_windows, f"{name} has an unpartitioned window: {global_windows}"


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scan_prunes_columns_and_pushes_the_rank_filter(spark, sf_small):
    text = _formatted(spark, publishers.publisher_stability(spark, sf_small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"rank", "weeks_on_list", "title", "publisher"}
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "LessThanOrEqual(rank,5)" in pushed and "IsNotNull(publisher)" in pushed
