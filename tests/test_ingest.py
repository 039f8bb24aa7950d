"""Ingest: readers against reference SQL, and the store's write rules on made-up responses."""

import os

import pytest
from pyspark.sql import functions as F

from listwise.functions.frames import stringify_nested
from listwise.plans import ingest
from listwise.schema import LIST_RESPONSE_SCHEMA
from listwise.sources.store import EntryStore
from tests.oracle import assert_same

READERS = [
    ("flatten_list_responses", ingest.FLATTEN_LIST_RESPONSES_SQL),
    ("current_list_responses", ingest.CURRENT_LIST_RESPONSES_SQL),
    ("list_catalog", ingest.LIST_CATALOG_SQL),
    ("read_entries_snapshot", ingest.READ_ENTRIES_SNAPSHOT_SQL),
    ("new_entries", ingest.NEW_ENTRIES_SQL),
    ("backfill_coverage", ingest.BACKFILL_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", READERS, ids=[r[0] for r in READERS])
def test_reader_matches_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    assert_same(getattr(ingest, name)(spark, d), sql, d)


def _store_copy(spark, tables_dir, scratch):
    path = os.path.join(scratch, "entries")
    spark.read.parquet(os.path.join(tables_dir, "entries.parquet")).write.parquet(path)
    return path


def test_ingest_appends_new_rows_once(spark, sf_mid, scratch):
    path = _store_copy(spark, sf_mid, scratch)
    before = EntryStore(spark, path).count()
    added = ingest.ingest_list_responses(spark, sf_mid, path).first()["rows_added"]
    from tests.oracle import duck
    _, exp = duck(ingest.INGEST_LIST_RESPONSES_SQL, sf_mid)
    assert added == exp[0][0] and added > 0
    store = EntryStore(spark, path)
    assert store.count() == before + added
    seqs = store.read().select("ingest_seq")
    assert seqs.distinct().count() == before + added
    # a rerun on the same inputs appends nothing
    again = ingest.ingest_list_responses(spark, sf_mid, path).first()["rows_added"]
    assert again == 0 and EntryStore(spark, path).count() == before + added


def _response(rid, lst, date, books, status="OK"):
    # made-up responses for the test
    results = None if status != "OK" or books is None else (
        lst.replace("-", " ").title(), date, "2024-01-21",
        [(str(r), "0", "1", t, "A", "P", "d", "0.00", None, isbn, "u") for r, t, isbn in books])
    return (rid, lst, date, None, status, results)


def test_first_response_wins_and_null_isbn(spark, scratch):
    import datetime as dt
    rows = [
        _response(1, "l", "2024-01-06", [(1, "A", "9780000000019"), (2, "A2", "9780000000019"),
                                          (3, "N", None)]),
        _response(2, "l", "2024-01-06", [(1, "A", "9780000000019"), (4, "N2", None),
                                          (5, "B", "9780000000026")]),
        _response(3, "l", "2024-01-06", None, status="ERROR"),
        _response(4, "l", "2024-01-13", []),
    ]
    landed = dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([(r[0], r[1], r[2], landed, r[4], r[5]) for r in rows],
                               LIST_RESPONSE_SCHEMA)
    store = EntryStore(spark, os.path.join(scratch, "entries"))
    new, added = store.ingest_responses(df)
    got = sorted((r.rank, r.ingest_seq) for r in store.read().collect())
    # both rows of response 1 with one key kept; its null ISBN beats response 2's
    assert added == 4
    assert got == [(1, 1), (2, 2), (3, 3), (5, 4)]
    _, again = store.ingest_responses(df)
    assert again == 0


def test_backfill_pairs_and_appends(spark, sf_mid, scratch):
    path = _store_copy(spark, sf_mid, scratch)
    pairs = ingest.weekly_backfill(spark, sf_mid, path)
    assert_same(pairs, ingest.WEEKLY_BACKFILL_SQL, sf_mid)
    cov = {r.list_name: r for r in ingest.backfill_coverage(spark, sf_mid).collect()}
    store_rows = EntryStore(spark, path).count()
    base = spark.read.parquet(os.path.join(sf_mid, "entries.parquet")).count()
    assert store_rows - base == sum(r.books_added for r in cov.values())


def test_monthly_backfill_pairs(spark, sf_mid, scratch):
    path = _store_copy(spark, sf_mid, scratch)
    assert_same(ingest.monthly_backfill(spark, sf_mid, path), ingest.MONTHLY_BACKFILL_SQL, sf_mid)


def test_calendar_edges(spark):
    one = ingest.request_calendar(spark, ["a"], "2024-01-06", "2024-01-06", "7 DAYS")
    assert one.count() == 1
    none = ingest.request_calendar(spark, ["a"], "2024-01-13", "2024-01-06", "7 DAYS")
    assert none.count() == 0


def test_reload_and_clear(spark, sf_mid, scratch):
    path = _store_copy(spark, sf_mid, scratch)
    out = ingest.reload_entries_from_snapshot(spark, sf_mid, path).first()
    assert_same(ingest.reload_entries_from_snapshot(spark, sf_mid, path),
                "SELECT (SELECT count(*) FROM entry_snapshots) AS rows_before, "
                "(SELECT count(*) FROM entry_snapshots) AS rows_after", sf_mid)
    snap = spark.read.parquet(os.path.join(sf_mid, "entry_snapshots.parquet")).count()
    assert out.rows_after == snap
    seqs = EntryStore(spark, path).read().agg(F.min("ingest_seq"), F.max("ingest_seq"),
                                              F.count_distinct("ingest_seq")).first()
    assert tuple(seqs) == (1, snap, snap)
    removed = ingest.clear_entries(spark, path).first().rows_removed
    assert removed == snap
    assert ingest.clear_entries(spark, path).first().rows_removed == 0
    assert EntryStore(spark, path).read().columns[0] == "ingest_seq"


def test_reload_with_missing_snapshot_leaves_table(spark, sf_mid, scratch):
    path = _store_copy(spark, sf_mid, scratch)
    before = EntryStore(spark, path).count()
    with pytest.raises(Exception):
        EntryStore(spark, path).reload(spark.read.parquet(os.path.join(scratch, "missing")))
    assert EntryStore(spark, path).count() == before


def test_overview_for_date(spark, sf_mid):
    from listwise.sources.responses import overview_for_date
    from listwise.sources.tables import Tables
    ov = Tables(spark, sf_mid).overview_responses
    newest = overview_for_date(ov)
    assert newest.count() > 0
    assert newest.select("requested_date").distinct().count() == 1


def test_stringify_nested(spark):
    from listwise.functions.frames import category_filter, stringify_nested
    df = spark.createDataFrame([("x", [1, 2], {"a": 1}, "g")],
                               "_id string, arr array<int>, m map<string,int>, genre string")
    out = stringify_nested(df)
    assert out.columns == ["arr", "m", "genre"]
    row = out.first()
    assert row.arr == "[1,2]" and row.m == '{"a":1}'
    assert category_filter(out, "genre", "g").count() == 1
    assert category_filter(out, "genre", ["h"]).count() == 0


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_landed_json_round_trip(spark, sf_mid, scratch):
    from listwise.sources.responses import flatten_list_responses, read_landed_json
    from listwise.sources.tables import Tables
    responses = Tables(spark, sf_mid).list_responses
    path = os.path.join(scratch, "landed")
    responses.write.json(path)
    back = read_landed_json(spark, path)
    assert _sorted_rows(flatten_list_responses(back)) == _sorted_rows(flatten_list_responses(responses))


def test_snapshot_json_array_round_trip(spark, sf_small, scratch):
    import json
    from listwise.sources.snapshot import read_json_snapshot, typed_snapshot
    from listwise.sources.tables import Tables
    snap = Tables(spark, sf_small).entry_snapshots
    rows = [r.asDict() for r in snap.collect()]  # small test table
    path = os.path.join(scratch, "snapshot.json")
    with open(path, "w") as fh:
        json.dump(rows, fh)
    back = read_json_snapshot(spark, path)
    assert back.count() == len(rows)
    assert _sorted_rows(typed_snapshot(back)) == _sorted_rows(typed_snapshot(snap))


def test_responses_as_text_lose_nothing(spark, data_root):
    folder = os.path.join(data_root, "odd")
    landed = spark.read.parquet(f"{folder}/list_responses.parquet")
    books = landed.schema["results"].dataType["books"].dataType
    made = spark.createDataFrame(  # made-up results with line breaks, quotes and gaps
        [(-1, "x", "y", None, "OK", ("é\n\r \"\\", "", None, [])), (-2, "x", "y", None, "OK", (None, None, None, None)), (-3, "x", "y", None, None, None),
         (-4, "x", "y", None, "OK", ("a", "b", "c", [("\t1 ",) + (None,) * (len(books.elementType) - 1), (None,) * len(books.elementType)]))],
        "response_id long, requested_list string, requested_date string, landed_at timestamp, status string, results " + landed.schema["results"].dataType.simpleString())
    rows = landed.unionByName(made)
    text = stringify_nested(rows)
    assert text.columns == landed.columns and text.where("results rlike '[\\n\\r]'").count() == 0
    back = text.withColumn("results", F.from_json("results", landed.schema["results"].dataType))
    assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0
    assert ingest.responses_as_text(spark, folder).count() == landed.count()


def test_an_interrupted_append_is_completed(spark, scratch):
    """Made-up responses that list each book twice; a commit that stops half way leaves some of its files in place."""
    import datetime as dt
    import shutil
    rows = [(i, f"l{i % 3}", f"2024-01-{10 + i}", dt.datetime(2024, 2, 1), "OK",
             _response(i, f"l{i % 3}", f"2024-01-{10 + i}", [(2 * r + n, f"T{r}.{n}", f"978000000{r:04d}") for n in range(2) for r in range(9)])[5])
            for i in range(6)]
    df = spark.createDataFrame(rows, LIST_RESPONSE_SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as many files as a large append has
    try:
        whole = EntryStore(spark, f"{scratch}/whole")
        assert whole.ingest_responses(df)[1] == 6 * 18
        titles = sorted((r.bestsellers_date, r.title) for r in whole.read().collect())
        files = sorted(f for f in os.listdir(whole.path) if f.endswith(".parquet"))
        assert len(files) > 3
        for left in (files[:1], files[1::2]):
            partly = EntryStore(spark, f"{scratch}/partly{len(left)}")
            os.mkdir(partly.path)
            for name in left:
                shutil.copy(f"{whole.path}/{name}", partly.path)
            assert 0 < partly.count() < len(titles)
            partly.ingest_responses(df)
            assert sorted((r.bestsellers_date, r.title) for r in partly.read().collect()) == titles
            assert partly.read().select("ingest_seq").distinct().count() == len(titles)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
