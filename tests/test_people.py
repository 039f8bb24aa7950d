"""People behind author texts, against plain versions of the same rules and made-up rows."""

import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from listwise.operators import people as ops
from listwise.operators.names import author_name_matches, close_names
from listwise.plans import people
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_author_performance_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(people.author_performance(spark, base), people.AUTHOR_PERFORMANCE_SQL, base)


def test_people_named(spark):
    texts = {"Ann Lee AND  Bo\tRay": ["ann lee", "bo ray"], "A & B, C with A": ["a", "b", "c"], "Andy Withers": ["andy withers"],
             "x and and y": ["x", "y"], "A, and B": ["a", "b"], " , ": [], "": [], "and Z": ["and z"], None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "author string")
    assert {r[0]: r[1] for r in rows.select("author", ops.people_named("author")).collect()} == texts


def test_solo_and_joint_ranks(spark):
    entries = spark.createDataFrame(
        [("Ann", "1", 2), ("ANN", "1", 4), ("Bo and Ann", "2", 1), ("Bo and Ann", None, None), (None, "3", 1)],
        "author string, primary_isbn13 string, rank int")
    got = {r.author: tuple(r)[1:] for r in ops.author_performance(entries).collect()}
    assert got == {"ann": (2, 1, 1, 1, 3.0, 1.0), "bo": (1, 1, 1, 1, None, 1.0)}


def _distances(texts, start=None):
    near = defaultdict(set)
    for text in texts:
        named = re.sub(r"\s+", " ", text.lower())
        named = {p.strip() for p in re.split(r",|(?<= )(?:and|with|&)(?= )", named)} - {""}
        for one in named:
            near[one] |= named - {one}
    start = start or min(near, key=lambda p: (-len(near[p]), p.encode()))
    found, now = {start: 0}, [start]
    while now:
        now = [q for p in now for q in near[p] if q not in found and not found.update({q: found[p] + 1})]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distances_match_a_plain_search(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    texts = [r[0] for r in spark.read.parquet(f"{base}/entries.parquet").select("author").where(F.col("author").isNotNull()).distinct().collect()]
    got = [tuple(r) for r in people.coauthor_distance(spark, base).collect()]
    assert len(got) == len(dict(got)) and dict(got) == _distances(texts)


def test_distances_from_a_start(spark):
    entries = spark.createDataFrame([("A and B",), ("b with C",), ("C & D, A",), ("E and F",), ("Alone",), (None,)], "author string")
    found = {s: {r.author: r.distance for r in ops.coauthor_distance(entries, s).collect()} for s in ("b", "alone", "nobody", None)}
    assert found == {"b": {"b": 0, "a": 1, "c": 1, "d": 2}, "alone": {"alone": 0}, "nobody": {},
                     None: {"a": 0, "b": 1, "c": 1, "d": 1}}
    assert ops.coauthor_distance(entries.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_editions_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    assert_same(people.book_editions(spark, base), people.BOOK_EDITIONS_SQL, base)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _close(names):
    pairs = ((a, b) for a in names for b in names if a < b and abs(len(a) - len(b)) <= max(len(a), len(b)) // 5)
    return {(a, b, d) for a, b in pairs if (d := _edits(a, b)) <= max(len(a), len(b)) // 5}


def test_close_names_are_all_found(spark):
    rng = random.Random(2)
    base = ["".join(rng.choice("abcñ é") for _ in range(n)) for n in (4, 5, 6, 9, 10, 11, 14, 15, 20, 33) for _ in range(4)]
    names = set(base)
    for name in base * 4:
        letters = list(name)
        for _ in range(rng.randint(1, len(name) // 5 + 1)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "ñ"])
        names.add("".join(letters))
    found = close_names(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(found) == len({tuple(r) for r in found}) and {tuple(r) for r in found} == _close(names)


def test_name_matches_count_books(spark):
    rows = [("Marta Solberg", "1"), ("MARTA SOLBERG and X", "2"), ("Marta Solbarg", "2"), ("marta solberg", None), ("Marta Solbarg", "2"), ("Marta S", "3"), (None, "4")]
    got = author_name_matches(spark.createDataFrame(rows, "author string, primary_isbn13 string")).collect()
    assert [tuple(r) for r in got] == [("marta solbarg", "marta solberg", 1, 1, 2, 1)]
