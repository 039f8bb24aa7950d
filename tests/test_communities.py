"""Communities of co-authors: every promised property of the division, checked by plain counting."""

import os
import random
from collections import defaultdict

import pytest

from listwise.operators import communities as operator
from listwise.operators.communities import communities
from listwise.operators.people import coauthor_links
from listwise.plans import people


def check(links, found):
    """Connected, named after the first member, and no single move or merge raises modularity."""
    near, members = defaultdict(set), defaultdict(set)
    for a, b in links:
        near[a].add(b)
    assert found.keys() == near.keys()
    for person, name in found.items():
        members[name].add(person)
    ends = len(links)
    total = {name: sum(len(near[p]) for p in own) for name, own in members.items()}
    between = defaultdict(int)
    for a, b in links:
        between[found[a], found[b]] += 1
    for name, own in members.items():
        assert name == min(own, key=str.encode)
        seen, now = {name}, [name]
        while now:
            now = [q for p in now for q in near[p] & own if q not in seen and not seen.add(q)]
        assert seen == own
    for (a, b), n in between.items():
        assert a == b or 2 * n / ends - 2 * total[a] * total[b] / ends ** 2 <= 1e-9
    for person, name in found.items():
        degree, ties = len(near[person]), defaultdict(int)
        for other in near[person]:
            ties[found[other]] += 1
        left = total[name] - degree
        for to in {*ties, None} - {name}:
            gain = 2 * (ties[to] - ties[name]) / ends - 2 * degree * (total.get(to, 0) - left) / ends ** 2
            assert gain <= 1e-9, (person, name, to)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_better_division_is_one_step_away(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    links = [tuple(r) for r in coauthor_links(spark.read.parquet(f"{base}/entries.parquet")).collect()]
    rows = people.coauthor_communities(spark, base).collect()
    found = {r.author: r.community for r in rows}
    assert len(rows) == len(found)
    check(links, found)


def _both_ways(spark, pairs):
    return spark.createDataFrame(sorted({*pairs, *((b, a) for a, b in pairs)}), "author string, other string")


def test_circles_within_one_cluster(spark):
    """Made-up people: three full circles in a ring, and a crowded random graph."""
    ring = {(f"{c}{i}", f"{c}{j}") for c in "abc" for i in range(5) for j in range(i)} | {("a0", "b0"), ("b1", "c0"), ("c1", "a1")}
    assert {r.author: r.community for r in communities(_both_ways(spark, ring)).collect()} == {f"{c}{i}": f"{c}0" for c in "abc" for i in range(5)}
    rng = random.Random(4)
    crowd = {tuple(sorted(rng.sample([f"p{i}" for i in range(60)], 2))) for _ in range(150)} | {("hub", f"p{i}") for i in range(0, 60, 2)}
    links = _both_ways(spark, crowd)
    check([tuple(r) for r in links.collect()], {r.author: r.community for r in communities(links).collect()})
    assert communities(links.limit(0)).count() == 0


def test_rounds_stay_few_where_everyone_writes_with_many(spark, monkeypatch):
    """Made-up people with 27 co-authors each: their last moves depend on each other, and still need no round each."""
    rng = random.Random(4)
    links = _both_ways(spark, {tuple(sorted(rng.sample([f"p{i}" for i in range(300)], 2))) for _ in range(4000)})
    tables, cut = [], operator.cut_lineage_at
    monkeypatch.setattr(operator, "cut_lineage_at", lambda df: tables.append(1) or cut(df))
    found = {r.author: r.community for r in communities(links).collect()}
    check([tuple(r) for r in links.collect()], found)
    assert len(tables) < 90  # two a round
