"""Circles of people who write with each other, also within one large connected cluster.

A division into circles is good if many links lie within them and few would by
chance: that is its modularity. Everyone starts alone. Single people, and whole
circles taken as one, move to where they raise modularity most, until no move of
either kind is left that does.

Many move at once. In a round, each circle either takes or gives, whichever its
best move asks for, so that moves disturb each other only by the links that
arrive in and leave a circle along with them. A move is made if it still gains
when all others are made as well, or if it is the best of both its circles.

The last moves depend on each other, and one round for each would take longer the
more people write with each other. So once few want to move, they and the next
most willing take turns in one go, while everyone else stays. Their number is
bounded, so that this never takes in more than a small part of a large graph.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from listwise.operators.components import connected_components
from listwise.session import cut_lineage_at, drop_cut

LEAST_GAIN = 1e-9  # moves that raise modularity by no more are not made
MOST_TURNS = 2_000  # units that may take turns in one go, and at most a quarter of all


def _weighed(units: DataFrame) -> DataFrame:
    """``units(unit, links, circle)`` with the number of links and units of their circles."""
    sums = units.groupBy("circle").agg(F.sum("links").alias("circle_links"), F.count(F.lit(1)).alias("circle_units"))
    return units.join(sums, "circle").select("unit", "links", "circle", "circle_links", "circle_units")


def _leanings(ties: DataFrame, units: DataFrame, ends: int) -> DataFrame:
    """(unit, links, circle, circle_links, circle_units, to, gain): the best move of each unit, also where it would lose.

    ``to`` is null for a circle of its own. ``gain`` is what modularity rises by, times half of ``ends`` squared.
    """
    there = units.select(F.col("unit").alias("other"), F.col("circle").alias("to"), F.col("circle_links").alias("to_links"))
    near = ties.join(there, "other").groupBy("unit", "to").agg(F.sum("n").alias("n"), F.first("to_links").alias("to_links"))
    own, known = F.col("to") == F.col("circle"), ["unit", "links", "circle", "circle_links", "circle_units"]
    best = near.join(units, "unit").groupBy(*known).agg(
        F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("n"),
        F.max(F.when(~own, F.struct((ends * F.col("n") - F.col("links") * F.col("to_links")).alias("worth"), "to"))).alias("best"))
    alone = F.when(F.col("circle_units") > 1, F.struct(F.lit(0).cast("long").alias("worth"), F.lit(None).cast("string").alias("to")))
    stay = ends * F.col("n") - F.col("links") * (F.col("circle_links") - F.col("links"))
    return (best.withColumn("best", F.greatest("best", alone)).where(F.col("best").isNotNull())
            .select(*known, "best.to", (F.col("best.worth") - stay).alias("gain")))


def _moves(wishes: DataFrame) -> DataFrame:
    """(unit, to) of the wishes that can be granted together."""
    gives, takes = (F.struct(F.col(c).alias("circle"), F.lit(c == "circle").alias("gives")) for c in ("circle", "to"))
    calls = (wishes.select("unit", "links", "gain", F.explode(F.array(gives, takes)).alias("end"))
             .select("unit", "links", "gain", "end.*").where(F.col("circle").isNotNull())
             .groupBy("circle").agg(F.max(F.struct("gain", "unit", "gives")).alias("best"),
                                    F.sum(F.when(F.col("gives"), F.col("links"))).alias("leaving"),
                                    F.sum(F.when(~F.col("gives"), F.col("links"))).alias("arriving")))
    giver = calls.select("circle", F.col("best").alias("giver"), "leaving")
    taker = calls.select(F.col("circle").alias("to"), F.col("best").alias("taker"), "arriving")
    first = (F.col("giver.unit") == F.col("unit")) & (F.col("to").isNull() | (F.col("taker.unit") == F.col("unit")))
    others = F.col("leaving") - F.col("links") + F.coalesce(F.col("arriving") - F.col("links"), F.lit(0))
    return (wishes.join(giver, "circle").join(taker, "to", "left")
            .where(F.col("giver.gives") & (F.col("to").isNull() | ~F.col("taker.gives")))
            .where(first | (F.col("gain") > F.col("links") * others)).select("unit", "to", F.lit(True).alias("moves")))


def _turns(movers: list[Row], near: list[Row], ends: int, least: float, rounds: Iterator[int]) -> dict[str, str]:
    """The new circles of ``movers``, who move one after another until none of them gains more than ``least``.

    ``near`` has their ties: to each other by ``peer``, and to everyone else added up by circle.
    """
    circle, links = {m.unit: m.circle for m in movers}, {m.unit: m.links for m in movers}
    size = {r.to: [r.to_links, r.to_units] for r in near} | {m.circle: [m.circle_links, m.circle_units] for m in movers}
    ties: dict[str, dict[str, int]] = {unit: defaultdict(int) for unit in circle}
    peers = defaultdict(list)
    for r in near:
        ties[r.unit][r.to] += r.n
        if r.peer is not None:
            peers[r.unit].append((r.peer, r.n))
    waiting, queued, moved = deque(circle), set(circle), {}
    while waiting:
        unit = waiting.popleft()
        queued.discard(unit)
        own, n = circle[unit], links[unit]
        stay = ends * ties[unit].get(own, 0) - n * (size[own][0] - n)
        choices = [(ends * tied - n * size[to][0], to) for to, tied in ties[unit].items() if tied and to != own]
        if size[own][1] > 1:
            choices.append((0, ""))
        worth, to = max(choices, default=(stay, own))
        if worth - stay <= least:
            continue
        to = to or f"{unit}\n{next(rounds)}"  # no name holds a line break
        for name, sign in ((own, -1), (to, 1)):
            total = size.setdefault(name, [0, 0])
            total[0] += sign * n
            total[1] += sign
        circle[unit] = moved[unit] = to
        for peer, tied in peers[unit]:
            ties[peer][own] -= tied
            ties[peer][to] += tied
            if peer not in queued:
                queued.add(peer)
                waiting.append(peer)
    return moved


def _taken_turns(ties: DataFrame, units: DataFrame, movers: list[Row], ends: int, least: float, rounds: Iterator[int]) -> DataFrame:
    """(unit, to, moves) of those of ``movers`` who moved."""
    spark = ties.sparkSession
    names = F.broadcast(spark.createDataFrame([(m.unit,) for m in movers], "unit string"))
    there = units.select(F.col("unit").alias("other"), F.col("circle").alias("to"),
                         F.col("circle_links").alias("to_links"), F.col("circle_units").alias("to_units"))
    near = (ties.join(names, "unit").join(there, "other")
            .join(names.select(F.col("unit").alias("other"), F.col("unit").alias("peer")), "other", "left")
            .groupBy("unit", "peer", "to").agg(F.sum("n").alias("n"), F.first("to_links").alias("to_links"), F.first("to_units").alias("to_units")))
    moved = _turns(movers, near.collect(), ends, least, rounds)
    return F.broadcast(spark.createDataFrame([(unit, to, True) for unit, to in moved.items()], "unit string, to string, moves boolean"))


def _settled(ties: DataFrame, units: DataFrame, ends: int, rounds: Iterator[int], rest: float = 0) -> tuple[DataFrame, str, bool]:
    """(unit, circle, ...) once no unit has a move left, the table's path, and whether any moved.

    After the first round, moves may be left to units that are less than a share of ``rest``.
    """
    spark, moved, least = ties.sparkSession, False, LEAST_GAIN / 2 * ends * ends
    units, path = cut_lineage_at(_weighed(units))
    everyone = units.count()
    few = min(MOST_TURNS, everyone // 4)
    while True:
        leanings, leanings_path = cut_lineage_at(_leanings(ties, units, ends))
        wishes = leanings.where(F.col("gain") > least)
        willing = leanings.orderBy((F.col("gain") > least).desc(), (F.col("gain") / F.col("links")).desc(), "unit").limit(few + 1).collect()
        wishing = sum(m.gain > least for m in willing)
        if not wishing or moved and wishing <= few and wishing < rest * everyone:
            drop_cut(spark, leanings_path)
            return units, path, moved
        moves = _moves(wishes) if wishing > few else _taken_turns(ties, units, willing[:few], ends, least, rounds)
        new = F.concat_ws("\n", "unit", F.lit(next(rounds)))  # no name holds a line break
        circle = F.when(F.col("moves"), F.coalesce("to", new)).otherwise(F.col("circle"))
        following, next_path = cut_lineage_at(_weighed(
            units.join(moves, "unit", "left").select("unit", "links", circle.alias("circle"))))
        drop_cut(spark, path, leanings_path)
        units, path, moved = following, next_path, True


def communities(links: DataFrame) -> DataFrame:
    """(author, community) of everyone in ``links(author, other)``, which holds each link in both directions once.

    ``community`` is the first name of its members, who are connected through links among themselves. Neither
    moving one person nor merging two communities raises modularity by more than ``LEAST_GAIN``.
    """
    spark, rounds = links.sparkSession, count()
    ties, ties_path = cut_lineage_at(links.select(F.col("author").alias("unit"), "other", F.lit(1).cast("long").alias("n")))
    ends = ties.count()
    people, people_path = cut_lineage_at(ties.groupBy("unit").agg(F.sum("n").alias("links")).withColumn("circle", F.col("unit")))
    while True:
        # whole circles move, and what they form moves again
        of = people.select("unit", "circle")
        between, between_path = cut_lineage_at(
            ties.join(of, "unit").join(of.toDF("other", "to"), "other").where(F.col("circle") != F.col("to"))
            .groupBy(F.col("circle").alias("unit"), F.col("to").alias("other")).agg(F.sum("n").alias("n")))
        circles = people.groupBy(F.col("circle").alias("unit")).agg(F.sum("links").alias("links")).withColumn("circle", F.col("unit"))
        circles, path, merged = _settled(between, circles, ends, rounds, rest=0.02)
        if merged:
            following, next_path = cut_lineage_at(people.select("unit", "links", F.col("circle").alias("own")).join(
                circles.select(F.col("unit").alias("own"), "circle"), "own").select("unit", "links", "circle"))
            drop_cut(spark, people_path)
            people, people_path = following, next_path
        drop_cut(spark, between_path, path)
        if merged:
            continue
        following, next_path, moved = _settled(ties, people.select("unit", "links", "circle"), ends, rounds)
        drop_cut(spark, people_path)
        people, people_path = following, next_path
        if moved:
            continue
        # a circle may have lost the person who held it together
        of = people.select("unit", "circle")
        within = ties.join(of, "unit").join(of.toDF("other", "to"), "other").where(F.col("circle") == F.col("to"))
        pieces, pieces_path = cut_lineage_at(connected_components(
            people.select(F.col("unit").alias("id")), within.select(F.col("unit").alias("src"), F.col("other").alias("dst"))))
        if pieces.select("component").distinct().count() == people.select("circle").distinct().count():
            drop_cut(spark, ties_path, people_path)
            return pieces.select(F.col("id").alias("author"), F.col("component").alias("community"))
        following, next_path = cut_lineage_at(people.select("unit", "links").join(pieces.toDF("unit", "circle"), "unit"))
        drop_cut(spark, people_path, pieces_path)
        people, people_path = following, next_path
