"""Which nodes of the graph matter most, by how well connected the nodes around them are.

Importance flows along the edges: a node keeps a small share of its own and
gets the rest from its neighbours, which each divide theirs among their edges.
Plain repetition closes 15 % of the remaining gap in a round. As edges go both
ways, steps can be stretched beyond the one before, which closes 44 %.

Such a step needs a node's last value but one, and its neighbours' last. So nodes
take turns: where every edge leads from one kind of node to another, each round
follows the edges one way only and renews one of the two kinds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwise.session import cut_lineage, cut_lineage_at, drop_cut

FLOW = 0.85  # share of its importance that a node passes on
PRECISION = 5e-4  # largest error of a node's importance, as a share of it
MOST_ROUNDS = 200


def _links(ends: DataFrame, start: Column, end: Column) -> DataFrame:
    """(start, end) of every edge, with those of one start side by side, as they take less room in a shuffle then."""
    return cut_lineage(ends.select(start.alias("start"), end.alias("end")).hint("rebalance", F.col("start")).sortWithinPartitions("start"))


def graph_importance(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label, importance) of every node that has an edge; importances are positive and add up to 1.

    Edges count both ways. If no node is the ``src`` of one edge and the ``dst`` of another, a round takes half
    the work. It joins the edges, as pairs of numbers, with one row per node, read from written tables, so that
    the edges of a hot node can be split, and adds up what arrives with partial sums.

    Being out of balance by a share of what every node has of its own leaves an importance off by that share
    at most; being out by something for each edge, by that something for each edge over 0.15. The rounds stop
    when every node is within both, for errors of ``PRECISION`` together.
    """
    spark = vertices.sparkSession
    ends, ends_path = cut_lineage_at(edges.select("src", "dst"))
    one, none = F.lit(1), F.lit(0)
    nodes = cut_lineage(
        ends.select(F.explode(F.array(F.struct(F.col("src").alias("id"), one.alias("out"), none.alias("in")),
                                      F.struct(F.col("dst").alias("id"), none.alias("out"), one.alias("in")))).alias("e"))
        .groupBy("e.id").agg(F.sum("e.out").alias("out"), F.sum("e.in").alias("in")))
    both = (F.col("out") > 0) & (F.col("in") > 0)
    total = nodes.agg(F.count(one).alias("nodes"), F.sum(F.col("out") + F.col("in")).alias("ends"), F.count_if(both).alias("both")).first()
    if not total["nodes"]:
        return vertices.select("id", "label", F.lit(0.0).alias("importance")).limit(0)

    def number(name: str, salt: int) -> Column:
        return F.xxhash64(F.lit(salt), name)

    # the first numbering that gives no two nodes the same number
    salt = next(s for s in count() if nodes.select(number("id", s)).distinct().count() == total["nodes"])
    src, dst = number("src", salt), number("dst", salt)
    degree = F.col("out") + F.col("in")
    # nodes with many edges start with much
    start = nodes.select(number("id", salt).alias("node"), degree.alias("edges"), (degree / total["ends"]).alias("now"), "out", "in")
    if total["both"]:
        there = _links(ends.select("src", "dst").unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))), src, dst)
        links, sides = [there, there], [start, start]
    else:
        links, sides = [_links(ends, src, dst), _links(ends, dst, src)], [start.where("out > 0"), start.where("in > 0")]
    drop_cut(spark, ends_path)

    own = (1 - FLOW) / total["nodes"]
    paths, least, unrest, sums = [None, None], [float("inf")] * 2, [float("inf")] * 2, [0.0, 0.0]
    stretch = 1.0
    for turn in range(MOST_ROUNDS):
        giving, taking = turn % 2, 1 - turn % 2
        sent = sides[giving].select(F.col("node").alias("start"), (FLOW * F.col("now") / F.col("edges")).alias("sent"))
        arriving = links[giving].join(sent, "start").groupBy(F.col("end").alias("node")).agg((F.sum("sent") + own).alias("settled"))
        gap = F.col("settled") - F.col("now")
        following, path = cut_lineage_at(sides[taking].select("node", "edges", "now").join(arriving, "node").select(
            "node", "edges", (F.col("now") + stretch * gap).alias("now"), "settled", F.abs(gap).alias("off")))
        drop_cut(spark, paths[taking])
        sides[taking], paths[taking] = following, path
        found = following.agg(F.min(F.col("settled") / F.col("edges")).alias("least"), F.sum("settled").alias("sum")).first()
        least[taking], sums[taking] = found["least"], found["sum"]
        if turn:
            allowed = own + (1 - FLOW) * min(least) * F.col("edges")
            off = following.agg(F.max(F.col("off") / allowed)).first()[0]
            # the side that gave has since made up for all but a part of what it was off by
            if max(off, unrest[giving]) <= PRECISION / 2:
                break
            unrest[taking] = abs(stretch - 1) * off
        stretch = 1 / (1 - FLOW ** 2 * (stretch / 4 if turn else 1 / 2))  # the best for a flow of that strength
    else:
        raise RuntimeError("importances did not settle")
    settled, whole = (sides[taking], sums[taking]) if total["both"] else (sides[0].unionByName(sides[1]), sum(sums))
    return vertices.join(settled.select("node", (F.col("settled") / whole).alias("importance")), number("id", salt) == F.col("node")).select(
        "id", "label", "importance")
