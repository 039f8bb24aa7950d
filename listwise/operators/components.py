"""Connected components of an undirected graph, by alternating stars.

Every round links each vertex to the smallest vertex it knows of: first every
larger neighbour, then every smaller one. Links shorten until each component is
a star around its smallest vertex; rounds grow with the logarithm of the
component's size. A round only ever joins links with one row per vertex, and
both sides are read from written tables, so that adaptive execution can split
the links of a vertex with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwise.session import cut_lineage_at, drop_cut

MAX_ROUNDS = 100


def component_of_linked(links: DataFrame) -> DataFrame:
    """(id, component) of every vertex in ``links(src, dst)`` but the smallest of each component.

    ``component`` is the smallest id that can be reached. Links with a null end and links of a
    vertex to itself join nothing. Raises if the stars do not settle, rather than return a part.
    """
    spark = links.sparkSession
    ordered = links.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct()
    stars, path = cut_lineage_at(ordered)
    before = None
    for _ in range(MAX_ROUNDS):
        # every vertex tells its larger neighbours of the smallest vertex next to it
        nearest, a = cut_lineage_at(
            stars.select(F.col("low").alias("id"), F.col("low").alias("near"))
            .unionByName(stars.select(F.col("high").alias("id"), F.col("low").alias("near")))
            .groupBy("id").agg(F.min("near").alias("near")))
        large, b = cut_lineage_at(
            stars.join(nearest, stars.low == nearest.id).select("high", F.col("near").alias("low")).distinct())
        # and every vertex tells its smaller neighbours
        least, c = cut_lineage_at(large.groupBy("high").agg(F.min("low").alias("least")))
        following, d = cut_lineage_at(
            large.join(least, "high").where(F.col("low") != F.col("least"))
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select("high", F.col("least").alias("low"))).distinct())
        drop_cut(spark, path, a, b, c)
        stars, path = following, d
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                          F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component"))
        before = state
    raise RuntimeError("connected components did not settle")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) of each of ``vertices(id)``: the smallest id reachable over ``edges(src, dst)``."""
    found = component_of_linked(edges)
    return vertices.select("id").join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
