"""Exact top-k search by inner product, over an impact-ordered index.

Vectors of whole numbers are dealt into parts. In each part, a dimension's
postings are ordered by value and cut into segments of equal length, each with
the largest impact that any of its vectors can have for a query. A query takes
the segments of all dimensions by falling impact and adds the impact to the
score bound of the segment's vectors. It stops only when the bounds prove that
few vectors can still reach the best k, and scores those exactly.

Queries come in blocks, and a bounded number of blocks meets a part in one task,
so neither side is ever whole in one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwise.session import cut_lineage

SCALE = 1024
PART_ROWS = 20_000
QUERY_ROWS = 256
TASK_BLOCKS = 64  # about as many queries as a part has vectors, which copies the fewest rows
SEGMENTS = 8
FEW = 256  # so many candidates are scored exactly rather than narrowed down further


class ImpactIndex:
    """Segments of one part's postings, by dimension and value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.segments = np.array_split(order, min(SEGMENTS, len(ids)))  # each holds one run of every dimension
        self.lowest = np.array([vectors[s[0], range(vectors.shape[1])] for s in self.segments])
        self.highest = np.array([vectors[s[-1], range(vectors.shape[1])] for s in self.segments])
        self.columns = [np.ascontiguousarray(s.T) for s in self.segments]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the part's k best vectors, ties to the smaller id, the query's own row left out."""
        impact = np.maximum(query * self.lowest, query * self.highest)
        least = impact.min(axis=0)  # every posting has this much; segments add what goes beyond
        impact = impact - least
        steps = np.argsort(-impact, axis=None, kind="stable")
        segment, dimension = np.unravel_index(steps, impact.shape)
        bound = np.full(len(self.ids), least.sum())
        ranked = np.vstack((-np.sort(-impact, axis=0), np.zeros(impact.shape[1], np.int64)))
        met = np.zeros(impact.shape[1], np.int64)
        alive = self.ids != own
        often = max(1, len(steps) // 8)
        for n, (s, d) in enumerate(zip(segment, dimension), 1):
            if impact[s, d]:
                bound[self.columns[s][d]] += impact[s, d]
            met[d] += 1
            if n < len(steps) and (n % often or 2 * n < len(steps)):
                continue
            first = np.where(alive, bound, bound.min() - 1)
            first = np.argpartition(-first, min(k, len(first)) - 1)[:k]
            first = first[alive[first]]
            if len(first) < k:
                break  # hardly more vectors than asked for: all are candidates
            proven = (self.vectors[first] @ query).min()
            ahead = ranked[met, np.arange(len(met))].sum()  # the most that segments still to come can add
            possible = np.flatnonzero(alive & (bound + ahead >= proven))
            if len(possible) <= FEW or n == len(steps):
                return self._best(possible, query, k)
        return self._best(np.flatnonzero(alive), query, k)

    def _best(self, rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.vectors[rows] @ query
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][first], scores[first]


def whole_vectors(vectors: DataFrame, ident: str = "vec_id", values: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with components floor(scale * x); rows with null or non-finite values or no id are left out."""
    x = F.col(values)
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(ident).isNotNull() & x.isNotNull() & ~bad).select(
        F.col(ident).cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as rows; a shorter one counts as continued with zeros."""
    width = max(map(len, rows), default=0)
    return np.array([np.pad(v, (0, width - len(v))) for v in rows], np.int64).reshape(len(rows), width)


def meetings(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vectors, and blocks of queries (``asked``), each copied to every (part, team) where they meet.

    A part's vectors meet ``TASK_BLOCKS`` blocks in each team, and every query in exactly one.
    """
    parts = max(1, -(-vectors.count() // PART_ROWS))
    asked = max(1, -(-queries.count() // QUERY_ROWS))
    teams = -(-asked // TASK_BLOCKS)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = queries.withColumn("block", deal(asked)).groupBy("block").agg(F.collect_list(F.struct("vec_id", "v")).alias("asked"))
    return (vectors.withColumn("part", deal(parts)).withColumn("team", every(teams)),
            blocks.withColumn("team", F.pmod("block", F.lit(teams))).withColumn("part", every(parts)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k vectors with the largest inner product with each query.

    Both sides have (vec_id, v) with whole numbers. Ties go to the smaller vec_id, a query never finds
    the vectors of its own id, and a query with fewer candidates returns all of them.
    """
    indexed, meeting = meetings(vectors, queries)

    def search(key: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            rows = rows.sort_values("vec_id")
            matrix = _matrix(rows["v"])
            index = ImpactIndex(rows["vec_id"].to_numpy(), matrix)
            for block in asked["asked"]:
                for one in block:
                    query = np.zeros(matrix.shape[1], np.int64)
                    values = np.asarray(one["v"])[:len(query)]
                    query[:len(values)] = values
                    ids, scores = index.search(query, one["vec_id"], k)
                    found.append(pd.DataFrame({"query_id": one["vec_id"], "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = indexed.groupBy("part", "team").cogroup(meeting.groupBy("part", "team")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The k best matches, among all other embeddings, of each embedding whose id ``every`` divides."""
    vectors = cut_lineage(whole_vectors(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
