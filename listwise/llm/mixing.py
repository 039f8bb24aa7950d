"""Mixing sources to target weights, in blocks of a fixed number of words.

The words of a source, document after document, are packed into blocks of
``BLOCK_WORDS``. The mix is a row of slots, dealt into output shards. Every
shard draws how many of its slots go to which source: the whole part of what a
source is due is certain, and the rest is drawn from a multinomial distribution.
A source's slots take its blocks in the order of a pseudorandom permutation,
with a new one for each pass over the source, and blocks and slots meet in a
join by block number. All draws come from hashes of fixed seeds, so that reruns
agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listwise.llm.tokens import slices, token_spans
from listwise.session import cut_lineage

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
TASK_SHARDS = 32
WEIGHTS = (1, 2, 3)  # of the sources in the order of their names, again and again
MOST_USES = 3
CELLS = 4096  # parts of a source that are packed independently of each other

_WORD = r"[^ \t\n\x0B\f\r]+"


def word_count(text: str = "text") -> Column:
    """Words apart at white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most_uses: int = MOST_USES) -> list[float]:
    """Share of all words that each source is to have, by weight, but at most ``most_uses`` times its own words."""
    size = np.array(sizes, np.float64)
    weight = np.resize(np.array(weights, np.float64), len(size))
    found, free = np.zeros(len(size)), np.ones(len(size), bool)
    while free.any():
        due = (size.sum() - found[~free].sum()) * weight / weight[free].sum()
        over = free & (due > most_uses * size)
        if not over.any():
            found[free] = due[free]
            break
        found[over] = most_uses * size[over]
        free &= ~over
    return found.tolist()


def source_plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_uses: int = MOST_USES,
                block_words: int = BLOCK_WORDS) -> pd.DataFrame:
    """One row per source of ``sized(source, size)``, in the order of names, null last: words, target, blocks, slots."""
    found = {r.source: r.total for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    total = [found[s] for s in names]
    plan = pd.DataFrame({"of": pd.Series(names, dtype=object), "source_no": range(len(names)), "source_size": total,
                         "target": targets(total, weights, most_uses)})
    plan["blocks"] = -(-plan["source_size"] // block_words)
    plan["slots"] = plan["target"] * plan["blocks"] / plan["source_size"].clip(lower=1)
    return plan


def packed(sized: DataFrame) -> DataFrame:
    """``sized(source_no, row, size)`` with each row's first word in its source, ``start``.

    Rows are dealt into cells by a hash, cells follow each other, and rows within a cell too, so that
    no task has to order a whole source.
    """
    cells = sized.withColumn("cell", F.pmod(F.xxhash64("row"), F.lit(CELLS)))
    sums = cells.groupBy("source_no", "cell").agg(F.sum("size").alias("cell_size"))
    before = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "cell", F.coalesce(F.sum("cell_size").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "cell").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (cells.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, ["source_no", "cell"])
            .withColumn("start", F.col("start") + F.col("offset")).drop("cell", "offset"))


def _permuted(index: np.ndarray, blocks: int, key: np.ndarray) -> np.ndarray:
    """Places of ``index`` in pseudorandom permutations of 0..blocks-1, one for each key.

    A Feistel network permutes the next larger even power of two; what lands outside goes through again.
    """
    half = np.uint64(max(1, (max(2, blocks) - 1).bit_length() + 1 >> 1))
    low = (np.uint64(1) << half) - np.uint64(1)
    at, out = index.astype(np.uint64), np.ones(len(index), bool)
    while out.any():
        left, right, seed = at[out] >> half, at[out] & low, key[out]
        for turn in range(4):
            mixed = (right + seed + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(40) & low)
        at[out] = left << half | right
        out = at >= blocks
    return at.astype(np.int64)


def slots(spark: SparkSession, plan: pd.DataFrame, most_uses: int = MOST_USES, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """(shard, source_no, block) of every slot of the mix.

    A slot drawn for a source that has already given every block ``most_uses`` times stays empty.
    """
    due, blocks = plan["slots"].to_numpy(), plan["blocks"].to_numpy()
    shards = max(1, round(due.sum() / shard_slots))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = due / shards
        whole = np.floor(share).astype(np.int64)
        rest = share - whole
        for batch in batches:
            for shard in batch["id"]:
                more = np.random.default_rng([7, shard])
                n = int(rest.sum()) + (more.random() < rest.sum() % 1)
                drawn = whole + (more.multinomial(n, rest / rest.sum()) if n else 0)
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(due)), "n": drawn})[drawn > 0]

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, source, n, first in batch[["shard", "source_no", "n", "first"]].itertuples(index=False):
                turn = np.arange(first, min(first + n, most_uses * blocks[source]))
                key = (turn // blocks[source] * 1_000_003 + source).astype(np.uint64)
                yield pd.DataFrame({"shard": shard, "source_no": source,
                                    "block": _permuted(turn % blocks[source], int(blocks[source]), key)})

    counts = cut_lineage(spark.range(shards).mapInPandas(draw, "shard long, source_no int, n long"))
    before = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # each row stands for many slots, so the number of tasks follows the shards and not the rows' bytes
    return (counts.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .repartition(max(1, shards // TASK_SHARDS), "shard").mapInPandas(take, "shard long, source_no int, block long"))


def _numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    """Written rows with their source, so that each keeps its number; the number follows doc_id where ids do not repeat."""
    return cut_lineage(docs.select(
        "doc_id", "source", *columns, word_count().alias("size"),
        F.struct("doc_id", F.monotonically_increasing_id().alias("place")).alias("row")))


def _with_source(rows: DataFrame, plan: pd.DataFrame) -> DataFrame:
    spark = rows.sparkSession
    known = spark.createDataFrame(plan[["of", "source_no", "source_size", "target"]].astype(object).values.tolist() or [],
                                  "of string, source_no int, source_size long, target double")
    return rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def words_taken(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per row of ``docs(doc_id, source, text)`` its words, its source's words and target, and the words taken."""
    rows = _numbered(docs)
    plan = source_plan(rows, weights)
    known = cut_lineage(_with_source(rows, plan))
    width = F.lit(BLOCK_WORDS).cast("long")
    end = F.col("start") + F.col("size")
    spans = packed(known.where("size > 0").select("source_no", "row", "size")).select(
        "source_no", "row", "start", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("start") / width), F.floor((end - 1) / width))).alias("block"))
    uses = slots(docs.sparkSession, plan).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
    share = F.least("end", (F.col("block") + 1) * width) - F.greatest("start", F.col("block") * width)
    taken = spans.join(uses.hint("merge"), ["source_no", "block"]).groupBy("row").agg(F.sum(share * F.col("uses")).alias("taken"))
    return known.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mix itself, in the columns of ``docs(doc_id, text, source, ...)``.

    One row for each part of a document in a slot: the document's columns with the text that the slot
    takes from it. Documents without words are in no block. ``n_chars``, where there is one, follows the
    text.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = _numbered(docs, F.col("text"), F.struct(*others).alias("doc"))  # their own names can't clash with those used here
    plan = source_plan(rows, weights)
    placed = packed(_with_source(rows.select("source", "row", "size"), plan).where("size > 0").select("source_no", "row", "size"))

    @F.arrow_udf("array<struct<block: long, part: string>>")
    def parts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, starts in batches:
            blocks, found, borders = [], [], [0]
            starts = starts.to_numpy()
            for first, data, edges in slices(texts):
                begins, _, counts = token_spans(data, edges)
                for i, (a, b) in enumerate(zip(counts[:-1], counts[1:])):
                    at = int(starts[first + i])
                    cut = np.arange(BLOCK_WORDS - at % BLOCK_WORDS, b - a, BLOCK_WORDS)
                    cut = [int(edges[i]), *begins[a:b][cut].tolist(), int(edges[i + 1])]
                    found += [data[x:y].tobytes().decode() for x, y in zip(cut[:-1], cut[1:])]
                    blocks.append(np.arange(len(cut) - 1) + at // BLOCK_WORDS)
                    borders.append(len(found))
            inner = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *blocks])), pa.array(found, pa.string())], ["block", "part"])
            yield pa.ListArray.from_arrays(pa.array(borders, pa.int32()), inner)

    pieces = rows.select("row", "text", "doc").join(placed.select("row", "source_no", "start"), "row").withColumn(
        "_parts", parts.asNondeterministic()("text", "start")).select(
        "doc", "source_no", F.inline("_parts"))
    out = pieces.join(slots(docs.sparkSession, plan).hint("merge"), ["source_no", "block"])
    return out.select(*[F.col("part").alias(c) if c == "text" else F.length("part").cast("long").alias(c) if c == "n_chars"
                        else F.col("doc")[c].alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return words_taken(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
