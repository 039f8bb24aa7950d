"""The tree of all openings that conversations share, and what sharing them saves.

Identical conversations are collapsed into one weighted sequence first, with the
list of those that end there. A sequence that is a proper prefix of another one
is no leaf. Only the remaining sequences' prefixes are counted, each with the
weight of its sequence.

A prefix is known by its length and 128 bits that its turns add up to. Sums can be
taken in blocks, so neither a very long conversation nor a very common one has to
pass through one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listwise.operators.relational import dense_index
from listwise.session import cut_lineage

BLOCK_TURNS = 1024
LIST_IDS = 512  # conversation ids in one piece of a list of ends

NODE = ["depth", "a", "b"]


def turn_rows(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, item, bytes) of each row of ``conversations(conv_id, turn, role, text)``, in a few bytes each.

    ``depth`` numbers the turns of a conversation from 1, in the order of ``turn``, null first; rows of the same turn
    follow by role and then by digest. A null role or text counts as empty. Rows without a conversation are left
    out. All rows are sorted and numbered together, so a long conversation is spread over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    item = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), item.alias("item"), F.octet_length(text).cast("long").alias("bytes"))
    placed = cut_lineage(dense_index(rows.sort("conv_id", F.asc_nulls_first("turn"), "role", "item"), "place")[0])
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("place") - F.col("first") + 1).alias("depth"), "item", "bytes")


def _running(rows: DataFrame, columns: list[str], total: str, add, backwards: bool = False) -> DataFrame:
    """``rows(conv_id, depth, ...)`` with ``columns`` added up along each conversation, by blocks of turns."""
    far = F.desc if backwards else F.asc
    rows = rows.withColumn("block", F.floor(F.col("depth") / BLOCK_TURNS))
    inside = Window.partitionBy("conv_id", "block").orderBy(far("depth")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy(far("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.expr(f"{total}({c})").alias(c) for c in columns]).select(
        "conv_id", "block", *[F.expr(f"{total}({c})").over(earlier).alias(f"{c}_before") for c in columns])
    found = rows.withColumns({c: F.expr(f"{total}({c})").over(inside) for c in columns}).join(
        blocks.where(F.col(f"{columns[0]}_before").isNotNull()), ["conv_id", "block"], "left")
    return found.withColumns({c: add(F.col(c), F.coalesce(f"{c}_before", F.lit(0))) for c in columns}).drop(
        "block", *[f"{c}_before" for c in columns])


def _lists_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids that end at each node, in ascending order.

    Tasks join the ids of short ranges first; the digest then reads those pieces one after another, and never
    holds a whole list.
    """
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / LIST_IDS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, found = None, None
        for batch in batches:
            done = []
            for *node, ids in batch[[*NODE, "ids"]].itertuples(index=False):
                if node == now:
                    found.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, found.hexdigest()))
                now, found = node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, found.hexdigest())], columns=[*NODE, "ends_sha256"])

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInPandas(
        digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of ``turns`` (see ``turn_rows``), and one for the empty opening of all.

    ``conversations(conv_id)`` names every conversation; one without turns belongs to the empty opening alone, and
    without any conversation there are no rows. An opening is named by its smallest conversation and its depth.
    Columns: conv_id, depth, parent_conv_id, n_convs (conversations that begin so), n_children, n_leaves (longest
    openings below it), saved_tokens (bytes that needn't be read again if each opening is read once, below it and
    with it), ends_sha256 (the conversations that are no longer than it).
    """
    none = F.lit(0).cast("long")
    lanes = {c: F.xxhash64(F.lit(c), "depth", "item") for c in ("a", "b")}
    steps = turns.select("conv_id", F.col("depth").cast("long").alias("depth"), "bytes", *[h.alias(c) for c, h in lanes.items()],
                         *[h.alias(f"up_{c}") for c, h in lanes.items()])
    openings = _running(steps, ["a", "b"], "bit_xor", lambda x, y: x.bitwiseXOR(y)).withColumns(
        {f"up_{c}": F.col(c).bitwiseXOR(F.col(f"up_{c}")) for c in "ab"})
    roots = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().select(
        "conv_id", *[none.alias(c) for c in ("depth", "bytes", "a", "b", "up_a", "up_b")])
    openings = cut_lineage(openings.unionByName(roots))

    # identical conversations become one sequence, known by the smallest of them
    ends = cut_lineage(openings.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*"))
    sequences = ends.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"))
    kept = cut_lineage(openings.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id"))
    inner = kept.where("depth < length").select(*NODE).distinct()
    leaves = kept.where("depth = length").join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = cut_lineage(kept.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("bytes", "up_a", "up_b")]))
    # every node's saving is counted on the sequence that names it, and added up towards the root
    saving = kept.select("conv_id", *NODE).join(
        nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), ["conv_id", "depth"], "left")
    saving = _running(saving.fillna(0, ["saved"]), ["saved"], "sum", lambda x, y: x + y, backwards=True)
    below = saving.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.sum("saved").alias("saved_tokens"), F.count("leaf").alias("n_leaves"))

    above = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(below, NODE).join(children, NODE, "left")
            .join(_lists_of_ends(ends), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", none).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
