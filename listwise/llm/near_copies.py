"""Near copies by SimHash, found with multi-index hashing.

A fingerprint has a bit set where more than half of a text's shingle hashes do,
so texts that share most shingles differ in few bits. Two fingerprints that
differ in at most three bits agree, up to one bit, in their upper or in their
lower half. Each half is therefore looked up in a table of its own, as it is and
with each of its set bits cleared (the other member of such a pair finds the
cleared one), and every match is verified by the distance of the whole
fingerprints. Equal fingerprints are taken together first, so a text copied a
million times is looked up once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from listwise.operators.components import component_of_linked
from listwise.session import cut_lineage

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3  # two halves with a ball of one bit around each cover no larger distance
_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text: words apart at white space, A-Z in lower case, shingles with repeats.

    Fewer words than a shingle has are one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of every whole text as a signed 64-bit number; null counts as empty."""
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint(t or "", shingle_words) for t in texts.to_pylist()]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(name, simhash.asNondeterministic()(F.col("text")))


def links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(src, dst) of distinct ``fingerprints(fingerprint)`` that differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"a distance of 0 to {MOST_BITS} bits can be searched")
    table = fingerprints.selectExpr(
        "fingerprint", "inline(array(struct(0 AS half, fingerprint & 4294967295L AS part),"
                       " struct(1 AS half, shiftrightunsigned(fingerprint, 32) AS part)))")
    ball = table.selectExpr(
        "fingerprint AS near", "half",
        "explode(array_append(filter(transform(sequence(0, 31), i -> part & ~shiftleft(1L, i)), x -> x != part), part)) AS part")
    apart = F.bit_count(F.col("near").bitwiseXOR(F.col("fingerprint")))
    return ball.join(table, ["half", "part"]).where(
        (F.col("near") != F.col("fingerprint")) & (apart <= most_bits)
    ).select(F.col("near").alias("src"), F.col("fingerprint").alias("dst"))


def with_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of ``docs``; a component is named by its smallest doc_id.

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits, and a component
    holds all that links reach. A row without an id is linked too, but names a component only if no
    row in it has an id.
    """
    marked = cut_lineage(with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text"))
    first = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    joined = component_of_linked(links(first, most_bits))
    group = F.coalesce("component", "fingerprint")
    members = cut_lineage(first.join(joined, first.fingerprint == joined.id, "left").select("fingerprint", group.alias("group"), "first"))
    named = members.groupBy("group").agg(F.min("first").alias("component_id"))
    names = cut_lineage(members.join(named, "group").select("fingerprint", "component_id"))
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the first one as stored.

    Rows are told apart by their place, so repeated and missing ids change nothing, and neither do other columns.
    """
    rows = cut_lineage(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("doc_id")))
    groups = with_groups(rows.select("doc_id", "doc.text"), shingle_words, most_bits)
    others = cut_lineage(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"))
    return rows.join(others, "doc_id", "left_anti").select("doc.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return with_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
