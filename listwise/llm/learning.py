"""Shared steps of the text classifiers: folds, a bounded labelled sample, training in shards.

Training reads a bounded sample, because a linear model over hashed features
stops improving long before a corpus ends; scoring reads every row. The sample
is dealt into shards that are trained in parallel tasks, and the mean of their
weights is the model. Where log odds are linear in the weights, a text's log odds
are then the mean of those that the shards' models give it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
TRAIN_ROWS = 40_000  # at most about so many labelled texts are learnt from
SHARD_ROWS = 4_000


def held_out(doc_id: Column | str = "doc_id", folds: int = FOLDS) -> Column:
    """True for the documents kept out of training: crc32 of the id as text, modulo ``folds``, is 0.

    A null id is never held out.
    """
    text = F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, folds: int = FOLDS,
                    most: int = TRAIN_ROWS) -> tuple[DataFrame, int]:
    """(text, y, order) of labelled documents outside the held-out fold, and how many labels were chosen.

    Labels are chosen by a hash of the id, so that about ``most`` are used however many there are.
    Rows without id or label are left out; of repeated ids the largest label and smallest text count.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out("doc_id", folds))
        .groupBy("doc_id").agg(F.max(target).cast("int").alias("y"))
        .withColumn("order", F.xxhash64("doc_id"))
    )
    n = known.count()
    share = min(1.0, most / max(1, n))
    chosen = known.where(F.pmod("order", F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id")  # about ``most`` narrow rows
    return found.groupBy("doc_id", "y", "order").agg(F.min("text").alias("text")), round(n * share)


def mean_of_shards(sample: DataFrame, rows: int, train: Callable[[pa.Array, np.ndarray], np.ndarray],
                   shard_rows: int = SHARD_ROWS) -> np.ndarray | None:
    """Mean weights of models trained on the sample's shards; None without a labelled row."""
    shards = max(1, round(rows / shard_rows))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("order")  # arrival order differs between runs
        weights = train(table["text"].combine_chunks(), table["y"].to_numpy())
        return pa.table({"n": pa.array([len(table)], pa.int64()),
                         "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary())})

    found = (
        sample.withColumn("shard", F.pmod(F.shiftright("order", 30), F.lit(shards)))
        .groupBy("shard").applyInArrow(fit, "n long, weights binary").collect()  # one row per shard
    )
    if not found:
        return None
    total = sum(r.n for r in found)
    return sum(np.frombuffer(r.weights, np.float32).astype(np.float64) * (r.n / total)
               for r in sorted(found, key=lambda r: bytes(r.weights)))
