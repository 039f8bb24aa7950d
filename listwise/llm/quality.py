"""Text quality: logistic regression over hashed word n-grams.

Features of a text are its words and marks (runs of punctuation) and the pairs
of neighbours among them, hashed into a fixed table of weights; a pair of equal
words counts as one shared feature, whichever the word. Their shares of the
text, times a scale, form a sparse vector, and the score is the logistic
function of its dot product with the weights. Weights are learnt one text at a
time with follow-the-regularised-leader updates.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.llm import learning
from listwise.llm.tokens import SPLIT, Hasher, joined, slices, sums_by_text, token_spans

BITS = 18
SCALE = 100.0
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.0001, 0.0001
KEEP_FROM = 0.3
REPEATED = np.uint64(1)


def _features(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight index of every word, of every pair (the last word of a text has none: -1), and words before each text."""
    starts, ends, counts = token_spans(data, borders, SPLIT)
    words = Hasher(data)(starts, ends)
    pairs = np.full(len(words), -1, np.int64)
    if len(words) > 1:
        both = joined(words[:-1], words[1:])
        both[words[:-1] == words[1:]] = REPEATED << np.uint64(64 - BITS)
        pairs[:-1] = both >> np.uint64(64 - BITS)
        pairs[counts[1:][counts[1:] > counts[:-1]] - 1] = -1
    return (words >> np.uint64(64 - BITS)).astype(np.int64), pairs, counts


def _vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, data, borders in slices(texts):
        words, pairs, counts = _features(data, borders)
        for a, b in zip(counts[:-1], counts[1:]):
            index, n = np.unique(np.concatenate((words[a:b], pairs[a:b][:-1])), return_counts=True)
            yield np.append(index, 1 << BITS).astype(np.int32), np.append(n * (SCALE / max(1, n.sum())), 1.0).astype(np.float32)


def fit_weights(texts: pa.Array, y: np.ndarray) -> np.ndarray:
    """Weights by hashed feature, the intercept last."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    vectors = list(_vectors(texts))
    for _ in range(EPOCHS):
        for (index, x), label in zip(vectors, y):
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[index] = zi + slope - (np.sqrt(ni + slope * slope) - np.sqrt(ni)) / ALPHA * w
            n[index] = ni + slope * slope
    return weights(z, n)


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability, text by text, that the label is 1."""
    out = [np.zeros(0)]
    table = np.append(weights[:-1], 0.0)  # index -1, no pair, weighs nothing
    for _, data, borders in slices(texts):
        words, pairs, counts = _features(data, borders)
        n = np.diff(counts)
        dot = sums_by_text(table[words] + table[pairs], counts) * SCALE / np.maximum(1, 2 * n - 1)
        out.append(1 / (1 + np.exp(-np.clip(dot + weights[-1], -35, 35))))
    return np.concatenate(out)


def train(docs: DataFrame, labels: DataFrame, target: str = "quality", folds: int = learning.FOLDS,
          most: int = learning.TRAIN_ROWS) -> np.ndarray:
    """Weights learnt from at most about ``most`` labelled texts outside the held-out fold.

    Without any labelled text all weights are 0, and every text scores 0.5.
    """
    found = learning.mean_of_shards(*learning.labelled_sample(docs, labels, target, folds, most), fit_weights)
    return np.zeros((1 << BITS) + 1) if found is None else found


def with_quality(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the quality score of every whole text in column ``name``, replacing one of that name.

    Null and empty texts have no words and score by the intercept alone.
    """
    held = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(text_scores(texts, held))

    # not deterministic in name only: a filter on the score must not compute it a second time
    return docs.withColumn(name, score.asNondeterministic()(F.col("text")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, by a model learnt from ``labels.quality``."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return with_quality(docs.select("doc_id", "text"), train(docs, labels)).select(
        "doc_id", learning.held_out().alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
