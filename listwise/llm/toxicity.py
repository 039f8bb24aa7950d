"""Toxicity: subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, borders included, and of itself, so
a misspelling or a new ending shares most of its vectors with words seen in
training. The vectors of the subwords of a text's distinct words are averaged, and a linear
softmax over two classes reads the mean. Vectors and softmax are trained
jointly. The log odds are linear in the mean, so a trained model folds into one
number for every subword bucket, and scoring looks up and averages numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.llm import learning
from listwise.llm.tokens import LOWER, SPLIT, Hasher, mix, slices, sums_by_text, token_spans

BITS = 17
SIZES = (3, 4, 5)
DIMENSIONS = 4
EPOCHS = 3
LEAST_STEPS = 12_000  # a small sample is gone through more often
RATE = 0.3
LEAST_TEXTS = 5
HEAVIEST = 4.0
CALM = 1000  # neutral subwords added to every text, so that a few words decide little
DECAY = 0.003
SHARPNESS = 100.0  # how far a text's mean moves the softmax: toxic words are few among many
TOXIC_FROM = 0.5
SHARD_ROWS = 6_000


def _subwords(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(subword buckets of the distinct words, their borders, distinct word of every word, words before each text)."""
    starts, ends, counts = token_spans(data, borders, SPLIT)
    hasher = Hasher(LOWER[data])
    words, first, which = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    size = ends - starts
    grams, owners = [words], [np.arange(len(words))]
    for n in SIZES:
        # n-grams over the word with a border mark before and after it
        many = np.maximum(0, size + 3 - n)
        owner = np.repeat(np.arange(len(words)), many)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) - 1
        begin, end = starts[owner] + np.maximum(at, 0), starts[owner] + np.minimum(at + n, size[owner])
        edge = (at < 0) + 2 * (at + n > size[owner])
        grams.append(mix(hasher(begin, end) + (edge.astype(np.uint64) + np.uint64(4 * n)) * np.uint64(0x9E3779B97F4A7C15)))
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(grams)[order] >> np.uint64(64 - BITS)).astype(np.int64)
    return buckets, np.searchsorted(owner[order], np.arange(len(words) + 1)), which, counts


def _bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Subword buckets of the distinct words of each text, and their shares of all such subwords."""
    for _, data, borders in slices(texts):
        buckets, edges, which, counts = _subwords(data, borders)
        for a, b in zip(counts[:-1], counts[1:]):
            word = np.unique(which[a:b])
            many = edges[word + 1] - edges[word]
            at = np.repeat(edges[word] - np.cumsum(many) + many, many) + np.arange(many.sum())
            index, place = np.unique(buckets[at], return_inverse=True)
            share = np.bincount(place, minlength=len(index)) / (len(at) + CALM)
            yield index.astype(np.int32), share.astype(np.float32)


def fit_weights(texts: pa.Array, y: np.ndarray) -> np.ndarray:
    """Log-odds weight of every subword bucket, the intercept last."""
    rng = np.random.default_rng(0)
    vectors = np.zeros((1 << BITS, DIMENSIONS), np.float32)  # a subword never seen must add nothing
    softmax, bias = rng.uniform(-1, 1, (2, DIMENSIONS)).astype(np.float32), np.zeros(2, np.float32)
    seen = np.full(1 << BITS, 1e-6, np.float32)
    bags = list(_bags(texts))
    texts_with = np.zeros(1 << BITS, np.int32)
    for index, _ in bags:
        texts_with[index] += 1
    # subwords of a few texts would only learn those texts by heart
    bags = [(index[known], share[known]) for index, share in bags for known in [texts_with[index] >= LEAST_TEXTS]]
    rare = np.minimum(HEAVIEST, len(y) / 2 / np.maximum(1, np.bincount(y, minlength=2)))  # both classes weigh alike
    epochs = max(EPOCHS, min(40, LEAST_STEPS // max(1, len(bags))))
    for epoch in range(epochs):
        rate = RATE * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            index, share = bags[i]
            mean = SHARPNESS * (share @ vectors[index])
            odds = softmax @ mean + bias
            slope = np.exp(odds - odds.max())
            slope /= slope.sum()
            slope[y[i]] -= 1
            slope *= rare[y[i]]
            pull = SHARPNESS * (slope @ softmax)
            seen[index] += share * share * (pull @ pull)
            vectors[index] -= (rate * share / np.sqrt(seen[index]))[:, None] * pull
            vectors[index] *= 1 - rate * DECAY
            softmax -= 0.1 * rate * np.outer(slope, mean)
            bias -= 0.1 * rate * slope
    return np.append(SHARPNESS * vectors @ (softmax[1] - softmax[0]), bias[1] - bias[0])


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability, text by text, that the label is 1."""
    out = [np.zeros(0)]
    for _, data, borders in slices(texts):
        buckets, edges, which, counts = _subwords(data, borders)
        text = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
        text, which = np.divmod(np.unique(text * len(edges) + which), len(edges))
        odds = np.bincount(text, sums_by_text(weights[buckets], edges)[which], len(counts) - 1)
        odds /= np.bincount(text, np.diff(edges)[which], len(counts) - 1) + CALM
        out.append(1 / (1 + np.exp(-np.clip(odds + weights[-1], -35, 35))))
    return np.concatenate(out)


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic", folds: int = learning.FOLDS,
          most: int = learning.TRAIN_ROWS) -> np.ndarray:
    """Weights learnt from at most about ``most`` labelled texts outside the held-out fold.

    Without any labelled text all weights are 0, and every text scores 0.5.
    """
    sample, rows = learning.labelled_sample(docs, labels, target, folds, most)
    found = learning.mean_of_shards(sample, rows, fit_weights, SHARD_ROWS)
    return np.zeros((1 << BITS) + 1) if found is None else found


def with_toxicity(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of every whole text in column ``name``, replacing one of that name.

    Null and empty texts have no words and score by the intercept alone.
    """
    held = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(text_scores(texts, held))

    # not deterministic in name only: a filter on the score must not compute it a second time
    return docs.withColumn(name, score.asNondeterministic()(F.col("text")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model learnt from ``labels.toxic``."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return with_toxicity(docs.select("doc_id", "text"), train(docs, labels)).select(
        "doc_id", learning.held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
