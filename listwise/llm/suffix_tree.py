"""Language-model scores from a probabilistic suffix tree.

The model predicts a text byte by byte: its words in lower case, one space
between them, and an end mark. How far back it looks depends on what it sees. A
context of up to ``DEPTH`` bytes is retained if it was seen ``LEAST_COUNT`` times
and its next-byte distribution diverges from that of the context one byte shorter.
Distributions are smoothed with those of the longest retained suffix, down to all
bytes. A text is scored by the longest retained suffix at every byte.

The tree grows with the corpus. Contexts that end in the same three bytes are
counted and compared in one task, and where the tree has more than
``PART_ENTRIES`` entries, texts are scored against one part of it after another.
Counts and entries go from task to task as sorted keys, packed into a few bytes each.

A byte and its context are one 64-bit key: the context from its last byte, in the
highest place, to its first, and the byte in the lowest place. No byte is 0, so
that zeros mark the places that a shorter context leaves free.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.llm.learning import held_out
from listwise.llm.tokens import LOWER, Hasher, mix, slices, sums_by_text, token_spans
from listwise.session import cut_lineage

DEPTH = 7  # with the byte that follows, as much as a 64-bit key holds
LEAST_COUNT = 5
DIVERGENCE = 20.0  # least gain of a context over its parent, in nats over the whole corpus
SMOOTHING = 5.0
FOLDS = 10
COMMON_WORDS = 1 << 20  # words with a larger share than 1 in so many are looked up in memory
END = 10
HEAD = 2  # contexts of up to so many bytes are few in any corpus and known to every task
TASK_KEYS = 1_000_000
SORTED_KEYS = 1 << 24  # a task counts the keys of so many bytes of text at once
PARTS = 1024
MET_BITS = 23
BATCH_ROWS = 100_000
PART_ENTRIES = 8_000_000
PACKED = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("size", pa.int64()), ("total", pa.int64()),
                    ("keys", pa.binary()), ("times", pa.binary())])
_BYTE = np.uint64(255)


def _sequence(texts: list[bytes]) -> np.ndarray:
    """The bytes that the model predicts, text after text, each with its end mark; one mark stands before them."""
    joined = b"\n".join([b" ".join(t.lower().split()) for t in texts])
    return np.frombuffer(b"\n" + joined.replace(b"\0", b"\1") + b"\n", np.uint8)


def _texts(data: np.ndarray, borders: np.ndarray) -> list[bytes]:
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]


def _grams(sequence: np.ndarray) -> np.ndarray:
    """The key of each byte with up to DEPTH bytes before it; nothing from before an end mark."""
    padded = np.concatenate((np.zeros(DEPTH - 1, np.uint8), sequence))
    windows = np.lib.stride_tricks.sliding_window_view(padded, DEPTH + 1).view("<u8")[:, 0]
    found = windows << np.uint64(8) | windows >> np.uint64(56)  # the last byte of a window is the one that follows
    ends = np.flatnonzero(sequence[:-1] == END)
    for back in range(1, DEPTH):
        rows = ends[:np.searchsorted(ends, len(found) - back + 1)] + back - 1
        found[rows] = _shortened(found[rows], back)
    return found


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed place by place: where most are small, most places hold zeros."""
    return pa.compress(np.ascontiguousarray(numbers[:, None].view(np.uint8).T), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(places.T).view(np.uint64)[:, 0]


def _packed_row(kind: int, part: int, keys: np.ndarray, n: np.ndarray) -> dict:
    """Counts of sorted keys, which differ little from one to the next."""
    return {"kind": kind, "part": part, "size": len(keys), "total": int(n.sum()),
            "keys": _packed(np.diff(keys, prepend=np.uint64(0))), "times": _packed(n)}


def _counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a packed row."""
    return np.cumsum(_unpacked(row["keys"], row["size"]), dtype=np.uint64), _unpacked(row["times"], row["size"]).view(np.int64)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1])))


def _added_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, n = (np.concatenate(x) for x in zip(*counts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], np.add.reduceat(n[order], starts)


def corpus_counts(texts: DataFrame) -> DataFrame:
    """How often each word (kind 1, by hash) and each byte with its context (kind 0) stands in ``texts``.

    A row has all keys of its kind and part, packed: ``size`` keys, seen ``total`` times. Keys whose contexts
    end in the same three bytes are in one part. ``key_counts`` gives a row for each key.
    """
    def dealt(kind: int, held: list[np.ndarray]) -> Iterator[dict]:
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        starts = _starts(keys)
        n, keys = np.diff(starts, append=len(keys)), keys[starts]
        part = (mix(keys >> np.uint64(64 - 8 * (HEAD + 1))) % np.uint64(PARTS)).astype(np.uint16)
        order = np.argsort(part, kind="stable")
        keys, n, part = keys[order], n[order], part[order]
        starts = _starts(part)
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
            yield _packed_row(kind, int(part[a]), keys[a:b], n[a:b])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = [], []
        for batch in batches:
            for _, data, borders in slices(batch.column(0)):
                starts, ends, _ = token_spans(data, borders)
                for kind, found in enumerate((_grams(_sequence(_texts(data, borders))), Hasher(LOWER[data])(starts, ends))):
                    held[kind].append(found)
                    if sum(map(len, held[kind])) >= SORTED_KEYS:
                        yield pa.RecordBatch.from_pylist(list(dealt(kind, held[kind])), PACKED)
        for kind in (0, 1):
            if held[kind]:
                yield pa.RecordBatch.from_pylist(list(dealt(kind, held[kind])), PACKED)

    def meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        held, size, most = [], 0, TASK_KEYS
        for batch in table.to_batches(max_chunksize=100):
            for row in batch.to_pylist():
                held.append(_counts(row))
                size += row["size"]
                if size > most:  # memory follows the different keys, not the rows that hold them
                    held = [_added_up(held)]
                    size = len(held[0][0])
                    most = max(most, 2 * size)
        return pa.Table.from_pylist([_packed_row(*(k.as_py() for k in key), *_added_up(held))], PACKED)

    schema = "kind int, part int, size long, total long, keys binary, times binary"
    return texts.select("text").mapInArrow(count, schema).groupBy("kind", "part").applyInArrow(meet, schema)


def key_counts(counts: DataFrame, depth: int = DEPTH) -> DataFrame:
    """(key, n) of packed counts; with a smaller depth, keys are shortened to it and added up within each row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, n = _counts(row)
                if depth < DEPTH:
                    keys, n = _added_up([(_shortened(keys, depth), n)])
                yield from pa.table({"key": keys.view(np.int64), "n": n}).to_batches(BATCH_ROWS)

    return counts.select("size", "keys", "times").mapInArrow(rows, "key long, n long")


def _shortened(keys: np.ndarray, depth: int) -> np.ndarray:
    """The keys with only the last ``depth`` bytes of their contexts."""
    return keys & np.uint64((1 << 64) - (1 << 64 - 8 * depth) | 255)


def _reaches(keys: np.ndarray, depth: int) -> np.ndarray:
    return keys >> np.uint64(64 - 8 * depth) & _BYTE != 0


@dataclass
class Wider:
    """What is known of each key's byte after a shorter context: its count, the context's count and the byte's chance."""

    n: np.ndarray
    total: np.ndarray
    chance: np.ndarray

    def at(self, rows: np.ndarray) -> Wider:
        return Wider(self.n[rows], self.total[rows], self.chance[rows])


def retain(keys: np.ndarray, n: np.ndarray, wider: Wider, depths: range) -> tuple[pd.DataFrame, Wider]:
    """(key, value, gap) of the bytes seen after each retained context, and what is known at the last depth.

    ``value`` is the byte's log10 probability, and ``gap`` what the context adds to that of a byte never
    seen after it. Keys must be whole: all of those that share a context of the first depth.
    """
    found = []
    for depth in depths:
        pairs, first, place = np.unique(_shortened(keys, depth), return_index=True, return_inverse=True)
        if not len(pairs):
            break
        own, above = np.bincount(place, n), wider.at(first)
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] & ~_BYTE != pairs[:-1] & ~_BYTE)))
        lengths = np.diff(starts, append=len(pairs))
        total = np.repeat(np.add.reduceat(own, starts), lengths)
        gain = np.repeat(np.add.reduceat(own * np.log(own / total * above.total / above.n), starts), lengths)
        kept = (total >= LEAST_COUNT) & (gain >= DIVERGENCE) & _reaches(pairs, depth)
        chance = np.where(kept, (own + SMOOTHING * above.chance) / (total + SMOOTHING), above.chance)
        found.append(pd.DataFrame({"key": pairs[kept].view(np.int64), "value": np.log10(chance[kept]).astype(np.float32),
                                   "gap": np.log10(SMOOTHING / (total[kept] + SMOOTHING)).astype(np.float32)}))
        wider = Wider(own, total, chance).at(place)
    none = pd.DataFrame({"key": np.zeros(0, np.int64), "value": np.zeros(0, np.float32), "gap": np.zeros(0, np.float32)})
    return pd.concat([none, *found], ignore_index=True), wider


@dataclass
class SuffixTree:
    """One of ``parts`` parts of the tree, with all short contexts; it scores the bytes whose contexts belong to it."""

    root: np.ndarray  # log10 probability of each byte without a context
    keys: np.ndarray
    values: np.ndarray
    gaps: np.ndarray
    part: int = 0
    parts: int = 1
    met: np.ndarray | None = None  # keys scored before, with their scores, by hash: most bytes of a text are among them

    @classmethod
    def of(cls, root: np.ndarray, entries: pd.DataFrame, part: int = 0, parts: int = 1) -> SuffixTree:
        keys = entries["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        end = np.uint64((1 << 64) - 1)  # no text has this byte
        return cls(root, np.append(keys[order], end), *(np.append(entries[c].to_numpy(np.float32)[order], np.float32(0))
                                                        for c in ("value", "gap")), part, parts)

    def key_scores(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each key's byte after its context."""
        found, left = np.zeros(len(keys)), np.ones(len(keys), bool)
        for depth in range(DEPTH, 0, -1):
            rows = np.flatnonzero(left & _reaches(keys, depth))
            wanted = _shortened(keys[rows], depth)
            at = np.searchsorted(self.keys, wanted)
            seen = self.keys[at] == wanted
            found[rows[seen]] += self.values[at[seen]]
            left[rows[seen]] = False
            rows, at, context = rows[~seen], at[~seen], wanted[~seen] | _BYTE
            # other bytes after the same context stand beside the missing one
            at = np.where(self.keys[at] | _BYTE == context, at, at - 1)
            same = self.keys[at] | _BYTE == context
            found[rows[same]] += self.gaps[at[same]]
        found[left] += self.root[(keys[left] & _BYTE).astype(np.int64)]
        return found

    def text_scores(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each whole text with its end mark, or this part's share of it."""
        sequence = _sequence(texts)
        keys = _grams(sequence)
        if self.met is None:
            self.met = np.zeros((1 << MET_BITS, 2), np.uint64)
        slots = (mix(keys) >> np.uint64(64 - MET_BITS)).view(np.int64)
        met = self.met.take(slots, axis=0)
        scores = met[:, 1].copy().view(np.float64)
        rows = np.flatnonzero(met[:, 0] != keys)
        missing, first, place, times = np.unique(keys[rows], return_index=True, return_inverse=True, return_counts=True)
        own = (missing >> np.uint64(40)) % np.uint64(self.parts) == self.part
        found = np.zeros(len(missing))
        found[own] = self.key_scores(missing[own])
        scores[rows] = found[place]
        rows = rows[first]
        kept = (times > 1) | (met[rows, 0] == 0)  # rare keys don't replace others
        self.met[slots[rows[kept]]] = np.column_stack((missing[kept], found[kept].view(np.uint64)))
        ends = np.flatnonzero(sequence[1:] == END) + 1
        return sums_by_text(scores, np.concatenate(([0], ends)))


def _packed_entries(entries: pa.RecordBatch | pa.Table) -> dict:
    """Entries in the order of their keys, as ``_entries`` reads them."""
    entries = entries.sort_by("key")
    keys, value, gap = (entries[c].to_numpy(zero_copy_only=False) for c in ("key", "value", "gap"))
    return {"size": len(keys), "keys": _packed(np.diff(keys, prepend=np.int64(0))),
            "values": _packed(np.column_stack((value, gap)).view(np.uint64)[:, 0])}


def _entries(rows: list[dict]) -> pd.DataFrame:
    ends = np.cumsum([row["size"] for row in rows])
    keys, values = np.zeros(ends[-1], np.int64), np.zeros((2, ends[-1]), np.float32)
    for row, end in zip(rows, ends):
        own = slice(end - row["size"], end)
        keys[own] = np.cumsum(_unpacked(row["keys"], row["size"]).view(np.int64))
        values[:, own] = _unpacked(row["values"], row["size"]).view(np.float32).reshape(-1, 2).T
    return pd.DataFrame({"key": keys, "value": values[0], "gap": values[1]}, copy=False)


@dataclass
class SentTree:
    """A part of the tree as it goes from task to task: packed, and unpacked once in each process that scores texts."""

    root: np.ndarray
    rows: list[dict]
    part: int
    parts: int
    unpacked: SuffixTree | None = None

    @classmethod
    def of(cls, root: np.ndarray, short: pd.DataFrame, longer: DataFrame, part: int, parts: int) -> SentTree:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    yield pa.RecordBatch.from_pylist([_packed_entries(batch)])

        own = longer.where(F.shiftrightunsigned("key", 40) % parts == part)
        rows = own.mapInArrow(pack, "size long, keys binary, values binary").toArrow().to_pylist()
        return cls(root, [_packed_entries(pa.Table.from_pandas(short, preserve_index=False)), *rows], part, parts)

    def tree(self) -> SuffixTree:
        if self.unpacked is None:
            self.unpacked = SuffixTree.of(self.root, _entries(self.rows), self.part, self.parts)
            self.rows = []
        return self.unpacked


def grow(counts: DataFrame, different: int) -> tuple[np.ndarray, pd.DataFrame, DataFrame]:
    """Scores of bytes without a context, and the entries of short and of longer retained contexts.

    ``counts`` has ``different`` keys. Only what the last HEAD bytes tell is gathered, at most 2**24 rows.
    """
    spark = counts.sparkSession
    keys = counts.where("kind = 0")
    head = key_counts(keys, HEAD).groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    short, times = head["key"].to_numpy().view(np.uint64), head["n"].to_numpy().astype(np.float64)
    byte = (short & _BYTE).astype(np.int64)
    total = np.bincount(byte, times, 256)
    root = (total + 0.5) / (total.sum() + 128)
    entries, wider = retain(short, times, Wider(total[byte], np.full(len(byte), total.sum()), root[byte]), range(1, HEAD + 1))
    order = np.argsort(short)
    shared = spark.sparkContext.broadcast((short[order], wider.at(order)))

    def longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, wider = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                own, n = _counts(row)
                found, _ = retain(own, n, wider.at(np.searchsorted(short, _shortened(own, HEAD))), range(HEAD + 1, DEPTH + 1))
                yield from pa.Table.from_pandas(found, preserve_index=False).to_batches(BATCH_ROWS)

    dealt = keys.repartition(max(1, -(-different // TASK_KEYS)), "part").select("size", "keys", "times")
    return np.log10(root), entries, dealt.mapInArrow(longer, "key long, value float, gap float")


def _part_scores(numbered: DataFrame, tree: SentTree) -> DataFrame:
    """(row, score) by one part of the tree, which is let go once they are written."""
    shared = numbered.sparkSession.sparkContext.broadcast(tree)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree = shared.value.tree()
        for column in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(tree.text_scores(_texts(data, borders))
                                                          for _, data, borders in slices(column))]))

    found = cut_lineage(numbered.select("row", score("text").alias("score")))
    shared.destroy()
    return found


def scored(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every whole text of ``docs(doc_id, text)`` by a model of ``training(text)``; null counts as empty.

    Per row: ``n_tokens`` (words and one end), ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability under word frequencies alone, with 0.1 added to every count) and
    ``score`` (log10 probability under the suffix tree).
    """
    counts = cut_lineage(corpus_counts(training))
    texts = training.count()
    words, different, keys = (n or 0 for n in counts.agg(
        *(F.sum(F.when(F.col("kind") == kind, F.col(c))) for kind, c in ((1, "total"), (1, "size"), (0, "size")))).first())
    tokens, different = words + texts, different + (texts > 0)
    below = np.log10(tokens + 0.1 * (different + 1))
    root, short, longer = grow(counts, keys)
    longer = cut_lineage(longer)
    parts = -(-longer.count() // PART_ENTRIES) or 1
    spark = docs.sparkSession

    times = key_counts(counts.where("kind = 1"))
    common = times.where(F.col("n") >= max(2, tokens / COMMON_WORDS)).toPandas().sort_values("key")
    shared = spark.sparkContext.broadcast((SentTree.of(root, short, longer, 0, parts), common["key"].to_numpy(np.int64), common["n"].to_numpy(np.float64)))

    @F.arrow_udf("struct<n_tokens: long, common_known: long, common_score: double, score: double, rare: array<long>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sent, keys, times = shared.value
        tree = sent.tree()
        for column in batches:
            parts = []
            for _, data, borders in slices(column):
                starts, ends, edges = token_spans(data, borders)
                word = Hasher(LOWER[data])(starts, ends).view(np.int64)
                place = np.minimum(np.searchsorted(keys, word), max(0, len(keys) - 1))
                found = keys[place] == word if len(keys) else np.zeros(len(word), bool)
                gain = np.zeros(len(word))
                gain[found] = np.log10(times[place[found]] + 0.1) - below
                rare = np.concatenate(([0], np.cumsum(~found)))[edges]
                parts.append(pa.StructArray.from_arrays([
                    pa.array(np.diff(edges) + 1), pa.array(np.diff(edges) - np.diff(rare) + (texts > 0)),
                    pa.array(sums_by_text(gain, edges) + np.log10(texts + 0.1) - below), pa.array(tree.text_scores(_texts(data, borders))),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(word[~found]))],
                    ["n_tokens", "common_known", "common_score", "score", "rare"]))
            if parts:
                yield pa.concat_arrays(parts)

    numbered = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    if parts > 1:
        numbered = cut_lineage(numbered)  # rows keep their numbers from part to part
    marked = cut_lineage(numbered.select("doc_id", "row", score.asNondeterministic()("text").alias("s")).select("doc_id", "row", "s.*"))
    scores = marked.select("row", "score")
    for part in range(1, parts):
        scores = scores.union(_part_scores(numbered, SentTree.of(root, short, longer, part, parts)))
    if parts > 1:
        marked = marked.drop("score").join(scores.groupBy("row").agg(F.sum("score").alias("score")), "row")
    rare = marked.select("row", F.explode("rare").alias("key")).join(times, "key", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1) - float(below)).alias("rare_score"))
    none = F.lit(0)
    return marked.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", none.cast("double"))).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from those outside a held-out fold of ten."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    held = held_out("doc_id", FOLDS)
    found = scored(docs, docs.where(~held))
    return found.select("doc_id", held.alias("held_out"), *found.columns[1:])
