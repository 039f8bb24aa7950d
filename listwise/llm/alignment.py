"""Which tokens of two vocabularies stand for the same bytes.

Both tokenizers spell out the same bytes. Wherever a token of each ends at the same
byte, everything since the last such place forms a group, and the two tokens are
linked. As they end with the same bytes, the shorter of two linked tokens is the end
of the longer one. The vocabularies alone therefore bound how many pairs can ever be
linked, to a few hundred thousand here, and their counts over any corpus fit in every
task.

A very long text is cut into ranges that different tasks read. What a range can tell is
a ``Fragment``: tokens up to its first common end, closed groups, and tokens after its
last common end. Fragments join in any bracketing, so they are joined in a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from listwise.llm.byte_level import byte_level_encoding
from listwise.session import cut_lineage

RANGE_CHARS = 1 << 16  # longer texts are cut
REACH = 1024  # how far from a cut both tokenizers' words may begin
FAN = 8  # fragments that are joined in one step
SLICE_CHARS = 1 << 18  # texts worked on together

# A single blank between two other characters: words of both tokenizers begin with it.
_WORD_START = re.compile("(?<=[^\\s▁]) (?=\\S)")


class Fragment(NamedTuple):
    """A range of a text: ids of both vocabularies up to its first common end, groups between, and ids after its last.

    Without a common end, ``closed`` is false and all ids are in ``first``. ``groups`` is the written form, each group
    ended by ';', and ``links`` has the linked pairs of first and groups.
    """

    closed: bool
    first_a: np.ndarray
    first_b: np.ndarray
    groups: bytes
    links: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


class Aligner:
    """Both tokenizers, and the pairs of their tokens that can be linked."""

    def __init__(self, byte_path: str, piece_path: str):
        self.byte_level, self.pieces = byte_level_encoding(byte_path), SentencePieceProcessor(model_file=piece_path)
        spelt_a = [b""] * self.byte_level.n_vocab
        for token in self.byte_level.token_byte_values():
            spelt_a[self.byte_level.encode_single_token(token)] = token
        spelt_b = [self._spelt(i) for i in range(self.pieces.get_piece_size())]
        self.a, self.b = _Spelling(spelt_a), _Spelling(spelt_b)
        named = {}
        for i, token in enumerate(spelt_b):
            named.setdefault(token, []).append(i)
        names_a = {token: i for i, token in enumerate(spelt_a) if token}
        pairs = {(i, j) for token, i in names_a.items() for k in range(len(token)) for j in named.get(token[k:], ())}
        pairs |= {(names_a[token[k:]], j) for j, token in enumerate(spelt_b) for k in range(len(token)) if token[k:] in names_a}
        self.pairs = np.sort(np.array([i << 32 | j for i, j in pairs], np.int64))
        digits = [str(i).encode() for i in range(max(len(spelt_a), len(spelt_b)))]
        self.width = np.array([len(d) for d in digits])
        self.digits = np.array([list(d.ljust(7)) for d in digits], np.uint8)

    def _spelt(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_control(i) or self.pieces.is_unknown(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both vocabularies for a blank and each text, and how many each text has.

        A text that either tokenizer doesn't spell out exactly, and the empty one, has none.
        """
        a = [self.byte_level.encode_ordinary(" " + text) if text else [] for text in texts]
        b = self.pieces.encode(texts, num_threads=1) if texts else []
        data = [b" " + text.encode() if text else b"" for text in texts]
        whole, size = np.frombuffer(b"".join(data), np.uint8), np.array([len(d) for d in data], np.int64)
        sides = [(np.fromiter(chain.from_iterable(ids), np.int64), np.array([len(i) for i in ids], np.int64)) for ids in (a, b)]
        right = size > 0
        for spelling, (ids, counts) in zip((self.a, self.b), sides):
            right &= _sums(spelling.size[ids], counts) == size
        for spelling, (ids, counts) in zip((self.a, self.b), sides):
            same = spelling.bytes_of(ids[np.repeat(right, counts)]) == whole[np.repeat(right, size)]
            right[right] &= _sums(~same, size[right]) == 0
        return tuple(x for ids, counts in sides for x in (ids[np.repeat(right, counts)], np.where(right, counts, 0)))

    def written(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Closed groups as text, ``a1,a2|b1;``, and where each group's text ends. The flags mark each group's last ids."""
        in_a, in_b = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
        n_a, n_b = np.diff(np.flatnonzero(a_ends), prepend=-1), np.diff(np.flatnonzero(b_ends), prepend=-1)
        at_a, at_b = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[in_a], np.arange(len(b)) + np.cumsum(n_a)[in_b]
        ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
        ids[at_a], ids[at_b] = a, b
        marks[at_a], marks[at_b] = np.where(a_ends, ord("|"), ord(",")), np.where(b_ends, ord(";"), ord(","))
        rows, width = self.digits[ids], self.width[ids]
        rows[np.arange(len(ids)), width] = marks
        return rows[np.arange(rows.shape[1]) <= width[:, None]], np.cumsum(width + 1)[at_b[b_ends]]

    def links(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Numbers of linked pairs."""
        return np.searchsorted(self.pairs, a << 32 | b).astype(np.int32)

    def fragment(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
        """What a range tells: ``a_ends`` and ``b_ends`` are the bytes where its tokens end."""
        a_common, b_common = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        none = np.zeros(0, np.int64)
        if not a_common.any():
            return Fragment(False, a, b, b"", none.astype(np.int32), none, none)
        (i, j), (k, m) = ((int(np.argmax(c)) + 1, len(c) - int(np.argmax(c[::-1]))) for c in (a_common, b_common))
        text, _ = self.written(a[i:j], b[k:m], a_common[i:j], b_common[k:m])
        return Fragment(True, a[:i], b[:k], text.tobytes(), self.links(a[a_common], b[b_common]), a[j:], b[m:])

    def group(self, a: np.ndarray, b: np.ndarray) -> bytes:
        return b",".join(self.digits[i, :self.width[i]].tobytes() for i in a) + b"|" + b",".join(
            self.digits[i, :self.width[i]].tobytes() for i in b) + b";"

    def joined(self, x: Fragment, y: Fragment) -> Fragment:
        """Two neighbouring ranges as one; the order of joining doesn't matter."""
        if not x.closed:
            first_a, first_b = np.concatenate((x.first_a, y.first_a)), np.concatenate((x.first_b, y.first_b))
            # the pair that closes the first group is the same, whatever comes before it
            return y._replace(first_a=first_a, first_b=first_b)
        last_a, last_b = np.concatenate((x.last_a, y.first_a)), np.concatenate((x.last_b, y.first_b))
        if not y.closed:
            return x._replace(last_a=last_a, last_b=last_b)
        return Fragment(True, x.first_a, x.first_b, x.groups + self.group(last_a, last_b) + y.groups,
                        np.concatenate((x.links, y.links)), y.last_a, y.last_b)


class _Spelling:
    """The bytes of a vocabulary's tokens, side by side."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.data, self.start = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(self.size) - self.size

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.data[np.repeat(self.start[ids] - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over successive runs of ``values``."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker's aligner for two vocabulary files; its tables don't grow."""
    return Aligner(byte_path, piece_path)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    first, chars = 0, 0
    for i, text in enumerate(texts):
        if chars > SLICE_CHARS:
            yield first, i
            first, chars = i, 0
        chars += len(text)
    yield first, len(texts)


def text_ranges(text: str, size: int = RANGE_CHARS, reach: int = REACH) -> list[tuple[str, int, int]]:
    """A long text as (text to encode, bytes to skip, bytes to keep), the blank in front of the text included.

    Ranges are cut every ``size`` characters, also within words. To encode the words at its borders, each range
    brings their other parts; where no word begins within ``reach`` of a cut on both sides, that cut is left out.
    """
    cuts = [(0, 0, 0)]
    for at in range(size, len(text), size):
        before = [m.start() for m in _WORD_START.finditer(text, max(0, at - reach), at + 1)]
        after = _WORD_START.search(text, at, at + reach)
        if before and after:
            cuts.append((at, before[-1], after.start()))
    ranges = []
    for (at, start, _), (end, _, stop) in zip(cuts, [*cuts[1:], (len(text),) * 3]):
        blank = int(at == 0)  # later ranges begin with a blank of their own
        ranges.append((text[start + 1 - blank:stop], len(text[start:at].encode()), len(text[at:end].encode()) + blank))
    return ranges


_ALIGNED = "n_a long, n_b long, groups_sha256 string, links array<int>"


def _whole_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = aligner(byte_path, piece_path)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for first, last in _slices(texts):
                a, n_a, b, n_b = one.encoded(texts[first:last])
                a_ends, b_ends = np.cumsum(one.a.size[a]), np.cumsum(one.b.size[b])
                ends = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.uint8)
                ends[a_ends] = 1
                ends[b_ends] += 2
                a_common, b_common = ends[a_ends] == 3, ends[b_ends] == 3
                text, text_ends = one.written(a, b, a_common, b_common)
                groups = _sums(a_common, n_a)
                borders = np.concatenate(([0], np.cumsum(groups)))
                at = np.concatenate(([0], text_ends))[borders]
                written = [hashlib.sha256(text[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(n_a), pa.array(n_b), pa.array(written, pa.string()),
                     pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(one.links(a[a_common], b[b_common])))],
                    ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"doc_id long, {_ALIGNED}")


_FRAGMENT = ("closed boolean, first_a array<long>, first_b array<long>, groups binary, links array<int>, "
             "last_a array<long>, last_b array<long>")


def _long_texts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """The same for long texts: ranges become fragments in tasks of their own, and are joined in a tree."""
    rows = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                ranges = text_ranges(text)
                yield pd.DataFrame(ranges, columns=["text", "skip", "keep"]).assign(row=row, place=range(len(ranges)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = aligner(byte_path, piece_path)
        for batch in batches:
            out = []
            for row, place, text, skip, keep in batch[["row", "place", "text", "skip", "keep"]].itertuples(index=False):
                a, n_a, b, _ = one.encoded([text])
                a_ends, b_ends = np.cumsum(one.a.size[a]), np.cumsum(one.b.size[b])
                in_a, in_b = ((e > skip) & (e <= skip + keep) for e in (a_ends, b_ends))
                found = one.fragment(a[in_a], b[in_b], a_ends[in_a], b_ends[in_b])
                out.append((row, place, bool(n_a[0]), int(in_a.sum()), int(in_b.sum()), *found))
            yield pd.DataFrame(out, columns=names)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        one, group = aligner(byte_path, piece_path), group.sort_values("place")
        parts = [Fragment(*(np.asarray(v, np.int32 if f == "links" else np.int64) if f not in ("closed", "groups") else v for f, v in zip(fields, p)))
                 for p in group[fields].itertuples(index=False)]
        whole = parts[0]
        for part in parts[1:]:
            whole = one.joined(whole, part)
        return pd.DataFrame([(group["row"].iloc[0], group["place"].iloc[0] // FAN, group["right"].all(), group["n_a"].sum(), group["n_b"].sum(), *whole)],
                            columns=names)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one = aligner(byte_path, piece_path)
        for batch in batches:
            out = []
            for p in batch.itertuples(index=False):
                text = one.group(np.asarray(p.first_a), np.asarray(p.first_b)) + p.groups if p.right else b""
                out.append((p.row, p.n_a, p.n_b, hashlib.sha256(text[:-1]).hexdigest(), p.links) if p.right else (p.row, 0, 0, "", []))
            yield pd.DataFrame(out, columns=["row", "n_a", "n_b", "groups_sha256", "links"])

    fields = list(Fragment._fields)
    names, kind = ["row", "place", "right", "n_a", "n_b", *fields], f"row long, place int, right boolean, n_a long, n_b long, {_FRAGMENT}"
    ranges = rows.select("row", "text").mapInPandas(cut, "text string, skip long, keep long, row long, place int")
    parts = cut_lineage(ranges.repartition("row", "place").mapInPandas(read, kind))
    most = parts.agg(F.max("place")).first()[0] or 0
    while most:
        parts = cut_lineage(parts.groupBy("row", F.floor(F.col("place") / FAN)).applyInPandas(join, kind))
        most //= FAN
    return rows.select("row", "doc_id").join(parts.mapInPandas(finish, f"row long, {_ALIGNED}"), "row").drop("row")


def aligned(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How two tokenizers' tokens match in every text of ``docs(doc_id, text)``.

    ``byte_path`` names a byte-level vocabulary of the ``tokenizers`` library, which reads a blank and the text, and
    ``piece_path`` a ``sentencepiece`` model, which adds that blank. Columns: n_a and n_b (tokens), n_groups, n_links,
    n_best (links to the partner that a token of the second vocabulary has most often, ties included), count_sum (how
    often the links' pairs are linked in all texts, added up), groups_sha256 (of ``a1,a2|b1;a3|b2,b3``). Null and empty
    texts, and those that a tokenizer doesn't spell out exactly, have no tokens: zeros and an empty string. Every row
    has one of its own, also where ids repeat or are missing.
    """
    spark, long = docs.sparkSession, F.coalesce(F.length("text"), F.lit(0)) > RANGE_CHARS
    found = cut_lineage(_whole_texts(docs.where(~long), byte_path, piece_path).unionByName(
        _long_texts(docs.where(long), byte_path, piece_path)))
    pairs = aligner(byte_path, piece_path).pairs

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(pairs), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("links").flatten().to_numpy(), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    # as many rows as there are pairs that can be linked, at most
    counted = found.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["pair"].to_numpy(np.int64)] = counted["n"]
    most = np.zeros(int((pairs & 0xFFFFFFFF).max()) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)
    known = spark.sparkContext.broadcast((counts, counts == most[pairs & 0xFFFFFFFF]))

    @F.arrow_udf("struct<n_best: long, count_sum: long>")
    def totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        often, best = known.value
        for batch in batches:
            links, sizes = batch.flatten().to_numpy(), np.diff(batch.offsets.to_numpy())
            yield pa.StructArray.from_arrays([pa.array(_sums(best[links], sizes)), pa.array(_sums(often[links], sizes))], ["n_best", "count_sum"])

    n = F.size("links").cast("long")
    return found.select("doc_id", "n_a", "n_b", n.alias("n_groups"), n.alias("n_links"), totals("links").alias("t"), "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "t.*", "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece vocabulary in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")),
                   os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
