"""Token ids in compressed files: context mixing drives a range coder.

A block holds the ids of whole documents and is independent of all others: its
predictions start empty, and it carries a checksum. Its ids are cut into equal
lanes that are coded side by side, one id of every lane at a time, and all lanes
learn from each other.

Three predictions are mixed for each id. The last two ids (order 2) and the last
id (order 1) each name the id that followed them before, and how often each of
the two was right at that confidence is its share of the probability. The rest
goes to the frequencies of all ids so far (order 0). The mixed probabilities are
whole numbers, so that every machine decodes what another one wrote.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from listwise.llm.bpe import encoder
from listwise.llm.byte_level import byte_level_encoding
from listwise.session import new_table_path

BLOCK_IDS = 1 << 20
LANES = 4096
LEAST_LANE = 64  # ids; a short block has fewer lanes

_MAGIC = b"IDS1"
_HEAD = struct.Struct("<4sIIII")  # magic, ids, lanes, alphabet, crc32 of the ids
_TOTAL = 24  # bits of all probabilities together
_COMMON = 20  # bits of the order-0 frequencies, and the least share that they get
_RATE = 16  # bits of the share of right predictions
_HASH = 18  # bits of the table of id pairs
_SURE = 7  # highest confidence
_U = np.uint64


class _Mixer:
    """Predictions shared by the lanes of a block, as cumulative frequencies."""

    def __init__(self, lanes: int, alphabet: int):
        self.alphabet = alphabet
        self.seen = np.zeros(alphabet, np.int64)
        self.lately: list[np.ndarray] = []
        self.steps = 0
        self.last = np.zeros(lanes, np.int64)
        self.pair = np.zeros(lanes, np.int64)
        self.tables = np.zeros(1 << _HASH, np.int64), np.zeros(alphabet, np.int64)  # id * 8 + confidence
        self.right, self.asked = np.ones((2, _SURE + 1), np.int64), np.full((2, _SURE + 1), 2, np.int64)
        self._count()

    def _count(self) -> None:
        """Order-0 frequencies: 1 for every id, and the rest by how often it came."""
        if self.lately:
            self.seen += np.bincount(np.concatenate(self.lately), minlength=self.alphabet)
            self.lately.clear()
        spare = (1 << _COMMON) - self.alphabet
        self.common = np.zeros(self.alphabet + 1, np.int64)
        np.cumsum(1 + self.seen * spare // max(1, self.seen.sum()), out=self.common[1:])
        self.common[-1] = 1 << _COMMON
        self.holder = None
        self.rates = [(right << _RATE) // asked for right, asked in zip(self.right, self.asked)]

    def predict(self) -> None:
        """Each lane's two named ids and the three shares."""
        self.named, self.sure, free = [], [], np.int64((1 << _TOTAL) - (1 << _COMMON))
        self.shares = []
        for order, (table, context) in enumerate(zip(self.tables, (self.pair, self.last))):
            entry = table[context]
            sure = entry & _SURE
            share = free * self.rates[order][sure] >> _RATE
            free = free - share
            self.named.append(entry >> 3)
            self.sure.append(sure)
            self.shares.append(share)
        self.rest = free + (1 << _COMMON)

    def _below(self, ids: np.ndarray) -> np.ndarray:
        return self.common[ids] * self.rest >> _COMMON

    def range_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids begin among all probabilities, and how much they have."""
        start = self._below(ids)
        size = self._below(ids + 1) - start
        for named, share in zip(self.named, self.shares):
            start += share * (named < ids)
            size += share * (named == ids)
        return start, size

    def id_at(self, place: np.ndarray) -> np.ndarray:
        """The ids whose ranges hold the given places."""
        (a, b), (x, y) = self.named, self.shares
        swap = a > b
        place = place.copy()
        for named, share in ((np.where(swap, b, a), np.where(swap, y, x)), (np.where(swap, a, b), np.where(swap, x, y))):
            begin = self._below(named)
            after = place >= self._below(named + 1) + share
            place = np.where(after, place - share, np.where(place >= begin, begin, place))
        if self.holder is None:
            self.holder = np.repeat(np.arange(self.alphabet, dtype=np.int32), np.diff(self.common))
        # whole numbers of at most 44 bits over 24 bits: doubles divide them faster, and round no quotient up to the next one
        return self.holder[(((place + 1 << _COMMON) - 1) / self.rest).astype(np.int64)].astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        open_ = np.ones(len(ids), bool)  # order 1 is asked where order 2 was wrong
        for order, (table, context) in enumerate(zip(self.tables, (self.pair, self.last))):
            named, sure = self.named[order], self.sure[order]
            hit = named == ids
            self.asked[order] += np.bincount(sure[open_], minlength=_SURE + 1)
            self.right[order] += np.bincount(sure[open_ & hit], minlength=_SURE + 1)
            open_ &= ~hit
            kept = np.where(hit, np.minimum(sure + 1, _SURE), sure >> 1)
            table[context] = np.where(hit | (kept > 0), named, ids) * 8 + kept
        self.pair = (self.last * 0x9E3779B1 + ids * 0x85EBCA6B >> 9) & ((1 << _HASH) - 1)
        self.last = ids
        self.lately.append(ids)
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 32 == 0:
            self._count()


def _narrow(low: np.ndarray, width: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The coder's range after an id, and which lanes are to move 32 bits on."""
    unit = width >> _U(_TOTAL)
    low = low + unit * start.astype(np.uint64)
    width = unit * size.astype(np.uint64)
    full = width < _U(1 << 32)
    across = full & ((low ^ (low + width)) >> _U(32) != 0)
    width = np.where(across, (~low + _U(1)) & _U(0xFFFFFFFF), width)  # stay below the next 32-bit border
    return low, width, full


def _lane_sizes(n: int, lanes: int) -> np.ndarray:
    return np.diff(np.arange(lanes + 1, dtype=np.int64) * n // lanes)


def compress(ids: np.ndarray, alphabet: int) -> bytes:
    """One block. ``alphabet`` is at least one more than the largest id and at most half a million."""
    n = len(ids)
    lanes = max(1, min(LANES, n // LEAST_LANE))
    crc = zlib.crc32(ids.astype("<u4").tobytes())
    sizes = _lane_sizes(n, lanes)
    begins = np.cumsum(sizes) - sizes
    steps = int(sizes.max()) if n else 0
    mixer = _Mixer(lanes, alphabet)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, used = np.zeros((lanes, steps + 2), np.uint32), np.zeros(lanes, np.int64)
    every = np.arange(lanes)
    for step in range(steps):
        now = np.where(step < sizes, ids[np.minimum(begins + step, n - 1)], 0).astype(np.int64)  # short lanes end with id 0
        mixer.predict()
        low, width, full = _narrow(low, width, *mixer.range_of(now))
        words[every[full], used[full]] = low[full] >> _U(32)
        used += full
        shift = full.astype(np.uint64) << _U(5)
        low, width = low << shift, width << shift
        mixer.learn(now)
    for shift in (32, 0):
        words[every, used] = low >> _U(shift)
        used += 1
    body = words[np.arange(words.shape[1]) < used[:, None]].astype("<u4").tobytes()
    return _HEAD.pack(_MAGIC, n, lanes, alphabet, crc) + used.astype("<u4").tobytes() + body


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block; a damaged one raises ``ValueError``."""
    magic, n, lanes, alphabet, crc = _HEAD.unpack_from(block)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    used = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", offset=_HEAD.size + 4 * lanes), 0).astype(np.uint64)
    if used.sum() != len(words) - 1:
        raise ValueError("a block of token ids is cut off")
    at = np.cumsum(used) - used
    sizes = _lane_sizes(n, lanes)
    steps = int(sizes.max()) if n else 0
    mixer = _Mixer(lanes, alphabet)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    code = words[at] << _U(32) | words[at + 1]
    at = at + 2
    out = np.zeros((steps, lanes), np.uint32)
    for step in range(steps):
        mixer.predict()
        place = np.minimum((code - low) // (width >> _U(_TOTAL)), _U((1 << _TOTAL) - 1))
        now = mixer.id_at(place.astype(np.int64))
        low, width, full = _narrow(low, width, *mixer.range_of(now))
        width = np.maximum(width, _U(1))  # only a damaged block gets here with none
        shift = full.astype(np.uint64) << _U(5)
        code = np.where(full, code << _U(32) | words[np.minimum(at, len(words) - 1)], code)
        low, width = low << shift, width << shift
        at = at + full
        mixer.learn(now)
        out[step] = now
    ids = out.T[np.arange(steps) < sizes[:, None]]
    if zlib.crc32(ids.astype("<u4").tobytes()) != crc:
        raise ValueError("a block of token ids is damaged")
    return ids


def _text_encoder(vocabulary: str) -> tuple[int, Callable[[str], np.ndarray]]:
    """The size of a vocabulary, and what turns a text into its ids."""
    try:
        plain = byte_level_encoding(vocabulary)
    except ValueError:  # other kinds of vocabularies
        one = encoder(vocabulary)
        return one.library.get_vocab_size(with_added_tokens=True), one.ids
    return plain.n_vocab, lambda text: plain.encode_to_numpy(text, allowed_special="all", disallowed_special=())


_BLOCKS = "part int, place int, doc_ids array<long>, sizes array<int>, ids binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, parts: int | None = None) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write its ids in ascending order of doc_id.

    Null counts as empty; every document ends with ``end_id``. Rows with the same id follow each other,
    and rows without one come first. Each row of the files is a block of whole documents, closed once it
    has ``BLOCK_IDS`` ids.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, ids_of = _text_encoder(vocabulary)
        alphabet = max(size, end_id + 1)
        names, ids, total, place, part = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "place": pa.array([place], pa.int32()),
                "doc_ids": pa.array([names], pa.list_(pa.int64())), "sizes": pa.array([[len(i) for i in ids]], pa.list_(pa.int32())),
                "ids": pa.array([compress(np.concatenate(ids), alphabet)], pa.binary())})

        for batch in batches:
            for part, name, text in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text"))):
                names.append(name)
                ids.append(np.append(ids_of(text or ""), np.uint32(end_id)))
                total += len(ids[-1])
                if total >= BLOCK_IDS:
                    yield block()
                    names, ids, total, place = [], [], 0, place + 1
        if names:
            yield block()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(encode, _BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files; ``start`` counts the ids of all documents before it."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    sizes = blocks.select("part", "place", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    first, offsets = 0, []
    for part, n in sorted(sizes.groupBy("part").agg(F.sum("n")).collect()):  # one row for each part
        offsets.append((part, first))
        first += n
    parts = spark.createDataFrame(offsets, "part int, offset long")
    sizes = sizes.withColumnRenamed("n", "more").alias("a").join(sizes.alias("b"), F.expr("a.part = b.part AND b.place < a.place"), "left")
    before = sizes.groupBy("a.part", "a.place").agg(F.coalesce(F.sum("b.n"), F.lit(0)).alias("before"))
    starts = before.join(F.broadcast(parts), "part").select("part", "place", (F.col("before") + F.col("offset")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                ids = decompress(one.column("ids")[0].as_py()).astype(np.int32)
                sizes = np.array(one.column("sizes")[0].as_py(), np.int64)
                borders = np.concatenate(([0], np.cumsum(sizes)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": one.column("doc_ids").flatten(), "start": pa.array(one.column("start")[0].as_py() + borders[:-1]),
                    "ids": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids))})

    return blocks.join(starts, ["part", "place"]).mapInArrow(decode, "doc_id long, start long, ids array<int>")


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of each array of ids as little-endian 32-bit numbers."""
    flat, borders = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(borders[:-1], borders[1:])], pa.int64())


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and tell from the files where each document's ids are."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    path = new_table_path(spark)
    write_token_files(docs, path, byte_vocabulary(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
