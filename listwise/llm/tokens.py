"""Vectorised tokenising and hashing of Arrow string columns.

A batch of texts is one contiguous UTF-8 buffer. Token borders come from
comparing each byte's class with its neighbour's, and a token's hash from the
difference of two prefix sums of a polynomial hash, so no Python loop runs over
tokens or characters. Work is cut into slices of about ``SLICE_BYTES`` of text,
which bounds memory by the slice and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64

SPACE, WORD, MARK = 0, 1, 2
WHITESPACE = b" \t\n\r\x0b\x0c"


def _classes() -> tuple[np.ndarray, np.ndarray]:
    """Byte classes for words split at white space alone, and for words apart from marks."""
    plain = np.full(256, WORD, np.uint8)
    plain[list(WHITESPACE)] = SPACE
    split = plain.copy()
    for byte in range(33, 128):
        if not chr(byte).isalnum():
            split[byte] = MARK
    return plain, split


PLAIN, SPLIT = _classes()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, borders of the texts in them) of successive runs of rows; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def token_spans(data: np.ndarray, borders: np.ndarray, classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every token, and for each text the number of tokens before it (one entry more than texts)."""
    kind = np.zeros(len(data) + 2, np.uint8)
    kind[1:-1] = classes[data]
    change = kind[1:] != kind[:-1]
    change[borders] = True
    edges = np.flatnonzero(change)
    starts = edges[kind[edges + 1] != SPACE]
    ends = edges[kind[edges] != SPACE]
    return starts, ends, np.searchsorted(starts, borders)


class Hasher:
    """64-bit hashes of byte ranges of one buffer."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hasher._powers) <= len(data):
            n = max(SLICE_BYTES, len(data)) + 1
            for name, base in (("_powers", BASE), ("_inverse", pow(BASE, -1, 1 << 64))):
                row = np.full(n, base, np.uint64)
                row[0] = 1
                setattr(Hasher, name, np.multiply.accumulate(row))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * Hasher._powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * Hasher._inverse[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of an ordered pair of hashes."""
    return mix(left * np.uint64(0xC2B2AE3D27D4EB4F) + right)


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text, where text i owns values[counts[i]:counts[i + 1]]."""
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[counts[1:]] - total[counts[:-1]]
