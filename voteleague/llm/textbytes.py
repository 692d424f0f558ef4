"""Vectorised helpers over the UTF-8 bytes of an Arrow text column.

A task sees its texts as one byte buffer with offsets. Words, lines and
stretches of text are compared through polynomial prefix hashes: after one
cumulative sum, the hash of any stretch is a subtraction and a product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in chunks of about this many bytes, so that the 8-byte
# arrays over them stay small; one longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of one odd base modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = np.uint64(pow(self.base, len(self.values), 2**64))
            self.values = np.concatenate([self.values, self.values * step])
        return self.values[:n]


_POWERS = _Powers(BASE)
_INVERSE = _Powers(pow(BASE, -1, 2**64))


class PrefixHash:
    """Hashes of any stretch of a sequence of 64-bit values.

    Two stretches of fewer than 1024 equal-length values collide only by
    chance (about 2**-64); callers that decide on longer ones compare a second
    key or the bytes themselves.
    """

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _POWERS.upto(len(values)), out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        inverse = _INVERSE.upto(len(self.sums))
        return mix((self.sums[stop] - self.sums[start]) * inverse[start])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of runs of texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        part = offsets[first:end + 1]
        yield first, end, data[part[0]:part[-1]], part - part[0]
        first = end


def split_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word.

    A word is a longest run of bytes other than ``breaks``, by default ASCII white
    space; it never crosses from one text into the next. The last array has one
    entry more than there are texts.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    solid = ~breaks[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) & ~cut[:-1]
    after = np.concatenate([solid[1:], [False]]) & ~cut[1:]
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return PrefixHash(BYTE_VALUES[data]).of(starts, ends)


def window_hashes(words: PrefixHash, first: int, end: int, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words among words first..end-1.

    With fewer words the whole sequence is one run; without words there is none.
    """
    if end <= first:
        return np.zeros(0, dtype=np.uint64)
    at = np.arange(first, max(first, end - size) + 1)
    return words.of(at, np.minimum(at + size, end))
