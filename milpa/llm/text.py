"""Vectorised word splitting and hashing of Arrow text columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses those bytes inside a longer
character, so splitting bytes equals splitting characters. All hashes are
64-bit and computed with wrapping NumPy arithmetic, a chunk of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a single longer text makes a chunk of its own.
CHUNK_BYTES = 2 << 20

SOLID = np.ones(256, dtype=bool)
SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            size = -(-size // CHUNK_BYTES) * CHUNK_BYTES
            for name, base in (("up", self.base), ("down", self.inverse)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))


_POWERS = _Powers(_BASE)


def _span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``codes[start:stop]`` for every pair, from prefix sums."""
    _POWERS.reach(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _POWERS.up[:len(codes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _POWERS.down[starts])


class Words(NamedTuple):
    """The words of some texts: byte spans in ``data`` and, per text, its first word's number."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return _span_hashes(_BYTE_CODES[self.data], self.starts, self.stops)


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and int64 offsets of a string or binary column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``size`` bytes together."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    solid = SOLID[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def word_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, chunk by chunk: first row, end row, words."""
    data, offsets = binary_parts(column)
    for row, end in chunks(offsets, size):
        own = offsets[row:end + 1]
        yield row, end, split_words(data[own[0]:own[-1]], own - own[0])


def rolling(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of ``width`` words that stay inside one text."""
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(np.arange(len(hashes)) + width <= first[1:][texts])
    return starts, _span_hashes(hashes, starts, starts + width)


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary column whose cell ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed cells, and the row that each came from."""
    data, offsets = binary_parts(column)
    values = np.frombuffer(data.tobytes(), dtype)
    return values, np.repeat(np.arange(len(column)), np.diff(offsets) // np.dtype(dtype).itemsize)
