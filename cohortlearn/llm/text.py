"""Vectorised access to the UTF-8 bytes and words of Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. All functions work on whole Arrow columns
with numpy; :func:`slices` keeps what they work on at once small.
"""

from __future__ import annotations

import ctypes
import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW_BYTES = 1 << 19
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# ASCII letters in lower case; every other byte stays as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the ``n + 1`` offsets of its texts; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches, column: int, size: int = SLICE_BYTES):
    """Record batches cut so that the texts in ``column`` hold about ``size`` bytes, or are one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to
    release_memory()


@functools.cache
def _trim():
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def release_memory() -> None:
    """Give free memory back to the system: Spark keeps a Python worker for later tasks."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


class Words(NamedTuple):
    """Words of several texts in order: byte positions, lengths, and where each text's words begin."""

    start: np.ndarray
    length: np.ndarray
    first: np.ndarray  # n + 1 positions in ``start``


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Positions of all words; a word never crosses from one text into the next."""
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1 - start, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, taken eight at a time from all words side by side."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    out = mix(words.length.astype(np.uint64) + _FACTOR)
    todo, at = np.arange(len(out)), 0
    while len(todo):
        rest = words.length[todo] - at
        part = eight[words.start[todo] + at] & _FIRST_BYTES[np.minimum(rest, 8)]
        out[todo] = mix((out[todo] ^ part) * _FACTOR)
        todo, at = todo[rest > 8], at + 8
    return out
