"""Split whole columns of text into hashed words with array operations.

A task works on an Arrow column of texts, a few megabytes at a time, and never
loops over words in Python.  Words are byte ranges of the UTF-8 text; equal
words have equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


SPACES = byte_table((0x20, 0x20), (0x09, 0x0D))
NOT_LETTERS = ~byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_table(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        known = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return known


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte ranges in ``data`` and the first word of each text."""

    data: np.ndarray
    text_bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``limit`` bytes; a longer text is a run of its own."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(chunk), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(chunk):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield chunk.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array, separators: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """Words of each text: runs of bytes that are not separators; ``fold`` maps bytes before hashing."""
    data, text_bounds = text_bytes(column)
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(data, text_bounds, none, none, none.astype(np.uint64), np.zeros(len(column) + 1, np.int64))
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = text_bounds[:-1][np.diff(text_bounds) > 0]
    first[filled] = inside[filled]
    closing = text_bounds[1:][np.diff(text_bounds) > 0] - 1
    last[closing] = inside[closing]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = _BYTE_CODES if fold is None else _BYTE_CODES[fold]
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, size + 1)[:size], out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _power_table(_INVERSE, size + 1)[start])
    return Words(data, text_bounds, start, end, hashes, np.searchsorted(start, text_bounds))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each word; the last ones are left out."""
    count = max(0, len(hashes) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mixed(total)


def sequence_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Mark the words at which ``length`` consecutive words of one text start."""
    words = int(bounds[-1])
    starts = np.zeros(max(0, words - length + 1), bool)
    left = np.repeat(bounds[1:], np.diff(bounds))[:len(starts)] - np.arange(len(starts))
    return left >= length
