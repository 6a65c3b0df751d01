"""Whole Arrow text columns as NumPy arrays: words, word hashes and rolling window hashes.

Spark hands a task its rows in Arrow batches. The helpers here view the UTF-8 bytes of a batch in
slices of about a quarter megabyte, find the words of every text and hash words or windows with array
operations, so that no Python code runs per word. Hashes have 64 bits and are the same in every
process. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# A word is a longest run of bytes other than the space and the control characters \t to \r.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so different values stay different)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


_BYTE_VALUES = mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span; equal content gives equal hashes."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values."""
    if len(values) < size:
        return np.zeros(0, dtype=np.uint64)
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(values) - size + 1])


def byte_values(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for each byte, as input of ``rolling_hashes``."""
    return _BYTE_VALUES[data]


class Texts(NamedTuple):
    """Some rows of a text column: their bytes, and where each row's text begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into slices of whole rows with about ``slice_bytes`` bytes each."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(chunk):
            continue
        buffers = chunk.buffers()
        offsets = np.frombuffer(buffers[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(chunk):
            end = int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1
            end = min(max(end, at + 1), len(chunk))
            yield Texts(row + at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end
        row += len(chunk)


class Words(NamedTuple):
    """The words of some texts: their byte spans and hashes, and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words_of(texts: Texts, lower: bool = False) -> Words:
    """Find and hash all words; ``lower`` turns A to Z into a to z first."""
    data, offsets = texts.data, texts.offsets
    inside = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    values = _BYTE_VALUES[_LOWER[data] if lower else data]
    return Words(starts, ends, span_hashes(values, starts, ends), np.searchsorted(starts, offsets))


def window_rows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` items that lie inside one row: their first items and their rows."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(before, counts) + offsets[rows], rows
