"""Vectorised access to text columns inside Arrow batches.

The functions work on the UTF-8 buffer of a whole slice of rows at once, so
tokenising costs a few array operations per slice, not a Python call per
word. Words are maximal runs of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text forms a slice of its own.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _spread_bits(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(33))
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


_BYTE_CODES = _spread_bits(np.arange(1, 257, dtype=np.uint64) * _STEP)
_BYTE_CODES[SPACE] = 0


@dataclass
class Slice:
    """Consecutive rows of a batch: their text bytes and where each row's text begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of at most ``max_bytes``, NULL as empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first:last + 1]
        yield Slice(first, data[own[0]:own[-1]], own - own[0])
        first = last


def word_spans(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each row."""
    n = len(part.data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(part.rows, dtype=np.int64)
    inside = ~SPACE[part.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[part.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, part.offsets))


def word_hashes(part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word (a polynomial over its bytes, then mixed)."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _STEP, dtype=np.uint64))
    first = np.concatenate(([0], starts))
    place = np.arange(len(part.data), dtype=np.int64) - np.repeat(first, np.diff(np.append(first, len(part.data))))
    np.minimum(place, len(powers) - 1, out=place)  # trailing white space, whose code is 0
    codes = _BYTE_CODES[LOWER[part.data]] * powers[place]
    return _spread_bits(np.add.reduceat(codes, starts) ^ lengths.astype(np.uint64))
