"""Vectorised 64-bit hashes of byte spans, words and word shingles.

A span's hash comes from prefix sums, so the hashes of any number of overlapping spans
cost the same per span, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lading.llm.common import slices

_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWERED = np.arange(256)
_LOWERED[ord("A"):ord("Z") + 1] += 32
LOWERED_VALUES = BYTE_VALUES[_LOWERED]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Powers that a process keeps; those for longer texts are made anew and let go.
_KEPT_POWERS = 1 << 19
_powers: list[np.ndarray] = []


def _made_scales(size: int) -> list[np.ndarray]:
    made = []
    for base in (_BASE, _UNDO):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    return made


def _scales(n: int) -> list[np.ndarray]:
    """Powers 0..n, or more, of the base and of its inverse."""
    if n >= _KEPT_POWERS:
        return _made_scales(n + 1)
    if not _powers:
        _powers[:] = _made_scales(_KEPT_POWERS)
    return _powers


class Spans:
    """Hashes of any spans ``[start, end)`` of one byte array."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        up, self._down = _scales(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(raw + (end - start).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of adjacent texts, and each text's first word.

    Words are runs without ASCII white space, or without the bytes set in ``between``; none
    crosses from one text into the next.
    """
    inside = ~between[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text, ASCII letters lower-cased.

    A text with fewer than ``width`` words has its whole word sequence as one shingle, a
    text without words has none.
    """
    factors = mix(np.arange(101, 101 + width, dtype=np.uint64)) | np.uint64(1)
    for first, last in slices(offsets):
        low, high = offsets[first], offsets[last]
        part, bounds = data[low:high], offsets[first:last + 1] - low
        starts, ends, firsts = word_bounds(part, bounds)
        words = Spans(part, LOWERED_VALUES).hash(starts, ends)
        total = max(len(words) - width + 1, 0)
        grams = np.zeros(total, np.uint64)
        for i in range(width):
            grams += words[i:i + total] * factors[i]
        grams = mix(grams)
        for row in range(last - first):
            a, b = firsts[row], firsts[row + 1]
            if b - a >= width:
                yield first + row, np.unique(grams[a:b - width + 1])
            elif b > a:
                whole = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield first + row, mix(np.array([whole], np.uint64))
            else:
                yield first + row, np.zeros(0, np.uint64)
