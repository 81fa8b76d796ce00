"""Array kernels over Arrow text columns: slices, words and 64-bit hashes of byte and word runs.

Every function works on whole numpy arrays, so a task spends a few
nanoseconds per byte and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once, so that its hashes stay in a core's cache; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 15

#: The separators of words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15 | 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, offsets, bytes)`` for runs of rows holding about ``limit`` bytes; NULL must be replaced before."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal low bits no longer tell anything of the value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_codes() -> np.ndarray:
    """A fixed 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd base and of its inverse, modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base][0]) <= n:
        size = max(SLICE_BYTES, n) + 1
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            out = np.full(size, b, np.uint64)
            out[0] = 1
            both.append(np.multiply.accumulate(out))
        _POWERS[base] = (both[0], both[1])
    return _POWERS[base]


class RunHashes:
    """Hashes of any run ``[start, end)`` of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray, base: int = _BASE):
        self.power, self.inverse = _powers(len(values), base)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.power[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` values, by its start."""
        return mix(self.unmixed_windows(width))

    def unmixed_windows(self, width: int) -> np.ndarray:
        """As ``windows``, in a third of the time; only the high bits depend on all values."""
        n = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:n]) * self.inverse[:n]


def word_bounds(offsets: np.ndarray, data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a slice, and how many words lie before each row (one more entry than rows).

    ``inside`` says for each of the 256 bytes whether it belongs to a word. A row's end always ends a word.
    """
    word = inside[data]
    edge = np.empty(len(data) + 1, bool)
    edge[:-1] = word
    edge[-1] = False
    start = edge[:-1].copy()
    start[1:] &= ~word[:-1]
    end = edge.copy()[:-1]
    end[:-1] &= ~word[1:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    start[cut] = word[cut]
    end[cut - 1] = word[cut - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@cache
def not_space() -> np.ndarray:
    """Bytes that are part of a word when words are what white space separates."""
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    return inside


@cache
def lower_ascii() -> np.ndarray:
    """A to Z to lower case, byte by byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def window_starts(before: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``width`` items that lie within one row; ``before`` counts the items before each row."""
    n = int(before[-1])
    whole = np.ones(n, bool)
    if width > 1 and n:  # the last width - 1 items of a row start no window
        last = before[1:, None] - np.arange(1, width)
        whole[last[last >= before[:-1, None]]] = False
    return np.flatnonzero(whole)


def row_of(before: np.ndarray) -> np.ndarray:
    """The row of each item."""
    return np.repeat(np.arange(len(before) - 1), np.diff(before))
