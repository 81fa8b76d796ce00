"""Exact counters of word phrases, kept as sorted quotient filters.

A phrase of two to four words is packed from its word ids into one number of
``words * bits`` bits. A Feistel permutation of these bits spreads phrases evenly
and can be undone. The top bits of the permuted number, its quotient, name a
block; the rest is kept in full, so no two phrases ever share a counter. A block
is the sorted list of its remainders with their counts: neighbours differ by
little, which makes it compact, and blocks of several tasks merge by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import mix

#: A block of a filter as a row; ``part`` names the number of words and the quotient.
BLOCKS = "part long, n int, remainders binary, more binary, counts binary"


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


@dataclass(frozen=True)
class PhraseKeys:
    """Permuted keys of phrases of ``words`` (2 to 4) ids below ``2 ** bits``; ``bits`` is even, 16 to 32.

    A key is its top 64 bits, and the lower ones where it has more.
    """

    words: int
    bits: int

    @property
    def half(self) -> int:
        return self.words * self.bits // 2

    @property
    def spare(self) -> int:
        """Bits of a key beyond 64."""
        return max(0, 2 * self.half - 64)

    def keys(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray | None]:
        whole, middle = np.uint64(self.bits), np.uint64(self.bits // 2)
        if self.words == 2:
            left, right = ids
        elif self.words == 3:
            left, right = ids[0] << middle | ids[1] >> middle, (ids[1] & _mask(self.bits // 2)) << whole | ids[2]
        else:
            left, right = ids[0] << whole | ids[1], ids[2] << whole | ids[3]
        right = right ^ mix(left) & _mask(self.half)
        left = left ^ mix(right) & _mask(self.half)
        if not self.spare:
            return left << np.uint64(self.half) | right, None
        if self.half == 64:
            return left, right
        return left << np.uint64(64 - self.half) | right >> np.uint64(self.spare), right & _mask(self.spare)

    def ids(self, top: np.ndarray, rest: np.ndarray | None) -> list[np.ndarray]:
        """The word ids of each key: undoes ``keys``."""
        if rest is None:
            left, right = top >> np.uint64(self.half), top & _mask(self.half)
        elif self.half == 64:
            left, right = top, rest
        else:
            left, right = top >> np.uint64(64 - self.half), (top & _mask(64 - self.half)) << np.uint64(self.spare) | rest
        left = left ^ mix(right) & _mask(self.half)
        right = right ^ mix(left) & _mask(self.half)
        whole, middle = np.uint64(self.bits), np.uint64(self.bits // 2)
        if self.words == 2:
            return [left, right]
        if self.words == 3:
            return [left >> middle, (left & _mask(self.bits // 2)) << middle | right >> whole, right & _mask(self.bits)]
        return [left >> whole, left & _mask(self.bits), right >> whole, right & _mask(self.bits)]

    def quotients(self, top: np.ndarray, quotient_bits: int) -> np.ndarray:
        return top >> np.uint64(min(64, 2 * self.half) - quotient_bits)


def summed(top: np.ndarray, rest: np.ndarray | None, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """Different keys in order with the sum of their counts (1 each, if not given)."""
    if rest is None and counts is None:
        top = np.sort(top)
        new = np.r_[True, top[1:] != top[:-1]][: len(top)]
    else:
        order = np.argsort(top, kind="stable")
        if rest is not None:
            same = top[order[1:]] == top[order[:-1]]
            if (same & (rest[order[1:]] < rest[order[:-1]])).any():
                order = np.lexsort((rest, top))
            rest = rest[order]
        top = top[order]
        new = np.r_[True, top[1:] != top[:-1]][: len(top)]
        if rest is not None:
            new[1:] |= rest[1:] != rest[:-1]
        counts = None if counts is None else counts[order]
    at = np.flatnonzero(new)
    if counts is None:
        total = np.diff(np.r_[at, len(top)])
    else:
        total = np.add.reduceat(counts, at) if len(at) else counts
    return top[at], None if rest is None else rest[at], total


def squeezed(values: np.ndarray) -> bytes:
    """64-bit values byte by byte, so that unused high bytes cost nothing."""
    return pa.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def restored(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def blocks(keys: PhraseKeys, top: np.ndarray, rest: np.ndarray | None, quotient_bits: int) -> Iterator[pa.RecordBatch]:
    """Count keys and give the filter's blocks as rows."""
    top, rest, counts = summed(top, rest)
    quotient = keys.quotients(top, quotient_bits)
    at = np.flatnonzero(np.r_[True, quotient[1:] != quotient[:-1]][: len(top)])
    ends = np.r_[at[1:], len(top)]
    for i in range(0, len(at), 256):
        spans = list(zip(at[i : i + 256].tolist(), ends[i : i + 256].tolist(), strict=True))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array((quotient[at[i : i + 256]] | np.uint64(keys.words << 40)).view(np.int64)),
            "n": pa.array([b - a for a, b in spans], pa.int32()),
            "remainders": pa.array([squeezed(np.diff(top[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "more": pa.array([None if rest is None else squeezed(rest[a:b]) for a, b in spans], pa.binary()),
            "counts": pa.array([squeezed(counts[a:b]) for a, b in spans], pa.binary()),
        })


def merged(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """One block from the same block of several filters, each as ``(n, remainders, more, counts)``."""
    top = np.concatenate([np.cumsum(restored(p[1], p[0]), dtype=np.uint64) for p in parts])
    rest = None if parts[0][2] is None else np.concatenate([restored(p[2], p[0]) for p in parts])
    return summed(top, rest, np.concatenate([restored(p[3], p[0]).astype(np.int64) for p in parts]))
