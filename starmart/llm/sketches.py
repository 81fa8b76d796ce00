"""Count-min sketches of 64-bit keys that tell "seen once" from "perhaps seen again".

Each task counts its keys in the cells of ``DEPTH`` hash rows and sends, block
by block, the cells it has met. One reducer per block adds them up. The merged
sketch keeps a bit per cell: whether its count is two or more. Its size follows
the number of keys up to a fixed bound, so it may be broadcast; beyond that it
only tells less. A key met twice always has
all its bits set; of the keys met once, some do by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

DEPTH = 2
#: Cells in each hash row at most, as a power of two: 2 rows of 2**28 bits are 64 MB.
MOST_BITS = 28
_BLOCK_BITS = 18
#: Keys a task holds before it sends their cells.
_HELD = 1 << 23

Keys = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


def cells_of(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each key in each hash row; rows lie one after the other."""
    mask = np.uint64((1 << bits) - 1)
    return [((keys >> np.uint64(bits * d)) & mask) + np.uint64(d << bits) for d in range(DEPTH)]


def _packed(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cells in order, each twice at most, as compressed steps per block."""
    cells = np.sort(cells)
    third = np.zeros(len(cells), bool)
    third[2:] = cells[2:] == cells[:-2]
    cells = cells[~third]
    block = cells >> np.uint32(_BLOCK_BITS)
    at = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(cells) else np.zeros(0, np.int64)
    low = (cells & np.uint32((1 << _BLOCK_BITS) - 1)).astype(np.uint32)
    parts = [pa.compress(np.diff(x, prepend=np.uint32(0)).tobytes(), "zstd", asbytes=True) for x in np.split(low, at[1:])] if len(cells) else []
    sizes = np.diff(np.r_[at, len(cells)]).astype(np.int32)
    for i in range(0, len(parts), 64):
        yield pa.RecordBatch.from_pydict({"block": pa.array(block[at[i : i + 64]].astype(np.int32)), "n": pa.array(sizes[i : i + 64]), "steps": pa.array(parts[i : i + 64], pa.binary())})


def _count(keys_of: Keys, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held += [c.astype(np.uint32) for c in cells_of(keys, bits)]
                n += len(keys)
                if n >= _HELD:
                    yield from _packed(np.concatenate(held))
                    held, n = [], 0
        if held:
            yield from _packed(np.concatenate(held))

    return run


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for block, parts in groupby(rows, key=lambda row: row[0]):
        counts = np.zeros(1 << _BLOCK_BITS, np.uint8)
        for i, (_, n, steps) in enumerate(parts):
            cells = np.cumsum(np.frombuffer(pa.decompress(steps, n * 4, "zstd", asbytes=True), np.uint32), dtype=np.uint32)
            again = np.zeros(n, bool)
            again[1:] = cells[1:] == cells[:-1]
            counts[cells[~again]] += 1
            counts[cells[again]] += 1
            if i % 100 == 99:  # a part adds two at most, and a cell holds up to 255
                np.minimum(counts, 2, out=counts)
        bits = pa.compress(np.packbits(counts >= least, bitorder="little").tobytes(), "zstd", asbytes=True)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "bits": pa.array([bits], pa.binary())})


@dataclass(frozen=True)
class Sketch:
    cells: Broadcast
    bits: int

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been counted often enough; never false for one that was."""
        out = np.ones(len(keys), bool)
        for cell in cells_of(keys, self.bits):
            out &= (self.cells.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out

    def destroy(self) -> None:
        self.cells.destroy()


def count(rows: DataFrame, keys_of: Keys, expected: int, least: int = 2) -> Sketch:
    """Count the keys that ``keys_of`` gives for each Arrow batch of ``rows``: which cells reach ``least`` (1 or 2).

    With four cells or more for each of the ``expected`` keys, about one key in
    twenty is taken for another.
    """
    bits = min(MOST_BITS, max(_BLOCK_BITS, (4 * expected).bit_length()))
    sent = rows.mapInArrow(_count(keys_of, bits), "block int, n int, steps binary")
    merged = sent.repartition("block").sortWithinPartitions("block").mapInArrow(partial(_merge, least=least), "block int, bits binary")
    size = (1 << _BLOCK_BITS) // 8
    out = np.zeros((DEPTH << bits) // 8, np.uint8)
    for block, packed in merged.collect():  # 64 MB at most, merged by all tasks at once
        out[block * size : (block + 1) * size] = np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True), np.uint8)
    return Sketch(rows.sparkSession.sparkContext.broadcast(out), bits)
