"""Which of a table's many keys stand in more than one row.

Rows with hundreds of keys each, most of them unique, are too many to shuffle
key by key. Tasks send sorted lists of keys instead, cut into blocks by their top
bits: neighbouring keys differ by little, so a key takes a few bytes. One reducer
merges a block and returns the rows of the keys that it met twice. Nothing is
kept beyond a block, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.phrase_filters import restored, squeezed
from starmart.llm.tables import release_memory

#: Bits of a key that are compared.
KEY_BITS = 48
#: Keys that a task sorts at once.
_HELD = 1 << 18
#: Keys in a block, about.
_BLOCK = 1 << 18


def _sent(block_bits: int):
    shift = np.uint64(KEY_BITS - block_bits)

    def blocks(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        key, row = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(key)
        key, row = key[order], row[order]
        block = key >> shift
        at = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]).tolist()
        for i in range(0, len(at), 256):
            spans = list(zip(at[i : i + 256], [*at[i + 1 : i + 256], *at[i + 256 : i + 257], len(key)], strict=False))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([int(block[a]) for a, _ in spans], pa.int64()),
                "n": pa.array([b - a for a, b in spans], pa.int32()),
                "keys": pa.array([squeezed(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
                "rows": pa.array([squeezed(row[a:b]) for a, b in spans], pa.binary()),
            })

    def run(batches):
        release_memory()
        held, n = [], 0
        for batch in batches:
            lists = batch.column("keys")
            keys, lengths, rows = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy(), batch.column("row").to_numpy()
            for a in range(0, len(keys), _HELD):  # the keys of a batch may be many
                part = keys[a : a + _HELD] >> np.uint64(64 - KEY_BITS)
                ends = np.cumsum(lengths)
                held.append((part, rows[np.searchsorted(ends, np.arange(a, a + len(part)), "right")]))
                n += len(part)
                if n >= _HELD:
                    yield from blocks(held)
                    held, n = [], 0
        if held:
            yield from blocks(held)

    return run


def _met_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, same in groupby(parts, key=lambda part: part[0]):
        held = [(np.cumsum(restored(keys, n), dtype=np.uint64), restored(rows, n)) for _, n, keys, rows in same]
        key, row = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(key)
        key, row = key[order], row[order]
        again = np.zeros(len(key), bool)
        again[1:] = key[1:] == key[:-1]
        again[:-1] |= again[1:]
        yield pa.RecordBatch.from_pydict({"key": key[again].view(np.int64), "row": row[again].view(np.int64)})


def shared_keys(rows: DataFrame, expected: int) -> DataFrame:
    """``key`` and ``row`` wherever a key stands in several rows, or twice in one.

    ``rows`` has a number ``row`` and a list ``keys`` of 64-bit hashes, of which the
    high ``KEY_BITS`` count; ``expected`` is about how many there are in all.
    """
    block_bits = min(40, max(4, (expected // _BLOCK).bit_length()))
    sent = rows.select("row", "keys").mapInArrow(_sent(block_bits), "block long, n int, keys binary, rows binary")
    return sent.repartition("block").sortWithinPartitions("block").mapInArrow(_met_twice, "key long, row long")
