"""Packing of tokenized documents into sequences of fixed length, by best fit."""

from __future__ import annotations

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import compiled
from starmart.llm.tables import Scratch, texts_of

#: Sequences that a packer holds open; when all are taken, the fullest closes.
OPEN_SEQUENCES = 1 << 14
#: Pieces that one packer gets, about. Each leaves one part-filled sequence or so.
PIECES_PER_PACKER = 30_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """A fixed number of open sequences, found by free space in a bitset."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.with_free: dict[int, list[int]] = defaultdict(list)
        self.bits = self.open = self.opened = 0

    def _take(self, free: int) -> int:
        found = self.with_free[free].pop()
        if not self.with_free[free]:
            self.bits ^= 1 << free
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence with the least free space that holds ``length``, and the place there."""
        room = self.bits >> length
        if room:
            free = length + (room & -room).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
                self.open -= 1
            free, sequence = self.size, self.opened
            self.open += 1
            self.opened += 1
        left = free - length
        if left:
            self.with_free[left].append(sequence)
            self.bits |= 1 << left
        else:
            self.open -= 1
        return sequence, self.size - free


def _pieces(definition, size: int, end_id: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            out: list[tuple] = []
            for first, counts, tokens in compiled(definition.value).encode(texts_of(batch), True):
                ends = np.cumsum(counts)
                for row, (end, n) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True), first):
                    own = np.append(tokens[end - n : end], end_id).astype("<u4")
                    cuts = [0, *range((n + 1) % size or size, n + 2, size)]
                    out += [(ids[row], i, a, b - a, zlib.crc32(own[a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            columns = zip(*out, strict=True) if out else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _pack(size: int, most: int):
    def run(batches):
        packer, current = None, None
        for batch in batches:
            found = []
            for group, length in zip(batch.column("packer").to_pylist(), batch.column("length").to_pylist(), strict=True):
                if group != current:
                    packer, current = OpenSequences(size, most), group
                sequence, offset = packer.place(length)
                found.append((group << 32 | sequence, offset))
            sequence, offset = zip(*found, strict=True) if found else ([], [])
            yield batch.drop_columns(["packer"]).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64()))

    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack every document into sequences of at most ``size`` tokens; one row per piece.

    A document is its token ids (as ``count_tokens`` has them) and ``end_id``.
    Only a longer one is cut, into pieces of ``size``, of which the first may
    be shorter. Columns: ``doc_id``, ``piece``, ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` (of little-endian 32-bit ids),
    ``sequence_id`` and ``offset``; a sequence has no gaps. A NULL or empty
    text is a document of one token; repeated rows are packed each.

    Pieces are dealt to packers of about ``PIECES_PER_PACKER`` by hash, so the
    work spreads however long a document is, and come longest first. Only
    their lengths are shuffled.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer).read_text())
    work = Scratch(spark, "packing")
    pieces = work.write(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(definition, size, end_id), PIECES), "pieces")
    packers = max(1, round(pieces.count() / PIECES_PER_PACKER))
    dealt = pieces.withColumn("packer", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(packers)))
    # A retried task must pack as before, so the order within a packer is fixed.
    ordered = dealt.repartition("packer").sortWithinPartitions("packer", F.desc("length"), "doc_id", "piece", "ids_crc32")
    return ordered.mapInArrow(_pack(size, most_open), PIECES + ", sequence_id long, offset long")
