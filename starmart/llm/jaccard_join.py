"""Near-duplicate documents: links between shingle sets of high Jaccard similarity, joined by parity sketches.

A document is the set of its distinct word shingles. Its parity sketch XORs
each shingle's hash into one of B blocks, so a shingle that only one of two
documents has changes one block at most: the number of differing blocks never
exceeds the symmetric difference. Two sets of at least the wanted similarity
differ in at most t shingles, where t follows from their sizes, so with more
than t blocks they agree in at least B - t of them. Documents of one size band
use the same B, and each also uses the next larger band's, for partners there.

Documents with equal sets are tied to the one with the smallest id first, which
alone goes on. Those that share a block meet in a bucket. A second parity sketch of
single bits prunes pairs there, by the same bound, and every bucket proposes only a
spanning forest of what remains: as many pairs as documents at most. Proposed
pairs are verified on their shingles, after a look at longer sketches that count
shingles by hash: one that only one set has changes one count by one. Where one fails, the forest may have
hidden a link, so that bucket then proposes every pair that the links found so
far don't connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import sketches
from starmart.llm.arrays import RunHashes, byte_codes, lower_ascii, mix, not_space, row_of, text_slices, window_starts, word_bounds
from starmart.llm.components import components
from starmart.llm.shared_keys import shared_keys
from starmart.llm.tables import Scratch, release_memory, texts_of

#: 64-bit words of the bit sketch that prunes pairs; it tells most below 1,000 shingles.
SKETCH_WORDS = 8
#: Counts of the sketch that proposed pairs must pass, at least; two fit a byte.
COUNTS = 128


@cache
def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Smallest size, most differing shingles and number of blocks of each band, beyond ``largest``.

    Sets of similarity ``percent`` lie in the same band or in neighbouring ones.
    """
    low = [1]
    while low[-1] <= largest or len(low) < 3:
        low.append(low[-1] * 100 // percent + 1)
    low.append(low[-1] * 100 // percent + 1)
    most = [(100 - percent) * 2 * (hi - 1) // (100 + percent) for hi in low[1:]]
    blocks = [1 if t == 0 else t + 2 + t // 50 for t in most]
    return np.array(low[:-1]), np.array(most), np.array(blocks)


def shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, set sizes and hashes (in order, row by row) of the rows of a batch.

    A text of fewer words is one shingle; one without words has none.
    """
    for first, offsets, data in text_slices(texts_of(batch)):
        data = lower_ascii()[data]
        starts, ends, before = word_bounds(offsets, data, not_space())
        runs = RunHashes(RunHashes(byte_codes()[data]).of(starts, ends))
        at = window_starts(before, words)
        n = np.diff(before)
        short = np.flatnonzero((n > 0) & (n < words))
        hashes = np.r_[runs.windows(words)[at], runs.of(before[short], before[short + 1])]
        row = np.r_[row_of(before)[at], short]
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield first, np.bincount(row[new], minlength=len(n)), hashes[new]


def _block_keys(sizes: np.ndarray, hashes: np.ndarray, percent: int, up: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of each block's parity, in the scheme of the row's band or, with ``up`` 1, of the next."""
    low, most, blocks = size_bands(percent, int(sizes.max(initial=1)))
    band = np.maximum(np.searchsorted(low, sizes, "right") - 1, 0) + up
    n = np.where(sizes > 0, blocks[band], 0)
    begin = np.cumsum(n) - n
    row = np.repeat(np.arange(len(sizes)), sizes)
    block = begin[row] + ((hashes >> np.uint64(32)) * n[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    parity, filled = np.zeros(int(n.sum()), np.uint64), np.bincount(block, minlength=int(n.sum())) > 0
    if len(order):
        block = block[order]
        at = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        parity[block[at]] = np.bitwise_xor.reduceat(mix(hashes[order]), at)
    owner = np.repeat(np.arange(len(sizes)), n)
    # Two linked sets agree in more than n - most - 1 blocks. A set with fewer empty blocks than that may leave
    # them out; if all agreeing blocks are empty, both sets have too many to do so.
    empty = np.bincount(owner[~filled], minlength=len(sizes))
    keep = filled | (empty >= n - most[band])[owner]
    place = (np.arange(len(owner)) - begin[owner]).astype(np.uint64)
    return owner[keep], mix(parity[keep] ^ mix(place[keep] << np.uint64(20) | band[owner[keep]].astype(np.uint64)))


def _bit_sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A row of bits for each set, each the parity of the shingles that hash to it."""
    bits = SKETCH_WORDS * 64
    row = np.repeat(np.arange(len(sizes)), sizes)
    flips = np.bincount(row * bits + (hashes & np.uint64(bits - 1)).astype(np.int64), minlength=len(sizes) * bits)
    return np.packbits((flips & 1).astype(np.uint8).reshape(len(sizes), bits), axis=1)


def _counted(sizes: np.ndarray, hashes: np.ndarray, cells: int) -> np.ndarray:
    """A row of bytes for each set: how many shingles hash to each cell, modulo 16, cells of the upper half in the high bits."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(row * cells + (hashes & np.uint64(cells - 1)).astype(np.int64), minlength=len(sizes) * cells)
    low, high = (counts & 15).astype(np.uint8).reshape(len(sizes), 2, cells // 2).swapaxes(0, 1)
    return low | high << 4


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """By how much the counts of two sketches differ, the short way round: at most the shingles that only one set has."""
    low, high = (a - b) & 15, ((a >> 4) - (b >> 4)) & 15
    return (np.minimum(low, 16 - low) + np.minimum(high, 16 - high)).sum(axis=-1, dtype=np.int64)


def _fixed(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as a binary column."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _signatures(words: int, percent: int):
    def run(batches):
        release_memory()
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            for first, sizes, hashes in shingle_sets(batch, words):
                pairs = [_block_keys(sizes, hashes, percent, up) for up in (0, 1)]
                row, key = np.r_[pairs[0][0], pairs[1][0]], np.r_[pairs[0][1], pairs[1][1]]
                order = np.argsort(row, kind="stable")
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.bincount(row, minlength=len(sizes)))].astype(np.int32), key[order].view(np.int64))
                sums = np.r_[np.uint64(0), np.cumsum(mix(hashes), dtype=np.uint64)]
                ends = np.cumsum(sizes)
                whole = sums[ends] - sums[ends - sizes]
                yield pa.RecordBatch.from_pydict({"_id": ids[first : first + len(sizes)], "n": sizes.astype(np.int32), "whole": whole.view(np.int64), "sketch": _fixed(_bit_sketches(sizes, hashes)), "keys": lists})

    return run


class _Bucketed:
    """Rows in the order of their bucket's key, with the bound that a linked pair keeps."""

    def __init__(self, batches: list[pa.RecordBatch], percent: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.key, self.id, self.n, self.root = (table[c].to_numpy() for c in ("key", "_id", "n", "root"))
        self.n = self.n.astype(np.int64)
        self.bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_WORDS)
        self.counts = table["counts"] if "counts" in table.column_names else None
        self.percent = percent

    def near(self, i, j) -> np.ndarray:
        """Whether rows i and j may be linked: never false if they are."""
        a, b, p = self.n[i], self.n[j], self.percent
        apart = np.bitwise_count(self.bits[i] ^ self.bits[j]).sum(axis=-1, dtype=np.int64)
        return (100 * np.minimum(a, b) >= p * np.maximum(a, b)) & ((100 + p) * apart <= (100 - p) * (a + b))

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(np.r_[True, self.key[1:] != self.key[:-1]])
        return at, np.r_[at[1:], len(self.key)]

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows that span each bucket's graph of near pairs."""
        at, end = self.buckets()
        head = np.repeat(at, end - at)
        tied = self.near(head, np.arange(len(head)))
        tied[at] = True
        other = np.flatnonzero(tied & (head != np.arange(len(head))))
        left, right = [head[other]], [other]
        loose = np.add.reduceat((~tied).astype(np.int64), at)
        for lo, hi in zip(at[(loose > 0) & (end - at > 2)].tolist(), end[(loose > 0) & (end - at > 2)].tolist(), strict=True):
            apart = lo + np.flatnonzero(~tied[lo:hi])
            known = (lo + 1 + np.flatnonzero(tied[lo + 1 : hi])).tolist()
            while len(apart):
                if known:
                    i = known.pop()
                else:
                    i, apart = int(apart[0]), apart[1:]
                hit = self.near(i, apart)
                if hit.any():
                    found = apart[hit]
                    left.append(np.full(len(found), i))
                    right.append(found)
                    known += found.tolist()
                    apart = apart[~hit]
        return np.concatenate(left), np.concatenate(right)

    def unconnected(self) -> tuple[np.ndarray, np.ndarray]:
        """All near pairs whose rows have different roots and whose counts differ by no more than linked sets' can."""
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for lo, hi in zip(*(x.tolist() for x in self.buckets()), strict=True):
            if (self.root[lo:hi] != self.root[lo]).any():
                counts = _same_size(self.counts[lo:hi].to_pylist())
                for i in range(lo, hi - 1):
                    other = i + 1 + np.flatnonzero(self.root[i + 1 : hi] != self.root[i])
                    other = other[self.near(i, other)]
                    other = other[_may_link(_apart(counts[i - lo], counts[other - lo]), self.n[i] + self.n[other], self.percent)]
                    left.append(np.full(len(other), i))
                    right.append(other)
        return np.concatenate(left), np.concatenate(right)


def _propose(percent: int, pairs_of: str):
    """Pairs of each bucket. Rows come in the order of key."""

    def pairs(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = _Bucketed(held, percent)
        i, j = getattr(rows, pairs_of)()
        return pa.RecordBatch.from_pydict({"key": rows.key[i], "a": np.minimum(rows.id[i], rows.id[j]), "b": np.maximum(rows.id[i], rows.id[j])})

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = batch.column("key").to_numpy()
            start = int(np.searchsorted(keys, keys[-1]))
            if start or (held and held[-1].column("key")[-1].as_py() != keys[-1]):
                yield pairs([*held, batch.slice(0, start)])
                held = [batch.slice(start)]
            else:
                held.append(batch)
        if held:
            yield pairs(held)

    return run


def _ids_in(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield mix(batch.column("_id").to_numpy().view(np.uint64))


def _sets_of(sketch: sketches.Sketch, words: int, percent: int):
    """Shingle sets of the documents that the sketch names."""

    def run(batches):
        release_memory()
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            wanted = np.flatnonzero(sketch.may_hold(mix(ids.view(np.uint64))))
            batch = batch.take(pa.array(wanted))
            for first, sizes, hashes in shingle_sets(batch, words):
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), hashes.view(np.int64))
                counts = [_long_sketch(x, percent) for x in np.split(hashes, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_pydict({"_id": ids[wanted[first : first + len(sizes)]], "n": sizes.astype(np.int64), "counts": pa.array(counts, pa.binary()), "shingles": lists})

    return run


def _long_sketch(hashes: np.ndarray, percent: int) -> bytes:
    """Enough counts for a set's size that sets without common shingles differ by about twice what linked ones may."""
    allowed = 2 * (100 - percent) / (100 + percent)
    cells = max(COUNTS, 1 << int(3 * allowed * allowed * len(hashes)).bit_length())
    return _counted(np.array([len(hashes)]), hashes, cells).tobytes()


def _halved(sketch: np.ndarray) -> np.ndarray:
    """The sketch that half as many cells give."""
    low, high = (((sketch & 15) + (sketch >> 4)) & 15).reshape(2, -1)
    return low | high << 4


def _same_size(sketches: list[bytes]) -> np.ndarray:
    """A row for each sketch of counts, the larger ones folded to the smallest."""
    least, rows = min(map(len, sketches)), []
    for sketch in sketches:
        row = np.frombuffer(sketch, np.uint8)
        while len(row) > least:
            row = _halved(row)
        rows.append(row)
    return np.stack(rows)


def _may_link(apart, total, percent: int):
    """Whether sets of ``total`` shingles together that differ in ``apart`` or more may be similar enough."""
    return (100 + percent) * apart <= (100 - percent) * total


def _plausible(percent: int):
    """Drops pairs whose sketches differ by more than linked sets can; the larger sketch folds to the smaller."""

    def run(batches):
        for batch in batches:
            keep = []
            for a, b, n in zip(*(batch.column(c).to_pylist() for c in ("of_a", "of_b", "n")), strict=True):
                keep.append(_may_link(int(_apart(*_same_size([a, b]))), n, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _shingles_of(pairs: DataFrame, slim: DataFrame, words: int, percent: int, work: Scratch, name: str) -> DataFrame:
    """The shingle sets of the documents in ``pairs``."""
    # Pairs may be many times the documents, so the sketch is sized by the documents.
    paired = work.write(pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), f"{name}-ids")
    ids = sketches.count(paired, _ids_in, paired.count(), least=1)
    sets = work.write(slim.mapInArrow(_sets_of(ids, words, percent), "_id long, n long, counts binary, shingles array<long>"), name)
    ids.destroy()
    return sets


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``linked``: whether their shingle sets are similar enough; pairs that can't be are left out.

    Sets are large, so only pairs that agree in a much smaller sketch get them.
    """
    small = [sets.select(F.col("_id").alias(c), F.col("n").alias(f"n_{c}"), F.col("counts").alias(f"of_{c}")) for c in "ab"]
    sketched = pairs.join(small[0], "a").join(small[1], "b").select("a", "b", "of_a", "of_b", (F.col("n_a") + F.col("n_b")).alias("n"))
    pairs = sketched.mapInArrow(_plausible(percent), "a long, b long").distinct()
    one, other = (sets.select(F.col("_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    united = F.size("of_a") + F.size("of_b") - both
    return pairs.join(one, "a").join(other, "b").select("a", "b", (100 * both >= percent * united).alias("linked")).groupBy("a", "b").agg(F.max("linked").alias("linked"))


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose documents are in different groups."""
    roots = [groups.select(F.col("_id").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"]
    joined = pairs.join(roots[0], "a", "left").join(roots[1], "b", "left")
    return joined.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select(*pairs.columns)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are lower-cased in A to Z and split at white space. Two documents
    link when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` or more; ``component_id`` is the smallest doc_id reachable
    by links. A text with fewer words is one shingle; a NULL or empty text has
    none and links with nothing, nor does a document without an id (its
    component is NULL). Rows that share an id count as one node.

    Shingles are compared by 64-bit hashes.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("_id"), "text")
    known = slim.where("_id is not null")
    work = Scratch(docs.sparkSession, "jaccard-join")
    every = known.mapInArrow(_signatures(words, percent), "_id long, n int, whole long, sketch binary, keys array<long>")
    signed = work.write(every.withColumn("row", F.monotonically_increasing_id()), "signatures")
    # One row for each different set; copies are summed up in each task before the shuffle.
    firsts = work.write(signed.where("n > 0").groupBy("n", "whole").agg(F.min(F.struct("_id", "row")).alias("first"), F.count("*").alias("copies")), "firsts")
    copies = signed.select("_id", "n", "whole").join(firsts.where("copies > 1"), ["n", "whole"]).select(F.col("first._id").alias("a"), F.col("_id").alias("b")).where("a <> b")
    single = signed.select("row", "keys").join(firsts.select("first.row"), "row", "left_semi")
    blocks = signed.agg(F.sum(F.size("keys").cast("long"))).first()[0] or 0
    shared = shared_keys(single, blocks).join(signed.select("row", "_id", "n", "sketch"), "row").drop("row")
    shared = work.write(shared, "shared")
    copies, counts = work.write(copies, "copies"), work.write(signed.select("_id", "n"), "counts")
    work.drop("signatures")  # by far the largest table

    def proposed(rows: DataFrame, pairs_of: str) -> DataFrame:
        return rows.repartition("key").sortWithinPartitions("key", "n", "_id").mapInArrow(_propose(percent, pairs_of), "key long, a long, b long").where("a <> b")

    trees = work.write(proposed(shared.withColumn("root", F.col("_id")), "forest"), "trees")
    pairs = work.write(trees.select("a", "b").distinct(), "pairs")
    sets = _shingles_of(pairs, known, words, percent, work, "sets")
    # A document's pair with the smallest id comes first; it mostly settles the others, which then need no check.
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    checked = work.write(_verified(nearest, sets, percent), "checked")
    links = copies.unionByName(checked.where("linked").select("a", "b"))
    groups = components(links, work, "groups")
    rest = _between(pairs, groups).join(checked, ["a", "b"], "left_anti")
    others = work.write(_verified(rest, sets, percent), "others")

    def joined(groups: DataFrame, links: DataFrame, name: str) -> DataFrame:
        stars = groups.select(F.col("_id").alias("a"), F.col("root").alias("b"))
        return components(stars.unionByName(links.where("linked").select("a", "b")), work, name)

    groups = joined(groups, others, "tree-groups")
    failed = _between(trees, groups).select("key").distinct()
    # There may be far more near pairs than documents, so buckets get the counts and propose few. Whoever is near
    # another document there is in its forest, hence in ``sets``.
    doubtful = shared.join(failed, "key", "left_semi").join(groups, "_id", "left").withColumn("root", F.coalesce("root", "_id")).join(sets.select("_id", "counts"), "_id")
    more = proposed(doubtful, "unconnected").select("a", "b").distinct()
    more = work.write(_between(more, groups).join(checked.unionByName(others), ["a", "b"], "left_anti"), "more")
    if not more.isEmpty():
        late = work.write(_verified(more, sets, percent), "late")
        groups = joined(groups, late, "all-groups")
    sizes = work.write(counts.join(groups, "_id", "left"), "result")
    for name in [x.rsplit("/", 1)[1] for x in work.made if not x.endswith("/result")]:
        work.drop(name)
    without_id = slim.where("_id is null").mapInArrow(_sizes(words), "_id long, n int").withColumn("root", F.lit(None).cast("long"))
    return sizes.unionByName(without_id).select(F.col("_id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.coalesce("root", "_id").alias("component_id"))


def _sizes(words: int):
    def run(batches):
        for batch in batches:
            for first, sizes, _ in shingle_sets(batch, words):
                yield pa.RecordBatch.from_pydict({"_id": batch.column("_id").slice(first, len(sizes)), "n": sizes.astype(np.int32)})

    return run
