"""Finding and cutting out text that an earlier document already holds.

Text is a sequence of values, words or bytes, and what counts is a window of
``width`` values. Every window contains the half as long gram that hashes lowest
in it, its anchor. Neighbouring windows mostly share theirs and travel as one
item; there are about width / 4 times fewer items than windows. Equal windows
have equal anchors, so an anchor occurs at least as often as any window around
it, and items whose anchor a sketch has seen once are left out.

Items that may be repeated are first settled in runs: most repeats are copies of whole
passages, so one row for several items tells who had them first. A run that
no earlier document has as a whole stays open. If an item of an open run occurs
earlier, then it also occurs in an open run there (the earliest document that
holds it can't have got it from one before), so only the items of open runs
have to be compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import sketches
from starmart.llm.arrays import RunHashes, mix, window_starts
from starmart.llm.tables import Scratch

_LOW = np.uint64(24)

#: Columns of a table of spans that documents hold.
SPANS = "key long, _id long, _mark int, start int, end int"


class Items(NamedTuple):
    """Items of some rows of a batch, in order; starts and ends count from the first value of the slice."""

    first: int
    before: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    hashes: RunHashes
    values: np.ndarray

    def where(self, keep: np.ndarray) -> Items:
        return self._replace(row=self.row[keep], start=self.start[keep], end=self.end[keep], key=self.key[keep])


def anchored(first: int, before: np.ndarray, values: np.ndarray, hashes: RunHashes, width: int) -> Items:
    """The windows of ``width`` values of a slice, joined where they share an anchor and keyed by it."""
    at, gram = window_starts(before, width), width // 2
    best = hashes.unmixed_windows(gram)
    best >>= _LOW
    best <<= _LOW
    best |= np.arange(len(best), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    reach, all_grams = 1, width - gram + 1
    if len(at):
        while reach * 2 <= all_grams:
            best, reach = np.minimum(best[:-reach], best[reach:]), reach * 2
        if reach < all_grams:
            best = np.minimum(best[: -(all_grams - reach)], best[all_grams - reach :])
    best = best[at]
    new = np.ones(len(at), bool)
    new[1:] = best[1:] != best[:-1]  # an anchor's place is in its value, so rows never share one
    begin = np.flatnonzero(new)
    end = at[np.r_[begin[1:], len(at)][: len(begin)] - 1] + width
    start = at[begin]
    return Items(first, before, np.searchsorted(before, start, "right") - 1, start, end, mix(best[begin] >> _LOW), hashes, values)


ItemsOf = Callable[[pa.RecordBatch], Iterator[Items]]


def text_bytes(docs: DataFrame) -> int:
    """The size of all texts, which tells how large a sketch must be."""
    return docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def span_rows(batch: pa.RecordBatch, x: Items, key: np.ndarray) -> pa.RecordBatch:
    """Items as rows of ``SPANS``, with places counted from their text's start."""
    row = x.first + x.row
    base = x.before[x.row]
    ids, marks = batch.column("_id").to_numpy(), batch.column("_mark").to_numpy()
    return pa.RecordBatch.from_pydict({"key": key.view(np.int64), "_id": ids[row], "_mark": marks[row], "start": (x.start - base).astype(np.int32), "end": (x.end - base).astype(np.int32)})


def held_by(key: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """One key for a key and who holds it."""
    return mix(key.view(np.uint64) ^ mix(holder.view(np.uint64)))


def first_holder_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield held_by(batch.column("key").to_numpy(), batch.column("first").to_numpy())


def _runs(x: Items, flagged: np.ndarray, length: int) -> tuple[Items, np.ndarray]:
    """Runs of neighbouring flagged items, of about ``length``, cut where their content says so; and each flagged item's run."""
    place = np.flatnonzero(flagged)
    x = x.where(flagged)
    if not len(place):
        return x, place
    cut = np.ones(len(place), bool)
    cut[1:] = (np.diff(place) != 1) | (x.row[1:] != x.row[:-1]) | (x.key[1:] % np.uint64(length) == 0)
    at = np.flatnonzero(cut)
    start, end = x.start[at], x.end[np.r_[at[1:], len(place)] - 1]
    return x._replace(row=x.row[at], start=start, end=end, key=x.hashes.of(start, end)), np.cumsum(cut) - 1


class OpenItems:
    """Settles runs of repeated items, then gives the items that are still open."""

    def __init__(self, rows: DataFrame, items_of: ItemsOf, work: Scratch, expected: int, run_length: int):
        every = sketches.count(rows, lambda batch: (x.key for x in items_of(batch)), expected)

        def runs(batches):
            for batch in batches:
                for x in items_of(batch):
                    run, _ = _runs(x, every.may_hold(x.key), run_length)
                    yield span_rows(batch, run, run.key)

        found = work.write(rows.mapInArrow(runs, SPANS), "runs")
        firsts = work.write(first_holders(found), "first-runs")
        self.settled = work.write(held_earlier(found, firsts), "settled")
        work.drop("runs")
        # An open run is one in the document that has it first.
        open_runs = sketches.count(firsts, first_holder_keys, firsts.count(), least=1)
        work.drop("first-runs")

        def still_open(batch: pa.RecordBatch) -> Iterator[Items]:
            ids = batch.column("_id").to_numpy()
            for x in items_of(batch):
                flagged = every.may_hold(x.key)
                run, owner = _runs(x, flagged, run_length)
                keep = open_runs.may_hold(held_by(run.key, ids[run.first + run.row]))
                yield x.where(flagged).where(keep[owner])

        again = sketches.count(rows, lambda batch: (x.key for x in still_open(batch)), expected // 8)

        def repeated(batch: pa.RecordBatch) -> Iterator[Items]:
            for x in still_open(batch):
                yield x.where(again.may_hold(x.key))

        #: The items of a batch that may be repeated among the open ones.
        self.of = repeated
        self.sketches = (every, open_runs, again)

    def close(self) -> None:
        for sketch in self.sketches:
            sketch.destroy()


def first_holders(found: DataFrame) -> DataFrame:
    """For each ``key`` the smallest ``_id`` that holds it; summed in each task before the shuffle."""
    return found.groupBy("key").agg(F.min("_id").alias("first"))


def held_earlier(found: DataFrame, firsts: DataFrame) -> DataFrame:
    """The spans whose key a document with a smaller id holds."""
    return found.join(firsts, "key").where(F.col("_id") > F.col("first")).select("_id", "_mark", "start", "end")


def spans_by_row(removed: DataFrame) -> DataFrame:
    """All removed spans of a row in two lists, ``_starts`` and ``_ends``; as long as its text at most."""
    return removed.groupBy("_id", "_mark").agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a span."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth[:n]) > 0


def row_spans(batch: pa.RecordBatch, first: int, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of the rows from ``first`` on, counted from the slice's first value."""
    out = []
    for name in ("_starts", "_ends"):
        lists = batch.column(name).slice(first, len(before) - 1)
        lengths = np.array(lists.value_lengths().fill_null(0), np.int64)
        out.append(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(before[:-1], lengths))
    return out[0], out[1]
