"""Removal of word windows that an earlier document already holds.

A window is a run of ``width`` consecutive words of one document. Nearly all
windows of a corpus occur once, and grouping them all would shuffle many times
the text. So every task first counts its windows in a count-min sketch, by
their anchors (see ``repeats``). The merged sketch overestimates counts and
never underestimates them: a second pass groups exactly those windows that it
takes for repeated, and loses none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starmart.llm.arrays import RunHashes, byte_codes, not_space, row_of, text_slices, word_bounds
from starmart.llm.repeats import SPANS, Items, OpenItems, anchored, covered, first_holders, held_earlier, row_spans, span_rows, spans_by_row, text_bytes
from starmart.llm.tables import Scratch, texts_of, with_columns, with_row_key


def _windows(width: int):
    def items(batch: pa.RecordBatch) -> Iterator[Items]:
        for first, offsets, data in text_slices(texts_of(batch)):
            starts, ends, before = word_bounds(offsets, data, not_space())
            words = RunHashes(byte_codes()[data]).of(starts, ends)
            yield anchored(first, before, words, RunHashes(words), width)

    return items


def _cut(with_text: bool):
    """Drop the words in ``_starts`` to ``_ends``; a kept word keeps the white space behind it."""

    def run(batches):
        for batch in batches:
            n_words, n_removed, digests, kept_texts = [], [], [], []
            for first, offsets, data in text_slices(texts_of(batch)):
                starts, ends, before = word_bounds(offsets, data, not_space())
                gone = covered(*row_spans(batch, first, before), len(starts))
                n_words.append(np.diff(before))
                n_removed.append(np.diff(np.concatenate(([0], np.cumsum(gone)))[before]))
                row_end = offsets[1:][row_of(before)]
                joined = data.copy()
                behind = ends[ends < row_end]
                joined[behind] = 0x20
                single = covered(starts[~gone], np.minimum(ends + 1, row_end)[~gone], len(data))
                until = np.append(starts[1:], len(data))
                whole = covered(starts[~gone], np.minimum(until, row_end)[~gone], len(data)) if with_text else single
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    digests.append(hashlib.sha256(joined[a:b][single[a:b]].tobytes().rstrip(b" ")).hexdigest())
                    if with_text:
                        kept_texts.append(data[a:b][whole[a:b]].tobytes().decode())
            new = {"n_words": np.concatenate(n_words or [[]]).astype(np.int64), "n_removed": np.concatenate(n_removed or [[]]).astype(np.int64), "kept_sha256": pa.array(digests, pa.string())}
            if with_text:
                new["text"] = pa.array(kept_texts, pa.string())
            yield with_columns(batch, {k: pa.array(v) for k, v in new.items()}, ("_id", "_mark", "_starts", "_ends"))

    return run


def drop_repeated_windows(docs: DataFrame, width: int = 50, with_text: bool = True) -> DataFrame:
    """Remove each word covered by a window whose words also stand in a document with a smaller id.

    Words are what white space separates. Windows are judged on the input,
    not on what is left, so the result does not depend on any order. All rows
    and columns of ``docs`` stay; added are ``n_words``, ``n_removed`` and
    ``kept_sha256`` (of the kept words, joined by one space), and columns of
    these names are replaced. ``text`` becomes what is kept if ``with_text``,
    else it is left as it was. A NULL or empty text has no words; a document
    without an id counts as the last one; repeated rows get equal results.

    Windows are compared by 64-bit hashes of their words: among n different
    windows about n * n / 2**65 pairs are taken for equal.
    """
    keyed = with_row_key(docs.drop("n_words", "n_removed", "kept_sha256"))
    slim = keyed.select("_id", "_mark", "text")
    work = Scratch(docs.sparkSession, "window-dedup")
    windows = OpenItems(slim, _windows(width), work, text_bytes(slim) // 64, 2)

    def rows_of(batches):
        for batch in batches:
            for x in windows_of(batch):
                n = x.end - x.start - width + 1
                at = np.repeat(x.start - np.cumsum(n) + n, n) + np.arange(n.sum())
                each = x._replace(row=np.repeat(x.row, n), start=at, end=at + width)
                yield span_rows(batch, each, x.hashes.of(at, at + width))

    windows_of = windows.of
    found = work.write(slim.mapInArrow(rows_of, SPANS), "windows")
    firsts = work.write(first_holders(found), "firsts")  # written, so that the join can split a common window's rows
    removed = held_earlier(found, firsts).unionByName(windows.settled)
    spans = work.write(spans_by_row(removed), "removed")
    for name in ("windows", "firsts", "settled"):
        work.drop(name)
    windows.close()
    new = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType())]
    schema = T.StructType([*keyed.drop("_id", "_mark").schema, *new])
    # with_columns puts a replaced text in its old place, as the schema has it
    return keyed.join(spans, ["_id", "_mark"], "left").select(*keyed.columns, "_starts", "_ends").mapInArrow(_cut(with_text), schema)
