"""Removal of byte strings that an earlier document already holds, by sorting suffixes.

Sorting every suffix of a corpus would shuffle each text fifty times over. Two
steps leave few suffixes to sort:

* **Anchors.** Neighbouring strings that contain the same anchor travel as one
  context, about 60 bytes (see ``repeats``). Contexts whose anchor occurs once
  are left out by a sketch that never undercounts.
* **Whole runs and contexts first.** In copies nearly all of them are equal as
  a whole; their hashes settle them without any text.

What remains are different contexts around one anchor. Their suffixes are
sorted deep-shallow: a multikey sort orders them to a shallow depth, eight
bytes at a time, and blind tries order the groups that still share a prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm import sketches
from starmart.llm.arrays import RunHashes, byte_codes, row_of, text_slices, window_starts
from starmart.llm.repeats import SPANS, Items, OpenItems, anchored, covered, first_holder_keys, first_holders, held_by, row_spans, span_rows, text_bytes
from starmart.llm.tables import Scratch, texts_of, with_columns, with_row_key

#: Bytes that the multikey sort looks at; longer common prefixes go to blind tries.
SHALLOW = 16
#: Contexts sorted together; an anchor with more goes by the hashes of its strings instead.
SORTED_TOGETHER = 50_000


def _contexts(width: int):
    def items(batch: pa.RecordBatch) -> Iterator[Items]:
        for first, offsets, data in text_slices(texts_of(batch)):
            yield anchored(first, offsets, data, RunHashes(byte_codes()[data]), width)

    return items


def _context_keys(x: Items) -> np.ndarray:
    """The hash of each context, which also tells its anchor: equal contexts have equal ones."""
    return x.hashes.of(x.start, x.end)


def _anchors(x: Items) -> pa.Array:
    """32 bits of each context's anchor; they only tell which contexts are sorted together."""
    return pa.array((x.key >> np.uint64(32)).astype(np.uint32).view(np.int32))


class BlindTrie:
    """Groups equal strings of one length and keeps the groups in order.

    A node knows only at which byte its strings first differ. To add a string,
    follow its bytes to any leaf without looking at what lies between, compare
    once, and branch where the two differ.
    """

    def __init__(self, text: bytes, member: int):
        self.root: list = [None, text, [member]]

    def add(self, text: bytes, member: int) -> None:
        node = self.root
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[1] == text:
            node[2].append(member)
            return
        other = node[1]
        differ = len(text) - ((int.from_bytes(text) ^ int.from_bytes(other)).bit_length() + 7) // 8
        node = self.root
        while node[0] is not None and node[0] < differ:
            node = node[1][text[node[0]]]
        leaf = [None, text, [member]]
        if node[0] == differ:
            node[1][text[differ]] = leaf
        else:
            node[:] = [differ, {other[differ]: list(node), text[differ]: leaf}, None]

    def groups(self) -> Iterator[list[int]]:
        """Members of equal strings, in the strings' order."""
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            if node[0] is None:
                yield node[2]
            else:
                open_nodes += [node[1][k] for k in sorted(node[1], reverse=True)]


def _word(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as a number that sorts as they do."""
    every = np.ndarray(max(0, len(text) - 7), ">u8", text, strides=(1,))
    return every[at].astype(np.uint64)


def _sort_pairs(text: np.ndarray, at: np.ndarray, order: np.ndarray, lo: np.ndarray, depth: int) -> None:
    """Groups of two different strings need no trie: one comparison orders them, in place."""
    one, two = order[lo], order[lo + 1]
    swap, told = np.zeros(len(lo), bool), np.zeros(len(lo), bool)
    for i in range(SHALLOW, depth, 8):
        a, b = (_word(text, at[x] + min(i, depth - 8)) for x in (one, two))
        swap |= ~told & (b < a)
        told |= a != b
    order[lo[swap]], order[lo[swap] + 1] = two[swap], one[swap]


def sorted_suffixes(text: np.ndarray, at: np.ndarray, within: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by ``within`` and then their first ``depth`` (8 or more) bytes.

    Returns the order and, for each place in it, whether a new string begins there.
    """
    shallow = [_word(text, at + min(i, depth - 8)) for i in range(0, min(SHALLOW, depth), 8)]
    order = np.lexsort((*shallow[::-1], within))
    new = np.ones(len(at), bool)
    new[1:] = np.logical_or.reduce([x[order][1:] != x[order][:-1] for x in (within, *shallow)])
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    differs = np.zeros(len(at), bool)
    for i in range(SHALLOW, depth, 8):
        differs |= _word(text, at[order] + min(i, depth - 8)) != _word(text, at[head] + min(i, depth - 8))
    group = np.cumsum(new) - 1
    bounds = np.r_[np.flatnonzero(new), len(at)]
    unsorted = np.unique(group[differs])
    of_two = np.diff(bounds)[unsorted] == 2
    _sort_pairs(text, at, order, bounds[unsorted[of_two]], depth)
    new[bounds[unsorted[of_two]] + 1] = True
    raw = text.tobytes()
    for g in unsorted[~of_two].tolist():
        lo, hi = int(bounds[g]), int(bounds[g + 1])
        members = order[lo:hi].tolist()
        trie = None
        for m in members:
            s = raw[at[m] + SHALLOW : at[m] + depth]
            if trie is None:
                trie = BlindTrie(s, m)
            else:
                trie.add(s, m)
        for same in trie.groups():
            order[lo : lo + len(same)] = same
            new[lo] = True
            lo += len(same)
            if lo < hi:
                new[lo] = True
    return order, new


def _earlier_spans(anchors: np.ndarray, keys: np.ndarray, firsts: np.ndarray, contexts: list[bytes], width: int) -> pa.RecordBatch:
    """Where each context holds strings that another context around its anchor has from an earlier document."""
    size = np.array([len(x) for x in contexts], np.int64)
    begin = np.cumsum(size) - size
    n = size - width + 1
    owner = np.repeat(np.arange(len(size)), n)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    order, new = sorted_suffixes(np.frombuffer(b"".join(contexts), np.uint8), begin[owner] + offset, anchors[owner], width)
    lowest = np.minimum.reduceat(firsts[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    holder = np.empty(len(owner), np.int64)
    holder[order] = lowest
    keep = holder < firsts[owner]
    owner, offset, holder = owner[keep], offset[keep], holder[keep]
    go_on = (owner[1:] == owner[:-1]) & (holder[1:] == holder[:-1]) & (offset[1:] == offset[:-1] + 1)
    at = np.flatnonzero(np.r_[True, ~go_on]) if len(owner) else np.zeros(0, np.int64)
    last = np.r_[at[1:], len(owner)][: len(at)] - 1
    return pa.RecordBatch.from_pydict({"key": keys[owner[at]], "first": holder[at], "from": offset[at].astype(np.int32), "to": (offset[last] + width).astype(np.int32)})


def _sort_contexts(width: int):
    """Sort the suffixes of the contexts around each anchor; rows come in the order of their anchors."""

    def run(batches):
        anchors, keys, firsts, contexts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in batches:
            anchors = np.r_[anchors, batch.column("anchor").to_numpy()]
            keys = np.r_[keys, batch.column("key").to_numpy()]
            firsts = np.r_[firsts, batch.column("first").to_numpy()]
            contexts += batch.column("context").to_pylist()
            if len(keys) >= SORTED_TOGETHER:
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield _earlier_spans(anchors[:whole], keys[:whole], firsts[:whole], contexts[:whole], width)
                    anchors, keys, firsts, contexts = anchors[whole:], keys[whole:], firsts[whole:], contexts[whole:]
        if len(keys):
            yield _earlier_spans(anchors, keys, firsts, contexts, width)

    return run


def _strings(width: int):
    """Every string of each context by its hash: the way for anchors with too many contexts to sort together."""

    def run(batches):
        for batch in batches:
            context, keys, firsts = batch.column("context"), batch.column("key").to_numpy(), batch.column("first").to_numpy()
            offsets = np.r_[0, np.cumsum([len(x) for x in context.to_pylist()])].astype(np.int64)
            data = np.frombuffer(b"".join(context.to_pylist()), np.uint8)
            at = window_starts(offsets, width)
            row = row_of(offsets)[at]
            yield pa.RecordBatch.from_pydict({"key": RunHashes(byte_codes()[data]).windows(width)[at].view(np.int64), "_id": firsts[row], "context_key": keys[row], "from": (at - offsets[row]).astype(np.int32)})

    return run


def _cut(with_text: bool):
    def run(batches):
        for batch in batches:
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
            kept_texts = []
            for first, offsets, data in text_slices(texts_of(batch)):
                gone = covered(*row_spans(batch, first, offsets), len(data))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                cut = offsets[1:-1][offsets[1:-1] < len(data)]
                opens[cut] = gone[cut]
                out["n_bytes"] += np.diff(offsets).tolist()
                for name, flags in (("n_removed", gone), ("n_spans", opens)):
                    out[name] += np.diff(np.r_[0, np.cumsum(flags)][offsets]).tolist()
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    kept = data[a:b][~gone[a:b]].tobytes()
                    out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                    if with_text:
                        kept_texts.append(kept.decode(errors="ignore"))
            new = {k: pa.array(v, pa.string() if k == "kept_sha256" else pa.int64()) for k, v in out.items()}
            if with_text:
                new["text"] = pa.array(kept_texts, pa.string())
            yield with_columns(batch, new, ("_id", "_mark", "_starts", "_ends"))

    return run


def drop_repeated_strings(docs: DataFrame, width: int = 50, with_text: bool = True) -> DataFrame:
    """Remove each byte covered by a string of ``width`` (16 or more) bytes that also starts in a document with a smaller id.

    Texts are taken as UTF-8. Strings are judged on the input, not on what is
    left; they never cross documents. All rows and columns of ``docs`` stay;
    added are ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256``, and columns of these names are replaced. ``text``
    becomes what is kept if ``with_text`` (a character cut in two goes), else
    it is left as it was. A NULL text is an empty one; a document without an
    id counts as the last one; repeated rows get equal results.

    Whole contexts are compared by 64-bit hashes, so among n different ones
    about n * n / 2**65 pairs are taken for equal.
    """
    keyed = with_row_key(docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256"))
    slim = keyed.select("_id", "_mark", "text")
    work = Scratch(docs.sparkSession, "suffix-dedup")
    open_contexts = OpenItems(slim, _contexts(width), work, text_bytes(slim) // 12, 8)
    contexts_of = open_contexts.of

    def spans_of(batches):
        for batch in batches:
            for x in contexts_of(batch):
                yield with_columns(span_rows(batch, x, _context_keys(x)), {"anchor": _anchors(x)})

    found = work.write(slim.mapInArrow(spans_of, f"{SPANS}, anchor int"), "contexts")
    firsts = work.write(found.groupBy("key").agg(F.min("_id").alias("first"), F.max("_id").alias("last"), F.min("anchor").alias("anchor")), "firsts")

    around = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = work.write(firsts.join(around, "anchor"), "shared")
    named = sketches.count(shared, first_holder_keys, shared.count(), least=1)

    def texts_of_contexts(batches):
        """The bytes of shared contexts, from the document that has them first."""
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            for x in contexts_of(batch):
                pair = held_by(_context_keys(x), ids[x.first + x.row])
                _, once = np.unique(pair, return_index=True)  # a text may repeat a context any number of times
                x = x.where(once[named.may_hold(pair[once])])
                texts = [x.values[a:b].tobytes() for a, b in zip(x.start.tolist(), x.end.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"key": _context_keys(x).view(np.int64), "first": ids[x.first + x.row], "context": pa.array(texts, pa.binary()), "anchor": _anchors(x)})

    contexts = work.write(slim.mapInArrow(texts_of_contexts, "key long, first long, context binary, anchor int"), "texts")
    named.destroy()
    open_contexts.close()
    many = shared.where(F.col("n") > SORTED_TOGETHER).select("anchor").distinct()
    few = contexts.join(many, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor").select("anchor", "key", "first", "context")
    spans = few.mapInArrow(_sort_contexts(width), "key long, first long, `from` int, `to` int")
    strings = contexts.join(many, "anchor", "left_semi").select("key", "first", "context").mapInArrow(_strings(width), "key long, _id long, context_key long, `from` int")
    more = strings.join(work.write(first_holders(strings), "first-strings"), "key").where(F.col("_id") > F.col("first")).select(F.col("context_key").alias("key"), "first", "from", (F.col("from") + width).alias("to"))

    # One row for each context with all that earlier documents hold of it, so a common one doesn't multiply.
    own = firsts.where("last > first").select("key", "first", F.lit(0).alias("from"), F.lit(None).cast("int").alias("to"))
    # It is written first: a join can split a common context's rows only if no aggregate shares its stage.
    by_context = own.unionByName(spans).unionByName(more).groupBy("key").agg(F.collect_set(F.struct("first", "from", "to")).alias("held"))
    earlier = work.write(by_context, "earlier")
    for name in ("firsts", "shared", "texts", "first-strings"):
        work.drop(name)
    held = F.filter("held", lambda x: x["first"] < F.col("_id"))
    removed = (
        found.join(earlier, "key")
        .withColumn("held", held)
        .where(F.size("held") > 0)
        .select("_id", "_mark", F.transform("held", lambda x: F.struct((F.col("start") + x["from"]).alias("start"), F.coalesce(F.col("start") + x["to"], F.col("end")).alias("end"))).alias("spans"))
    )
    settled = open_contexts.settled.select("_id", "_mark", F.array(F.struct("start", "end")).alias("spans"))
    by_row = removed.unionByName(settled).groupBy("_id", "_mark").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = work.write(by_row.select("_id", "_mark", F.col("spans.start").alias("_starts"), F.col("spans.end").alias("_ends")), "removed")
    for name in ("contexts", "earlier", "settled"):
        work.drop(name)
    new = [T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([*keyed.drop("_id", "_mark").schema, *new, T.StructField("kept_sha256", T.StringType())])
    return keyed.join(spans, ["_id", "_mark"], "left").select(*keyed.columns, "_starts", "_ends").mapInArrow(_cut(with_text), schema)
