"""SentencePiece encoding and decoding of documents, by a lattice of pieces.

The words that make up most of a corpus are encoded once, as tables: their
substrings of bounded length are joined to the piece table, the matches are
grouped by word into a lattice, and one fold over it gives the word's pieces.
The fold takes matches in the order of their scores and joins two neighbouring
pieces wherever a match spans exactly these; this is what a BPE model means by
its scores (a best path by summed scores would give other pieces). Documents
then look their words up. Rare words and runs of spaces would be costly to
shuffle; they go through the same lattice where they occur, many in step.
"""

from __future__ import annotations

import re
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import SLICE_BYTES, RunHashes, mix
from starmart.llm.tables import texts_of

#: Words that are looked up, the most frequent ones; the rest is encoded where it occurs.
LOOKED_UP = 1 << 17
#: Letters of a looked-up word at most: the places between them are the bits of one number.
LONGEST = 60
SPACE = "▁"
#: What no piece reaches beyond: a word with the spaces before it.
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Rare words that a task remembers.
REMEMBERED = 1 << 16
#: Matches of a word that can be folded in step with other words; longer ones are encoded on their own.
IN_STEP = 256
#: Rows encoded at once.
ROWS = 256


def _pieces(library: sentencepiece.SentencePieceProcessor) -> list[tuple[str, int, float]]:
    """Text, id and cost of each piece that stands for text."""
    usable = [i for i in range(library.get_piece_size()) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
    return [(library.id_to_piece(i), i, -library.get_score(i)) for i in usable]


class PieceLattice:
    """The lattice of a model for words that are no table: matches are found by hashes, and all words are folded in step."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = _pieces(library)
        self.longest = max(len(p) for p, *_ in pieces)
        self.table = {p: (cost, i) for p, i, cost in pieces}
        codes, before = self._codes([p for p, *_ in pieces])
        size = np.diff(before)
        hashes = np.zeros(len(pieces), np.uint64)
        for n in range(1, self.longest + 1):
            hashes[size == n] = RunHashes(codes).unmixed_windows(n)[before[:-1][size == n]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for _, i, _ in pieces], np.int32)[order]
        self.ranks = np.unique([c for *_, c in pieces], return_inverse=True)[1][order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in range(library.get_piece_size()) if library.is_byte(i)}
        self.unknown = library.unk_id()
        self.texts = [b""] * library.get_piece_size()
        for piece, i, _ in pieces:
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])

    @staticmethod
    def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit value for each character, and how many characters lie before each word."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        return mix(points.astype(np.uint64) + np.uint64(1)), np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]

    def _matches(self, runs: RunHashes, size: int, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces of ``size`` characters stand within a word, and their places in the table."""
        hashes = runs.unmixed_windows(size)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)] & (room[: len(hashes)] >= size))
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[place] == hashes[at]
        return at[same], place[same]

    def _fold(self, words: list[str]) -> list[list[int]]:
        codes, before = self._codes(words)
        runs, n = RunHashes(codes), len(codes)
        word = np.repeat(np.arange(len(words)), np.diff(before))
        room = before[word + 1] - np.arange(n)
        ids = np.full(n, -1, np.int32)
        known, place = self._matches(runs, 1, room)
        ids[known] = self.ids[place]
        found = [(*self._matches(runs, size, room), size) for size in range(2, self.longest + 1)]
        start, place = (np.concatenate(x) for x in list(zip(*found, strict=True))[:2])
        end = start + np.repeat([size for *_, size in found], [len(at) for at, *_ in found])
        # By word, cost and start; of pieces that cost the same, as runs of spaces do, the shorter one comes first.
        order = np.argsort((word[start] * len(self.ranks) + self.ranks[place]) * n + start, kind="stable")
        start, end, piece = start[order], end[order], self.ids[place[order]]

        # Where the piece that begins at a place ends; 0 where none begins.
        after = np.r_[np.arange(1, n + 1), 0]
        count = np.bincount(word[start], minlength=len(words))
        most = np.argsort(-count, kind="stable")
        first, count = (np.cumsum(count) - count)[most], count[most]
        for step, active in enumerate((len(words) - np.cumsum(np.bincount(count))).tolist()[:IN_STEP]):
            edge = first[:active] + step
            a, b = start[edge], end[edge]
            middle = after[a]
            joins = (middle > a) & (after[middle] == b)
            a = a[joins]
            after[a], after[middle[joins]], ids[a] = b[joins], 0, piece[edge[joins]]

        begins = np.flatnonzero(after)
        bounds = np.searchsorted(begins, before).tolist()
        out = ids[begins].tolist()
        result = [out[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for w in np.unique(word[begins[ids[begins] < 0]]).tolist():
            places = begins[bounds[w] : bounds[w + 1]] - before[w]
            result[w] = self._spelled(words[w], places.tolist(), result[w])
        for w in {*most[count > IN_STEP].tolist(), *(i for i, x in enumerate(words) if x.startswith(SPACE * 3))}:
            result[w] = self._queued(words[w])
        return result

    def _queued(self, word: str) -> list[int]:
        """One word by a queue of its joins: for very long ones, and for runs of spaces, whose pieces all cost the same."""
        n = len(word)
        after, before = [*range(1, n + 1), 0], [*range(-1, n)]
        pairs = [(self.table.get(word[a : a + 2]), a) for a in range(n - 1)]
        queue = [(found[0], a, a + 2, found[1]) for found, a in pairs if found]
        heapify(queue)
        names = [self.table.get(c, (0, -1))[1] for c in word]
        while queue:
            _, a, b, i = heappop(queue)
            middle = after[a]
            if middle <= a or after[middle] != b:
                continue
            after[a], after[middle], before[b], names[a] = b, 0, a, i
            for x, y in ((before[a], b), (a, after[b])):
                if 0 <= x < y and y - x <= self.longest and (joined := self.table.get(word[x:y])):
                    heappush(queue, (joined[0], x, y, joined[1]))
        places = [a for a in range(n) if after[a]]
        return self._spelled(word, places, [names[a] for a in places])

    def _spelled(self, word: str, places: list[int], ids: list[int]) -> list[int]:
        """Characters that no piece holds become their bytes or, without such pieces, one unknown piece a run."""
        out: list[int] = []
        for k, (at, i) in enumerate(zip(places, ids, strict=True)):
            if i >= 0:
                out.append(i)
            elif self.bytes:
                out += [self.bytes[b] for b in word[at].encode()]
            elif not k or ids[k - 1] >= 0:
                out.append(self.unknown)
        return out

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, which has its spaces written as ``SPACE``."""
        out, first, held = [], 0, 0
        for i, w in enumerate(words):
            held += len(w)
            if held >= SLICE_BYTES or i + 1 == len(words):
                out += self._fold(words[first : i + 1])
                first, held = i + 1, 0
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a document's ids; the space before its first word is not part of it."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")[1:]


@cache
def _lattice(model: bytes) -> PieceLattice:
    """One lattice in each Python worker."""
    return PieceLattice(model)


def encode_words(words: DataFrame, model: bytes) -> DataFrame:
    """``word`` and ``ids`` of each distinct word that consists of known characters; no word holds a space."""
    pieces = _pieces(sentencepiece.SentencePieceProcessor(model_proto=model))
    table = words.sparkSession.createDataFrame(pieces, "piece string, id int, cost double")
    longest = max(len(p) for p, *_ in pieces)

    unit = words.select("word", F.concat(F.lit(SPACE), "word").alias("unit")).withColumn("size", F.length("unit")).where(F.col("size") <= LONGEST)
    starts = unit.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("start") + longest, "size"))).alias("end"))
    matches = spans.withColumn("piece", F.expr("substring(unit, start + 1, end - start)")).join(F.broadcast(table), "piece")  # as many rows as the model has pieces
    lattice = matches.groupBy("word", "size").agg(F.array_sort(F.collect_list(F.struct("cost", "start", "end", "id"))).alias("edges"), F.count_if(F.col("end") - F.col("start") == 1).alias("letters"))
    # Bit i of the state is set while a piece begins or ends at place i.
    inner = "(state & (shiftleft(1L, e.end) - shiftleft(1L, e.start + 1)))"
    ends = "(shiftright(state, e.start) & shiftright(state, e.end) & 1L) = 1L"
    folded = lattice.where("letters = size").withColumn("state", F.expr(f"aggregate(edges, shiftleft(1L, size + 1) - 1L, (state, e) -> if({ends} and bit_count({inner}) = 1, state & ~{inner}, state))"))
    final = F.expr(f"filter(edges, e -> {ends} and {inner} = 0L)")
    return folded.select("word", F.transform(F.array_sort(F.transform(final, lambda e: F.struct(e["start"], e["id"]))), lambda e: e["id"]).alias("ids"))


def encode_documents(docs: DataFrame, model_file: str, looked_up: int = LOOKED_UP) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``restored`` of every row of ``docs``, as the library encodes whole texts.

    ``restored``: whether decoding the ids gives the text back. ``model_file``
    is a BPE model of the ``sentencepiece`` library without a normalizer, read by
    the driver. A NULL or empty text has no ids. Only distinct words are shuffled.
    """
    spark = docs.sparkSession
    model = Path(model_file).read_bytes()
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    counted = slim.select(F.explode(F.split("text", " ")).alias("word")).groupBy("word").count()
    frequent = counted.where((F.length("word") < LONGEST) & (F.col("word") != "")).orderBy(F.desc("count"), "word").limit(looked_up)
    known = spark.sparkContext.broadcast(({SPACE + r.word: r.ids for r in encode_words(frequent.select("word").repartition("word"), model).collect()}, model))

    def run(batches):
        words, proto = known.value
        lattice = _lattice(proto)
        rare: dict[str, list[int]] = {}
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                texts = texts_of(rows).to_pylist()
                units = [UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
                seen = set(chain.from_iterable(units))
                if len(rare) > REMEMBERED:
                    rare = {}
                new = [u for u in seen if u not in words and u not in rare]
                rare.update(zip(new, lattice.encode(new), strict=True))
                ids_of = {u: words.get(u) or rare[u] for u in seen}.__getitem__
                ids = [list(chain.from_iterable(map(ids_of, x))) for x in units]
                yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_tokens": pa.array([len(x) for x in ids], pa.int64()), "ids": pa.array(ids, pa.list_(pa.int32())), "restored": pa.array([lattice.decode(x) == t for x, t in zip(ids, texts, strict=True)], pa.bool_())})

    return slim.mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, restored boolean")
