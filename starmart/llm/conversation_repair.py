"""Repair of damaged conversations by the cheapest edits.

A conversation is sound if its roles read: a system turn or none, then pairs of
user and assistant. Each turn is a symbol, its role and its worst fault. What a
symbol costs from one point of that pattern to another is a small min-plus
matrix. Equal neighbouring symbols make a run, which advances through the
matrix's cached binary powers, from the last run to the first. The costs ahead
then tell each turn's edit, from the first to the last; runs unroll by halves,
and equal halves are unrolled once.

Texts take no part in this. Only a symbol for each turn is gathered for a
conversation, less than the list of edits that it returns. Repaired turns
are then read in order, one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import Scratch

SYSTEM, USER, ASSISTANT, OTHER = range(4)
#: A symbol is twice the role, one more if the text is cut off; this one stands for turns that must go.
GONE = 8
# Points of the pattern: at its start, after a system, a user and an assistant turn.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
_NEVER = 1 << 60
_FIRST_TURN = -(1 << 63)
_BATCH = 10_000

Costs = tuple[int, int, int, int]
Matrix = tuple[Costs, Costs, Costs, Costs]

#: Where a user or assistant turn leads from each point; only one of the two fits anywhere.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: Insertions that lead from each point to the end of a pair or to nothing at all.
TO_END: Costs = (0, 2 * INSERT, INSERT, 0)


def _kept(symbol: int, point: int) -> int | None:
    """Where a turn leads that keeps its role, if it may."""
    role = symbol // 2
    if role == SYSTEM:
        return AFTER_SYSTEM if point == START else None
    fits = {USER: AFTER_USER, ASSISTANT: AFTER_ASSISTANT}.get(role)
    return fits if fits == NEXT[point] else None


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in range(4)) for j in range(4)) for i in range(4))


@lru_cache(maxsize=1024)
def power(symbol: int, exponent: int) -> Matrix:
    """Least cost from point to point over ``2 ** exponent`` turns of one symbol, insertions before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _times(half, half)
    inserted = [[0 if i == j else _NEVER for j in range(4)] for i in range(4)]
    for i in range(4):
        inserted[i][NEXT[i]] = INSERT
        twice = NEXT[NEXT[i]]
        inserted[i][twice] = min(inserted[i][twice], 2 * INSERT)
    turn = [[DELETE if i == j else _NEVER for j in range(4)] for i in range(4)]
    if symbol != GONE:
        for i in range(4):
            turn[i][NEXT[i]] = min(turn[i][NEXT[i]], REROLE + symbol % 2 * CUT_OFF)
            kept = _kept(symbol, i)
            if kept is not None:
                turn[i][kept] = min(turn[i][kept], symbol % 2 * CUT_OFF)
    return _times(inserted, turn)


@lru_cache(maxsize=1 << 16)
def advance(symbol: int, n: int, ahead: Costs) -> Costs:
    """Least cost from each point before ``n`` turns of one symbol, given the costs after them."""
    exponent = 0
    while n:
        if n & 1:
            step = power(symbol, exponent)
            ahead = tuple(min(step[i][j] + ahead[j] for j in range(4)) for i in range(4))
        n, exponent = n >> 1, exponent + 1
    return ahead


def _level(costs: Costs) -> Costs:
    """Costs less the lowest: choices depend on differences only."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=1 << 14)
def unroll(symbol: int, n: int, point: int, ahead: Costs) -> tuple[str, int]:
    """The first of the cheapest edit lists, in the order of letters, for ``n`` turns; and the point after them."""
    if n > 1:
        left, edits = n // 2, []
        for part, after in ((left, _level(advance(symbol, n - left, ahead))), (n - left, ahead)):
            letters, point = unroll(symbol, part, point, after)
            edits.append(letters)
        return "".join(edits), point
    here, letters = advance(symbol, 1, ahead), ""
    while True:
        cost = here[point]
        if DELETE + ahead[point] == cost:
            return letters + "D", point
        if INSERT + here[NEXT[point]] == cost:
            letters, point = letters + "I", NEXT[point]
            continue
        kept = _kept(symbol, point)
        if kept is not None and symbol % 2 * CUT_OFF + ahead[kept] == cost:
            return letters + "K", kept
        return letters + "R", NEXT[point]


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The cost and the list of edits of a conversation: Delete, Insert, Keep and Rerole by their first letters."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    ahead, total = [TO_END], 0
    for symbol, n in reversed(runs):
        costs = advance(symbol, n, ahead[-1])
        total += min(costs)
        ahead.append(_level(costs))
    total += ahead[-1][START]
    point, edits = START, []
    for (symbol, n), after in zip(runs, reversed(ahead[:-1]), strict=True):
        letters, point = unroll(symbol, n, point, after)
        edits.append(letters)
    return total, "".join(edits) + "I" * (TO_END[point] // INSERT)


_short = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _known_turns(turns: DataFrame) -> DataFrame:
    """Turns that belong to a conversation, with what orders them within it."""
    one = F.lit(" ")
    known = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", one).alias("role"), F.coalesce("text", one).alias("text"))
    return known.withColumns({"at": F.coalesce("turn", F.lit(_FIRST_TURN)), "digest": F.unhex(F.md5("text"))})


_ORDER = ["conv_id", "at", "role", "digest"]
_PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation. Turns come in order; of one that lies in several batches, symbols and sums are held."""
    last = None  # the row before a batch: conversation, at, role, digest
    open_id, symbols, sums, turns = None, [], np.zeros(5, np.int64), []

    def closed() -> dict:
        found = b"".join(symbols)
        cost, audit = (_short if len(found) <= 64 else cheapest_edits)(found)
        gaps = turns[-1] - turns[0] + 1 - int(sums[4]) if turns else 0
        return {"conv_id": open_id, "gaps": gaps, **dict(zip(("blank", "duplicate", "truncated", "illegal"), sums.tolist(), strict=False)), "cost": cost, "audit": audit}

    for batch in batches:
        if not len(batch):
            continue
        rows = batch.select(["conv_id", "at", "role", "digest"]).to_pydict()
        conv, at, role, digest = rows["conv_id"], batch.column("at").to_numpy(), rows["role"], rows["digest"]
        before = [last or (None,) * 4, *zip(conv[:-1], at[:-1].tolist(), role[:-1], digest[:-1], strict=True)]
        new = np.array([c != b[0] for c, b in zip(conv, before, strict=True)])
        copy = np.array([r == b[2] and d == b[3] for r, d, b in zip(role, digest, before, strict=True)]) & ~new
        copy &= at == np.array([b[1] if b[1] is not None else _FIRST_TURN for b in before])
        blank = batch.column("blank").to_numpy(zero_copy_only=False)
        duplicate = ~blank & (copy | batch.column("later").to_numpy(zero_copy_only=False))
        cut = ~blank & ~duplicate & batch.column("cut").to_numpy(zero_copy_only=False)
        pair = [(b[2] or "")[:1] + r[:1] for r, b in zip(role, before, strict=True)]
        illegal = ~new & ~np.isin(pair, ["su", "ua", "au"])
        numbered = at != _FIRST_TURN
        other_turn = numbered & (new | (at != np.array([b[1] if b[1] is not None else _FIRST_TURN for b in before])))
        kind = np.array([{"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(r[:1], OTHER) for r in role])
        symbol = np.where(blank | duplicate, GONE, 2 * kind + cut).astype(np.uint8)
        flags = np.stack([blank, duplicate, cut, illegal, other_turn], axis=1).astype(np.int64)
        starts = np.unique(np.r_[0, np.flatnonzero(new)])
        totals, ready = np.add.reduceat(flags, starts), []
        for i, (a, b) in enumerate(zip(starts.tolist(), [*starts[1:].tolist(), len(new)], strict=True)):
            if new[a]:
                if open_id is not None:
                    ready.append(closed())
                open_id, symbols, sums, turns = conv[a], [], np.zeros(5, np.int64), []
            symbols.append(symbol[a:b].tobytes())
            sums = sums + totals[i]
            own = at[a:b][numbered[a:b]]
            if len(own):
                turns = [turns[0] if turns else int(own[0]), int(own[-1])]
        last = (conv[-1], int(at[-1]), role[-1], digest[-1])
        if ready:
            yield pa.RecordBatch.from_pylist(ready)
    if open_id is not None:
        yield pa.RecordBatch.from_pylist([closed()])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that make it sound.

    Turns are read in the order of ``turn`` (NULL first; of one turn by role,
    then by a digest of the text). A turn is ``blank`` without a visible
    character, else ``duplicate`` if role and text occurred before, else
    ``truncated`` if its last visible character isn't one of ``.!?``. ``gaps``
    counts missing numbers between the lowest and highest turn, ``illegal``
    neighbours whose roles may not follow each other.

    Deleting a turn costs 3, another role 2, a new empty turn 2, and 1 more each
    truncated turn that stays. Blank and duplicate turns must go. ``audit`` lists the
    edits in order by their first letters (Keep, Rerole, Delete, Insert); of
    equally cheap lists, the first in the order of letters.

    A NULL role or text is one space. Turns without a conversation are left out,
    other columns ignored, and no turns give no rows.
    """
    known = _known_turns(turns)
    ends_well = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    slim = known.select(*_ORDER, (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), (~ends_well).alias("cut"))
    repeated = slim.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").drop("last")
    marked = slim.join(repeated, ["conv_id", "role", "digest"], "left").withColumn("later", F.coalesce(F.col("at") > F.col("first"), F.lit(False))).drop("first")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return marked.repartition("conv_id").sortWithinPartitions(*_ORDER).mapInArrow(_plans, f"conv_id {kind}, {_PLAN}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, role, text and edit of each repaired turn. A conversation's list of edits comes before its turns; so does a row without a turn here."""
    conv, edits, place, after = None, "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal place, after
        while edits[place : place + 1] == "I":
            after = "assistant" if after == "u" else "user"
            yield conv, after, "", "I"
            after, place = after[0], place + 1

    for batch in batches:
        for key, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is not None:
                conv, edits, place, after = key, audit, 0, ""
                yield conv, None, None, None
            else:
                edit, place = edits[place], place + 1
                if edit == "R":
                    role = "assistant" if after == "u" else "user"
                if edit != "D":
                    yield conv, role, text, edit
                    after = role[:1]
            yield from inserted()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, place = [], 0
    for conv, role, text, edit in _edited(batches):
        if role is None:
            place = 0
            continue
        held.append({"conv_id": conv, "place": place, "role": role, "text": text, "edit": edit})
        place += 1
        if len(held) == _BATCH:
            yield pa.RecordBatch.from_pylist(held)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ready, conv, digest, first = [], None, None, True
    for key, role, text, _ in _edited(batches):
        if role is None:
            if digest:
                ready.append({"conv_id": conv, "repaired_sha256": digest.hexdigest()})
            if len(ready) == _BATCH:
                yield pa.RecordBatch.from_pylist(ready)
                ready = []
            conv, digest, first = key, hashlib.sha256(), True
        else:
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
            first = False
    if digest:
        yield pa.RecordBatch.from_pylist([*ready, {"conv_id": conv, "repaired_sha256": digest.hexdigest()}])


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's list of edits, then its turns, in order."""
    rows = _known_turns(turns).select(*_ORDER, F.lit(None).cast("string").alias("audit"), "text", F.lit(1).alias("kind"))
    heads = plans.select("conv_id", "audit", F.lit(0).alias("kind"))
    both = heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "kind", "at", "role", "digest").select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each repaired conversation: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I)."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_plans(turns, plans).mapInArrow(_repaired, f"conv_id {kind}, place long, role string, text string, edit string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, its turns as ``role:text`` and joined by line feeds."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    return _with_plans(turns, plans).mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``plan_repairs`` with the digest of each repaired conversation."""
    plans = Scratch(turns.sparkSession, "conversations").write(plan_repairs(turns), "plans")
    return plans.join(repaired_digests(turns, plans), "conv_id")
