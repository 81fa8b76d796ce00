"""Repair of conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby

import pytest

from starmart.llm.conversation_repair import GONE, advance, cheapest_edits, plan_repairs, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn int, role string, text string, audit string, at int"


def search(symbols):
    """The cheapest edits, then the first in the order of letters, by trying them all."""

    @cache
    def best(i, last, inserts):
        end = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        found = list(end)

        def then(cost, letter, i, last, inserts=0):
            rest = best(i, last, inserts)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))

        follows = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        if inserts < 3:
            then(2, "I", i, follows, inserts + 1)
        if i < len(symbols):
            then(3, "D", i + 1, last)
            if symbols[i] != GONE:
                role, cut = "sua?"[symbols[i] // 2], symbols[i] % 2
                if role == follows or role == "s" and last == "":
                    then(cut, "K", i + 1, role)
                then(2 + cut, "R", i + 1, follows)
        return min(found, default=None)

    return best(0, "", 0)


def test_edits_match_a_search():
    pick = random.Random(1)
    for _ in range(3000):
        symbols = bytes(pick.choice([0, 2, 2, 3, 4, 4, 5, 6, 8]) for _ in range(pick.randrange(9)))
        assert cheapest_edits(symbols) == search(symbols), list(symbols)


def test_long_runs_match_single_steps():
    for symbol in range(9):
        ahead = (0, 4, 2, 0)
        for n in range(1, 70):
            ahead = advance(symbol, 1, ahead)
            assert ahead == advance(symbol, n, (0, 4, 2, 0))
    cost, edits = cheapest_edits(bytes([2]) * 1_000_000)
    assert cost == 1_000_000 and edits.count("R") == 500_000 and len(edits) == 1_000_000


def expected(rows):
    out = {}
    known = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows if c is not None]
    order = sorted(known, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2].encode(), hashlib.md5(r[3].encode()).digest()))
    for conv, same in groupby(order, key=lambda r: r[0]):
        turns, seen, symbols = list(same), set(), []
        counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        for _, _, role, text in turns:
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            symbols.append(GONE if fault in ("blank", "duplicate") else 2 * ("sua".find(role[:1]) if role[:1] and role[:1] in "sua" else 3) + (fault == "truncated"))
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = {t for _, t, *_ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        cost, audit = search(tuple(symbols))
        repaired, left = [], iter(turns)
        for edit in audit:
            turn = next(left) if edit != "I" else (0, 0, "", "")
            if edit != "D":
                after = repaired[-1][0][:1] if repaired else ""
                repaired.append((turn[2] if edit == "K" else "assistant" if after == "u" else "user", turn[3]))
        digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
        out[conv] = (gaps, *counts.values(), illegal, cost, audit, digest), repaired
    return out


@pytest.mark.parametrize("batch", [10_000, 3])
def test_conversations_match_a_search(spark, batch):
    pick = random.Random(batch)
    texts = ["Hi.", "Hi.", "Why?", "so", "", " \n", None, "Well! ", "é.\n", "a\nb."]
    rows = [(c, pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]), pick.choice(texts), "x", 1) for c in range(60) for _ in range(pick.randrange(1, 8))]
    rows += [rows[0], rows[0], (None, 1, "user", "Hi.", None, None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
        want = expected(rows)
        got = repair_conversations(turns)
        assert got.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == {c: w[0] for c, w in want.items()}
        whole = {}
        for r in sorted(repaired_turns(turns, plan_repairs(turns)).collect()):
            assert r.place == len(whole.setdefault(r.conv_id, []))
            whole[r.conv_id].append((r.role, r.text))
        assert whole == {c: w[1] for c, w in want.items() if w[1]}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10_000)


def test_no_turns_give_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
