"""Removal of repeated text against brute force over every window."""

import hashlib
import random
import re

import numpy as np
import pytest

from starmart.llm import suffix_dedup
from starmart.llm.arrays import RunHashes, byte_codes
from starmart.llm.repeats import Items
from starmart.llm.window_dedup import drop_repeated_windows

SCHEMA = "doc_id long, text string, key string, start int"


def made_up_documents(seed: int = 3) -> list[tuple]:
    """Made-up texts with shared passages, copies and odd rows."""
    pick = random.Random(seed)
    words = ["ä", "bb", "ccc", "d.", "é1", "the", "of", "x" * 30]
    passage = [pick.choice(words) for _ in range(70)]
    texts = []
    for i in range(40):
        own = [pick.choice(words) + str(pick.randrange(50)) for _ in range(pick.randrange(0, 120))]
        if i % 3 == 0:
            at, cut = pick.randrange(len(own) + 1), pick.randrange(0, 25)
            own[at:at] = passage[cut:]
        texts.append(pick.choice(["", " ", "\n"]) + "".join(w + pick.choice([" ", "\n", "  ", "\t"]) for w in own))
    texts += [texts[3], texts[6], None, "", "   ", "same " * 200, "same " * 160, "    " + texts[9]]
    rows = [(i, t, "k", i) for i, t in enumerate(texts)]
    pick.shuffle(rows)
    return rows


def expected_words(rows, width):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][p : p + width]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - width + 1):
            if first[tuple(w[p : p + width])] < i:
                gone.update(range(p, p + width))
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    return out


@pytest.mark.parametrize("width", [5, 50])
def test_windows_match_brute_force(spark, width):
    rows = made_up_documents()
    expected = expected_words(rows, width)
    assert sum(x[1] for x in expected.values()) > 100
    got = drop_repeated_windows(spark.createDataFrame(rows, SCHEMA), width)
    assert got.columns == ["doc_id", "text", "key", "start", "n_words", "n_removed", "kept_sha256"]
    for r in got.collect():
        assert (r.n_words, r.n_removed, r.kept_sha256) == expected[r.doc_id][:3]
        assert re.findall(r"[^\x20\x09-\x0D]+", r.text) == expected[r.doc_id][3].split(" ") * bool(expected[r.doc_id][3])


def test_windows_of_odd_tables(spark):
    text = "one two three four five six"
    rows = [(1, text, "a", 1), (2, text, "b", 2), (2, text, "b", 2), (None, text, "c", 3), (2, "other text here", None, None)]
    got = drop_repeated_windows(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 6, 6), (1, 6, 0), (2, 3, 0), (2, 6, 6), (2, 6, 6)]
    assert drop_repeated_windows(spark.createDataFrame([], SCHEMA), 3).count() == 0


def expected_bytes(rows, width):
    data = {i: (t or "").encode() for i, t, *_ in rows}
    first = {}
    for i in sorted(data):
        for p in range(len(data[i]) - width + 1):
            first.setdefault(data[i][p : p + width], i)
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - width + 1):
            if first[d[p : p + width]] < i:
                gone[p : p + width] = b"\x01" * width
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[i] = (len(d), sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize(("width", "together"), [(16, 50_000), (50, 50_000), (50, 3)])
def test_strings_match_brute_force(spark, monkeypatch, width, together):
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", together)
    rows = made_up_documents(5)
    expected = expected_bytes(rows, width)
    assert sum(x[1] for x in expected.values()) > 1000
    for r in suffix_dedup.drop_repeated_strings(spark.createDataFrame(rows, SCHEMA), width).collect():
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id]


def test_contexts_around_one_anchor_stay_apart():
    """Among 400,000 different ones, 32 bits would take some twenty pairs for equal."""
    n = 400_000
    data = np.frombuffer(b"".join(b"%08d" % i for i in range(n)), np.uint8)
    at = np.arange(n) * 8
    contexts = Items(0, np.r_[at, len(data)], np.arange(n), at, at + 8, np.full(n, 7, np.uint64), RunHashes(byte_codes()[data]), data)
    assert len(np.unique(suffix_dedup._context_keys(contexts))) == n


def test_strings_of_empty_table(spark):
    assert suffix_dedup.drop_repeated_strings(spark.createDataFrame([], SCHEMA), 16).count() == 0


def test_suffixes_sort_as_their_text():
    text = np.frombuffer(b"".join(random.Random(1).choice([b"a" * 20, b"b", b"ab", b"ba" * 9]) for _ in range(300)), np.uint8)
    at = np.arange(len(text) - 40)
    order, new = suffix_dedup.sorted_suffixes(text, at, np.zeros(len(at), np.int64), 40)
    strings = [text[i : i + 40].tobytes() for i in order]
    assert strings == sorted(strings)
    assert [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))] == new.tolist()


@pytest.mark.parametrize("drop", [drop_repeated_windows, suffix_dedup.drop_repeated_strings])
def test_columns_named_like_spans_stay(spark, drop):
    rows = [(i, "the same words " * 30, i, "kept") for i in range(3)]
    got = drop(spark.createDataFrame(rows, "doc_id long, text string, starts long, ends string")).collect()
    assert sorted((r.doc_id, r.starts, r.ends, r.n_removed > 0) for r in got) == [(0, 0, "kept", False), (1, 1, "kept", True), (2, 2, "kept", True)]
