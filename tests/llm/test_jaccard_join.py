"""Near-duplicate groups against brute force over all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.jaccard_join import _apart, _bit_sketches, _block_keys, _Bucketed, _counted, _halved, _long_sketch, near_duplicate_groups, size_bands

SCHEMA = "doc_id long, text string, key string, n int"


def shingles(text, words):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()


def linked(a, b, percent):
    return bool(a) and bool(b) and 100 * len(a & b) >= percent * len(a | b)


def made_up_documents(seed):
    """Made-up texts: copies with few and many changes, chains of changes, short and odd ones."""
    pick = random.Random(seed)
    texts = []
    for size in (3, 12, 40, 40, 150, 400):
        base = [f"w{pick.randrange(60)}" for _ in range(size)]
        for _ in range(12):
            if pick.random() < 0.5:
                base = list(base)  # the next copies start from this one
            copy = list(base)
            for _ in range(pick.randrange(0, 2 + size // 25)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(99)}"
            base = copy if pick.random() < 0.4 else base
            texts.append(" ".join(copy))
    texts += [texts[5].upper(), texts[5] + "\n", "", None, " \t", "one", "One", "one two", "a " * 500, "a " * 600]
    rows = [(i, t, "k", i) for i, t in enumerate(texts)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize(("words", "percent", "seed"), [(4, 85, 1), (5, 80, 2), (2, 60, 3)])
def test_groups_match_brute_force(spark, words, percent, seed):
    rows = made_up_documents(seed)
    sets = {i: shingles(t, words) for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if root[a] != root[b] and linked(sets[a], sets[b], percent):
                    root[a] = root[b] = min(root[a], root[b])
    for _ in sets:
        root = {i: root[r] for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert 10 < len(set(root.values())) < len(root) - 10


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_linked_sets_share_a_block(percent):
    """No pair at the bound misses all buckets, whatever shingles differ."""
    pick = np.random.default_rng(percent)
    for _ in range(1500):
        a = pick.integers(1, 1 << 63, pick.integers(1, 200)).astype(np.uint64)
        common = -(-percent * len(a) // 100)
        b = np.r_[a[:common], pick.integers(1, 1 << 63, max(0, common * 100 // percent - len(a))).astype(np.uint64)]
        if 100 * common < percent * (len(a) + len(b) - common):
            continue
        keys = [set(np.r_[_block_keys(np.array([len(x)]), x, percent, 0)[1], _block_keys(np.array([len(x)]), x, percent, 1)[1]].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]
    low, _, _ = size_bands(percent, 5000)
    assert all(-(-percent * high // 100) >= before for before, high in zip(low, low[1:], strict=False))


def test_sketches_differ_by_no_more_than_the_sets():
    pick = np.random.default_rng(4)
    for n in (1, 30, 900, 5000):
        both, one, other = (pick.integers(1, 1 << 63, m).astype(np.uint64) for m in (n, n // 8, n // 5))
        a, b = np.r_[both, one], np.r_[both, other]
        for cells in (128, 1024):
            x, y = (_counted(np.array([len(s)]), s, cells)[0] for s in (a, b))
            assert (n > 100) <= _apart(x, y) <= len(one) + len(other)
            assert (_halved(x) == _counted(np.array([len(a)]), a, cells // 2)[0]).all()
    strangers = [_counted(np.array([1500]), pick.integers(1, 1 << 63, 1500).astype(np.uint64), 256)[0] for _ in range(2)]
    assert 180 * _apart(*strangers) > 20 * 3000


def test_groups_of_odd_tables(spark):
    rows = [(1, "a b c d e f", "k", 1), (2, "a b c d e f", None, 1), (2, "a b c d e f", None, 1), (None, "a b c d e f", "k", 1), (3, None, "k", 1)]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [(0, 2, None), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_propose_no_pair_that_counts_rule_out():
    """Sets of some thousand shingles look alike in the short sketch; their counts tell them apart."""
    pick = np.random.default_rng(8)
    sets = [pick.integers(1, 1 << 63, 3000 + 200 * i).astype(np.uint64) for i in range(6)]
    sets.append(np.r_[sets[0][:2900], sets[1][:100]])
    n = len(sets)
    columns = {"key": [7] * n, "_id": range(n), "n": [len(s) for s in sets], "root": range(n), "sketch": [_bit_sketches(np.array([len(s)]), s)[0].tobytes() for s in sets], "counts": [_long_sketch(s, 80) for s in sets]}
    rows = _Bucketed([pa.RecordBatch.from_pydict({k: pa.array(list(v)) for k, v in columns.items()})], 80)
    assert rows.near(1, np.array([2])).all()
    assert [x.tolist() for x in rows.unconnected()] == [[0], [n - 1]]
