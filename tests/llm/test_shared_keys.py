"""Keys that several rows share, against a plain count."""

from collections import Counter

import numpy as np

from starmart.llm import shared_keys as module
from starmart.llm.shared_keys import KEY_BITS, shared_keys


def test_shared_keys_match_a_count(spark, monkeypatch):
    monkeypatch.setattr(module, "_HELD", 50)  # the functions that tasks run take it along
    rng = np.random.default_rng(2)
    often = rng.integers(-(1 << 63), 1 << 63, 40)
    rows = [(i, [int(x) for x in [*rng.choice(often, 3), *rng.integers(-(1 << 63), 1 << 63, i % 90)]]) for i in range(200)] + [(900, []), (901, [5, 5])]
    high = [(row, (key & (1 << 64) - 1) >> 64 - KEY_BITS) for row, keys in rows for key in keys]
    seen = Counter(key for _, key in high)
    want = sorted((key, row) for row, key in high if seen[key] > 1)
    for expected in (1, 1 << 40):
        got = shared_keys(spark.createDataFrame(rows, "row long, keys array<long>").repartition(3), expected)
        assert sorted((r.key, r.row) for r in got.collect()) == want
