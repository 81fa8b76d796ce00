"""Phrases and their scores against brute force; counters of phrases are exact and can be unpacked."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm.collocations import find_collocations
from starmart.llm.phrase_filters import PhraseKeys, blocks, merged

SCHEMA = "doc_id long, text string, lang string, word string, n int"


def made_up_documents(seed=5):
    """Made-up texts full of set phrases, with odd rows."""
    pick = random.Random(seed)
    sets = ["new York", "as soon as possible", "straße über", "of the", "of the house", "x\x0by"]
    rows = []
    for i in range(300):
        parts = [pick.choice(sets) if pick.random() < 0.4 else pick.choice("the of a house new soon é über".split()) for _ in range(pick.randrange(1, 40))]
        rows.append((i, "".join(p + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", "! "]) for p in parts), pick.choice(["en", "de", None, "und"]), "w", i))
    return rows + [(900, None, "en", None, 1), (901, "", "fr", None, 1), (902, " .,\n", None, None, 1), rows[0], rows[0]]


def expected(rows, least, longest, top, covered):
    words, phrases = {}, {}
    for _, text, lang, *_ in rows:
        f, n = phrases.setdefault(lang or "und", Counter()), words.setdefault(lang or "und", [0])
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[0] += len(w)
            f.update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = []
    for lang, f in phrases.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in good.items():
            inside = any(100 * b >= covered * a for q, b in good.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang][0], -score))
    return sorted(out)


@pytest.mark.parametrize(("most_broadcast", "longest"), [(1000, 4), (0, 4), (1000, 2)])
def test_collocations_match_brute_force(spark, most_broadcast, longest):
    rows = made_up_documents()
    want = expected(rows, 12, longest, 25, 80)
    assert len(want) > 30
    got = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), 12, longest, 25, 80, most_broadcast)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == want


def test_no_documents_have_no_collocations(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert find_collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect() == []


@pytest.mark.parametrize("bits", [16, 18, 22, 32])
@pytest.mark.parametrize("words", [2, 3, 4])
def test_filters_count_exactly_and_keep_the_phrase(words, bits):
    coder, rng = PhraseKeys(words, bits), np.random.default_rng(bits)
    ids = rng.integers((1 << bits) - 9, 1 << bits, (2, 5000, words), np.uint64)
    ids[0, :, 0] = rng.integers(1, 3, 5000)
    want, parts = Counter(map(tuple, ids.reshape(-1, words).tolist())), {}
    for shard in ids:
        for batch in blocks(coder, *coder.keys(list(shard.T)), 5):
            for row in batch.to_pylist():
                parts.setdefault(row["part"], []).append((row["n"], row["remainders"], row["more"], row["counts"]))
    got = Counter()
    for same in parts.values():
        top, rest, counts = merged(same)
        for phrase, n in zip(np.stack(coder.ids(top, rest), axis=1).tolist(), counts.tolist(), strict=True):
            assert tuple(phrase) not in got
            got[tuple(phrase)] = n
    assert got == want
