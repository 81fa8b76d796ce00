"""Nearest vectors and licence places against brute force."""

import math
import random
import re

import pytest

from starmart.llm import vector_search
from starmart.llm.license_scan import BASE_PHRASES, LICENCE_WORDS, scan_licenses, templates
from starmart.llm.vector_search import nearest_vectors


def brute_force(rows, k, every):
    ints = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in ints:
        if q % every == 0 and a:
            best = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in ints if i != q and len(a) == len(b))[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize(("n", "block"), [(300, 1024), (300, 4), (8, 1024), (0, 1024)])
def test_nearest_match_brute_force(spark, monkeypatch, n, block):
    monkeypatch.setattr(vector_search, "BLOCK", block)
    pick = random.Random(n)
    rows = [(i, [pick.choice([0.5, -0.25, pick.uniform(-1, 1)]) for _ in range(4)], i) for i in range(n)]
    if n:
        rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5], 1) for i in range(30)]
        rows += [(2000, None, 1), (2001, [1.0, None, 1.0, 1.0], 1), (2002, [math.nan] * 4, 1), (2003, [math.inf] * 4, 1), (None, [1.0] * 4, 1), (2005, [1.0] * 3, 1), (2006, [], 1)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"), 5, 20)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5, 20)


#: Made-up lines around licence phrases.
PARTS = ["GNU General Public License", "gnu general public", "MIT License.", "(mit) license", "Apache", "license", "CC-BY-NC 4.0", "cc, by", "é", "by", "Eclipse Public License", "the", "mit_license", "\n"]


def test_places_match_brute_force(spark):
    pick = random.Random(2)
    texts = [pick.choice(["", " ", "."]).join([pick.choice(["", "- "]), *(pick.choice(PARTS) + " " for _ in range(pick.randrange(12)))]) for _ in range(200)]
    texts += [None, "", "...", "mit license", "word " * 3000 + "mit license"]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(p, label) for phrase, label in BASE_PHRASES.items() for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split()]
        starts = [p for p, _ in places]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0.999 or not r.labels)
    assert "epl" in {x for r in got.values() for x in r.labels.split(",")}
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


#: Made-up files around licence notices as they are found, with the labels they should get.
NOTICES = [
    ("Permission to use, copy, modify, and distribute this software", "isc"),
    ("// SPDX-License-Identifier: Apache-2.0", "apache"),
    ("# SPDX-License-Identifier: GPL-2.0-only", "gpl"),
    ("under the GNU General Public Licence", "gpl"),
    ("This software is provided 'as-is', without any express or implied warranty. In no event will the author be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:", "zlib"),
    ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary", "unlicense"),
    ("Redistribution and use of this software in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "bsd"),
    ("Permission is granted to anyone who asks. This software is provided to any purpose and the authors use it.", ""),
    ("The permission to use the public library is free; copy and modify nothing.", ""),
]


def test_notices_are_labelled(spark):
    rows = [(i, text) for i, (text, _) in enumerate(NOTICES)]
    rows += [(100 + i, "word of the file " * 30 + text + " and more of it" * 30) for i, (text, _) in enumerate(NOTICES)]
    rows += [(1000 + i, "the use of this and that") for i in range(50)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (_, label) in enumerate(NOTICES):
        assert (got[i].labels, got[100 + i].labels) == (label, label)
        assert got[i].score >= 0.75 or not label


def test_every_template_has_a_licence_word():
    for _, _, keys, *_ in templates():
        assert set(" ".join(keys).split()) & set(LICENCE_WORDS)
