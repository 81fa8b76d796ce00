"""Quality rules, toxicity scores and the whole pipeline on small made-up tables."""

import math
import random
import re

import pytest

import corpus_pipeline
from starmart.llm import toxicity
from starmart.llm.quality_rules import judge_quality, measure, select_cutoffs, strata_alone, too_many_tail

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa é".split()


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_brute_force(spark):
    pick = random.Random(8)
    texts = [None, "", "\n\n", " a\n a\na\n", "a b c d e " * 4, "\x0b\x1c# *"]
    texts += ["".join(pick.choice(["a", "bé", "#c", "x y z v w"]) + pick.choice([" ", "\n", "  "]) for _ in range(pick.randrange(60))) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for r in measure(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected_counts(texts[r.doc_id])


def test_binomial_tail():
    assert too_many_tail(10, 10, 0.3) == pytest.approx(1)
    assert too_many_tail(20, 2, 0.1) == pytest.approx(sum(math.comb(20, i) * 0.1**i * 0.9 ** (20 - i) for i in range(3)))


def test_cutoffs_spare_good_documents(spark):
    """Bad documents are full of signs; in one stratum good ones are too, so no cutoff holds there."""
    pick = random.Random(9)

    def text(signs):
        return " ".join(pick.choice(WORDS) + str(pick.randrange(999)) + "#" * (pick.random() < signs) for _ in range(40))

    rows = [(i, text(0.7 if i % 4 == 0 or i % 2 else 0), "odd" if i % 2 else None) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(8000)] + [(1, None)], "doc_id long, quality int")
    rules = select_cutoffs(measure(docs), labels, "lang", limit=0.05).collect()
    assert {(r.stratum, r.rule) for r in rules} == {(None, "symbols")}
    got = judge_quality(docs, labels).groupBy("kept").count().collect()
    assert {r.kept: r["count"] for r in got} == {True: 6000, False: 2000}
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_few_labels_reject_bad_documents(spark):
    """Made-up documents; of each language a tenth is full of signs. Only "en" has enough labels for a test of its own."""
    pick = random.Random(10)
    rows, labels = [], []
    for lang, n, labelled in (("en", 600, True), ("es", 350, True), (None, 150, True), ("xx", 100, False)):
        for i in range(n):
            bad = i % 10 == 0
            words = [pick.choice(WORDS) + "#" * (bad and pick.random() < 0.6) for _ in range(pick.randrange(10, 80))]
            words = [w + str(pick.randrange(99)) for w in words]
            rows.append((len(rows), " ".join(words), lang, bad))
            if labelled:
                labels.append((len(rows) - 1, int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, bad boolean")
    got = judge_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).where("not base_failed").collect()
    for lang in ("en", "es", None, "xx"):
        of = [r for r in got if r.lang == lang]
        assert sum(r.kept for r in of if r.bad) <= 0.2 * sum(r.bad for r in of)
        assert sum(not r.kept for r in of if not r.bad) <= 0.01 * len(of)


def test_small_strata_are_pooled():
    assert strata_alone([2027, 498, 493, 312], 0, 0.01, 0.05) == 2
    assert strata_alone([5000, 4000], 0, 0.01, 0.05) == 2
    assert strata_alone([5000, 4000], 10, 0.01, 0.05) == 1
    assert strata_alone([310], 0, 0.01, 0.05) == 1
    assert strata_alone([], 100, 0.01, 0.05) == 0


def toxic_rows(n, seed):
    """Made-up documents; every fifth holds insults."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [pick.choice(WORDS) + str(pick.randrange(99)) for _ in range(pick.randrange(12, 80))]
        if i % 5 == 0:
            for _ in range(3):
                words.insert(pick.randrange(len(words)), pick.choice(["grobian", "you idiot", "flegel"]))
        rows.append((i, " ".join(words), "en", "src", 1))
    return rows


def test_toxicity_on_held_out_documents(spark):
    docs = spark.createDataFrame(toxic_rows(600, 1) + [(None, None, None, None, None), (9000, "", "", "", 0)], "doc_id long, text string, lang string, score string, n long")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.train(docs, labels).score(docs).withColumn("part", toxicity.part_of()).collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored if r.part == 2 and r.doc_id != 9000]
    assert len(right) > 100 and sum(right) > 0.97 * len(right)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int")).score(docs).first().score == 0


def test_one_row_of_each_group_of_copies_stays(spark, tmp_path):
    """Made-up rows with repeated and missing ids."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(3, a), (1, a), (1, a), (2, a + " end"), (None, a), (None, b), (None, b), (None, b + " end"), (5, c), (5, d)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (1, "a"), (5, "c"), (5, "d")]


def test_pipeline(spark, tmp_path):
    rows = toxic_rows(120, 2)
    rows += [(200, rows[1][1], "en", "src", 1), (201, "too short", "en", "src", 1), (202, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert kept <= {i for i in range(120) if i % 5} and len(kept) > 90
