"""Quality rules whose cutoffs keep false rejections under control.

A rule rejects a document when one of its measures exceeds a cutoff. Cutoffs
are selected for each stratum on labelled documents that pass the base rules.
All rules are tightened together, step by step. A step is certified if the
documents labelled good that any rule rejects there are so few that, were the
true rate of false rejections above the limit, an exact binomial test would
show it. Steps are tested from the loosest on until one fails, which needs no
correction; only over strata is the error probability divided (Bonferroni).
Up to the last certified step each rule takes the cutoff that gains most: a
looser cutoff of one rule rejects no more than the step does.

A test needs some hundred good documents. Strata with fewer are tested as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrays import RunHashes, byte_codes, not_space, row_of, text_slices, window_starts, word_bounds
from starmart.llm.repeats import covered
from starmart.llm.tables import Scratch, texts_of, with_columns
from starmart.operators.joins import broadcast_if_small

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Documents for which this holds fail, whatever the cutoffs.
BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"

#: What a rule looks at, each from 0 up; more is worse. As the rules share the
#: cutoffs, each is scaled to stay under about 0.2 in ordinary prose.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 40",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "copied_lines": "n_dup_lines / greatest(n_words, 1) * 10",
    "shortness": "2 / greatest(n_words, 1)",
}
#: Cutoffs to try, the loosest first.
CUTOFFS = [round(0.9 * 0.82**i, 4) for i in range(24)]


def _repeated(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have a key found twice or more in their row, and which are not the first of theirs."""
    order = np.lexsort((keys, row))  # stable: equal items keep their order
    k, r = keys[order], row[order]
    same = np.zeros(len(k) + 1, bool)
    same[1:-1] = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    twice, later = np.zeros(len(k), bool), np.zeros(len(k), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def _measures(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    symbol = np.isin(np.arange(256), list(b"#*$%&|<>"))
    for _, offsets, data in text_slices(texts_of(batch)):
        inside = not_space()
        starts, ends, before = word_bounds(offsets, data, inside)
        hashes = RunHashes(byte_codes()[data])

        def per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(flags)][edges])

        no_break = np.ones(256, bool)
        no_break[0x0A] = False
        first, last, lines = word_bounds(offsets, data, no_break)
        line_row = row_of(lines)
        has_word = np.searchsorted(starts, last) > np.searchsorted(starts, first)
        _, copied = _repeated(hashes.of(first[has_word], last[has_word]), line_row[has_word])
        at = window_starts(before, window)
        twice, _ = _repeated(RunHashes(hashes.of(starts, ends)).windows(window)[at], row_of(before)[at])
        repeated = covered(at[twice], at[twice] + window, len(starts))
        yield (
            np.diff(before),
            per_row(inside[data] & ((data & 0xC0) != 0x80), offsets),
            per_row(symbol[data], offsets),
            np.bincount(line_row[has_word][copied], minlength=len(offsets) - 1),
            per_row(repeated, before),
        )


def measure(docs: DataFrame, window: int = 5) -> DataFrame:
    """``docs`` with the columns ``COUNTS`` (replaced if there), from whole texts; no shuffle."""
    rest = docs.drop(*COUNTS)
    schema = T.StructType([*rest.schema, *[T.StructField(name, T.LongType()) for name in COUNTS]])

    def run(batches):
        for batch in batches:
            parts = list(_measures(batch, window))
            yield with_columns(batch, {name: pa.array(np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]).astype(np.int64)) for i, name in enumerate(COUNTS)})

    return rest.mapInArrow(run, schema)


def too_many_tail(n: int, rejected: int, rate: float) -> float:
    """Probability of at most ``rejected`` rejections among ``n`` if each has probability ``rate``."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(rate) + (n - i) * math.log1p(-rate) for i in range(rejected + 1)]
    return min(1.0, math.fsum(map(math.exp, logs)))


def least_good(tests: int, limit: float, error: float) -> int:
    """How many good documents certify a step that rejects none of them, if ``tests`` share the error."""
    return math.ceil(math.log(error / tests) / math.log1p(-limit))


def strata_alone(sizes: list[int], others: int, limit: float, error: float) -> int:
    """How many of the largest strata are tested by themselves; all others are pooled.

    ``sizes``: good documents of each large stratum, in descending order;
    ``others``: those of all smaller ones. The smallest strata join the pool
    until the pool and each stratum outside it have enough.
    """
    alone = len(sizes)
    while alone:
        least = least_good(alone + (others > 0), limit, error)
        if sizes[alone - 1] >= least and (not others or others >= least):
            break
        alone -= 1
        others += sizes[alone]
    return alone


def _best_cutoffs(good: dict[str, np.ndarray], bad: dict[str, np.ndarray], limit: float, error: float) -> dict[str, float]:
    """Cutoffs of the rules that are of use, from the documents that each step is the first to reject."""
    n, rejected, steps = int(good["any"].sum()), np.cumsum(good["any"]), 0
    while steps < len(CUTOFFS) and rejected[steps] < limit * n and too_many_tail(n, int(rejected[steps]), limit) <= error:
        steps += 1
    best = {}
    for rule in RULES if steps else ():
        gain = np.cumsum(bad[rule] - 10 * good[rule])[:steps]
        if gain.max() > 0:
            best[rule] = CUTOFFS[int(gain.argmax())]  # the loosest of equals
    return best


def select_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, limit: float = 0.01, error: float = 0.05) -> DataFrame:
    """``stratum``, ``rule`` and ``cutoff`` of the rules that are certified and of use.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, NULL unknown).
    All rules of a stratum together reject at most ``limit`` of its good
    documents, with probability 1 - ``error`` for all strata at once; for
    pooled strata this holds for the pool. A stratum without good documents
    takes a rule only if all others have it, with the loosest of their cutoffs.
    """
    spark = measured.sparkSession
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    holdout = measured.where(f"not ({BASE_FAILED})").select("doc_id", F.col(stratum).alias("stratum"), *COUNTS).join(known, "doc_id", "left")
    # The first step that rejects a document, for each rule and for any of them.
    first = {name: F.expr(f"size(filter(array({', '.join(map(str, CUTOFFS))}), c -> c >= {rule}))") for name, rule in RULES.items()}
    first["any"] = F.least(*first.values())
    places = F.explode(F.create_map(*[x for name, place in first.items() for x in (F.lit(name), place)])).alias("rule", "place")
    counts = holdout.select("stratum", "good", places).groupBy("stratum", "rule", "place").agg(F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("good") != 1).alias("bad"))
    cells = Scratch(spark, "quality-cutoffs").write(counts, "cells")

    sizes = cells.where("rule = 'any'").groupBy("stratum").agg(F.sum("good").alias("n"))
    large = sizes.where(F.col("n") >= least_good(1, limit, error)).orderBy(F.desc("n"), "stratum").collect()
    total = sizes.agg(F.sum("n")).first()[0] or 0
    alone = strata_alone([r.n for r in large], total - sum(r.n for r in large), limit, error)
    own = spark.createDataFrame([(r.stratum, i) for i, r in enumerate(large[:alone])], T.StructType([cells.schema["stratum"], T.StructField("own", T.IntegerType())]))
    pool, no_good = alone, -1
    member = F.when(F.col("n") == 0, no_good).otherwise(F.coalesce("own", F.lit(pool))).alias("member")
    strata = sizes.alias("s").join(F.broadcast(own.alias("o")), F.expr("s.stratum <=> o.stratum"), "left").select("s.stratum", member)

    good, bad = ({i: {rule: np.zeros(len(CUTOFFS) + 1, np.int64) for rule in first} for i in range(alone + 1)} for _ in range(2))
    by_group = cells.alias("c").join(strata.alias("s"), F.expr("c.stratum <=> s.stratum")).where(F.col("member") != no_good)
    for r in by_group.groupBy("member", "rule", "place").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).collect():
        good[r.member][r.rule][r.place], bad[r.member][r.rule][r.place] = r.good, r.bad
    tested = [i for i in good if good[i]["any"].any()]
    best = {i: _best_cutoffs(good[i], bad[i], limit, error / len(tested)) for i in tested}
    best[no_good] = {rule: max(best[i][rule] for i in tested) for rule in RULES if tested and all(rule in best[i] for i in tested)}
    chosen = spark.createDataFrame([(i, rule, cutoff) for i, rules in best.items() for rule, cutoff in rules.items()], "member int, rule string, cutoff double")
    return strata.join(F.broadcast(chosen), "member").select("stratum", "rule", "cutoff")


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; a document without words fails."""
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("_stratum")).pivot("rule", list(RULES)).agg(F.first("cutoff"))
    by_stratum = by_stratum.select("_stratum", *[F.col(r).alias(f"_{r}") for r in RULES])
    joined = measured.join(broadcast_if_small(by_stratum), measured[stratum].eqNullSafe(by_stratum["_stratum"]), "left")
    rejected = F.lit(False)
    for name, rule in RULES.items():
        rejected = rejected | F.coalesce(F.expr(rule) > F.col(f"_{name}"), F.lit(False))
    base = F.expr(BASE_FAILED)
    return joined.withColumns({"base_failed": base, "kept": ~base & ~rejected}).drop("_stratum", *[f"_{r}" for r in RULES])


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` with the measures of ``COUNTS``, ``base_failed`` and ``kept``.

    Words are what white space separates. ``base_failed``: fewer than ten
    words, or more than a fifth of them in 5-word windows that the text
    repeats. ``kept``: not that, and no rule of the document's stratum rejects
    it. Texts are read twice, for the cutoffs and for the verdicts, and never
    shuffled. A NULL or empty text has no words and fails; a NULL stratum is
    one of its own; with fewer than 299 good documents in all, no cutoff can be
    certified and only the base rules hold.
    """
    slim = measure(docs.select("doc_id", stratum, "text")).drop("text")
    return apply_rules(measure(docs.drop("base_failed", "kept")), select_cutoffs(slim, labels, stratum), stratum)
