"""Toxicity scores: boosted trees over dense features, calibrated by isotonic regression.

Features are densities, so texts of any length compare: words of a learned
lexicon, insults next to a second-person pronoun, capitals, punctuation and
words spelled with digits or signs for letters. The lexicon holds words and
word beginnings that occur almost only in documents labelled toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrays import RunHashes, byte_codes, lower_ascii, row_of, text_slices, word_bounds
from starmart.llm.tables import Scratch, texts_of, with_columns

#: Labelled documents that a model learns from at most, taken by a hash of their id.
MOST_LABELLED = 20_000
#: Entries of the lexicon at most, the most frequent ones.
MOST_ENTRIES = 4096
#: Lengths of the word beginnings that the lexicon may hold, in bytes.
BEGINNINGS = (4, 5, 6)

FEATURES = ("hits", "kinds", "beginnings", "near_you", "disguised", "capitals", "exclaims", "marks", "length")

#: Second-person pronouns of the corpus's languages.
YOU = "you your yours du dich dir dein ihr euch tu te toi ton vous votre usted ustedes ti vos tú".split()

#: Common English insults, which count before any label is seen.
INSULTS = "clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum stupid trash vermin worthless".split()

#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}


def _letters() -> np.ndarray:
    """Bytes of words: letters, and all bytes of other characters."""
    inside = np.zeros(256, bool)
    inside[97:123] = inside[128:] = True
    return inside


def _undisguise() -> np.ndarray:
    table = lower_ascii().copy()
    for sign, letter in DISGUISES.items():
        table[ord(sign)] = ord(letter)
    return table


@dataclass(frozen=True)
class _Words:
    row: np.ndarray
    whole: np.ndarray
    beginnings: list[np.ndarray]


def _words(offsets: np.ndarray, data: np.ndarray) -> _Words:
    starts, ends, before = word_bounds(offsets, data, _letters())
    hashes = RunHashes(byte_codes()[data])
    longer = [ends - starts > n for n in BEGINNINGS]
    # A beginning hashes apart from the whole word of the same letters.
    begun = [np.where(is_longer, ~hashes.of(starts, np.minimum(starts + n, ends)), 0) for n, is_longer in zip(BEGINNINGS, longer, strict=True)]
    return _Words(row_of(before), hashes.of(starts, ends), begun)


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("\n".join(words).encode(), np.uint8)
    return np.sort(_words(np.array([0, len(data)]), data).whole)


def _is_in(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    if not len(entries):
        return np.zeros(len(values), bool)
    return entries[np.minimum(np.searchsorted(entries, values), len(entries) - 1)] == values


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and word beginning of a labelled document, once."""
    for batch in batches:
        toxic = batch.column("label").to_numpy()
        for first, offsets, data in text_slices(texts_of(batch)):
            words = _words(offsets, lower_ascii()[data])
            pairs = np.empty((len(words.row) * (1 + len(BEGINNINGS)), 2), np.uint64)
            pairs[:, 0] = np.tile(words.row, 1 + len(BEGINNINGS))
            pairs[:, 1] = np.concatenate([words.whole, *words.beginnings])
            pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
            new = np.ones(len(pairs), bool)
            new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
            pairs = pairs[new & (pairs[:, 1] != 0)]
            yield pa.RecordBatch.from_pydict({"term": pairs[:, 1].view(np.int64), "toxic": toxic[first + pairs[:, 0].astype(np.int64)].astype(np.int64)})


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Hashes of common insults and of the terms that at least five documents hold, nine tenths of them toxic."""
    counts = labelled.select("text", "label").mapInArrow(_terms, "term long, toxic long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    telling = counts.where("n >= 5 and toxic >= 0.9 * n").orderBy(F.desc("toxic"), "term").limit(MOST_ENTRIES)
    learned = np.array([r.term for r in telling.collect()], np.int64).view(np.uint64)
    return np.union1d(learned, _hash_words(INSULTS))


def add_features(docs: DataFrame, lexicon: np.ndarray, prefix: str = "_f_") -> DataFrame:
    """``docs`` with a column for each of ``FEATURES``; whole texts, no shuffle."""
    schema = T.StructType([*docs.schema, *[T.StructField(prefix + name, T.DoubleType()) for name in FEATURES]])
    you = _hash_words(YOU)

    def run(batches):
        undisguise = _undisguise()
        capital = np.zeros(256, bool)
        capital[65:91] = True
        mark = np.isin(np.arange(256), list(b"!?.,;:*#$%&|<>@"))
        for batch in batches:
            parts = []
            for _, offsets, data in text_slices(texts_of(batch)):
                rows = len(offsets) - 1
                words = _words(offsets, lower_ascii()[data])
                hit = _is_in(words.whole, lexicon)
                begun = np.logical_or.reduce([_is_in(x, lexicon) for x in words.beginnings])
                plain = _words(offsets, undisguise[data])

                def count(row: np.ndarray, rows: int = rows) -> np.ndarray:
                    return np.bincount(row, minlength=rows).astype(float)

                def bytes_with(flags: np.ndarray, data: np.ndarray = data, offsets: np.ndarray = offsets) -> np.ndarray:
                    return np.diff(np.r_[0, np.cumsum(flags[data])][offsets]).astype(float)

                close = np.zeros(len(hit), bool)
                pronoun = np.flatnonzero(_is_in(words.whole, you))
                for step in range(-5, 6):
                    near = pronoun + step
                    ok = (near >= 0) & (near < len(hit))
                    close[near[ok][words.row[near[ok]] == words.row[pronoun[ok]]]] = True
                kinds = np.unique(np.stack([words.row[hit].astype(np.uint64), words.whole[hit]], axis=1), axis=0)[:, 0].astype(np.int64) if hit.any() else np.zeros(0, np.int64)
                n, size = np.maximum(count(words.row), 1), np.maximum(np.diff(offsets), 1)
                hits = count(words.row[hit])
                parts.append([
                    hits / n, count(kinds), count(words.row[begun & ~hit]) / n, count(words.row[hit & close]) / n,
                    np.maximum(count(plain.row[_is_in(plain.whole, lexicon)]) - hits, 0) / n,
                    bytes_with(capital) / size, bytes_with(np.arange(256) == 33) / size, bytes_with(mark) / size, np.log(size),
                ])
            yield with_columns(batch, {prefix + name: pa.array(np.concatenate([np.zeros(0), *(p[i] for p in parts)])) for i, name in enumerate(FEATURES)})

    return docs.mapInArrow(run, schema)


def part_of(doc_id: str = "doc_id"):
    """The part of four that a document's id puts it in."""
    return F.crc32(F.col(doc_id).cast("string")) % 4


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    steps: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """``docs`` with the probability that a document is toxic; its text is the only input."""
        if self.trees is None:
            return docs.withColumn(column, F.lit(float(self.steps[1][0])))
        named = add_features(docs.drop(column), self.lexicon)
        raw = _raw_scores(named, self.trees)
        low, high = self.steps
        # Between two steps of the calibration the score is on the line that joins them.
        points = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in zip(low, high, strict=True)])
        below, above = F.filter(points, lambda p: p["x"] <= F.col("_raw")), F.filter(points, lambda p: p["x"] > F.col("_raw"))
        left, right = F.try_element_at(below, F.lit(-1)), F.try_element_at(above, F.lit(1))
        line = left["y"] + (right["y"] - left["y"]) * (F.col("_raw") - left["x"]) / (right["x"] - left["x"])
        return raw.withColumn(column, F.coalesce(line, left["y"], right["y"])).drop("_raw", *[f"_f_{f}" for f in FEATURES])


def _raw_scores(named: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    rows = VectorAssembler(inputCols=[f"_f_{f}" for f in FEATURES], outputCol="_features").transform(named)
    return trees.transform(rows).withColumn("_raw", vector_to_array("_probability")[1]).drop("_features", "_rawPrediction", "_probability", "_prediction")


def train(docs: DataFrame, labels: DataFrame, held_out: int = 2, calibrate: int = 1) -> ToxicityModel:
    """Fit lexicon, trees and calibration on labelled documents outside part ``held_out``.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or NULL). At most about
    ``MOST_LABELLED`` documents are used; part ``calibrate`` of them only for
    the calibration. If all labels are alike, or there are none, every score
    is their mean (0 without labels).
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).where(part_of() != held_out)
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = max(1, known.count() // MOST_LABELLED + 1)
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0))
    work = Scratch(docs.sparkSession, "toxicity")
    sample = work.write(docs.select("doc_id", "text").join(chosen, "doc_id"), "sample")
    fit = sample.where(part_of() != calibrate)
    found = {r.label: r["count"] for r in fit.groupBy("label").count().collect()}
    if len(found) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), None, (np.zeros(1), np.array([float(next(iter(found), 0))])))
    lexicon = learn_lexicon(fit)
    featured = work.write(add_features(sample, lexicon).drop("text"), "features").coalesce(8)
    rows = VectorAssembler(inputCols=[f"_f_{f}" for f in FEATURES], outputCol="_features").transform(featured)
    classifier = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=12, maxDepth=3, seed=7)
    trees = classifier.setProbabilityCol("_probability").setRawPredictionCol("_rawPrediction").fit(rows.where(part_of() != calibrate))
    scored = _raw_scores(featured.where(part_of() == calibrate), trees).select(F.col("label").cast("double").alias("label"), "_raw")
    steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    if scored.select("label").distinct().count() == 2:
        model = IsotonicRegression(featuresCol="_raw", labelCol="label").fit(scored)
        steps = model.boundaries.toArray(), model.predictions.toArray()
        distinct = np.r_[True, np.diff(steps[0]) > 0]
        steps = steps[0][distinct], steps[1][distinct]
    work.drop("sample")
    work.drop("features")
    return ToxicityModel(lexicon, trees, steps)
