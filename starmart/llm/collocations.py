"""Phrases whose words keep together: counted exactly, scored against their parts, the best of each language.

Only words that occur often enough can be part of a frequent phrase, so a first
pass counts words and numbers the frequent ones. A second pass turns texts into
these numbers and counts every phrase of up to four of them in quotient filters
(see ``phrase_filters``). Tasks send filters block by block, one reducer merges
each block, and only phrases that are frequent over all texts leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm import phrase_filters
from starmart.llm.arrays import lower_ascii, text_slices, word_bounds
from starmart.llm.phrase_filters import PhraseKeys
from starmart.llm.tables import Scratch, texts_of

#: Bytes that end a piece of text: no phrase goes across one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Frequent words that are broadcast, about 20 bytes each; more are joined to the texts instead.
MOST_BROADCAST = 2_000_000
#: Phrases a task holds before it counts and sends them, 8 or 16 bytes each.
_HELD = 1 << 21
_SLICE_BYTES = 1 << 22
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Ids of words in reading order, 0 for a rare one, and whether each opens a piece.
Encoded = tuple[np.ndarray, np.ndarray]


@cache
def _in_word() -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(b" \t" + BREAKS)] = False
    return inside


@cache
def _breaks() -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(BREAKS)] = True
    return table


def _words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The lower-cased words of some texts, and whether each opens a piece."""
    for _, offsets, data in text_slices(texts, _SLICE_BYTES):
        data = lower_ascii()[data]
        starts, ends, before = word_bounds(offsets, data, _in_word())
        letters = data[_in_word()[data]]
        places = np.concatenate(([0], np.cumsum(ends - starts)))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters))
        piece = np.cumsum(_breaks()[data], dtype=np.int64)[starts]
        opens = np.ones(len(starts), bool)
        opens[1:] = piece[1:] != piece[:-1]
        opens[before[:-1][before[:-1] < len(starts)]] = True
        yield words, opens


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    for lang in pc.unique(batch.column("lang")).to_pylist():
        yield lang, texts_of(batch.filter(pc.equal(batch.column("lang"), lang)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a batch, by language; a row without a word counts them all."""
    for batch in batches:
        for lang, texts in _by_language(batch):
            found = [words.dictionary_encode() for words, _ in _words(texts)]
            if not found:
                continue
            counts = pa.chunked_array(found).unify_dictionaries().combine_chunks().value_counts()
            words, n = counts.field("values").dictionary_decode().cast(pa.string()), counts.field("counts")
            words = pa.concat_arrays([words, pa.nulls(1, pa.string())])
            n = pa.concat_arrays([n, pa.array([pc.sum(n).as_py() or 0], pa.int64())])
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(n)), "word": words, "n": n})


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with an ``id`` from 1 on, without gaps: numbered within 4,096 buckets that follow each other."""
    dealt = words.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(4096)))
    sizes = dealt.groupBy("bucket").count()
    before = sizes.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return dealt.withColumn("place", place).join(F.broadcast(before), "bucket").select((F.col("before") + F.col("place")).alias("id"), "lang", "word", "n")


def _encoded_texts(known: dict[str, tuple[pa.Array, np.ndarray]]) -> Callable[[pa.RecordBatch], Iterator[Encoded]]:
    """Encodes texts with the words and ids of each language."""

    def encode(batch: pa.RecordBatch) -> Iterator[Encoded]:
        for lang, texts in _by_language(batch):
            if lang in known:
                frequent, ids = known[lang]
                for words, opens in _words(texts):
                    coded = words.dictionary_encode()
                    place = pc.index_in(coded.dictionary, value_set=frequent).fill_null(len(frequent)).to_numpy()
                    yield np.append(ids, np.uint64(0))[place][coded.indices.to_numpy()], opens

    return encode


def _joined_texts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Texts as lists of word ids by joins, for more words than can be broadcast; 0 is a rare word or a break."""
    plain = F.translate("text", _LETTERS, _LETTERS.lower())
    tokens = F.split(F.regexp_replace(plain, r"[.,;:!?\x0A-\x0D]", " . "), "[ \t]+")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "lang", tokens.alias("tokens"))
    each = rows.select("row", "lang", F.posexplode("tokens").alias("place", "word"))
    found = each.join(words.select("lang", "word", "id"), ["lang", "word"], "left").where("word <> ''")
    return found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("id", F.lit(0)).alias("id")))).alias("words")).select(F.col("words.id").alias("ids"))


def _listed_ids(batch: pa.RecordBatch) -> Iterator[Encoded]:
    lists = batch.column("ids")
    ids = lists.flatten().to_numpy().astype(np.uint64)
    opens = np.zeros(len(ids), bool)
    first = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))[:-1]
    opens[first[first < len(ids)]] = True
    yield ids, opens


def _phrases_in(ids: np.ndarray, opens: np.ndarray, longest: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each length the ids of all phrases of frequent words, word by word."""
    goes_on = (ids[1:] > 0) & (ids[:-1] > 0) & ~opens[1:]
    whole = goes_on
    for words in range(2, longest + 1):
        if words > 2:
            whole = whole[:-1] & goes_on[words - 2 :]
        at = np.flatnonzero(whole)
        yield words, [ids[at + i] for i in range(words)]


def _filters(encode: Callable[[pa.RecordBatch], Iterator[Encoded]], bits: int, longest: int, quotient_bits: int):
    coders = {words: PhraseKeys(words, bits) for words in range(2, longest + 1)}

    def sent(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for words, keys in held.items():
            top = np.concatenate([k[0] for k in keys])
            rest = np.concatenate([k[1] for k in keys]) if coders[words].spare else None
            keys.clear()
            yield from phrase_filters.blocks(coders[words], top, rest, quotient_bits)

    def run(batches):
        held, n = {words: [] for words in coders}, 0
        for batch in batches:
            for ids, opens in encode(batch):
                for words, parts in _phrases_in(ids, opens, longest):
                    held[words].append(coders[words].keys(parts))
                    n += len(parts[0])
                if n >= _HELD:
                    yield from sent(held)
                    n = 0
        if n:
            yield from sent(held)

    return run


def _frequent_phrases(bits: int, least: int):
    """Merges the filters' blocks and unpacks what occurs often enough."""

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for part, same in groupby(rows, key=lambda row: row[0]):
            top, rest, counts = phrase_filters.merged([row[1:] for row in same])
            keep = counts >= least
            coder = PhraseKeys(part >> 40, bits)
            ids = np.stack(coder.ids(top[keep], None if rest is None else rest[keep]), axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * coder.words, ids.ravel().view(np.int64))
            yield pa.RecordBatch.from_pydict({"ids": lists, "f": counts[keep]})

    return run


def _scored(phrases: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """Each phrase with the parts' counts ``l`` and ``r`` at its lowest-scoring cut."""
    counts = phrases.unionByName(words.select(F.array("id").alias("ids"), F.col("n").alias("f"))).select(F.col("ids").alias("part"), F.col("f").alias("of_part"))
    cuts = [(F.lit(k), side, F.slice("ids", *span)) for k in range(1, longest) for side, span in (("l", (1, k)), ("r", (k + 1, longest)))]
    sides = F.array(*[F.struct(k.alias("k"), F.lit(side).alias("side"), part.alias("part")) for k, side, part in cuts])
    parts = phrases.select("ids", "f", F.explode(sides).alias("cut")).select("ids", "f", "cut.*").where("k < size(ids)")
    found = parts.join(counts, "part").groupBy("ids", "f").agg(*[F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("of_part"))).alias(f"{side}{k}") for k in range(1, longest) for side in "lr"])

    def cut(k: int):
        score = F.expr(f"cast(2000000 * cast(f as decimal(20, 0)) div (cast(l{k} as decimal(20, 0)) + r{k}) as long)")
        return F.when(F.col(f"l{k}").isNotNull(), F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))

    lowest = F.array_min(F.array(*[cut(k) for k in range(1, longest)])) if longest > 2 else cut(1)
    return found.select("ids", "f", lowest.alias("cut")).select("ids", "f", "cut.l", "cut.r", "cut.score")


def _covering(phrases: DataFrame, longest: int) -> DataFrame:
    """The highest count of a longer phrase around each phrase that stands in one."""
    inner = [(start, n) for n in range(2, longest) for start in range(1, longest - n + 2)]
    parts = F.array(*[F.when(F.size("ids") >= max(start + n - 1, n + 1), F.slice("ids", start, n)) for start, n in inner])
    return phrases.where("size(ids) > 2").select("f", F.explode(parts).alias("ids")).where("ids is not null").groupBy("ids").agg(F.max("f").alias("around"))


def find_collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """The ``top`` phrases of each language by how much their words keep together.

    Texts are lower-cased in A to Z and cut into pieces at ``.,;:!?`` and line
    breaks, those into words at spaces and tabs. A phrase is two to ``longest``
    (4 at most) words of one piece that occur ``a`` times, ``least`` or more.
    Cut in two, its parts occur ``l`` and ``r`` times; its score is 2,000,000 *
    a / (l + r), rounded down, at the cut where that is lowest (the first such).
    A phrase is left out if ``covered`` percent of its occurrences or more stand
    in one longer phrase. Equal scores are ranked by ``a``, then by the phrase.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``. A NULL text has no words, a NULL language is
    ``und``, repeated rows count each time, and other columns are ignored.
    """
    work = Scratch(docs.sparkSession, "collocations")
    slim = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = slim.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = work.write(counted.where(F.col("word").isNull() | (F.col("n") >= least)), "counts")
    totals = counted.where("word is null").select("lang", "n")
    words = work.write(_numbered(counted.where("word is not null")), "words")
    size = words.count()
    bits = max(16, size.bit_length() + size.bit_length() % 2)
    if size <= most_broadcast:
        table = words.select("lang", "word", "id").toArrow()
        known = {}
        for lang in pc.unique(table["lang"]).to_pylist():
            own = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            known[lang] = pa.concat_arrays(own["word"].chunks).cast(pa.large_string()), own["id"].to_numpy().astype(np.uint64)
        shared = docs.sparkSession.sparkContext.broadcast(known)
        texts, encode = slim, lambda batch: _encoded_texts(shared.value)(batch)
    else:
        shared, texts, encode = None, _joined_texts(slim, words), _listed_ids
    # A block then holds about a million different phrases of each length at most.
    quotient_bits = min(30, max(5, ((totals.agg(F.sum("n")).first()[0] or 0) >> 20).bit_length()))
    sent = texts.mapInArrow(_filters(encode, bits, longest, quotient_bits), phrase_filters.BLOCKS)
    phrases = work.write(sent.repartition("part").sortWithinPartitions("part").mapInArrow(_frequent_phrases(bits, least), "ids array<long>, f long"), "phrases")
    if shared:
        shared.destroy()
    kept = _scored(phrases, words, longest).join(_covering(phrases, longest), "ids", "left").where(F.col("around").isNull() | (F.col("around") * 100 < F.col("f") * covered))
    named = kept.select("*", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = named.groupBy("ids", F.col("f").alias("a"), "l", "r", "score", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    spelled = spelled.withColumn("phrase", F.array_join("spelled.word", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    result = work.write(ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "result")
    for name in ("counts", "words", "phrases"):
        work.drop(name)
    return result
