"""Licence mentions in documents, by a positional index of rare licence words.

Phrases name a licence and must stand word by word. Templates are the notices
that open or grant one; real notices differ from them in places. A template is
looked up where its rarest words stand (those with the highest inverse document
frequency in this corpus), as many of them as a match cannot do without. There,
enough of its other words must stand near their relative positions, and its key
phrases, which tell it from its relatives, must stand word by word. One pass
over the texts keeps the words of documents with a licence word. DataFrame
operations only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import Scratch

#: Phrases whose places are counted.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Further phrases, which only add labels.
MORE_PHRASES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "licensed under the apache license": "apache",
}

#: Notices by label, each with its key phrases.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software", ["permission is hereby granted", "deal in the software without restriction"]),
    ("isc", "permission to use copy modify and or distribute this software", ["permission to use copy modify", "distribute this software"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["redistribution and use", "source and binary forms"]),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at", ["apache", "except in compliance with the license"]),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely", ["permission is granted to anyone to use this software", "redistribute it freely"]),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software", ["unencumbered software", "public domain"]),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", ["waived all copyright and related"]),
]
#: Names of licences in SPDX tags, by label; a version may follow.
SPDX_NAMES = {"agpl": "agpl", "apache": "apache", "bsd": "bsd", "0bsd": "bsd", "bsl": "bsl", "cc by": "cc-by", "cc0": "cc0", "epl": "epl", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense", "zlib": "zlib"}

#: Share of a template's words, weighted by rarity, that must stand near their places.
LEAST_SHARE = 0.75
#: How many words a template's word may be off its place.
SLACK = 8

#: Words at least one of which is in every phrase and in the key phrases of every template; other texts need no further look.
LICENCE_WORDS = ["license", "licence", "cc", "commons", "redistribution", "permission", "unencumbered", "waived"]

#: What separates words: ASCII characters other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> Column:
    """The lower-cased words of a text; an empty string may stand at either end."""
    return F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower()), _BETWEEN)


def templates() -> list[tuple[str, list[str], list[str], float, int]]:
    """Label, words, key phrases, least share and slack of each template; a phrase is one that must stand as it is."""
    exact = [*BASE_PHRASES.items(), *MORE_PHRASES.items(), *((f"spdx license identifier {name}", label) for name, label in SPDX_NAMES.items())]
    return [(label, text.split(), [text], 1.0, 0) for text, label in exact] + [(label, text.split(), keys, LEAST_SHARE, SLACK) for label, text, keys in TEMPLATES]


def _template_matches(scanned: DataFrame, rarity: dict[str, float]) -> DataFrame:
    """``row``, ``label`` (NULL if a key phrase is missing) and ``share`` of the templates that stand in each document."""
    rows = []
    for label, words, keys, least, slack in templates():
        total = sum(rarity[w] for w in words)
        parts = [(i, w, rarity[w] / total) for i, w in enumerate(words)]
        # A match lacks words of at most 1 - least in weight, so it has one of the rarest that weigh more.
        rarest, weight = [], 0.0
        for part in sorted(parts, key=lambda x: (-x[2], x[0])):
            if weight > 1 - least + 1e-9:
                break
            rarest.append(part)
            weight += part[2]
        rows.append((label, parts, rarest, keys, least - 1e-9, slack))
    part = "array<struct<at:int,word:string,weight:double>>"
    index = scanned.sparkSession.createDataFrame(rows, f"label string, parts {part}, rarest {part}, keys array<string>, least double, slack int")

    def part_of(first: str, last: str) -> str:
        """Words from one place to another, as far as the text goes."""
        return f"slice(words, greatest(1, {first} + 1), greatest(0, {last} - greatest(0, {first}) + 1))"

    near = part_of("start + t.at - slack", "start + t.at + slack")
    around = part_of("m.start - slack", "m.start + size(parts) - 1 + slack")
    one_spelling = "transform({0}, w -> replace(w, 'licence', 'license'))"
    return (
        scanned.where("words is not null")
        .select("row", F.expr(one_spelling.format("words")).alias("words"), F.expr(one_spelling.format("present")).alias("present"))
        .join(F.broadcast(index), F.expr("aggregate(parts, 0D, (sum, t) -> sum + if(array_contains(present, t.word), t.weight, 0D)) >= least"))
        .withColumn("places", F.expr("filter(transform(words, (w, i) -> struct(i as at, w as word)), x -> array_contains(rarest.word, x.word))"))
        .withColumn("starts", F.expr("array_distinct(flatten(transform(places, x -> transform(filter(rarest, t -> t.word = x.word), t -> x.at - t.at))))"))
        # In place, so that a long text isn't copied for each start.
        .withColumn("matches", F.expr(f"filter(transform(starts, start -> struct(start, aggregate(parts, 0D, (sum, t) -> sum + if(array_contains({near}, t.word), t.weight, 0D)) as share)), m -> m.share >= least)"))
        .where("size(matches) > 0")
        .withColumn("verified", F.expr(f"exists(matches, m -> forall(keys, k -> contains(concat(' ', array_join({around}, ' '), ' '), concat(' ', k, ' '))))"))
        .select("row", F.expr("if(verified, label, null)").alias("label"), F.expr("array_max(matches.share)").alias("share"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the licence phrases in its whole text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many places
    of ``BASE_PHRASES`` there are and where the first and last one start (words
    count from 0; NULL if none); ``base_labels`` and ``labels`` (with
    ``MORE_PHRASES``, SPDX tags and ``TEMPLATES``, and with "licence" for
    "license"), sorted and comma-joined; ``score``: the largest share of the
    words of a phrase or template, weighted by rarity, that stand in place
    around a rare one. A NULL or empty text has no words, empty labels and score 0;
    repeated rows are reported each.
    """
    spark = docs.sparkSession
    phrases = [(p, label, base) for group, base in ((BASE_PHRASES, True), (MORE_PHRASES, False)) for p, label in group.items()]
    postings = spark.createDataFrame([(p, label, base, len(p.split()), i, w) for p, label, base in phrases for i, w in enumerate(p.split())], "phrase string, label string, base boolean, size int, offset int, word string")
    vocabulary = sorted({w for _, words, *_ in templates() for w in words})
    of_phrases = F.array(*[F.lit(w) for w in sorted({w for p, *_ in phrases for w in p.split()})])

    places = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: F.array_contains(of_phrases, x["word"]))
    work = Scratch(spark, "license-scan")
    scanned = work.write(
        docs.select("doc_id", _words("text").alias("words")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (F.element_at("words", 1) == "").cast("int").alias("shift"),
            (F.size("words") - F.when(F.size("words") == 1, (F.element_at("words", 1) == "").cast("int")).otherwise((F.element_at("words", 1) == "").cast("int") + (F.element_at("words", -1) == "").cast("int"))).cast("long").alias("n_words"),
            F.array_intersect("words", F.array(*map(F.lit, [*vocabulary, "licence"]))).alias("present"),
            F.when(F.arrays_overlap("words", F.array(*[F.lit(w) for w in LICENCE_WORDS])), F.col("words")).alias("words"),
        ),
        "words",
    )
    # The index has a row for each word of each template, whatever the corpus.
    held = {r.word: r.n for r in scanned.select(F.explode("present").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    n_rows = scanned.count()
    rarity = {w: math.log((n_rows + 1) / (held.get(w, 0) + 0.5)) for w in vocabulary}
    index = postings.join(spark.createDataFrame(list(rarity.items()), "word string, rarity double"), "word")
    whole = index.groupBy("phrase").agg(F.sum("rarity").alias("total"), F.max_by("offset", F.struct("rarity", "offset")).alias("rarest"))
    index = F.broadcast(index.join(whole, "phrase"))

    aligned = (
        scanned.where("words is not null")
        .select("row", "shift", F.explode(places).alias("place"))
        .select("row", (F.col("place.at") - F.col("shift")).alias("at"), F.col("place.word").alias("word"))
        .join(index, "word")
        .groupBy("row", "phrase", "label", "base", "size", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.count("*").alias("n"), (F.sum("rarity") / F.first("total")).alias("share"), F.max(F.col("offset") == F.col("rarest")).alias("anchored"))
        .where("anchored")
        .withColumn("full", F.col("n") == F.col("size"))
    )
    in_place = F.col("full") & F.col("base")

    by_row = aligned.groupBy("row").agg(
        F.count_if(in_place).alias("n_base"),
        F.min(F.when(in_place, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(in_place, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(in_place, F.col("label")))), ",").alias("base_labels"),
        F.max("share").alias("phrase_share"),
    )
    # Phrases are templates too, so their labels are among these.
    by_template = _template_matches(scanned, rarity).groupBy("row").agg(F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("share"))
    return scanned.drop("words", "present").join(by_row, "row", "left").join(by_template, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce(F.least(F.lit(1.0), F.greatest("phrase_share", "share")), F.lit(0.0)).alias("score"),
    )
