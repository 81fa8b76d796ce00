"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage takes all that the one before it kept. Results are written to the
shared folder between stages, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import toxicity
from starmart.llm.jaccard_join import near_duplicate_groups
from starmart.llm.packing import pack_documents
from starmart.llm.quality_rules import judge_quality
from starmart.llm.queries import tokenizer_file
from starmart.llm.tables import Scratch, read
from starmart.llm.window_dedup import drop_repeated_windows


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability to be toxic is below 0.3."""
    model = toxicity.train(docs, read(spark, folder, "labels"))
    return model.score(docs, "_toxicity").where("_toxicity < 0.3").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, read(spark, folder, "labels")).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has one.

    Rows are told apart by their place in the stored table, so repeated ids and
    rows without an id are grouped by their texts like all others.
    """
    keyed = docs.withColumn("_row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    groups = near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 50-word windows that earlier ones hold; ``n_chars`` follows the text."""
    kept = drop_repeated_windows(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    work = Scratch(spark, "corpus")
    docs, before = read(spark, folder, "documents"), None
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, folder), name)
        if before:
            work.drop(before)
        before = name
    return docs
