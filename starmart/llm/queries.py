"""The operators of this package over whole tables, as ``(spark, folder) -> DataFrame``.

``folder`` holds the tables as ``<table>.parquet``. Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import toxicity
from starmart.llm.collocations import find_collocations
from starmart.llm.jaccard_join import near_duplicate_groups
from starmart.llm.license_scan import scan_licenses
from starmart.llm.packing import pack_documents
from starmart.llm.quality_rules import COUNTS, judge_quality
from starmart.llm.sentence_pieces import encode_documents
from starmart.llm.suffix_dedup import drop_repeated_strings
from starmart.llm.tables import read
from starmart.llm.token_counts import count_tokens
from starmart.llm.vector_search import nearest_vectors
from starmart.llm.web_archive import read_archive, write_archive
from starmart.llm.window_dedup import drop_repeated_windows
from starmart.sources.storage import new_run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to its text."""
    return encode_documents(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 1,024."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier ones hold."""
    kept = drop_repeated_strings(read(spark, folder, "documents").select("doc_id", "text"), with_text=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from three quarters of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, folder, "labels"))
    held_out = F.coalesce(toxicity.part_of() == 2, F.lit(False))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document mentions, and where."""
    return scan_licenses(read(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts the rules look at."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, read(spark, folder, "labels")).select("doc_id", *COUNTS, "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-word windows that earlier ones hold."""
    kept = drop_repeated_windows(read(spark, folder, "documents").select("doc_id", "text"), with_text=False)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_vectors(read(spark, folder, "embeddings"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 percent."""
    return near_duplicate_groups(read(spark, folder, "documents"), words=4, percent=85)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return find_collocations(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to a new archive as WARC records, and what the archive says of each when read back."""
    archive = new_run_folder(spark, "web-archive")
    write_archive(read(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
