"""Profiling jobs over the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import profiles as P
from starmart.operators.joins import broadcast_if_small
from starmart.operators.landing import accepted_rows
from starmart.plans.common import converted_feed
from starmart.sources.tables import read_feed, read_table


def feed_file_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: lines, repeats, doubled lines, invoices and sale date range."""
    return P.file_profile(read_table(spark, source_dir, "feed_files"), read_table(spark, source_dir, "pos_rows"))


def doubled_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines a till wrote twice in a row, with the line they repeat."""
    return P.doubled_lines(read_table(spark, source_dir, "pos_rows"))


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted file, sales dated more than three days before the file arrived."""
    feed = read_feed(spark, source_dir)
    converted, rejected = converted_feed(spark, source_dir)
    raw = accepted_rows(converted, broadcast_if_small(rejected.select("file_path")))
    return P.late_lines(raw, feed.files, rejected)
