"""Inputs shared by the jobs: the landed feed and the prior warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.joins import broadcast_if_small
from starmart.operators.landing import accepted_rows, convert_lines, eligible_lines, rejected_files
from starmart.sources.storage import new_run_folder
from starmart.sources.tables import read_feed, read_prior_warehouse


def converted_feed(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The eligible lines, converted as they are read, and the files refused.

    Only the refused files are written, one row each. A job that needs a few
    columns of the accepted rows then reads and converts only those, and no
    copy of the feed stays behind.
    """
    feed = read_feed(spark, source_dir)
    converted = convert_lines(eligible_lines(feed.lines, feed.files))
    path = f"{new_run_folder(spark, 'landing')}/rejected"
    rejected_files(converted).write.parquet(path)
    return converted, spark.read.parquet(path)


def landed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed raw rows of the delivered feed, with ``file_arrived_at`` for feed order."""
    converted, rejected = converted_feed(spark, source_dir)
    return accepted_rows(converted, broadcast_if_small(rejected.select("file_path")))


def refused_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible files landing refuses, with their failure counts."""
    _, rejected = converted_feed(spark, source_dir)
    return rejected.select("file_path", "bad_values", "first_bad_line", "rows")


def prior_warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_prior_warehouse(spark, source_dir)


def public_raw(raw: DataFrame) -> DataFrame:
    """Raw rows in the raw table's public column order (feed-order column dropped)."""
    return raw.select(*schemas.RAW_OUTPUT_COLUMNS)
