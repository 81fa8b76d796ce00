"""Reading the source tables a job is given.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``:
the delivered lines (``pos_rows``), the list of delivered files
(``feed_files``) and the warehouse as earlier loads left it (``prior_*``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Warehouse tables of earlier loads, by the warehouse name they stand for.
PRIOR_TABLES = {
    "branch_dim": "prior_branch_dim",
    "customer_dim": "prior_customer_dim",
    "product_dim": "prior_product_dim",
    "date_dim": "prior_date_dim",
    "time_dim": "prior_time_dim",
    "payment_dim": "prior_payment_dim",
    "sales_fact": "prior_sales_fact",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feed:
    """The delivered files and their lines, every field as untouched text."""

    lines: DataFrame
    files: DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread an input whose splits would leave most of the cluster's cores idle.

    Parsing and cleaning are CPU-bound and run in the scan's tasks, so a feed
    stored in one or two large row groups is dealt out. Any other is left as it
    is: Spark makes about as many splits as there are cores, and dealing out the
    texts for the sake of a few more would shuffle the whole feed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_feed(spark: SparkSession, source_dir: str) -> Feed:
    return Feed(
        lines=spread(read_table(spark, source_dir, "pos_rows")),
        files=read_table(spark, source_dir, "feed_files"),
    )


def read_prior_warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The earlier warehouse, keyed by table name (``branch_dim`` ... ``sales_fact``)."""
    return {table: read_table(spark, source_dir, src) for table, src in PRIOR_TABLES.items()}
