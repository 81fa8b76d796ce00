"""Jobs that follow delivered files and lines into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import deliveries as D
from starmart.operators import reports as R
from starmart.operators.joins import broadcast_if_small
from starmart.operators.landing import classify_files, convert_lines, rejected_files
from starmart.plans.common import landed_rows, prior_warehouse
from starmart.plans.facts import load_onto_prior
from starmart.sources.storage import new_run_folder
from starmart.sources.tables import read_feed


def fact_load_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each invoice a load inserts, the days from its sale to its file's arrival."""
    return D.fact_load_lag(landed_rows(spark, source_dir), prior_warehouse(spark, source_dir)["sales_fact"])


def file_withdrawal_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each landed file, the invoices a load would lose or take from other files without it."""
    return D.withdrawal_impact(landed_rows(spark, source_dir), prior_warehouse(spark, source_dir)["sales_fact"])


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file and fate, how many delivered lines and sales reached the fact or were kept out.

    Every line is converted once, into the run's folder.
    """
    feed, run = read_feed(spark, source_dir), new_run_folder(spark, "reconciliation")
    eligible = classify_files(feed.files).where("eligible").select("file_path", F.col("arrived_at").alias("file_arrived_at"))
    convert_lines(feed.lines.join(broadcast_if_small(eligible), "file_path", "left")).write.parquet(f"{run}/converted")
    converted = spark.read.parquet(f"{run}/converted")
    rejected_files(converted.where("file_arrived_at is not null")).write.parquet(f"{run}/rejected")
    rejected = broadcast_if_small(spark.read.parquet(f"{run}/rejected"))
    return D.reconcile(converted, rejected, prior_warehouse(spark, source_dir)["sales_fact"])


def label_spelling_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month and file in which each raw label spelling first arrived, and whether its label was known."""
    return D.label_spelling_drift(landed_rows(spark, source_dir))


def like_for_like_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales next to those a year earlier, over branches that traded in both, after a load."""
    wh, _, _ = load_onto_prior(spark, source_dir, "like-for-like")
    return R.like_for_like_sales(wh.read("sales_fact"), wh.read("date_dim"))
