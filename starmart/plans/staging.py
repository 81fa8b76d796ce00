"""Staging jobs: the seven cleaned slices of raw, and profiles of the cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import date_parts, time_bucket, time_parts
from starmart.functions.labels import clean_label
from starmart.functions.parsing import has_fraction
from starmart.operators.staging import staging_time_valid
from starmart.plans.common import landed_rows
from starmart.plans.warehouse import land, raw_snapshot, stage_tables
from starmart.sources.storage import Warehouse
from starmart.sources.tables import read_feed


def _public(df: DataFrame) -> DataFrame:
    return df.drop("file_arrived_at")


def _staging_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Land the feed into a fresh warehouse, replace one staging table, return it."""
    wh = Warehouse.fresh(spark, name)
    land(wh, read_feed(spark, source_dir))
    stage_tables(wh, raw_snapshot(wh), [name])
    return _public(wh.read(name))


def stg_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned branch name and city of every landed row."""
    return _staging_job(spark, source_dir, "stg_branch")


def stg_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned customer type and gender of every landed row, rating passed through."""
    return _staging_job(spark, source_dir, "stg_customer")


def stg_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every landed row, rows without a date kept."""
    return _staging_job(spark, source_dir, "stg_date")


def stg_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clock attributes of landed rows whose time is present and whole-second."""
    return _staging_job(spark, source_dir, "stg_time")


def stg_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payment method of every landed row."""
    return _staging_job(spark, source_dir, "stg_payment")


def stg_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed measures with tax and total under their warehouse names."""
    return _staging_job(spark, source_dir, "stg_sales")


def stg_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product line and unit price of every landed row."""
    return _staging_job(spark, source_dir, "stg_product")


def raw_to_staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the feed, then replace all seven staging tables from one raw snapshot; report row counts."""
    wh = Warehouse.fresh(spark, "raw-to-staging")
    land(wh, read_feed(spark, source_dir))
    report = stage_tables(wh, raw_snapshot(wh))
    return spark.createDataFrame(list(report.counts.items()), "table_name string, row_count bigint")


def clean_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw spelling of the six label fields with its cleaned form and row count.

    Spellings are counted first (partial aggregation collapses repeats on
    each task) and only the distinct spellings are cleaned.
    """
    raw = landed_rows(spark, source_dir)
    spellings = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in schemas.LABEL_FIELDS])
        ).alias("s")
    ).select("s.column_name", "s.raw_value")
    counted = spellings.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select("column_name", "raw_value", clean_label("raw_value").alias("clean_value"), "rows")


def date_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of each distinct landed sale date, with its row count."""
    raw = landed_rows(spark, source_dir)
    per_date = raw.where(F.col("date").isNotNull()).groupBy(F.col("date").alias("full_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parts = date_parts("full_date")
    return per_date.select("full_date", *[v.alias(k) for k, v in parts.items()], "rows")


def time_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clock attributes of each distinct whole-second landed time, with its row count."""
    raw = landed_rows(spark, source_dir)
    per_time = raw.where(staging_time_valid()).groupBy("time").agg(F.count(F.lit(1)).alias("rows"))
    parts = time_parts("time")
    return per_time.select("time", *[v.alias(k) for k, v in parts.items()], "rows")


def time_bucket_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed rows per part of day; missing or fractional times count as Unknown."""
    raw = landed_rows(spark, source_dir)
    hour = F.when(F.col("time").isNotNull() & ~has_fraction("time"), F.substring("time", 1, 2).cast("int"))
    return raw.groupBy(time_bucket(hour).alias("time_bucket")).agg(F.count(F.lit(1)).alias("rows"))


__all__ = [
    "clean_labels",
    "date_attributes",
    "raw_to_staging_load",
    "stg_branch",
    "stg_customer",
    "stg_date",
    "stg_payment",
    "stg_product",
    "stg_sales",
    "stg_time",
    "time_attributes",
    "time_bucket_counts",
]
