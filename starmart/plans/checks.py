"""Integrity check jobs over the prior warehouse and the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators import checks
from starmart.plans.common import landed_rows, prior_warehouse


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values of the seven warehouse tables that are NULL or repeated."""
    w = prior_warehouse(spark, source_dir)
    return checks.primary_key_check(w)


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose dimension id has no row in that dimension."""
    w = prior_warehouse(spark, source_dir)
    return checks.foreign_key_check(w["sales_fact"], {t: w[t] for t in schemas.WAREHOUSE_TABLES if t != "sales_fact"})


def restrict_delete_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension members the fact still uses; replacing those dimensions must be refused."""
    return checks.restrict_delete_check(prior_warehouse(spark, source_dir))


def measure_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines whose cost, tax, total or gross income disagree with each other."""
    return checks.measure_consistency(landed_rows(spark, source_dir))
