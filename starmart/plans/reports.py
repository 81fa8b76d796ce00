"""Report jobs over the warehouse held by the prior tables of a source folder.

Each job takes ``(spark, source_dir)`` and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import reports as R
from starmart.plans.common import prior_warehouse


def sales_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per branch name across all its cities, largest first."""
    w = prior_warehouse(spark, source_dir)
    return R.sales_by_branch(w["sales_fact"], w["branch_dim"])


def rating_by_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average customer rating per customer type."""
    w = prior_warehouse(spark, source_dir)
    return R.rating_by_customer_type(w["sales_fact"], w["customer_dim"])


def top_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product lines with the largest total sales."""
    w = prior_warehouse(spark, source_dir)
    return R.top_product_lines(w["sales_fact"], w["product_dim"])


def payment_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of invoices per payment method, most used first."""
    w = prior_warehouse(spark, source_dir)
    return R.payment_popularity(w["sales_fact"], w["payment_dim"])


def daily_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total sales per calendar day, oldest first."""
    w = prior_warehouse(spark, source_dir)
    return R.daily_sales_trend(w["sales_fact"], w["date_dim"])


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five dashboard reports in one run, as (report, rn, label, value)."""
    return R.dashboard(prior_warehouse(spark, source_dir))


def top_product_line_per_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch and city, the product line with the largest sales."""
    w = prior_warehouse(spark, source_dir)
    return R.top_product_line_per_branch(w["sales_fact"], w["branch_dim"], w["product_dim"])


def payment_mix_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of invoices paid by each method, per city."""
    w = prior_warehouse(spark, source_dir)
    return R.payment_mix_by_city(w["sales_fact"], w["branch_dim"], w["payment_dim"])


def rating_by_branch_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average rating and rated invoices per branch and customer gender."""
    w = prior_warehouse(spark, source_dir)
    return R.rating_by_branch_gender(w["sales_fact"], w["branch_dim"], w["customer_dim"])


def gross_income_by_product_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross income and cost of goods per product line and payment method."""
    w = prior_warehouse(spark, source_dir)
    return R.gross_income_by_product_payment(w["sales_fact"], w["product_dim"], w["payment_dim"])


def sales_rollup_branch_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by branch and city with branch subtotals and a grand total."""
    w = prior_warehouse(spark, source_dir)
    return R.sales_rollup_branch_city(w["sales_fact"], w["branch_dim"])


def basket_by_customer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, average quantity and average total per customer type and gender."""
    w = prior_warehouse(spark, source_dir)
    return R.basket_by_customer_segment(w["sales_fact"], w["customer_dim"])


def monthly_sales_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per branch and city."""
    w = prior_warehouse(spark, source_dir)
    return R.monthly_sales_by_branch(w["sales_fact"], w["branch_dim"], w["date_dim"])


def sales_by_time_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and invoices per part of day."""
    w = prior_warehouse(spark, source_dir)
    return R.sales_by_time_bucket(w["sales_fact"], w["time_dim"])


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per weekday, Monday first."""
    w = prior_warehouse(spark, source_dir)
    return R.sales_by_weekday(w["sales_fact"], w["date_dim"])


def days_without_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days in the warehouse's date range on which nothing was sold."""
    w = prior_warehouse(spark, source_dir)
    return R.days_without_sales(w["sales_fact"], w["date_dim"])


def sales_wide_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row with its dimension labels."""
    return R.sales_wide_view(prior_warehouse(spark, source_dir))


def approx_total_quantiles_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice total per product line."""
    w = prior_warehouse(spark, source_dir)
    return R.total_quantiles(w["sales_fact"], w["product_dim"])
