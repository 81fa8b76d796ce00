"""Approximate answers with stated error bounds, for when exact ones cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.labels import clean_label
from starmart.plans.common import landed_rows

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# tolerance is five standard deviations.
DISTINCT_RSD = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101
SAMPLE_BUCKETS = 1_000_000


def approx_distinct_invoices_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct invoice ids per cleaned branch and city (HyperLogLog++ sketches).

    Each task keeps one fixed-size sketch per group and sketches merge in the
    shuffle, so a branch with a third of all rows costs no more memory than
    any other.
    """
    raw = landed_rows(spark, source_dir).where(F.col("invoice_id").isNotNull())
    return raw.groupBy(clean_label("branch").alias("branch_name"), clean_label("city").alias("city")).agg(
        F.approx_count_distinct("invoice_id", DISTINCT_RSD).cast("double").alias("approx_invoices")
    )


def bernoulli_sample(rows: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each line drawn with probability ``fraction`` by a hash of (file, line, seed).

    The draw depends on the line alone, not on partitioning or row order, so
    the same feed always gives the same sample and no shuffle is needed.
    The copies of a line landed twice are identical and are drawn together.
    """
    draw = F.pmod(F.xxhash64("file_path", "line_no", F.lit(seed)), F.lit(SAMPLE_BUCKETS))
    return rows.where(draw < F.lit(int(round(fraction * SAMPLE_BUCKETS))))


def sampled_branch_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each branch and city's share of landed rows, estimated from a 1% Bernoulli sample.

    The standard error of a share p over m sampled rows is sqrt(p(1-p)/m).
    """
    sample = bernoulli_sample(landed_rows(spark, source_dir))
    groups = sample.groupBy(clean_label("branch").alias("branch_name"), clean_label("city").alias("city")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    return groups.select("branch_name", "city", (F.col("n") / total).cast("double").alias("est_share"))
