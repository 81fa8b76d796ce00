"""Estimates and models against brute-force answers on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.labels import clean_label
from starmart.plans import estimates, reports
from starmart.plans.common import landed_rows, prior_warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request, data_root):
    return f"{data_root}/{request.param}"


def _labels(df):
    return df.select(clean_label("branch").alias("branch_name"), clean_label("city").alias("city"), "invoice_id")


def test_approx_distinct_invoices_within_five_percent(spark, sf):
    raw = _labels(landed_rows(spark, sf)).where(F.col("invoice_id").isNotNull())
    exact = {
        (r.branch_name, r.city): r.n
        for r in raw.groupBy("branch_name", "city").agg(F.countDistinct("invoice_id").alias("n")).collect()
    }
    approx = {(r.branch_name, r.city): r.approx_invoices for r in estimates.approx_distinct_invoices_by_branch(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_sampled_share_is_the_share_of_the_sample(spark, sf):
    """The estimate is exactly each group's share of the 1% sample (recounted by brute force)."""
    landed = landed_rows(spark, sf)
    bucket = estimates.SAMPLE_BUCKETS
    rows = [
        r for r in landed.select("file_path", "line_no", clean_label("branch").alias("branch_name"),
                                 clean_label("city").alias("city"), F.xxhash64("file_path", "line_no",
                                 F.lit(estimates.SAMPLE_SEED)).alias("h")).collect()
        if r.h % bucket < estimates.SAMPLE_FRACTION * bucket
    ]
    counts = {}
    for r in rows:
        counts[(r.branch_name, r.city)] = counts.get((r.branch_name, r.city), 0) + 1
    est = {(r.branch_name, r.city): r.est_share for r in estimates.sampled_branch_share(spark, sf).collect()}
    assert est == pytest.approx({k: n / len(rows) for k, n in counts.items()})


def test_sampled_share_within_three_standard_errors_where_the_bound_applies(spark, sf):
    """Within 3 standard errors of the exact share for groups expected at least 10 times in the sample.

    For rarer groups one draw already gives a share of 1/m, above the bound;
    the normal approximation behind the bound does not hold there.
    """
    landed = landed_rows(spark, sf)
    raw = _labels(landed)
    total = raw.count()
    exact = {(r.branch_name, r.city): r.n / total for r in raw.groupBy("branch_name", "city").agg(F.count("*").alias("n")).collect()}
    m = estimates.bernoulli_sample(landed).count()
    est = {(r.branch_name, r.city): r.est_share for r in estimates.sampled_branch_share(spark, sf).collect()}
    assert m > 0 and set(est) <= set(exact)
    for k, share in est.items():
        p = exact[k]
        if p * m >= 10:
            assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / m), (k, share, p)


def test_quantiles_are_totals_of_the_right_rank(spark, sf):
    w = prior_warehouse(spark, sf)
    joined = w["sales_fact"].join(w["product_dim"], "product_id").where(F.col("total").isNotNull())
    totals = {}
    for r in joined.select("product_line", F.col("total").cast("double").alias("t")).collect():
        totals.setdefault(r.product_line, []).append(r.t)
    for r in reports.approx_total_quantiles_by_product_line(spark, sf).collect():
        values = sorted(totals[r.product_line])
        n = len(values)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack, (r.product_line, q)
