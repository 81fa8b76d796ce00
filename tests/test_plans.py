"""Physical plans have the intended shape: pruned scans, broadcast lookups,
partial aggregation, a bounded top-k, and no Python in the row path."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart import schemas
from starmart.operators.facts import candidates, first_per_invoice, rejoin_staging
from starmart.operators.landing import convert_lines, raw_typed_landing
from starmart.operators.staging import cleaned_wide, labels_as_landed
from starmart.plans import reports
from starmart.sources.tables import read_feed

PYTHON_IN_PLAN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.001"


def test_report_scans_only_needed_columns_and_broadcasts_the_dimension(spark, sf):
    text = plan_text(reports.sales_by_branch(spark, sf))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "ReadSchema: struct<branch_id:int,total:decimal(28,10)>" in text
    assert "partial_sum" in text


def test_top_five_is_a_bounded_sort(spark, sf):
    assert "TakeOrderedAndProject" in plan_text(reports.top_product_lines(spark, sf))


def test_landing_and_cleaning_stay_in_the_jvm(spark, sf):
    feed = read_feed(spark, sf)
    raw = raw_typed_landing(feed.lines, feed.files)
    for df in [raw, cleaned_wide(raw)]:
        text = plan_text(df)
        assert not [p for p in PYTHON_IN_PLAN if p in text]


def test_first_row_per_invoice_aggregates_partially_before_the_shuffle(spark, sf):
    feed = read_feed(spark, sf)
    text = plan_text(first_per_invoice(candidates(cleaned_wide(raw_typed_landing(feed.lines, feed.files)))))
    assert "partial_min" in text
    assert "Window" not in text


def test_a_filter_on_landed_rows_parses_the_time_once(spark, sf):
    """The filter for complete rows moves below the conversion and repeats what it asks for."""
    feed = read_feed(spark, sf)
    complete = candidates(cleaned_wide(convert_lines(feed.lines), labels_as_landed)).select("invoice_id", "line_no")
    assert complete._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 8


def test_file_list_is_broadcast_to_the_lines(spark, sf):
    feed = read_feed(spark, sf)
    text = plan_text(raw_typed_landing(feed.lines, feed.files))
    assert "BroadcastHashJoin" in text


def test_new_invoices_are_probed_against_the_fact_without_shuffling_it(spark, sf, tmp_path):
    from starmart.plans.warehouse import unseen_invoices
    from starmart.sources.tables import read_table

    fact = read_table(spark, sf, "prior_sales_fact")
    firsts_path = str(tmp_path / "firsts")
    fact.select("invoice_id").limit(10).write.parquet(firsts_path)
    text = plan_text(unseen_invoices(spark.read.parquet(firsts_path), fact, bound=10))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_staging_slices_are_dealt_out_once_to_be_rejoined(spark):
    """Each of the seven slices is shuffled by line to reduce it; the joins need no further shuffle."""
    held = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        slices = {t: spark.createDataFrame([], schemas.table_schema(t)) for t in schemas.STAGING_TABLES}
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            rejoin_staging(slices).explain()
        assert buf.getvalue().count("Exchange hashpartitioning") == len(slices)
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
