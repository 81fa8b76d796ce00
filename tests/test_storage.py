"""Warehouse storage: a read-only base plus appended rows; existence without jobs."""

from __future__ import annotations

import pytest

from starmart.sources.storage import Warehouse


def test_base_table_reads_with_appended_rows_and_refuses_overwrite(spark, tmp_path):
    base = spark.createDataFrame([("A-1", 1), ("A-2", 2)], "invoice_id string, branch_id int")
    wh = Warehouse(spark, str(tmp_path / "wh"), {"sales_fact": base})
    assert wh.exists("sales_fact") and not wh.has_own("sales_fact")
    assert sorted(r.invoice_id for r in wh.read("sales_fact").collect()) == ["A-1", "A-2"]
    wh.append(spark.createDataFrame([("A-3", 3)], "invoice_id string, branch_id int"), "sales_fact")
    assert sorted(r.invoice_id for r in wh.read("sales_fact").collect()) == ["A-1", "A-2", "A-3"]
    with pytest.raises(ValueError):
        wh.write(base, "sales_fact")


def test_ensure_creates_missing_tables_empty_and_keeps_existing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write(spark.createDataFrame([(1, "Cash")], "payment_id int, payment_method string"), "payment_dim")
    created = wh.ensure(["payment_dim", "branch_dim"])
    assert created == {"payment_dim": False, "branch_dim": True}
    assert wh.read("payment_dim").count() == 1
    assert wh.read("branch_dim").count() == 0
    assert wh.read("branch_dim").columns == ["branch_id", "branch_name", "city"]
