"""Fact loads shuffle only rows whose invoice recurs, and append what they wrote by moving its files."""

from __future__ import annotations

import pytest

from starmart.operators.facts import recurring_invoices, split_by_recurrence
from starmart.sources.storage import Warehouse, save


def test_rows_are_split_by_whether_their_invoice_recurs(spark):
    rows = spark.createDataFrame([(f"i{n % 900}", n) for n in range(1000)], "invoice_id string, n int")
    once, again = split_by_recurrence(rows, recurring_invoices(rows.select("invoice_id"), 1000))
    few, many = {r.n for r in once.collect()}, {r.n for r in again.collect()}
    recurring = {n for n in range(1000) if n < 100 or n >= 900}
    assert recurring <= many and len(many) < 250
    assert few == set(range(1000)) - many
    assert once.columns == again.columns == rows.columns


def test_without_recurring_invoices_no_row_is_set_apart(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "invoice_id string")
    once, again = split_by_recurrence(rows, recurring_invoices(rows, 2))
    assert (once.count(), again.count()) == (2, 0)


def test_checked_rows_are_moved_into_their_table(spark):
    wh = Warehouse.fresh(spark, "take-over")
    wh.write(spark.range(3), "numbers")
    path = wh.scratch("more")
    save(spark.range(3, 5), path)
    assert sorted(r.id for r in wh.take_over(path, "numbers").collect()) == [3, 4]
    assert sorted(r.id for r in wh.read("numbers").collect()) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError):
        wh.take_over(wh.path("numbers"), "numbers")
