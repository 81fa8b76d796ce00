"""Integrity checks find the violations that small made-up warehouses hold."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart import schemas
from starmart.operators import checks
from starmart.operators.facts import compare_facts


def _table(spark, name, *rows):
    """Rows given by some of their columns; the others are NULL."""
    schema = spark.createDataFrame([], schemas.table_schema(name)).schema
    for field in schema:
        field.nullable = True
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def dims(spark):
    return {d.table: _table(spark, d.table, {d.id_column: 1}, {d.id_column: 2}) for d in schemas.DIMENSIONS}


def test_repeated_and_null_keys_are_found(spark, dims):
    fact = _table(spark, "sales_fact", {"invoice_id": "a"}, {"invoice_id": "b"}, {"invoice_id": "a"}, {"invoice_id": None})
    branches = _table(spark, "branch_dim", {"branch_id": 7}, {"branch_id": 7}, {"branch_id": 8})
    found = checks.primary_key_check({**dims, "branch_dim": branches, "sales_fact": fact}).collect()
    assert {tuple(r) for r in found} == {("sales_fact", "a", 2), ("sales_fact", None, 1), ("branch_dim", "7", 2)}
    assert len(found) == 3


def test_ids_without_a_member_are_found(spark, dims):
    fact = _table(
        spark, "sales_fact",
        {"invoice_id": "a", "branch_id": 1, "payment_id": 9},
        {"invoice_id": "b", "branch_id": 3},
        {"invoice_id": "c", "branch_id": None, "date_id": 2},
    )
    found = sorted(map(tuple, checks.foreign_key_check(fact, dims).collect()))
    assert found == [("a", "payment_id", 9), ("b", "branch_id", 3)]


def test_changed_missing_and_added_fact_rows_are_found(spark):
    same = {"invoice_id": "same", "branch_id": 1, "total": Decimal("2.5")}
    old = {"invoice_id": "changed", "branch_id": 1, "total": Decimal("2.5")}
    left = _table(spark, "sales_fact", same, old, {"invoice_id": "left"})
    right = _table(spark, "sales_fact", same, old | {"total": None}, {"invoice_id": "right"})
    found = sorted(map(tuple, compare_facts(left, right).collect()))
    assert found == [("changed", "total"), ("left", "invoice_id"), ("right", "invoice_id")]
