"""Withdrawals against loads without the file, and like-for-like sales of a made-up pair of years."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.operators.deliveries import new_candidates, withdrawal_impact
from starmart.operators.reports import like_for_like_sales
from starmart.plans.common import landed_rows, prior_warehouse


def test_withdrawal_equals_a_load_without_the_file(spark, data_root):
    folder = f"{data_root}/odd"
    raw, fact = landed_rows(spark, folder), prior_warehouse(spark, folder)["sales_fact"]
    rows = new_candidates(raw, fact).select("invoice_id", "file_arrived_at", "file_path", "line_no", "total").toPandas()
    rows = rows.sort_values(["file_arrived_at", "file_path", "line_no"])
    whole = rows.drop_duplicates("invoice_id").set_index("invoice_id")

    def sales(load):
        return sum((t for t in load.total if t is not None), Decimal(0))

    want = {}
    for path in {r.file_path for r in raw.select("file_path").distinct().collect()}:
        without = rows[rows.file_path != path].drop_duplicates("invoice_id").set_index("invoice_id")
        won = whole[whole.file_path == path].index
        lost = len(won.difference(without.index))
        want[path] = (len(won), lost, len(won) - lost, sales(without) - sales(whole))
    got = {r.file_path: tuple(r)[1:] for r in withdrawal_impact(raw, fact).collect()}
    assert got == want
    assert any(w[2] for w in want.values())


def test_branches_that_opened_or_closed_take_no_part(spark):
    days = [(i, dt.date(*d)) for i, d in enumerate([(2022, 3, 5), (2022, 3, 9), (2023, 3, 1), (2023, 4, 1), (2022, 4, 30)])] + [(9, None)]
    sales = [(1, 0, 10), (1, 1, 20), (1, 2, 45), (2, 0, 7), (3, 2, 9), (1, 3, 5), (4, 4, 5), (5, 4, None), (5, 3, 8), (1, 9, 99)]
    fact = spark.createDataFrame([(b, d, None if t is None else Decimal(t)) for b, d, t in sales], "branch_id int, date_id int, total decimal(28,10)")
    got = like_for_like_sales(fact, spark.createDataFrame(days, "date_id int, full_date date")).collect()
    assert sorted(map(tuple, got)) == [(dt.date(2023, 3, 1), 1, 45, 30, 1.5), (dt.date(2023, 4, 1), 1, 8, 0, None)]
