"""Loads that follow one another in a warehouse."""

from __future__ import annotations

from starmart.plans.warehouse import land
from starmart.sources.storage import Warehouse
from starmart.sources.tables import Feed, read_feed


def test_reading_a_load_back_opens_no_other_loads_files(spark, data_root):
    feed = read_feed(spark, f"{data_root}/sf0.001")
    wh = Warehouse.fresh(spark, "two-loads")
    _, first = land(wh, feed)
    _, second = land(wh, Feed(feed.lines, feed.files))
    assert not set(first.inputFiles()) & set(second.inputFiles())
    assert first.columns == wh.read("raw_sales_data").columns
    assert wh.read("raw_sales_data").count() == first.count() + second.count() > 0
