"""Loads are safe to repeat and to restart: ids and counts do not change."""

from __future__ import annotations

import os

import pytest

from starmart import schemas
from starmart.plans.warehouse import land, load_fact, raw_snapshot, refresh_dimensions, stage_tables
from starmart.sources.storage import Warehouse
from starmart.sources.tables import read_feed
from tests.golden import golden_file, golden_lines, write_source


def _snapshot(wh):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=str) for t in schemas.WAREHOUSE_TABLES}


def test_second_load_inserts_nothing_and_keeps_ids(spark, tmp_path):
    source = write_source(spark, str(tmp_path / "src"), golden_lines(), [golden_file()])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    feed = read_feed(spark, source)
    after = []
    for _ in range(2):
        land(wh, feed)
        raw = raw_snapshot(wh)
        stage_tables(wh, raw)
        refresh_dimensions(wh)
        report, _ = load_fact(wh, raw)
        after.append(_snapshot(wh))
    assert after[0] == after[1]
    assert wh.read("raw_sales_data").count() == 28
    assert report.counts["fact_inserted"] == 0
    assert wh.read("sales_fact").count() == 8
    first = _snapshot(wh)
    refresh_dimensions(wh)
    assert _snapshot(wh) == first


def test_only_own_scratch_folders_are_removed(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path)).drop_scratch(str(tmp_path))


def test_replace_mode_is_refused_while_facts_use_members(spark, tmp_path):
    from starmart.plans.warehouse import LoadError

    source = write_source(spark, str(tmp_path / "src"), golden_lines(), [golden_file()])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    land(wh, read_feed(spark, source))
    raw = raw_snapshot(wh)
    stage_tables(wh, raw)
    refresh_dimensions(wh)
    load_fact(wh, raw)
    before = _snapshot(wh)
    with pytest.raises(LoadError):
        refresh_dimensions(wh, mode="replace")
    assert _snapshot(wh) == before


def test_dimension_ids_do_not_depend_on_partitioning(spark, tmp_path):
    from starmart.operators.dimensions import build_dimension
    from starmart.operators.landing import raw_typed_landing
    from starmart.operators.staging import stg_branch

    source = write_source(spark, str(tmp_path / "src"), golden_lines(), [golden_file()])
    feed = read_feed(spark, source)
    spec = schemas.DIMENSION_BY_NAME["branch"]
    raw = raw_typed_landing(feed.lines, feed.files)
    one = sorted(map(tuple, build_dimension(stg_branch(raw.repartition(1)), spec).collect()))
    many = sorted(map(tuple, build_dimension(stg_branch(raw.repartition(7)), spec).collect()))
    assert one == many
