"""Loads whose files are all refused, exact number texts, and late sales while streaming."""

import datetime as dt

from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.parsing import parse_decimal, parse_time, parse_whole, with_parsed_time
from starmart.plans.warehouse import load_fact, land
from starmart.sources.storage import Warehouse
from starmart.sources.tables import Feed, read_table


def test_a_value_with_a_line_break_is_refused(spark):
    rows = with_parsed_time(spark.createDataFrame([("12.5", "7", "10:30"), ("12.5\n", "7\n", "10:30\n")], "a string, b string, c string"), "c", "t")
    got = rows.select(parse_decimal("a").isNull(), parse_whole("b").isNull(), parse_time("c").isNull(), F.col("t").isNull()).collect()
    assert [tuple(r) for r in got] == [(False,) * 4, (True,) * 4]


def test_first_load_with_every_file_refused(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = read_table(spark, folder, "pos_rows").withColumn("quantity", F.lit("seven"))  # made up: no line is valid
    wh = Warehouse.fresh(spark, "refused")
    wh.ensure()
    report, raw = land(wh, Feed(lines, read_table(spark, folder, "feed_files")))
    assert report.counts["raw_rows"] == 0 and report.counts["files_rejected"] > 0
    fact, _ = load_fact(wh, raw)
    assert fact.counts["candidate_rows"] == fact.counts["fact_inserted"] == 0


def landed(day, arrived, sales):
    """A made-up landed row."""
    row = dict.fromkeys(f.name for f in schemas.RAW_SCHEMA)
    return row | {"branch": "A", "city": "B", "date": day, "file_arrived_at": arrived, "sales": sales}
