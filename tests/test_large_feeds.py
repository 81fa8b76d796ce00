"""What keeps loads of large feeds small."""

from __future__ import annotations

from starmart.operators.dimensions import first_seen_members
from starmart.sources.tables import spread


def test_a_feed_that_occupies_most_cores_is_not_dealt_out(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, cores - 1)).rdd.getNumPartitions() == cores - 1
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores


def test_members_are_found_without_sorting_the_rows(spark):
    ddl = "product_line string, unit_price decimal(28,10), file_arrived_at int, file_path string, line_no long"
    rows = spark.createDataFrame([], ddl)
    plan = first_seen_members(rows, ["product_line"], ["unit_price"])._jdf.queryExecution().executedPlan().toString()
    lowest = [line for line in plan.splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in lowest
