"""Lines that a file holds more than once."""

from __future__ import annotations

from starmart.operators.landing import files_with_repeats, one_per_line
from tests.compare import assert_same_rows


def test_repeated_lines_land_once_and_other_files_are_left_alone(spark):
    lines = [("a", 2, "x"), ("a", 3, "y"), ("a", 2, "x"), ("b", 2, "x"), ("b", 40_000, "x"), ("c", 7, "z"), ("c", 7, "z")]
    rows = spark.createDataFrame(lines, "file_path string, line_no long, branch string").repartition(4)
    repeating = files_with_repeats(rows)
    assert sorted(r.file_path for r in repeating.collect()) == ["a", "c"]
    assert_same_rows(one_per_line(rows, repeating).collect(), sorted(set(lines)))
