"""Doubled lines and file profiles over made-up lines."""

import pytest

from starmart.operators import profiles

SCHEMA = "file_path string, line_no long, " + ", ".join(f"{c} string" for c in profiles.TEXT_FIELDS)


@pytest.fixture
def lines(spark, monkeypatch):
    """Lines 2 to 6 of a file that landed twice; 3, 4 and 6 repeat the line before, 5 has the same text one field on."""
    monkeypatch.setattr(profiles, "BLOCK_LINES", 2)
    rest = [None] * (len(profiles.TEXT_FIELDS) - 2)
    rows = [("f", n, *first, *rest) for n, first in ((2, ("a", None)), (3, ("a", None)), (4, ("a", None)), (5, (None, "a")), (6, (None, "a")))]
    return spark.createDataFrame([*rows, *rows, ("g", 1, "a", None, *rest), ("g", 3, "a", None, *rest)], SCHEMA)


def test_doubled_lines_meet_across_blocks_without_a_join(lines):
    found = profiles.doubled_lines(lines)
    assert sorted(map(tuple, found.collect())) == [("f", 3, 2, "a"), ("f", 4, 3, "a"), ("f", 6, 5, None)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_profile_counts_each_line_once(spark, lines):
    files = spark.createDataFrame([("f",), ("g",), ("h",)], "file_path string")
    found = profiles.file_profile(files, lines)
    counts = ["file_path", "rows", "distinct_lines", "landed_twice", "doubled_lines", "invoices"]
    assert sorted(map(tuple, found.select(*counts).collect())) == [("f", 10, 5, True, 3, 1), ("g", 2, 2, False, 0, 1), ("h", 0, 0, False, 0, 0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 3
