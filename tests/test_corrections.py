"""Corrections and merges are complete after one run; stopped replacements change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.corrections import merged_members
from starmart.sources.versions import VersionedTables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_missing_labels_merge_but_empty_ones_do_not(spark):
    rows = [(4, "Member", None), (2, "MEMBER", "None"), (3, "Member", ""), (5, None, None), (6, "None", "none"), (7, "A  b", "F"), (8, "a B", "f")]
    members = spark.createDataFrame(rows, "customer_id int, customer_type string, gender string")
    assert _rows(merged_members(members, schemas.DIMENSION_BY_NAME["customer"])) == [(4, 2), (6, 5), (8, 7)]


def test_readers_see_whole_versions_only(spark, tmp_path):
    root = str(tmp_path / "tables")
    writer, reader = VersionedTables(spark, root), VersionedTables(spark, root)

    def write(rows, *tables):
        version = writer.begin()
        for table in tables:
            spark.range(rows).write.parquet(writer.target(version, table))
        return version

    first = write(1, "a", "b")
    assert reader.path("a") is None
    with pytest.raises(FileNotFoundError):
        reader.read("a")
    writer.publish(first)
    stopped = write(2, "a")
    assert [reader.read(t).count() for t in "ab"] == [1, 1]
    assert reader.drop_unpublished() == [] and writer.drop_unpublished() == [stopped]
    writer.publish(write(3, "a"))
    writer.publish(write(4, "a"))
    writer.publish(write(5, "a"))
    assert [reader.read(t).count() for t in "ab"] == [5, 1]
    # The newest two of "a", and the only one of "b".
    assert len(os.listdir(root)) == 3 + len(["published"])
