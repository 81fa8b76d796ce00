"""Intermediate tables and the disk that writing them takes."""

import time
from pathlib import Path

from starmart.llm import tables


def shuffle_files(spark):
    dirs = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for d in dirs for f in Path(d.getPath()).rglob("shuffle_*")}


def test_long_writes_leave_no_shuffle_files(spark, monkeypatch):
    monkeypatch.setattr(tables, "LONG_WRITE", 0)
    before = shuffle_files(spark)
    written = tables.Scratch(spark, "test").write(spark.range(1000).repartition(3, "id"), "rows")
    end = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert written.count() == 1000


def test_intermediate_tables_are_compressed_well(spark):
    scratch = tables.Scratch(spark, "test")
    scratch.write(spark.range(1000), "rows")
    assert list(Path(scratch.folder.removeprefix("file:")).rglob("*.zstd.parquet"))
