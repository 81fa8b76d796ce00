"""Reading documents, naming their rows, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import ctypes
import gc
import time
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.storage import new_run_folder, save

#: A document without an id counts as the one with the largest id.
NO_ID = (1 << 63) - 1
#: Seconds of writing after which the shuffle files that it left are worth removing at once.
LONG_WRITE = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the two columns that name a row: ``_id`` (its doc_id) and ``_mark`` (a hash of its text).

    Rows that share an id but not the text stay apart; repeated rows have
    equal texts, so what holds for one holds for all.
    """
    return docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_mark": F.hash("text")})


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """A text column without NULL: a missing text is an empty one."""
    return batch.column(column).fill_null("")


def with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array], drop: tuple[str, ...] = ()) -> pa.RecordBatch:
    """The batch with columns replaced or added."""
    columns = {k: v for k, v in zip(batch.schema.names, batch.columns, strict=True) if k not in drop}
    return pa.RecordBatch.from_pydict(columns | new)


def release_memory() -> None:
    """Give back to the system what earlier tasks of this Python worker used and freed: workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of finished plans, which else stay until the driver happens to collect its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Parquet tables of one run under the shared folder; ``drop`` removes one that is no longer read."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder = spark, new_run_folder(spark, label)
        self.made: list[str] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path, began = f"{self.folder}/{name}", time.monotonic()
        save(df, path)
        if time.monotonic() - began > LONG_WRITE:
            release_shuffles(self.spark)
        self.made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = f"{self.folder}/{name}"
        if path in self.made:
            where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
            self.made.remove(path)


def batches_of(columns: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for x in columns:
        yield pa.RecordBatch.from_pydict(x)
