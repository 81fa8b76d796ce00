"""Joins of the large fact to small dimensions.

A dimension is broadcast only after its row count is known to be under a
limit; beyond the limit the join is left to the planner (sort-merge, with
adaptive execution splitting skewed keys). Counting is meant for stored
tables, where it reads Parquet footers rather than recomputing a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be broadcast: ids, a few labels and a price,
# well under a hundred bytes per row, so the limit keeps a copy per executor
# below a few hundred megabytes.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_dimension(
    fact: DataFrame, dim: DataFrame, id_column: str, columns: list[str], max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Inner join of fact rows to a dimension on its id, keeping the named dimension columns."""
    small = broadcast_if_small(dim.select(id_column, *columns), max_rows)
    return fact.join(small, id_column, "inner")
