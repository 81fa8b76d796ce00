"""Dimensions: deduplicated members with stable surrogate ids.

A member is a distinct key (NULL equal to NULL). Its attributes and its
place in the numbering come from its first row in feed order. Members are
found per file first, by an aggregation that hashes and doesn't sort the rows;
its partial (map-side) step collapses repeated keys before the shuffle, so a
hot key costs no more than a rare one. Only the deduplicated members - bounded by the real number of
branches, labels, calendar days and seconds of the day - are numbered in a
single ordered window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.schemas import DimensionSpec

FIRST = "_first"


def first_seen_members(
    rows: DataFrame,
    keys: list[str] | tuple[str, ...],
    attributes: list[str] | tuple[str, ...] = (),
    order: list[str] | None = None,
) -> DataFrame:
    """One row per distinct key with the attributes of its first row.

    ``_first`` holds the feed-order position of that first row, for numbering.
    """
    order = order or schemas.ORDER_COLUMNS
    *file, line = order
    # Minima of texts would have every row sorted. A text attribute may as well tell groups apart.
    texts = [a for a in attributes if isinstance(rows.schema[a].dataType, T.StringType)]
    values = [F.min_by(a, line).alias(a) for a in attributes if a not in texts]
    per_file = rows.groupBy(*keys, *texts, *file).agg(F.min(line).alias(line), *values)
    first = F.min(F.struct(F.struct(*order).alias("pos"), *[F.col(a) for a in attributes])).alias(FIRST)
    return per_file.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"{FIRST}.{a}").alias(a) for a in attributes], F.col(f"{FIRST}.pos").alias(FIRST)
    )


def number_members(members: DataFrame, id_column: str, start_after: int = 0) -> DataFrame:
    """Ids ``start_after + 1, + 2, ...`` in order of first appearance."""
    w = Window.orderBy(FIRST)
    return members.withColumn(id_column, (F.row_number().over(w) + F.lit(start_after)).cast("int"))


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...]) -> Column:
    """Join condition on several keys where NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def build_dimension(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A dimension on an empty warehouse: every member of the staging slice, numbered from 1."""
    members = first_seen_members(staged, spec.keys, spec.attributes)
    return number_members(members, spec.id_column).select(*spec.columns)


def max_id(dimension: DataFrame, id_column: str) -> int:
    """Highest id in use, 0 for an empty dimension (a single aggregated value)."""
    value = dimension.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0


def lowest_ids(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per key, with the lowest id where several members have it."""
    return dimension.groupBy(*spec.keys).agg(F.min(spec.id_column).alias(spec.id_column))


def new_members(staged: DataFrame, existing: DataFrame, spec: DimensionSpec, start_after: int) -> DataFrame:
    """Members of the staging slice that the dimension lacks, numbered after ``start_after``."""
    members = first_seen_members(staged, spec.keys, spec.attributes)
    fresh = members.join(existing.select(*spec.keys), null_safe_match(members, existing, spec.keys), "left_anti")
    return number_members(fresh, spec.id_column, start_after).select(*spec.columns)


def member_key(spec: DimensionSpec) -> Column:
    """The key parts as text joined by '|': dates yyyy-MM-dd, NULL written \\N."""
    parts = []
    for k in spec.keys:
        text = F.date_format(F.col(k), "yyyy-MM-dd") if k == "full_date" else F.col(k).cast("string")
        parts.append(F.coalesce(text, F.lit("\\N")))
    return F.concat_ws("|", *parts)


def describe_members(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``dimension, member_id, member_key`` rows for a dimension's members."""
    return dim.select(
        F.lit(spec.name).alias("dimension"),
        F.col(spec.id_column).cast("int").alias("member_id"),
        member_key(spec).alias("member_key"),
    )
