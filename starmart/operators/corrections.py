"""Changes to what the warehouse already holds: corrected invoices, merged members, restated months.

An invoice's current version is its last candidate in feed order. Versions are
chosen by grouped maxima, so an invoice delivered over and over collapses on
each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import utc_date
from starmart.functions.labels import fold_text
from starmart.operators.facts import FACT_FIELDS, candidates
from starmart.operators.joins import broadcast_if_small
from starmart.operators.staging import cleaned_wide, labels_as_landed

#: Dimensions whose members are labels that people type.
LABEL_DIMENSIONS = ("branch", "customer", "product", "payment")
#: What tills write for a missing label, folded.
MISSING_LABEL = "none"
SUM = "decimal(38,10)"


def last_per_invoice(cands: DataFrame) -> DataFrame:
    """The last candidate of each invoice id in feed order."""
    last = F.max(F.struct(F.struct(*schemas.ORDER_COLUMNS).alias("pos"), *FACT_FIELDS)).alias("last")
    return cands.groupBy("invoice_id").agg(last).select("invoice_id", *[f"last.{c}" for c in FACT_FIELDS])


def changed_rows(current: DataFrame, held: DataFrame) -> DataFrame:
    """Fact rows of ``current`` that ``held`` lacks or holds with other values, NULL equal to NULL.

    ``action`` tells which, ``total_before`` is the replaced row's total.
    """
    old = held.select(F.col("invoice_id").alias("old_id"), F.struct(*schemas.FACT_COLUMNS).alias("old"))
    joined = current.join(old, F.col("invoice_id") == F.col("old_id"), "left")
    same = F.struct(*schemas.FACT_COLUMNS).eqNullSafe(F.col("old"))
    return joined.where(F.col("old_id").isNull() | ~same).select(
        F.when(F.col("old_id").isNull(), "inserted").otherwise("replaced").alias("action"),
        F.col("old.total").alias("total_before"),
        *schemas.FACT_COLUMNS,
    )


def merged_members(dimension: DataFrame, spec: schemas.DimensionSpec) -> DataFrame:
    """Members to delete, ``member_id``, each with the member that stays for it, ``kept_id``.

    Members mean the same if their labels differ only by letter case and white
    space; a label written for a missing value equals NULL. The lowest id stays.
    """
    folded = [F.nullif(fold_text(k), F.lit(MISSING_LABEL)) for k in spec.keys]
    lowest = F.min(spec.id_column).over(Window.partitionBy(*folded))
    members = dimension.select(F.col(spec.id_column).alias("member_id"), lowest.alias("kept_id"))
    return members.where("member_id <> kept_id")


def member_uses(fact: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Fact rows per dimension and member, from one scan of the id columns."""
    ids = fact.select(*[F.col(f"{n}_id").cast("int").alias(n) for n in names])
    return ids.unpivot([], list(names), "dimension", "member_id").groupBy("dimension", "member_id").agg(
        F.count("*").alias("fact_rows")
    )


def with_kept_ids(fact: DataFrame, merged: dict[str, DataFrame]) -> DataFrame:
    """The fact with the ids of merged members replaced by those that stay; nothing else changes."""

    def move(rows: DataFrame, name: str) -> DataFrame:
        column = f"{name}_id"
        moves = broadcast_if_small(merged[name].select(F.col("member_id").alias(column), "kept_id"))
        return rows.join(moves, column, "left").withColumn(column, F.coalesce("kept_id", column)).drop("kept_id")

    return reduce(move, merged, fact).select(*schemas.FACT_COLUMNS)


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month")


def sales_restatement(raw: DataFrame, fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Invoices and sales per month of sale, as each month of arrival left them.

    Every version of an invoice adds to its month of sale when it arrives and
    takes away from it when the next one does. These changes are summed per pair
    of months; a state is the sum of all changes up to it, so neither the
    invoices nor the fact are repeated per state.
    """
    arrived = _month(utc_date("file_arrived_at"))
    # One entry per calendar month in which files arrived.
    states: list[dt.date] = sorted(r[0] for r in raw.select(arrived).distinct().collect())
    last = F.max(F.struct(F.struct(*schemas.ORDER_COLUMNS).alias("pos"), "full_date", "total")).alias("last")
    versions = (
        candidates(cleaned_wide(raw, labels_as_landed))
        .groupBy("invoice_id", arrived.alias("month"))
        .agg(last)
        .select("invoice_id", "month", _month("last.full_date").alias("sale_month"), "last.total")
    )
    # An invoice has at most one version a month.
    following = versions.withColumn("until", F.lead("month").over(Window.partitionBy("invoice_id").orderBy("month")))
    held = fact.select("invoice_id", "date_id", "total").join(
        broadcast_if_small(dates.where("full_date is not null").select("date_id", _month("full_date").alias("sale_month"))), "date_id"
    )
    first = versions.groupBy("invoice_id").agg(F.min("month").alias("month"))

    def changes(rows: DataFrame, month: Column, sign: int) -> DataFrame:
        valued = F.count("total") * sign
        return rows.groupBy(month.alias("month"), "sale_month").agg(
            (F.count("*") * sign).alias("invoices"), valued.alias("valued"), (F.sum("total") * sign).cast(SUM).alias("sales")
        )

    start = F.lit(states[0] if states else None).cast("date")
    parts = [
        changes(held, start, 1),
        changes(held.join(first, "invoice_id"), F.col("month"), -1),
        changes(versions, F.col("month"), 1),
        changes(following.where("until is not null"), F.col("until"), -1),
    ]
    every_state = F.array(*[F.lit(s) for s in states]).cast("array<date>")
    later = reduce(DataFrame.unionByName, parts).withColumn(
        "as_of_month", F.explode(F.filter(every_state, lambda s: s >= F.col("month")))
    )
    sums = later.groupBy("as_of_month", "sale_month").agg(
        F.sum("invoices").alias("invoices"), F.sum("valued").alias("valued"), F.sum("sales").cast(SUM).alias("sales")
    )
    return sums.where("invoices > 0").select(
        "as_of_month", "sale_month", "invoices", F.when(F.col("valued") > 0, F.col("sales")).alias("sales")
    )
