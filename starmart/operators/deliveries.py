"""What became of delivered lines and files: fates, winning lines, withdrawals, new spellings.

All steps read landed rows and need no dimension. An invoice's winning line is
its first candidate in feed order. Positions are compared by grouped minima, so
an invoice or label that holds a third of all lines collapses on each task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import utc_date
from starmart.functions.labels import clean_label
from starmart.operators.facts import candidates, ineligibility_reason
from starmart.operators.staging import cleaned_wide, labels_as_landed

SUM = "decimal(38,10)"
#: The landed fields besides the invoice id, by their names in the cleaned frame.
COMPARED = [
    "branch_name", "city", "customer_type", "gender", "product_line", "unit_price", "quantity", "tax", "sales",
    "full_date", "time", "payment_method", "cogs", "gross_margin_percentage", "gross_income", "rating",
]


def _position() -> Column:
    return F.struct(*schemas.ORDER_COLUMNS).alias("pos")


def new_candidates(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Landed rows that may enter the fact and whose invoice it lacks."""
    return candidates(cleaned_wide(raw, labels_as_landed)).join(fact.select("invoice_id"), "invoice_id", "left_anti")


def fact_load_lag(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Per new invoice, the days from its sale to the arrival of the file whose line won."""
    first = F.min(F.struct(_position(), "full_date")).alias("first")
    won = new_candidates(raw, fact).groupBy("invoice_id").agg(first)
    arrival = utc_date("first.pos.file_arrived_at")
    return won.select(
        "invoice_id",
        F.col("first.pos.file_path").alias("file_path"),
        F.col("first.full_date").alias("sale_date"),
        arrival.alias("arrival_date"),
        F.date_diff(arrival, F.col("first.full_date")).alias("lag_days"),
    )


def withdrawal_impact(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Per landed file, what a load would lose or take from other files without it.

    Of each invoice only the first line of each file matters, and of those the
    best two: the one that wins and the one that would. Each task keeps two files
    of an invoice at most before the shuffle.
    """
    line = F.min(F.struct("line_no", "total")).alias("line")
    per_file = new_candidates(raw, fact).groupBy("invoice_id", "file_arrived_at", "file_path").agg(line)
    order = Window.partitionBy("invoice_id").orderBy("file_arrived_at", "file_path")
    best = per_file.withColumn("place", F.row_number().over(order)).where("place <= 2")
    total = F.coalesce(F.col("line.total"), F.lit(0)).cast(SUM)
    pairs = best.groupBy("invoice_id").agg(
        F.max(F.when(F.col("place") == 1, F.col("file_path"))).alias("file_path"),
        F.sum(F.when(F.col("place") == 1, -total).otherwise(total)).cast(SUM).alias("change"),
        F.count("*").alias("files"),
    )
    won = pairs.groupBy("file_path").agg(
        F.count("*").alias("won"), F.count_if(F.col("files") == 1).alias("lost"), F.sum("change").cast(SUM).alias("change")
    )
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("won", "lost")}
    return (
        raw.select("file_path").distinct().join(won, "file_path", "left").withColumns(counts)
        .select("file_path", "won", "lost", (F.col("won") - F.col("lost")).alias("replaced"), F.coalesce("change", F.lit(0)).cast(SUM).alias("sales_change"))
    )


def _tally(rows: DataFrame, fate: Column, sign: int = 1) -> DataFrame:
    """Rows with a fate, as counts and sums that may be added up."""
    n = F.lit(sign).cast("long")
    return rows.select(
        "file_path", fate.alias("fate"), n.alias("rows"), (F.col("sales") * sign).cast("decimal(28,10)").alias("sales"),
        F.when(F.col("sales").isNotNull(), n).otherwise(0).alias("valued"),
    )


def reconcile(converted: DataFrame, rejected: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows and sales per file and fate over all delivered lines.

    ``converted`` holds every line; those of files that landing doesn't read
    have no ``file_arrived_at``. Exactly one line of each new invoice is
    inserted: the copies of the winning line are counted as repeats, less one.
    """
    read = F.col("file_arrived_at").isNotNull()
    unread = _tally(converted.where(~read), F.lit("not_read"))
    refused = _tally(converted.where(read).join(rejected.select("file_path"), "file_path", "left_semi"), F.lit("file_rejected"))
    landed = converted.where(read).join(rejected.select("file_path"), "file_path", "left_anti")
    rows = cleaned_wide(landed, labels_as_landed)
    incomplete = _tally(rows.where(ineligibility_reason().isNotNull()), F.lit("incomplete"))
    complete = candidates(rows)
    held = _tally(complete.join(fact.select("invoice_id"), "invoice_id", "left_semi"), F.lit("in_warehouse"))
    new = complete.join(fact.select("invoice_id"), "invoice_id", "left_anti").withColumn("fields", F.struct(*COMPARED))
    winners = new.groupBy("invoice_id").agg(F.min(F.struct(_position(), "fields")).alias("first"))
    same = F.col("fields").eqNullSafe(F.col("first.fields"))
    later = _tally(new.join(winners, "invoice_id"), F.when(same, "repeat").otherwise("changed"))
    won = winners.select(F.col("first.pos.file_path").alias("file_path"), F.col("first.fields.sales").alias("sales"))
    parts = [unread, refused, incomplete, held, later, _tally(won, F.lit("inserted")), _tally(won, F.lit("repeat"), -1)]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    sums = every.groupBy("file_path", "fate").agg(F.sum("rows").alias("rows"), F.sum("sales").cast(SUM).alias("sales"), F.sum("valued").alias("valued"))
    return sums.where("rows > 0").select("file_path", "fate", "rows", F.when(F.col("valued") > 0, F.col("sales")).alias("sales"))


def label_spelling_drift(raw: DataFrame) -> DataFrame:
    """When each raw label spelling first arrived, and whether its cleaned label was known by then."""
    cells = raw.unpivot(schemas.ORDER_COLUMNS, list(schemas.LABEL_FIELDS), "column_name", "raw_value").where("raw_value is not null")
    spellings = cells.groupBy("column_name", "raw_value").agg(F.min(_position()).alias("first")).withColumn("clean_value", clean_label("raw_value"))
    labels = spellings.groupBy("column_name", "clean_value").agg(F.min("first").alias("label_first"))
    return spellings.join(labels, ["column_name", "clean_value"]).select(
        "column_name",
        "raw_value",
        "clean_value",
        F.trunc(utc_date("first.file_arrived_at"), "month").alias("first_month"),
        F.col("first.file_path").alias("first_file"),
        (F.col("first") > F.col("label_first")).alias("known_label"),
    )
