"""Profiles of the delivered files: repeats, doubled lines, late sales.

Everything here is a grouped aggregate per file or a window over some
thousand lines: a file holding a third of all lines is reduced on every task
before the shuffle, and no per-file window puts a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.calendar import utc_date
from starmart.functions.parsing import null_if_token, parse_date
from starmart.operators.landing import classify_files

TEXT_FIELDS = [*schemas.RAW_FIELDS, schemas.EXTRA_FIELD]
# Lines of a file that are compared in one group.
BLOCK_LINES = 10_000


def _against_previous(lines: DataFrame) -> DataFrame:
    """Each row of ``lines`` with ``repeats``, whether its 18 text fields equal those of the previous line of
    its file, and ``again``, whether it is one more copy of its line.

    Fields are compared NULL-safe by a 64-bit hash, case and spaces significant.
    Rows meet in blocks of neighbouring lines, so the work spreads by line, not
    by file; the last line of a block also stands before the next one.
    """
    fields = [x for c in TEXT_FIELDS for x in (F.col(c), F.col(c).isNull())]  # a NULL alone would not change the hash
    rows = lines.select("file_path", "line_no", "invoice_id", F.xxhash64(*fields).alias("_fields"))
    block, following = (F.floor((F.col("line_no") + i) / BLOCK_LINES) for i in (0, 1))
    placed = rows.select("*", F.explode(F.array_distinct(F.array(block, following))).alias("_block"))
    by_line = Window.partitionBy("file_path", "_block").orderBy("line_no")
    previous = F.first("_fields").over(by_line.rangeBetween(-1, -1))
    compared = placed.select(
        "*",
        F.coalesce(previous == F.col("_fields"), F.lit(False)).alias("repeats"),
        F.coalesce(F.lag("line_no").over(by_line) == F.col("line_no"), F.lit(False)).alias("again"),
    )
    return compared.where(F.col("_block") == block).drop("_fields", "_block")


def doubled_lines(lines: DataFrame) -> DataFrame:
    """Lines whose 18 text fields equal those of the previous line of the same file.

    Each line counts once; a file landed twice holds identical copies.
    """
    return _against_previous(lines).where(F.col("repeats") & ~F.col("again")).select(
        "file_path", "line_no", (F.col("line_no") - 1).alias("repeat_of"), "invoice_id"
    )


def file_profile(files: DataFrame, lines: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Per delivered file: lines, distinct lines, whether it landed twice, doubled lines,
    distinct invoices and the range of parseable sale dates."""
    counts = _against_previous(lines).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("again")).alias("distinct_lines"),
        F.max("again").alias("landed_twice"),
        F.count_if(F.col("repeats") & ~F.col("again")).alias("doubled_lines"),
    )
    invoices = (
        lines.select("file_path", null_if_token(F.col("invoice_id"), tokens).alias("inv"))
        .where(F.col("inv").isNotNull())
        .distinct()
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    dated = lines.select("file_path", parse_date(null_if_token(F.col("date"), tokens)).alias("d"))
    dates = dated.groupBy("file_path").agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"))
    out = files.select("file_path")
    for part in [counts, invoices, dates]:
        out = out.join(part, "file_path", "left")
    return out.select(
        "file_path",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_lines", F.lit(0)).cast("long").alias("distinct_lines"),
        F.coalesce("landed_twice", F.lit(False)).alias("landed_twice"),
        F.coalesce("doubled_lines", F.lit(0)).cast("long").alias("doubled_lines"),
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        "first_date",
        "last_date",
    )


def late_lines(raw: DataFrame, files: DataFrame, rejected: DataFrame, days: int = 3) -> DataFrame:
    """Per accepted file: landed rows, rows dated more than ``days`` before the file's UTC arrival
    date, and the greatest lateness in days."""
    arrival = utc_date("file_arrived_at")
    lateness = F.datediff(arrival, F.col("date"))
    per_file = raw.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count(F.when(lateness > days, 1)).alias("late_rows"),
        F.max(lateness).alias("max_days_late"),
    )
    accepted = (
        classify_files(files).where("eligible").select("file_path").join(rejected.select("file_path"), "file_path", "left_anti")
    )
    return accepted.join(per_file, "file_path", "left").select(
        "file_path",
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        F.col("max_days_late").cast("int").alias("max_days_late"),
    )
