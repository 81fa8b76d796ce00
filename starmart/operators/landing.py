"""Landing: from delivered lines of text to typed raw rows.

A delivered line carries 17 text fields (plus an 18th when the line had one
too many). Landing reads only files directly in the landing folder whose
names end in ``.csv``, turns null tokens into NULL, converts each field to
its raw type and refuses a whole file when any present value fails to
convert or a line has an extra field, whatever it holds. Other files land every line, repeats
included.

Lines are never shuffled by file: failures are aggregated per file
(map-side partial aggregation, so a file holding a third of all lines costs
no more than any other), and the short list of refused files is
anti-joined back, which adaptive execution turns into a broadcast when it is
small and a skew-split sort-merge join when it is not. Composed lazily this
reads the lines twice; the load jobs convert once into a scratch table and
derive both results from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.labels import code_point_length
from starmart.operators.joins import broadcast_if_small
from starmart.functions.parsing import (
    NULL_TOKENS,
    null_if_token,
    parse_date,
    parse_decimal,
    parse_whole,
    with_parsed_time,
)

LANDING_FOLDER = "incoming"
LANDING_SUFFIX = ".csv"


def classify_files(files: DataFrame, folder: str = LANDING_FOLDER, suffix: str = LANDING_SUFFIX) -> DataFrame:
    """Add ``eligible`` and ``reason`` to a file listing.

    A file is read when it sits directly in ``folder`` (the scan is not
    recursive) and its name ends with ``suffix``, case-sensitively. Names
    starting with ``_`` or ``.`` are listed like any other.
    """
    in_folder = F.col("folder") == F.lit(folder)
    right_name = F.col("file_name").endswith(suffix)
    return files.withColumns(
        {
            "eligible": in_folder & right_name,
            "reason": F.when(~in_folder, "subfolder").when(~right_name, "extension"),
        }
    )


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Lines per file path, repeats included."""
    return lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))


def csv_folder_scan(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listed file, whether landing reads it and why not, and its line count."""
    counts = file_line_counts(lines)
    return (
        classify_files(files)
        .join(counts, "file_path", "left")
        .select(
            "file_path",
            "eligible",
            "reason",
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        )
    )


def eligible_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the files landing reads, with their file's arrival time for feed order.

    The file list is broadcast when its row count is under the limit, so the
    lines are never shuffled by file - a file holding a third of all lines
    would otherwise land in one task.
    """
    chosen = classify_files(files).where("eligible").select(
        "file_path", F.col("arrived_at").alias("file_arrived_at")
    )
    return lines.join(broadcast_if_small(chosen), "file_path", "inner")


def _typed(field: str, text: Column) -> Column:
    """The raw-typed value of one field whose null tokens are already NULL (time is handled apart)."""
    kind = schemas.RAW_TYPES[field]
    if field == "quantity":
        return parse_whole(text)
    if field == "date":
        return parse_date(text)
    if kind == schemas.DEC:
        return parse_decimal(text)
    return text


def convert_lines(lines: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Typed raw columns plus ``bad_values``: fields that failed, and an extra field, even an empty one.

    Each field of each line counts at most once. Columns other than the 17
    fields and the extra field (file path, line number, arrival) pass through.
    The work is staged - texts, then typed values, then failure flags - so
    each parse runs once per value.
    """
    tokens = NULL_TOKENS if tokens is None else tokens
    keep = [c for c in lines.columns if c not in schemas.RAW_FIELDS and c != schemas.EXTRA_FIELD]
    extra = F.col(schemas.EXTRA_FIELD) if schemas.EXTRA_FIELD in lines.columns else F.lit(None).cast("string")
    texts = lines.select(
        *keep,
        *[null_if_token(F.col(c), tokens).alias(f"_x_{c}") for c in schemas.RAW_FIELDS],
        extra.alias("_x_extra"),
    )
    texts = with_parsed_time(texts, "_x_time", "time")
    typed = texts.select(
        *keep,
        *[(F.col("time") if c == "time" else _typed(c, F.col(f"_x_{c}"))).alias(c) for c in schemas.RAW_FIELDS],
        *[F.col(f"_x_{c}") for c in schemas.RAW_FIELDS],
        "_x_extra",
    )
    failures = [F.when(code_point_length(F.col("_x_invoice_id")) > schemas.INVOICE_ID_WIDTH, 1).otherwise(0)]
    for c in schemas.RAW_FIELDS:
        if schemas.RAW_TYPES[c] != T.StringType() or c == "time":
            failures.append(F.when(F.col(f"_x_{c}").isNotNull() & F.col(c).isNull(), 1).otherwise(0))
    failures.append(F.when(F.col("_x_extra").isNotNull(), 1).otherwise(0))
    bad = failures[0]
    for f in failures[1:]:
        bad = bad + f
    return typed.select(*keep, *schemas.RAW_FIELDS, bad.alias("bad_values"))


def rejected_files(converted: DataFrame) -> DataFrame:
    """Files with any bad value: how many, the first line holding one, and all their lines."""
    return (
        converted.groupBy("file_path")
        .agg(
            F.sum("bad_values").cast("long").alias("bad_values"),
            F.min(F.when(F.col("bad_values") > 0, F.col("line_no"))).alias("first_bad_line"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("bad_values") > 0)
    )


def accepted_rows(converted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of files that were not refused, in the raw table's column order."""
    return converted.join(rejected.select("file_path"), "file_path", "left_anti").select(
        *schemas.RAW_OUTPUT_COLUMNS, "file_arrived_at"
    )


def files_with_repeats(rows: DataFrame) -> DataFrame:
    """The files that hold a line number more than once.

    Line numbers are collected in bitmaps, on each task before the shuffle, so
    no line is shuffled to find out.
    """
    different = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")))
    ranges = rows.groupBy("file_path", F.bitmap_bucket_number("line_no").alias("range")).agg(
        F.count(F.lit(1)).alias("lines"), different.alias("different")
    )
    return ranges.where("lines > different").select("file_path").distinct()


def one_per_line(rows: DataFrame, repeating: DataFrame) -> DataFrame:
    """Each line once; only files of ``repeating``, those with repeated lines, are shuffled."""
    repeated = rows.join(repeating, "file_path", "left_semi").dropDuplicates(schemas.LINE_COLUMNS)
    return rows.join(repeating, "file_path", "left_anti").unionByName(repeated)


def raw_typed_landing(lines: DataFrame, files: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Typed raw rows of every accepted eligible file, repeats included, with ``file_arrived_at``."""
    converted = convert_lines(eligible_lines(lines, files), tokens)
    return accepted_rows(converted, rejected_files(converted))


def landing_quarantine(lines: DataFrame, files: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Eligible files that landing refuses, with their failure counts."""
    converted = convert_lines(eligible_lines(lines, files), tokens)
    return rejected_files(converted).select("file_path", "bad_values", "first_bad_line", "rows")


def feed_order() -> list[Column]:
    """Sort keys of feed order: file arrival, file path, line number."""
    return [F.col(c) for c in schemas.ORDER_COLUMNS]


def raw_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows in feed order, numbered from 1 (a bounded top-k sort)."""
    top = raw.orderBy(*feed_order()).limit(n)
    w = Window.orderBy(*schemas.ORDER_COLUMNS)
    return top.select(F.row_number().over(w).cast("int").alias("rn"), *schemas.RAW_OUTPUT_COLUMNS)
