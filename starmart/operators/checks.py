"""Integrity checks: each returns the violating rows; no row means the check passes.

Parquet tables carry no constraints, so keys, references and widths are
checked by Spark jobs before a load writes. Every check is a grouped
aggregate or an anti/semi join on ids - no check gathers a table on the
driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.labels import clean_label, code_point_length
from starmart.functions.parsing import null_if_token
from starmart.operators.joins import broadcast_if_small

# Primary key of each warehouse table.
PRIMARY_KEYS = {"sales_fact": "invoice_id", **{d.table: d.id_column for d in schemas.DIMENSIONS}}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(key).isNull() | (F.col("occurrences") > 1))
        .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "occurrences")
    )


def primary_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([primary_key_violations(df, t, PRIMARY_KEYS[t]) for t, df in tables.items()])


def foreign_key_check(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL id has no row in its dimension."""
    parts = []
    for spec in schemas.DIMENSIONS:
        ids = broadcast_if_small(dims[spec.table].select(spec.id_column))
        dangling = fact.select("invoice_id", spec.id_column).where(F.col(spec.id_column).isNotNull())
        parts.append(
            dangling.join(ids, spec.id_column, "left_anti").select(
                "invoice_id", F.lit(spec.id_column).alias("column_name"), F.col(spec.id_column).cast("int").alias("id")
            )
        )
    return _union(parts)


def restrict_delete_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Members fact rows still use, per dimension present in ``tables``; they may not be deleted."""
    fact = tables["sales_fact"]
    parts = []
    for spec in schemas.DIMENSIONS:
        if spec.table not in tables:
            continue
        used = fact.groupBy(spec.id_column).agg(F.count(F.lit(1)).alias("fact_rows"))
        members = broadcast_if_small(tables[spec.table].select(spec.id_column))
        parts.append(
            used.join(members, spec.id_column, "left_semi").select(
                F.lit(spec.name).alias("dimension"), F.col(spec.id_column).cast("int").alias("member_id"), "fact_rows"
            )
        )
    return _union(parts)


def too_wide(table: str) -> Column:
    """True for a row of ``table`` with any value longer than its declared width."""
    cond = F.lit(False)
    for col, width in schemas.DIMENSION_WIDTHS.get(table, {}).items():
        cond = cond | F.coalesce(code_point_length(F.col(col)) > width, F.lit(False))
    return cond


def fact_key_problems(new_rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Reasons new fact rows may not be appended: repeated or NULL ids, over-long ids, dangling keys.

    Rows already in the fact cannot appear: new rows come from an anti join
    against it. The checks here need no join with the existing fact.
    """
    pk = primary_key_violations(new_rows, "sales_fact", "invoice_id").select(
        F.lit("primary_key").alias("problem"), F.col("key_value").alias("detail")
    )
    long_ids = new_rows.where(code_point_length("invoice_id") > schemas.FACT_INVOICE_ID_WIDTH).select(
        F.lit("invoice_id_width").alias("problem"), F.col("invoice_id").alias("detail")
    )
    fk = foreign_key_check(new_rows, dims).select(
        F.lit("foreign_key").alias("problem"), F.concat_ws(":", "column_name", F.col("id").cast("string")).alias("detail")
    )
    return _union([pk, long_ids, fk])


def max_length_check(lines: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Values longer than the declared widths, on raw lines before any load writes them.

    The invoice id is measured on its raw text; labels after cleaning. One
    row per column and violating value, with the number of rows holding it.
    """
    parts = []
    inv = null_if_token(F.col("invoice_id"), tokens)
    parts.append(
        lines.select(F.lit("invoice_id").alias("column_name"), inv.alias("value"), F.lit(schemas.INVOICE_ID_WIDTH).alias("width"))
    )
    for field, width in schemas.LABEL_WIDTHS.items():
        parts.append(
            lines.select(
                F.lit(field).alias("column_name"),
                clean_label(null_if_token(F.col(field), tokens)).alias("value"),
                F.lit(width).alias("width"),
            )
        )
    values = _union(parts).withColumn("length", code_point_length("value"))
    return (
        values.where(F.col("length") > F.col("width"))
        .groupBy("column_name", "value", "width", "length")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "value", F.col("width").cast("int"), F.col("length").cast("int"), "rows")
    )


def measure_consistency(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Landed lines whose measures disagree: cost, tax, total and gross income.

    Each test applies only when all its inputs are present; a line landed
    twice is reported once.
    """
    tol = F.lit(tolerance).cast("decimal(10,4)")
    tests = [
        ("cogs", F.abs(F.col("cogs") - F.col("unit_price") * F.col("quantity")) > tol),
        ("tax", F.abs(F.col("tax_5_percent") - F.lit(0.05).cast("decimal(4,2)") * F.col("cogs")) > tol),
        ("total", F.abs(F.col("sales") - (F.col("cogs") + F.col("tax_5_percent"))) > tol),
        ("income", F.abs(F.col("gross_income") - F.col("tax_5_percent")) > tol),
    ]
    failing = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in tests]), lambda x: x.isNotNull()
    )
    return (
        raw.select("file_path", "line_no", "invoice_id", F.explode(failing).alias("test"))
        .dropDuplicates(["file_path", "line_no", "test"])
        .select("file_path", "line_no", "test", "invoice_id")
    )
