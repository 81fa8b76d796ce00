"""Staging: the raw table split into seven cleaned vertical slices.

Every slice keeps the line's identity (``file_path``, ``line_no``), the
invoice id as landed and, when present, ``file_arrived_at`` so dimensions can
be numbered in feed order. All but ``stg_time`` keep every raw row. The
slices are narrow projections of one scan; no shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_parts, time_parts
from starmart.functions.labels import clean_label
from starmart.functions.parsing import has_fraction
from starmart.schemas import LABEL_FIELDS

IDENTITY = ["file_path", "line_no", "invoice_id"]

# Adds ``_clean_<field>`` for each named label field of a frame.
Cleaner = Callable[[DataFrame, list[str]], DataFrame]


def clean_per_row(df: DataFrame, fields: list[str]) -> DataFrame:
    """Clean every row's labels with the column expression."""
    return df.withColumns({f"_clean_{f}": clean_label(f) for f in fields})


def labels_as_landed(df: DataFrame, fields: list[str]) -> DataFrame:
    """Leave labels as they are, for jobs that only ask which are NULL: cleaning changes none of that."""
    return df.withColumns({f"_clean_{f}": F.col(f) for f in fields})


def spelling_lookup(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Each distinct non-NULL spelling of the label fields with its cleaned form.

    One pass over the label columns; repeats collapse in the partial
    aggregate on every task, and only the distinct spellings are cleaned.
    """
    fields = fields or list(LABEL_FIELDS)
    spellings = (
        raw.select(*fields)
        .unpivot([], fields, "column_name", "raw_value")
        .where(F.col("raw_value").isNotNull())
        .distinct()
    )
    return spellings.withColumn("clean_value", clean_label("raw_value"))


def clean_by_lookup(lookup: DataFrame) -> Cleaner:
    """Clean labels by joining each field to its spellings, broadcast.

    The lookup must be small enough to broadcast (checked by the caller); a
    row then costs one hash probe per field instead of pattern matching.
    """

    def run(df: DataFrame, fields: list[str]) -> DataFrame:
        for f in fields:
            spellings = lookup.where(F.col("column_name") == F.lit(f)).select(
                F.col("raw_value").alias(f"_raw_{f}"), F.col("clean_value").alias(f"_clean_{f}")
            )
            df = df.join(F.broadcast(spellings), df[f] == F.col(f"_raw_{f}"), "left").drop(f"_raw_{f}")
        return df

    return run


def _carry(raw: DataFrame) -> list[str]:
    return ["file_arrived_at"] if "file_arrived_at" in raw.columns else []


def _slice(raw: DataFrame, columns: list[Column]) -> DataFrame:
    return raw.select(*IDENTITY, *columns, *_carry(raw))


def _cleaned(col: str) -> Column:
    return F.col(f"_clean_{col}")


def stg_branch(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    c = cleaner(raw, ["branch", "city"])
    return _slice(c, [_cleaned("branch").alias("branch_name"), _cleaned("city").alias("city")])


def stg_customer(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    c = cleaner(raw, ["customer_type", "gender"])
    return _slice(
        c, [_cleaned("customer_type").alias("customer_type"), _cleaned("gender").alias("gender"), F.col("rating")]
    )


def stg_date(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    parts = date_parts("date")
    return _slice(raw, [F.col("date").alias("full_date"), *[v.alias(k) for k, v in parts.items()]])


def staging_time_valid(time_col: Column | str = "time") -> Column:
    """A time the staging format accepts: present, whole seconds. Names the time once, so a filter parses it once."""
    return F.coalesce(~has_fraction(time_col), F.lit(False))


def stg_time(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    parts = time_parts("time")
    return _slice(raw.where(staging_time_valid()), [F.col("time"), *[v.alias(k) for k, v in parts.items()]])


def stg_payment(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    return _slice(cleaner(raw, ["payment"]), [_cleaned("payment").alias("payment_method")])


def stg_sales(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    return _slice(
        raw,
        [
            F.col("quantity"),
            F.col("sales"),
            F.col("cogs"),
            F.col("gross_income"),
            F.col("gross_margin_percentage"),
            F.col("tax_5_percent").alias("tax"),
            F.col("sales").alias("total"),
        ],
    )


def stg_product(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    return _slice(cleaner(raw, ["product_line"]), [_cleaned("product_line").alias("product_line"), F.col("unit_price")])


STAGERS: dict[str, Callable[..., DataFrame]] = {
    "stg_branch": stg_branch,
    "stg_customer": stg_customer,
    "stg_date": stg_date,
    "stg_time": stg_time,
    "stg_payment": stg_payment,
    "stg_sales": stg_sales,
    "stg_product": stg_product,
}


def stage(raw: DataFrame, name: str, cleaner: Cleaner = clean_per_row) -> DataFrame:
    """One staging slice by name; an unknown name returns the input unchanged."""
    fn = STAGERS.get(name)
    return raw if fn is None else fn(raw, cleaner)


def cleaned_wide(raw: DataFrame, cleaner: Cleaner = clean_per_row) -> DataFrame:
    """All staging columns of a raw row in one projection: the input of the fact load.

    Building the fact from this frame avoids rejoining seven slices of the
    same rows. ``time`` stays as landed; candidates need it whole-second.
    """
    dparts = date_parts("date")
    c = cleaner(raw, list(LABEL_FIELDS))
    return c.select(
        *IDENTITY,
        *_carry(raw),
        _cleaned("branch").alias("branch_name"),
        _cleaned("city").alias("city"),
        _cleaned("customer_type").alias("customer_type"),
        _cleaned("gender").alias("gender"),
        _cleaned("product_line").alias("product_line"),
        F.col("unit_price"),
        F.col("date").alias("full_date"),
        *[v.alias(k) for k, v in dparts.items()],
        F.col("time"),
        _cleaned("payment").alias("payment_method"),
        F.col("quantity"),
        F.col("sales"),
        F.col("tax_5_percent").alias("tax"),
        F.col("sales").alias("total"),
        F.col("cogs"),
        F.col("gross_income"),
        F.col("gross_margin_percentage"),
        F.col("rating"),
    )
