"""The fact load: one row per invoice, keyed to the six dimensions.

A cleaned row is a candidate when everything the key lookups need is
present. Per invoice the first candidate in feed order wins; that choice is
one grouped ``min`` over a struct that starts with the feed position, so the
map-side partial aggregate collapses repeats of a hot invoice id before the
shuffle. Keys are resolved against the dimensions, which are small and joined
by broadcast once their size is known. A load does so first, so that ids are
shuffled instead of labels, and it shuffles only rows whose invoice recurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.dimensions import null_safe_match
from starmart.operators.staging import staging_time_valid


def eligibility_tests() -> list[tuple[str, Column]]:
    """Tests in order; the first failing one names why a row cannot enter the fact.

    The empty string counts as present: only NULL fails.
    """
    return [
        ("invoice_id", F.col("invoice_id").isNull()),
        ("branch", F.col("branch_name").isNull()),
        ("city", F.col("city").isNull()),
        ("customer_type", F.col("customer_type").isNull()),
        ("product_line", F.col("product_line").isNull()),
        ("date", F.col("full_date").isNull()),
        ("time", ~staging_time_valid("time")),
        ("payment", F.col("payment_method").isNull()),
    ]


FACT_FIELDS = [
    "branch_name",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "full_date",
    "time",
    "payment_method",
    "quantity",
    "tax",
    "total",
    "cogs",
    "gross_income",
    "gross_margin_percentage",
    "rating",
]


def ineligibility_reason() -> Column:
    """NULL for a candidate, else the name of the first failing test."""
    expr = None
    for name, failed in eligibility_tests():
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def candidates(wide: DataFrame) -> DataFrame:
    """Cleaned rows that can enter the fact."""
    cond = None
    for _, failed in eligibility_tests():
        cond = ~failed if cond is None else cond & ~failed
    return wide.where(cond)


def first_per_invoice(
    cands: DataFrame, order: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """The first candidate of each invoice id in feed order, with ``fields`` (the fact's labels and measures)."""
    order, fields = order or schemas.ORDER_COLUMNS, fields or FACT_FIELDS
    first = F.min(F.struct(F.struct(*order).alias("pos"), *[F.col(c) for c in fields])).alias("_w")
    return cands.groupBy("invoice_id").agg(first).select(
        "invoice_id", *[F.col(f"_w.{c}").alias(c) for c in fields], F.col("_w.pos").alias("_pos")
    )


def recurring_invoices(ids: DataFrame, rows: int) -> DataFrame:
    """Marks for the invoice ids that ``ids`` (about ``rows`` rows) holds more than once, as bitmaps to broadcast.

    Ids are hashed to at most 2^28 marks, 32 MB. Every recurring id has its
    mark; a few others share one with them.
    """
    marks = 1 << min(28, max(15, (8 * rows).bit_length()))
    mark = F.pmod(F.col("hash"), F.lit(marks))
    again = ids.groupBy(F.xxhash64("invoice_id").alias("hash")).agg(F.count("*").alias("n")).where("n > 1")
    places = again.select(F.bitmap_bucket_number(mark).alias("range"), F.bitmap_bit_position(mark).alias("place"))
    bitmaps = places.repartition("range").groupBy("range").agg(F.bitmap_construct_agg("place").alias("bitmap"))
    return bitmaps.withColumn("marks", F.lit(marks))


def split_by_recurrence(rows: DataFrame, recurring: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose invoice has no mark in ``recurring``, and the others. No row is shuffled."""
    found = recurring.agg(F.max("marks")).first()[0]
    if found is None:
        return rows, rows.limit(0)
    mark = F.pmod(F.xxhash64("invoice_id"), F.lit(found))
    place = F.bitmap_bit_position(mark)
    bitmaps = recurring.select(F.col("range").alias("_range"), F.col("bitmap").alias("_bitmap"))
    marked = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(mark) == F.col("_range"), "left")
    byte = F.conv(F.hex(F.substring("_bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    recurs = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return marked.where(~recurs).select(*rows.columns), marked.where(recurs).select(*rows.columns)


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add the six dimension ids by matching keys, NULL equal to NULL.

    ``dims`` maps dimension name (``branch`` ... ``payment``) to a frame with
    the id and key columns; pass frames already wrapped in a broadcast hint
    when their size is known to be small.
    """
    out = rows
    for spec in schemas.DIMENSIONS:
        dim = dims[spec.name].select(spec.id_column, *[F.col(k).alias(f"_d_{k}") for k in spec.keys])
        cond = None
        for k in spec.keys:
            c = out[k].eqNullSafe(dim[f"_d_{k}"])
            cond = c if cond is None else cond & c
        out = out.join(dim, cond, "inner").drop(*[f"_d_{k}" for k in spec.keys])
    return out


def fact_rows(resolved: DataFrame) -> DataFrame:
    """The fact's 14 columns with their declared types."""
    return resolved.select(
        *[F.col(c).cast(schemas.FACT_SCHEMA[c].dataType).alias(c) for c in schemas.FACT_COLUMNS]
    )


def build_fact(wide: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows of an empty warehouse from cleaned rows and the dimensions built from them."""
    keyed = resolve_keys(candidates(wide), dims)
    return fact_rows(first_per_invoice(keyed, fields=schemas.FACT_COLUMNS[1:]))


def rejoin_staging(slices: dict[str, DataFrame]) -> DataFrame:
    """The seven staging slices joined back on (file_path, line_no, invoice_id).

    A line landed twice appears twice in every slice with identical values;
    each slice is first reduced to one row per line so the join cannot
    multiply rows. ``stg_time`` lacks lines whose time was invalid, so it is
    joined outer: those lines then carry a NULL time and fail eligibility.
    Invoice ids are compared, but not joined by: rows are dealt out by line once,
    for the reduction, and the joins find them there.
    """
    line = ["file_path", "line_no"]

    def one_per_line(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(line)

    base = one_per_line(slices["stg_sales"])
    out = base
    for name in ["stg_branch", "stg_customer", "stg_date", "stg_payment", "stg_product", "stg_time"]:
        s = one_per_line(slices[name]).drop("file_arrived_at")
        extra = [c for c in s.columns if c not in (*line, "invoice_id") and c not in out.columns]
        s = s.select(*line, F.col("invoice_id").alias("_inv"), *extra)
        # Written as no equality, which Spark would make a key of the join.
        same_invoice = F.coalesce(out["invoice_id"] == s["_inv"], out["invoice_id"].isNull() & s["_inv"].isNull())
        cond = (out["file_path"] == s["file_path"]) & (out["line_no"] == s["line_no"]) & same_invoice
        how = "left" if name == "stg_time" else "inner"
        out = out.join(s, cond, how).drop(s["file_path"]).drop(s["line_no"]).drop("_inv")
    return out


def compare_facts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Invoices whose fact rows differ in any column (NULL equal NULL), with the first differing column."""
    cols = [c for c in schemas.FACT_COLUMNS if c != "invoice_id"]
    l = left.select("invoice_id", F.lit(True).alias("_in_l"), *[F.col(c).alias(f"l_{c}") for c in cols])
    r = right.select(
        F.col("invoice_id").alias("_inv_r"), F.lit(True).alias("_in_r"), *[F.col(c).alias(f"r_{c}") for c in cols]
    )
    joined = l.join(r, l["invoice_id"] == r["_inv_r"], "full_outer")
    mismatch = F.when(F.col("_in_l").isNull() | F.col("_in_r").isNull(), F.lit("invoice_id"))
    for c in cols:
        mismatch = mismatch.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c))
    return joined.select(
        F.coalesce(F.col("invoice_id"), F.col("_inv_r")).alias("invoice_id"), mismatch.alias("mismatch")
    ).where(F.col("mismatch").isNotNull())


__all__ = [
    "build_fact",
    "candidates",
    "compare_facts",
    "eligibility_tests",
    "fact_rows",
    "first_per_invoice",
    "ineligibility_reason",
    "null_safe_match",
    "recurring_invoices",
    "rejoin_staging",
    "resolve_keys",
    "split_by_recurrence",
]
