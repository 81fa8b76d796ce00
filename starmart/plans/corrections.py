"""Jobs that change rows the warehouse already holds, and show how its figures moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import checks
from starmart.operators import corrections as C
from starmart.operators.dimensions import lowest_ids
from starmart.operators.facts import candidates, fact_rows, recurring_invoices, resolve_keys, split_by_recurrence
from starmart.operators.joins import broadcast_if_small
from starmart.operators.staging import cleaned_wide
from starmart.plans.common import landed_rows, prior_warehouse
from starmart.plans.dimensions import extend_onto_prior
from starmart.plans.facts import load_onto_prior
from starmart.plans.warehouse import LoadError, label_cleaner, raw_snapshot
from starmart.sources.storage import Warehouse, save


def apply_corrections(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Bring the fact in line with the last version of every invoice in ``raw``; returns what changed.

    The dimensions must hold the members of ``raw``. Changes are written to the
    run's scratch folder and checked first; then the corrected fact is written
    next to the old one, which readers see until the new one is whole.
    """
    wh.ensure(["sales_fact"])
    dims = {s.name: broadcast_if_small(lowest_ids(wh.read(s.table), s)) for s in schemas.DIMENSIONS}
    cleaner = label_cleaner(wh, raw)
    marks_path, current_path, changed_path = (wh.scratch(n) for n in ("recurring_invoices", "current_versions", "corrections"))
    ids = raw.where("invoice_id is not null").select("invoice_id")
    save(recurring_invoices(ids, raw.count()), marks_path)
    # An invoice that comes once has no other version to be compared with.
    once, again = (candidates(cleaned_wide(r, cleaner)) for r in split_by_recurrence(raw, wh.spark.read.parquet(marks_path)))
    last = C.last_per_invoice(again)
    save(fact_rows(resolve_keys(once, dims)).unionByName(fact_rows(resolve_keys(last, dims))), current_path)
    current = wh.spark.read.parquet(current_path)
    fact = wh.read("sales_fact")
    held = fact.join(broadcast_if_small(current.select("invoice_id")), "invoice_id", "left_semi")
    save(C.changed_rows(current, held), changed_path)
    wh.drop_scratch(current_path)
    changed = wh.spark.read.parquet(changed_path)
    if not checks.fact_key_problems(changed, {s.table: wh.read(s.table) for s in schemas.DIMENSIONS}).isEmpty():
        raise LoadError("corrections refused: key checks failed")
    if not changed.isEmpty():
        kept = fact.join(broadcast_if_small(changed.select("invoice_id")), "invoice_id", "left_anti")
        wh.replace(kept.select(*schemas.FACT_COLUMNS).unionByName(changed.select(*schemas.FACT_COLUMNS)), "sales_fact")
    return changed


def fact_apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows inserted or replaced so that the warehouse holds the last version of each delivered invoice."""
    wh, _ = extend_onto_prior(spark, source_dir, "corrections")
    return apply_corrections(wh, raw_snapshot(wh))


def merge_members(wh: Warehouse) -> DataFrame:
    """Merge label members that mean the same; returns the deleted ones with the fact rows they gave up.

    The fact with the kept ids is published before any member is deleted, so a
    stop in between leaves unused members, which the next run removes.
    """
    merged, fact = {}, wh.read("sales_fact")
    for name in C.LABEL_DIMENSIONS:
        spec = schemas.DIMENSION_BY_NAME[name]
        path = wh.scratch(f"merged_{name}")
        C.merged_members(wh.read(spec.table), spec).write.parquet(path)
        merged[name] = wh.spark.read.parquet(path)
    moved = reduce(DataFrame.unionByName, [m.withColumn("dimension", F.lit(n)) for n, m in merged.items()])
    path = wh.scratch("moved")
    (
        moved.join(C.member_uses(fact, C.LABEL_DIMENSIONS), ["dimension", "member_id"], "left")
        .select("dimension", "member_id", "kept_id", F.coalesce("fact_rows", F.lit(0).cast("long")).alias("fact_rows"))
        .write.parquet(path)
    )
    moved = wh.spark.read.parquet(path)
    if not moved.where("fact_rows > 0").isEmpty():
        fact = wh.replace(C.with_kept_ids(fact, merged), "sales_fact")
    if not moved.join(C.member_uses(fact, C.LABEL_DIMENSIONS), ["dimension", "member_id"], "left_semi").isEmpty():
        raise LoadError("merge refused: fact rows use members to be deleted")
    for name, members in merged.items():
        spec = schemas.DIMENSION_BY_NAME[name]
        if not members.isEmpty():
            gone = members.select(F.col("member_id").alias(spec.id_column))
            wh.replace(wh.read(spec.table).join(gone, spec.id_column, "left_anti").select(*spec.columns), spec.table)
    return moved


def dimension_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """After a load: the label members merged into others, and how many fact rows each one moved."""
    wh, _, _ = load_onto_prior(spark, source_dir, "dimension-merge")
    return merge_members(wh)


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per month of sale, as they stood after each month in which files arrived."""
    prior = prior_warehouse(spark, source_dir)
    return C.sales_restatement(landed_rows(spark, source_dir), prior["sales_fact"], prior["date_dim"])
