"""Load steps that write the warehouse: landing, staging, dimensions, fact.

Each step reads what the previous one wrote, so every layer can run alone
and a failed run can simply be started again:

* landing appends accepted files to ``raw_sales_data`` (not idempotent by
  design: delivering a file twice lands it twice);
* staging replaces the seven ``stg_*`` tables together, from one snapshot of raw;
* dimensions gain only members they lack, numbered after the highest id;
* the fact gains only invoices it lacks, never updating a row.

Nothing ever overwrites a table the same plan reads. New dimension members
and new fact rows are first written to a scratch folder of the run, checked,
and only then appended, so a stop between steps leaves a warehouse that a
rerun completes without changing any id.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import checks
from starmart.operators.dimensions import lowest_ids, max_id, new_members
from starmart.operators.facts import (
    candidates,
    fact_rows,
    first_per_invoice,
    recurring_invoices,
    resolve_keys,
    split_by_recurrence,
)
from starmart.operators.joins import broadcast_if_small
from starmart.operators.landing import (
    accepted_rows,
    classify_files,
    convert_lines,
    eligible_lines,
    rejected_files,
)
from starmart.operators.staging import (
    Cleaner,
    clean_by_lookup,
    clean_per_row,
    cleaned_wide,
    labels_as_landed,
    spelling_lookup,
    stage,
)
from starmart.sources.storage import Warehouse, new_load_id, save
from starmart.sources.tables import Feed


T = TypeVar("T")

# Staging slices that carry cleaned labels.
LABEL_SLICES = {"stg_branch", "stg_customer", "stg_payment", "stg_product"}


class LoadError(RuntimeError):
    """A load refused to write because a check failed."""


@dataclass
class LoadReport:
    """Row counts a load observed, step by step."""

    counts: dict[str, int] = field(default_factory=dict)
    new_members: dict[str, int] = field(default_factory=dict)
    width_violations: int = 0

    def add(self, other: "LoadReport") -> None:
        for k, v in other.counts.items():
            self.counts[k] = self.counts.get(k, 0) + v
        for k, v in other.new_members.items():
            self.new_members[k] = self.new_members.get(k, 0) + v
        self.width_violations += other.width_violations


def seed_from(wh: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Start ``wh`` (a fresh run folder) from an existing warehouse.

    The fact becomes a read-only base that loads append to - it grows with
    the data and is never copied. Dimensions, small and of fixed size, are
    copied so that every mode, ``replace`` included, can write them.
    """
    for name, df in tables.items():
        if name == "sales_fact":
            wh.base[name] = df.select(*_declared_columns(name))
        else:
            wh.write(df.select(*_declared_columns(name)), name)


def _declared_columns(table: str) -> list[str]:
    if table == "sales_fact":
        return schemas.FACT_COLUMNS
    return schemas.DIMENSION_BY_NAME[table.removesuffix("_dim")].columns


def land(wh: Warehouse, feed: Feed, tokens: list[str] | None = None) -> tuple[LoadReport, DataFrame]:
    """Append the feed's accepted files to the raw table under a new ``load_id``.

    Every eligible line is converted once, into the run's scratch folder,
    with its count of failed values. The refused files are aggregated from
    that copy (to this load's quarantine), and the lines of the other files
    are appended from it - parsing, the costly part, never runs twice. The
    copy is removed after the append. Every
    load appends a folder of its own, a ``load_id`` partition, so reading this
    load's rows back - to stage a single batch - opens no file of other loads.
    """
    wh.ensure(["raw_sales_data"])
    spark = wh.spark
    load_id = new_load_id()
    converted_path = wh.scratch("converted")
    save(convert_lines(eligible_lines(feed.lines, feed.files), tokens), converted_path)
    converted = spark.read.parquet(converted_path)

    quarantine_path = wh.scratch("quarantine")
    rejected_files(converted).withColumn("load_id", F.lit(load_id)).write.parquet(quarantine_path)
    rejected = spark.read.parquet(quarantine_path)
    rejected.write.mode("append").parquet(wh.path("landing_quarantine"))

    accepted = accepted_rows(converted, broadcast_if_small(rejected.select("file_path")))
    own_path = f"{wh.path('raw_sales_data')}/load_id={load_id}"
    save(accepted, own_path)
    wh.drop_scratch(converted_path)

    report = LoadReport()
    report.counts["files_listed"] = feed.files.count()
    report.counts["files_eligible"] = classify_files(feed.files).where("eligible").count()
    report.counts["files_rejected"] = rejected.count()
    batch = spark.read.schema(accepted.schema).parquet(own_path).withColumn("load_id", F.lit(load_id))
    report.counts["raw_rows"] = batch.count()
    return report, batch


def raw_snapshot(wh: Warehouse) -> DataFrame:
    """The raw table as one fixed snapshot; a missing raw table is an error."""
    if not wh.exists("raw_sales_data"):
        raise LoadError(f"raw snapshot missing: {wh.path('raw_sales_data')}")
    return wh.read("raw_sales_data")


def in_parallel(tasks: dict[str, Callable[[], T]], workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions from several threads; Spark schedules their jobs side by side."""
    if len(tasks) <= 1:
        return {k: fn() for k, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}


# Distinct label spellings cleaned once and broadcast; beyond this many,
# labels are cleaned row by row instead.
SPELLING_LIMIT = 1_000_000


def label_cleaner(wh: Warehouse, raw: DataFrame) -> Cleaner:
    """How this load cleans labels: by a broadcast lookup of the distinct spellings when few enough.

    The spellings are written to the run's scratch folder and counted there,
    so the broadcast has a checked size; otherwise every row is cleaned with
    the column expression.
    """
    path = wh.scratch("spellings")
    spelling_lookup(raw).write.parquet(path)
    lookup = wh.spark.read.parquet(path)
    return clean_by_lookup(lookup) if lookup.count() <= SPELLING_LIMIT else clean_per_row


def stage_tables(
    wh: Warehouse,
    raw: DataFrame,
    names: list[str] | None = None,
    cleaner: Cleaner | None = None,
    before_table: Callable[[str], None] | None = None,
) -> LoadReport:
    """Replace the staging tables with slices of ``raw`` and count their rows.

    The tables change together once all are written; a refresh that stops
    earlier changes none. ``before_table`` is called with the name of each
    table before it is written; an error it raises stops the refresh.

    ``raw`` is resolved once, so every slice sees the same files; each slice
    reads only its own columns of the snapshot. The seven writes are
    independent and run as concurrent jobs.
    """
    snapshot = raw.drop("load_id")
    names = names or schemas.STAGING_TABLES
    if cleaner is None:
        cleaner = label_cleaner(wh, snapshot) if any(n in LABEL_SLICES for n in names) else clean_per_row

    versions = wh.versions(names[0])
    version = versions.begin()

    def write(name: str) -> Callable[[], int]:
        target = versions.target(version, name)

        def run() -> int:
            if before_table:
                before_table(name)
            save(stage(snapshot, name, cleaner), target)
            return wh.spark.read.parquet(target).count()

        return run

    report = LoadReport()
    report.counts.update(in_parallel({name: write(name) for name in names}))
    versions.publish(version)
    return report


def refresh_dimensions(
    wh: Warehouse, specs: list[schemas.DimensionSpec] | None = None, mode: str = "extend"
) -> LoadReport:
    """Bring each dimension up to date with its staging table.

    ``extend`` keeps every existing member and id and appends the new ones.
    ``replace`` renumbers from 1 and is refused - before anything is written -
    while fact rows use any existing member. An empty staging table leaves
    its dimension untouched. The six dimensions are independent and are
    refreshed as concurrent jobs.
    """
    specs = specs or schemas.DIMENSIONS
    wh.ensure([s.table for s in specs])
    if mode == "replace" and wh.exists("sales_fact"):
        tables = {s.table: wh.read(s.table) for s in specs}
        used = checks.restrict_delete_check({**tables, "sales_fact": wh.read("sales_fact")})
        if not used.isEmpty():
            raise LoadError("replace refused: fact rows use members of the dimensions")

    def refresh(spec: schemas.DimensionSpec) -> Callable[[], tuple[int, int]]:
        def run() -> tuple[int, int]:
            staged = wh.read(spec.staging)
            if staged.isEmpty():
                return 0, 0
            existing = wh.read(spec.table)
            if mode == "replace":
                start, target_mode, existing = 0, "overwrite", existing.limit(0)
            else:
                start, target_mode = max_id(existing, spec.id_column), "append"
            path = wh.scratch(spec.table)
            new_members(staged, existing, spec, start).write.parquet(path)
            fresh = wh.spark.read.parquet(path)
            added, too_wide = fresh.agg(F.count(F.lit(1)), F.count(F.when(checks.too_wide(spec.table), 1))).first()
            if added or target_mode == "overwrite":
                fresh.write.mode(target_mode).parquet(wh.path(spec.table))
            return added, too_wide

        return run

    results = in_parallel({spec.name: refresh(spec) for spec in specs})
    report = LoadReport()
    for name, (added, too_wide) in results.items():
        report.new_members[name] = added
        report.width_violations += too_wide
    return report


# New invoices of one load broadcast against the fact's ids; beyond this
# many, the load's invoices and the fact are joined by a shuffle instead.
NEW_INVOICE_BROADCAST_LIMIT = 5_000_000


def unseen_invoices(
    firsts: DataFrame, fact: DataFrame, bound: int, limit: int = NEW_INVOICE_BROADCAST_LIMIT
) -> DataFrame:
    """Rows of ``firsts`` (one per invoice) whose invoice the fact lacks.

    ``bound`` is a proven upper bound on the rows of ``firsts`` - the count
    of raw rows being loaded. A load usually brings few invoices next to a
    large fact; when the bound is under ``limit``, the fact's invoice ids are
    probed against a broadcast of the load's ids - the fact is scanned for
    one column and never shuffled - and only the ids found are anti-joined
    away. Beyond the limit both sides are shuffled by invoice id.
    """
    if bound <= limit:
        ids = F.broadcast(firsts.select("invoice_id"))
        already = fact.select("invoice_id").join(ids, "invoice_id", "left_semi")
        # A subset of the load's ids, so within the same bound.
        return firsts.join(F.broadcast(already), "invoice_id", "left_anti")
    return firsts.join(fact.select("invoice_id"), "invoice_id", "left_anti")


def new_fact_rows(
    wh: Warehouse, raw: DataFrame, fact: DataFrame, cleaner: Cleaner | None = None, path: str | None = None
) -> tuple[LoadReport, DataFrame]:
    """One checked row per invoice of ``raw`` that ``fact`` lacks, in ``path``, a scratch folder of the run."""
    cleaner = cleaner or label_cleaner(wh, raw)
    dims = {s.name: broadcast_if_small(lowest_ids(wh.read(s.table), s)) for s in schemas.DIMENSIONS}
    report = LoadReport()
    report.counts["fact_before"] = fact.count()
    report.counts["candidate_rows"] = candidates(cleaned_wide(raw, labels_as_landed)).count()

    loaded = raw.count()
    ids = raw.where("invoice_id is not null").select("invoice_id")
    if report.counts["fact_before"]:
        ids = ids.unionByName(fact.select("invoice_id"))
    marks_path, path = wh.scratch("recurring_invoices"), path or wh.scratch("fact_new")
    save(recurring_invoices(ids, loaded), marks_path)

    def keyed(rows: DataFrame) -> DataFrame:
        return resolve_keys(candidates(cleaned_wide(rows, cleaner)), dims)

    # An invoice that comes once and is in no fact row needs no comparison with others.
    once, again = split_by_recurrence(raw, wh.spark.read.parquet(marks_path))
    firsts = first_per_invoice(keyed(again), fields=schemas.FACT_COLUMNS[1:])
    unseen = unseen_invoices(firsts, fact, loaded) if report.counts["fact_before"] else firsts
    save(fact_rows(keyed(once)).unionByName(fact_rows(unseen)), path)
    new_rows = wh.spark.read.parquet(path)

    problems = checks.fact_key_problems(new_rows, {s.table: wh.read(s.table) for s in schemas.DIMENSIONS})
    if not problems.isEmpty():
        raise LoadError("fact load refused: key checks failed")
    report.counts["fact_inserted"] = new_rows.count()
    report.counts["fact_after"] = report.counts["fact_before"] + report.counts["fact_inserted"]
    return report, new_rows


def load_fact(wh: Warehouse, raw: DataFrame, cleaner: Cleaner | None = None) -> tuple[LoadReport, DataFrame]:
    """Append one fact row per invoice the fact lacks; return the counts and the new rows.

    New rows go to the run's scratch folder first; keys are checked there
    and only then their files are moved into the fact, so a refused load writes
    nothing and no row is written twice.
    """
    wh.ensure(["sales_fact"])
    path = wh.scratch("fact_new")
    report, _ = new_fact_rows(wh, raw, wh.read("sales_fact"), cleaner, path)
    return report, wh.take_over(path, "sales_fact")


def table_counts(wh: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """One row per table with its current row count."""
    rows = [(t, wh.read(t).count() if wh.exists(t) else 0) for t in tables or schemas.ALL_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")
