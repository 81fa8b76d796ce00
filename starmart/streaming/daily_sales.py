"""Running daily sales per branch and city, with late rows counted apart.

A row is late when its file arrived at or after its sale date's midnight
UTC plus 72 hours; late rows never change on-time figures.

Each micro-batch writes its partial sums per (sale day, branch, city) to a
folder of its own, which a replay replaces. A day's figures are the sums of
all partials. What closes a day is the arrival of files, never the sale dates
in them: once a file has arrived 72 hours after the day's midnight, no on-time
row for it can still come. A sale dated in the future closes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.calendar import utc_midnight_micros
from starmart.functions.labels import clean_label

LATE_AFTER_MICROS = 72 * 3_600_000_000


def is_late() -> Column:
    return F.unix_micros(F.col("file_arrived_at")) >= utc_midnight_micros("date") + F.lit(LATE_AFTER_MICROS)


def sales_rows(raw: DataFrame) -> DataFrame:
    """Landed rows with a date, branch and city, as written by the till, marked late or on time."""
    return raw.select(
        F.col("date").alias("full_date"),
        F.col("branch").alias("branch_name"),
        "city",
        F.col("sales"),
        F.col("file_arrived_at"),
        is_late().alias("late"),
    ).where(F.col("full_date").isNotNull() & F.col("branch_name").isNotNull() & F.col("city").isNotNull())


KEY = ["full_date", "branch_name", "city"]
PARTIALS = (
    "full_date date, branch_name string, city string, on_time_rows bigint, on_time_sales decimal(38,10), "
    "late_rows bigint, newest_file timestamp"
)


def partial_sums(rows: DataFrame) -> DataFrame:
    """Sums per day, branch and city. Labels are cleaned once per sum of a spelling, not once a row."""
    spelled = rows.groupBy(*KEY).agg(
        F.count_if(~F.col("late")).alias("on_time_rows"),
        F.sum(F.when(~F.col("late"), F.col("sales"))).cast("decimal(38,10)").alias("on_time_sales"),
        F.count_if("late").alias("late_rows"),
        F.max("file_arrived_at").alias("newest_file"),
    )
    cleaned = spelled.withColumns({c: clean_label(c) for c in ("branch_name", "city")})
    return cleaned.groupBy(*KEY).agg(
        F.sum("on_time_rows").alias("on_time_rows"),
        F.sum("on_time_sales").cast("decimal(38,10)").alias("on_time_sales"),
        F.sum("late_rows").alias("late_rows"),
        F.max("newest_file").alias("newest_file"),
    )


def start_daily_sales_stream(spark: SparkSession, raw_path: str, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start summing the landed rows, many files to a micro-batch."""

    def add(batch: DataFrame, batch_id: int) -> None:
        partial_sums(sales_rows(batch)).write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id}")

    stream = spark.readStream.schema(schemas.RAW_SCHEMA).option("maxFilesPerTrigger", 1000).parquet(raw_path)
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{checkpoint_dir}/partials")
    return writer.trigger(availableNow=True).start()


def daily_figures(spark: SparkSession, out_dir: str, closed_only: bool = False) -> DataFrame:
    """Figures per day, branch and city; with ``closed_only`` just of days whose on-time figures are final."""
    partials = spark.read.schema(PARTIALS).parquet(f"{out_dir}/partials")
    figures = partials.groupBy(*KEY).agg(
        F.sum("on_time_rows").alias("on_time_rows"),
        F.sum("on_time_sales").cast("decimal(38,10)").alias("on_time_sales"),
        F.sum("late_rows").alias("late_rows"),
    )
    if closed_only:
        newest = partials.agg(F.max(F.unix_micros("newest_file"))).first()[0]
        figures = figures.where(utc_midnight_micros("full_date") + F.lit(LATE_AFTER_MICROS) <= F.lit(newest))
    return figures
