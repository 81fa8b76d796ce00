"""Reports over the warehouse: the five dashboard reports and further views.

Each report joins the fact to the dimensions it needs on their ids
(broadcast, size-checked), aggregates with a partial aggregate before the
shuffle, and orders the aggregated rows - bounded by the number of labels -
when the report has an order. Sums stay exact in decimal; means are doubles.
Descending orders put NULL first and ascending ones put it last, as the
warehouse's reports always have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import WEEKDAYS
from starmart.operators.joins import join_dimension


def with_position(df: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """Number aggregated rows 1, 2, ... in ``order`` (one ordered window over few rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _sum_total(alias: str = "total_sales") -> Column:
    return F.sum("total").alias(alias)


def sales_by_branch(fact: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """Total sales per branch name across its cities, largest first (NULL first)."""
    agg = join_dimension(fact.select("branch_id", "total"), branch_dim, "branch_id", ["branch_name"]).groupBy(
        "branch_name"
    ).agg(_sum_total())
    ranked = with_position(agg, [F.col("total_sales").desc_nulls_first(), F.col("branch_name").asc_nulls_last()])
    return ranked.select("rn", "branch_name", "total_sales")


def rating_by_customer_type(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Mean of non-NULL ratings per customer type, all genders together; no order."""
    joined = join_dimension(fact.select("customer_id", "rating"), customer_dim, "customer_id", ["customer_type"])
    return joined.groupBy("customer_type").agg(F.avg("rating").cast("double").alias("avg_rating"))


def top_product_lines(fact: DataFrame, product_dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product lines with the largest total sales (NULL totals first)."""
    agg = join_dimension(fact.select("product_id", "total"), product_dim, "product_id", ["product_line"]).groupBy(
        "product_line"
    ).agg(_sum_total())
    order = [F.col("total_sales").desc_nulls_first(), F.col("product_line").asc_nulls_last()]
    top = agg.orderBy(*order).limit(k)
    return with_position(top, order).select("rn", "product_line", "total_sales")


def payment_popularity(fact: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Invoices per payment method, most used first."""
    agg = join_dimension(fact.select("payment_id"), payment_dim, "payment_id", ["payment_method"]).groupBy(
        "payment_method"
    ).agg(F.count(F.lit(1)).alias("num_transactions"))
    ranked = with_position(
        agg, [F.col("num_transactions").desc_nulls_first(), F.col("payment_method").asc_nulls_last()]
    )
    return ranked.select("rn", "payment_method", "num_transactions")


def daily_sales_trend(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Total sales per calendar day, oldest first; days without sales are absent."""
    agg = join_dimension(fact.select("date_id", "total"), date_dim, "date_id", ["full_date"]).groupBy(
        "full_date"
    ).agg(_sum_total())
    return with_position(agg, [F.col("full_date").asc_nulls_last()]).select("rn", "full_date", "total_sales")


def dashboard(warehouse: dict[str, DataFrame]) -> DataFrame:
    """The five dashboard reports as one frame of (report, rn, label, value)."""
    fact = warehouse["sales_fact"]
    parts = [
        sales_by_branch(fact, warehouse["branch_dim"]).select(
            F.lit("sales_by_branch").alias("report"), "rn", F.col("branch_name").alias("label"),
            F.col("total_sales").cast("double").alias("value"),
        ),
        rating_by_customer_type(fact, warehouse["customer_dim"]).select(
            F.lit("rating_by_customer_type").alias("report"), F.lit(None).cast("int").alias("rn"),
            F.col("customer_type").alias("label"), F.col("avg_rating").alias("value"),
        ),
        top_product_lines(fact, warehouse["product_dim"]).select(
            F.lit("top_product_lines").alias("report"), "rn", F.col("product_line").alias("label"),
            F.col("total_sales").cast("double").alias("value"),
        ),
        payment_popularity(fact, warehouse["payment_dim"]).select(
            F.lit("payment_popularity").alias("report"), "rn", F.col("payment_method").alias("label"),
            F.col("num_transactions").cast("double").alias("value"),
        ),
        daily_sales_trend(fact, warehouse["date_dim"]).select(
            F.lit("daily_sales_trend").alias("report"), "rn",
            F.date_format("full_date", "yyyy-MM-dd").alias("label"),
            F.col("total_sales").cast("double").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_product_line_per_branch(fact: DataFrame, branch_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per branch and city, the product line with the largest non-NULL total sales."""
    joined = join_dimension(
        join_dimension(fact.select("branch_id", "product_id", "total"), branch_dim, "branch_id", ["branch_name", "city"]),
        product_dim,
        "product_id",
        ["product_line"],
    )
    per_line = (
        joined.groupBy("branch_name", "city", "product_line")
        .agg(_sum_total())
        .where(F.col("total_sales").isNotNull())
    )
    w = Window.partitionBy("branch_name", "city").orderBy(
        F.col("total_sales").desc(), F.col("product_line").asc_nulls_last()
    )
    return (
        per_line.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("branch_name", "city", "product_line", "total_sales")
    )


def payment_mix_by_city(fact: DataFrame, branch_dim: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Invoices per city and payment method, and their share of the city's invoices."""
    joined = join_dimension(
        join_dimension(fact.select("branch_id", "payment_id"), branch_dim, "branch_id", ["city"]),
        payment_dim,
        "payment_id",
        ["payment_method"],
    )
    agg = joined.groupBy("city", "payment_method").agg(F.count(F.lit(1)).alias("invoices"))
    city_total = F.sum("invoices").over(Window.partitionBy("city"))
    return agg.select("city", "payment_method", "invoices", (F.col("invoices") / city_total).cast("double").alias("share"))


def rating_by_branch_gender(fact: DataFrame, branch_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Rated invoices and mean rating per branch name and customer gender."""
    joined = join_dimension(
        join_dimension(fact.select("branch_id", "customer_id", "rating"), branch_dim, "branch_id", ["branch_name"]),
        customer_dim,
        "customer_id",
        ["gender"],
    )
    return joined.groupBy("branch_name", "gender").agg(
        F.count("rating").alias("rated"), F.avg("rating").cast("double").alias("avg_rating")
    )


def gross_income_by_product_payment(fact: DataFrame, product_dim: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Invoices, gross income and cost of goods per product line and payment method."""
    joined = join_dimension(
        join_dimension(
            fact.select("product_id", "payment_id", "gross_income", "cogs"), product_dim, "product_id", ["product_line"]
        ),
        payment_dim,
        "payment_id",
        ["payment_method"],
    )
    return joined.groupBy("product_line", "payment_method").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("gross_income").alias("gross_income"), F.sum("cogs").alias("cogs")
    )


def sales_rollup_branch_city(fact: DataFrame, branch_dim: DataFrame) -> DataFrame:
    """Totals per branch and city (level 2), per branch (level 1) and overall (level 0)."""
    joined = join_dimension(fact.select("branch_id", "total"), branch_dim, "branch_id", ["branch_name", "city"])
    rolled = joined.rollup("branch_name", "city").agg(
        F.count(F.lit(1)).alias("invoices"), _sum_total(), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "branch_name", "city", "invoices", "total_sales")


def basket_by_customer_segment(fact: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Invoices, mean quantity and mean total per customer type and gender."""
    joined = join_dimension(
        fact.select("customer_id", "quantity", "total"), customer_dim, "customer_id", ["customer_type", "gender"]
    )
    return joined.groupBy("customer_type", "gender").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("quantity").cast("double").alias("avg_quantity"),
        F.avg("total").cast("double").alias("avg_total"),
    )


def monthly_sales_by_branch(fact: DataFrame, branch_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Invoices, total sales and gross income per branch, city, year and month."""
    joined = join_dimension(
        join_dimension(
            fact.select("branch_id", "date_id", "total", "gross_income"), branch_dim, "branch_id", ["branch_name", "city"]
        ),
        date_dim,
        "date_id",
        ["year", "month"],
    )
    return joined.groupBy("branch_name", "city", "year", "month").agg(
        F.count(F.lit(1)).alias("invoices"), _sum_total(), F.sum("gross_income").alias("gross_income")
    ).select(
        "branch_name", "city", F.col("year").cast("int"), F.col("month").cast("int"), "invoices", "total_sales",
        "gross_income",
    )


def sales_by_time_bucket(fact: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Invoices, total sales and mean quantity per part of day."""
    joined = join_dimension(fact.select("time_id", "total", "quantity"), time_dim, "time_id", ["time_bucket"])
    return joined.groupBy("time_bucket").agg(
        F.count(F.lit(1)).alias("invoices"), _sum_total(), F.avg("quantity").cast("double").alias("avg_quantity")
    )


def sales_by_weekday(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Invoices and total sales per weekday, numbered Monday = 1 to Sunday = 7."""
    joined = join_dimension(fact.select("date_id", "total"), date_dim, "date_id", ["weekday"])
    agg = joined.groupBy("weekday").agg(F.count(F.lit(1)).alias("invoices"), _sum_total())
    position = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    rn = F.when(position > 0, position).cast("int")
    return agg.select(rn.alias("rn"), "weekday", "invoices", "total_sales")


def days_without_sales(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Days between the first and last sale date on which nothing was sold."""
    from starmart.functions.calendar import weekday_name

    sold = join_dimension(fact.select("date_id"), date_dim, "date_id", ["full_date"]).select("full_date")
    days_sold = sold.where(F.col("full_date").isNotNull()).distinct()
    span = days_sold.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date"))
    return calendar.join(days_sold, "full_date", "left_anti").select(
        "full_date", weekday_name("full_date").alias("weekday")
    )


def sales_wide_view(warehouse: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with its dimension labels; a dangling id drops the row."""
    f = warehouse["sales_fact"].select(
        "invoice_id", "branch_id", "customer_id", "product_id", "date_id", "time_id", "payment_id",
        "quantity", "total", "rating",
    )
    f = join_dimension(f, warehouse["branch_dim"], "branch_id", ["branch_name", "city"])
    f = join_dimension(f, warehouse["customer_dim"], "customer_id", ["customer_type", "gender"])
    f = join_dimension(f, warehouse["product_dim"], "product_id", ["product_line"])
    f = join_dimension(f, warehouse["date_dim"], "date_id", ["full_date"])
    f = join_dimension(f, warehouse["time_dim"], "time_id", ["time", "time_bucket"])
    f = join_dimension(f, warehouse["payment_dim"], "payment_id", ["payment_method"])
    return f.select(
        "invoice_id", "branch_name", "city", "customer_type", "gender", "product_line", "full_date",
        F.col("time").cast("string").alias("time"), "time_bucket", "payment_method", "quantity", "total", "rating",
    )


def total_quantiles(fact: DataFrame, product_dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total per product line.

    ``percentile_approx`` keeps a bounded sketch per group, so a product line
    holding a third of all rows needs no more memory than a small one; the
    rank error is at most ``n / accuracy``.
    """
    joined = join_dimension(fact.select("product_id", "total"), product_dim, "product_id", ["product_line"])
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = joined.groupBy("product_line").agg(F.count("total").alias("n"), q.alias("_q")).where(F.col("n") > 0)
    return agg.select(
        "product_line", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def like_for_like_sales(fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales per month and a year earlier, over the branches with fact rows in both months.

    The fact is summed to one row per branch and month before anything is
    compared, so branches that opened or closed in between take no part.
    """
    dated = join_dimension(fact.select("date_id", "branch_id", "total"), date_dim.where("full_date is not null"), "date_id", ["full_date"])
    months = dated.groupBy("branch_id", F.trunc("full_date", "month").alias("month")).agg(_sum_total("sales"))
    earlier = months.select("branch_id", F.add_months("month", 12).alias("month"), F.col("sales").alias("sales_year_before"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,10)").alias(c) for c in ("sales", "sales_year_before")]
    both = months.join(earlier, ["branch_id", "month"]).groupBy("month").agg(F.count("*").alias("branches"), *sums)
    ratio = F.when(F.col("sales_year_before") != 0, F.col("sales").cast("double") / F.col("sales_year_before").cast("double"))
    return both.select("month", "branches", "sales", "sales_year_before", ratio.alias("ratio"))
