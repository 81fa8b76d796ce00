"""Column lists, declared widths and the six dimension specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEC = T.DecimalType(28, 10)
DEC_SQL = "decimal(28,10)"

# The 17 fields of a point-of-sale line, in file order.
RAW_FIELDS = [
    "invoice_id",
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "unit_price",
    "quantity",
    "tax_5_percent",
    "sales",
    "date",
    "time",
    "payment",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
]

# A line may carry one field too many; it is kept so landing can refuse it.
EXTRA_FIELD = "extra_field"

LABEL_FIELDS = ["branch", "city", "customer_type", "gender", "product_line", "payment"]
MONEY_FIELDS = [
    "unit_price",
    "tax_5_percent",
    "sales",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
]
NUMERIC_FIELDS = [
    "unit_price",
    "quantity",
    "tax_5_percent",
    "sales",
    "cogs",
    "gross_margin_percentage",
    "gross_income",
    "rating",
]

# Columns that place a line in feed order: its file's arrival, the file, the line.
ORDER_COLUMNS = ["file_arrived_at", "file_path", "line_no"]
LINE_COLUMNS = ["file_path", "line_no"]

RAW_TYPES = {
    "invoice_id": T.StringType(),
    "branch": T.StringType(),
    "city": T.StringType(),
    "customer_type": T.StringType(),
    "gender": T.StringType(),
    "product_line": T.StringType(),
    "unit_price": DEC,
    "quantity": T.IntegerType(),
    "tax_5_percent": DEC,
    "sales": DEC,
    "date": T.DateType(),
    "time": T.StringType(),
    "payment": T.StringType(),
    "cogs": DEC,
    "gross_margin_percentage": DEC,
    "gross_income": DEC,
    "rating": DEC,
}

RAW_OUTPUT_COLUMNS = LINE_COLUMNS + RAW_FIELDS

RAW_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, RAW_TYPES[c]) for c in RAW_FIELDS]
    + [T.StructField("file_arrived_at", T.TimestampType()), T.StructField("load_id", T.StringType())]
)

# Widths declared by the warehouse (characters, trailing spaces ignored).
INVOICE_ID_WIDTH = 15
FACT_INVOICE_ID_WIDTH = 20
LABEL_WIDTHS = {
    "branch": 50,
    "city": 50,
    "customer_type": 20,
    "gender": 10,
    "product_line": 100,
    "payment": 20,
}

FACT_COLUMNS = [
    "invoice_id",
    "branch_id",
    "customer_id",
    "product_id",
    "date_id",
    "time_id",
    "payment_id",
    "quantity",
    "tax",
    "total",
    "cogs",
    "gross_income",
    "gross_margin_percentage",
    "rating",
]

FACT_SCHEMA = T.StructType(
    [T.StructField("invoice_id", T.StringType())]
    + [
        T.StructField(c, T.IntegerType())
        for c in ["branch_id", "customer_id", "product_id", "date_id", "time_id", "payment_id", "quantity"]
    ]
    + [T.StructField(c, DEC) for c in ["tax", "total", "cogs", "gross_income", "gross_margin_percentage", "rating"]]
)


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is built from its staging table.

    ``keys`` identify a member (NULL equals NULL); ``attributes`` are carried
    from the member's first row in feed order.
    """

    name: str
    table: str
    staging: str
    id_column: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [self.id_column, *self.keys, *self.attributes]


DIMENSIONS = [
    DimensionSpec("branch", "branch_dim", "stg_branch", "branch_id", ("branch_name", "city")),
    DimensionSpec("customer", "customer_dim", "stg_customer", "customer_id", ("customer_type", "gender")),
    DimensionSpec("product", "product_dim", "stg_product", "product_id", ("product_line",), ("unit_price",)),
    DimensionSpec(
        "date", "date_dim", "stg_date", "date_id", ("full_date",), ("day", "month", "year", "weekday")
    ),
    DimensionSpec(
        "time", "time_dim", "stg_time", "time_id", ("time",), ("hour", "minute", "am_pm", "time_bucket")
    ),
    DimensionSpec("payment", "payment_dim", "stg_payment", "payment_id", ("payment_method",)),
]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

DIMENSION_SCHEMAS = {
    "branch_dim": "branch_id int, branch_name string, city string",
    "customer_dim": "customer_id int, customer_type string, gender string",
    "product_dim": f"product_id int, product_line string, unit_price {DEC_SQL}",
    "date_dim": "date_id int, full_date date, day int, month int, year int, weekday string",
    "time_dim": "time_id int, time string, hour int, minute int, am_pm string, time_bucket string",
    "payment_dim": "payment_id int, payment_method string",
}

# Widths of dimension columns, checked before a load writes them.
DIMENSION_WIDTHS = {
    "branch_dim": {"branch_name": 50, "city": 50},
    "customer_dim": {"customer_type": 20, "gender": 10},
    "product_dim": {"product_line": 100},
    "date_dim": {"weekday": 15},
    "time_dim": {"am_pm": 5, "time_bucket": 20},
    "payment_dim": {"payment_method": 20},
}

STAGING_TABLES = [
    "stg_branch",
    "stg_customer",
    "stg_date",
    "stg_time",
    "stg_payment",
    "stg_sales",
    "stg_product",
]

STAGING_SCHEMAS = {
    "stg_branch": "branch_name string, city string",
    "stg_customer": f"customer_type string, gender string, rating {DEC_SQL}",
    "stg_date": "full_date date, day int, month int, year int, weekday string",
    "stg_time": "time string, hour int, minute int, am_pm string, time_bucket string",
    "stg_payment": "payment_method string",
    "stg_sales": (
        f"quantity int, sales {DEC_SQL}, cogs {DEC_SQL}, gross_income {DEC_SQL}, "
        f"gross_margin_percentage {DEC_SQL}, tax {DEC_SQL}, total {DEC_SQL}"
    ),
    "stg_product": f"product_line string, unit_price {DEC_SQL}",
}

WAREHOUSE_TABLES = [d.table for d in DIMENSIONS] + ["sales_fact"]
ALL_TABLES = ["raw_sales_data", *STAGING_TABLES, *WAREHOUSE_TABLES]


def staging_schema(table: str) -> str:
    """DDL string of a staging table as stored: line identity, invoice, columns, feed order."""
    return (
        "file_path string, line_no bigint, invoice_id string, "
        f"{STAGING_SCHEMAS[table]}, file_arrived_at timestamp"
    )


def table_schema(table: str) -> T.StructType | str:
    if table == "raw_sales_data":
        return RAW_SCHEMA
    if table in STAGING_SCHEMAS:
        return staging_schema(table)
    if table in DIMENSION_SCHEMAS:
        return DIMENSION_SCHEMAS[table]
    if table == "sales_fact":
        return FACT_SCHEMA
    raise KeyError(table)
