"""Copying warehouse tables to and from a relational database over JDBC.

Writes go in batches (``batchsize`` rows per round trip) from every task in
parallel; reads split the table on its integer id into ``partitions`` ranges
read in parallel, fetching ``fetchsize`` rows per round trip. The database
must be reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas


def write_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000,
    mode: str = "overwrite",
) -> None:
    """Copy ``df`` into a database table, ``batch_size`` rows per insert batch."""
    df.write.jdbc(url, table, mode=mode, properties={**(properties or {}), "batchsize": str(batch_size)})


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 1000,
) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of ``id_column``."""
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties={**(properties or {}), "fetchsize": str(fetch_size)},
    )


def export_warehouse(
    warehouse: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, batch_size: int = 1000
) -> None:
    """Copy the six dimensions and the fact, dimensions first."""
    for table in schemas.WAREHOUSE_TABLES:
        write_table(warehouse[table], url, table, properties, batch_size)
