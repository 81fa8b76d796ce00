"""Sources and sinks: the delivered feed, CSV folders, Parquet storage, JDBC."""

from starmart.sources.storage import Warehouse, new_run_folder, storage_root
from starmart.sources.tables import Feed, read_feed, read_prior_warehouse, read_table

__all__ = [
    "Feed",
    "Warehouse",
    "new_run_folder",
    "read_feed",
    "read_prior_warehouse",
    "read_table",
    "storage_root",
]
