"""The warehouse's own storage: one Parquet folder per table under a root.

The root lives in the shared folder the cluster names in
``spark.checkpoint.dir``; every job run takes a fresh sub-folder, so runs
never overwrite each other. Only on a local master, where no checkpoint
folder is configured, is a local temporary folder used instead.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.sources.versions import VersionedTables


def storage_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``). A local master without one gets a fresh
    temporary folder; a cluster without one is refused, since a
    machine-local folder would not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared storage root."""
    return f"{storage_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, asked of the cluster's file system (no job, no exception)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def save(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows to a folder as Parquet, compressed to about 60 percent of what Spark's default takes."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def new_load_id() -> str:
    """An id for one load: sortable by time, unique across runs."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Warehouse:
    """Tables of one warehouse as Parquet folders under ``root``.

    A table may also have a read-only ``base``: existing data kept where it
    is. Reading such a table gives the base plus the rows this warehouse
    appended, so a load onto a large existing fact writes only its new rows
    and never copies or rewrites the old ones.

    Tables that are replaced as a whole - staging, a corrected fact - lie in
    versions: readers see the old tables until all new ones are written.
    """

    spark: SparkSession
    root: str
    base: dict[str, DataFrame] = field(default_factory=dict)
    _scratch: set[str] = field(default_factory=set, init=False, repr=False)
    _versions: dict[str, VersionedTables] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, base: dict[str, DataFrame] | None = None) -> "Warehouse":
        return cls(spark, new_run_folder(spark, label), dict(base or {}))

    def versions(self, table: str) -> VersionedTables:
        """The versions of a table; the staging tables, which are joined line by line, share theirs."""
        group = "staging" if table in schemas.STAGING_TABLES else table
        return self._versions.setdefault(group, VersionedTables(self.spark, f"{self.root}/_versions/{group}"))

    def path(self, table: str) -> str:
        return self.versions(table).path(table) or f"{self.root}/{table}"

    def replace(self, df: DataFrame, table: str) -> DataFrame:
        """Replace a table, its base included, by rows that may come from the table itself."""
        versions = self.versions(table)
        version = versions.begin()
        save(df, versions.target(version, table))
        versions.publish(version)
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        own = self.spark.read.parquet(self.path(table)) if self.has_own(table) or table not in self.base else None
        if table not in self.base or self.versions(table).path(table):
            return own
        base = self.base[table]
        return base if own is None else base.unionByName(own.select(*base.columns))

    def has_own(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def exists(self, table: str) -> bool:
        return table in self.base or self.has_own(table)

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> DataFrame:
        """Write a table and return it as read back from storage.

        Overwriting a table with a base is refused: the base is read-only.
        """
        if mode == "overwrite" and table in self.base:
            raise ValueError(f"{table} has a read-only base and can only be appended to")
        save(df, self.path(table), mode)
        return self.read(table)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        return self.write(df, table, "append")

    def ensure(self, tables: list[str] | None = None) -> dict[str, bool]:
        """Create each missing table empty with its declared columns; leave existing ones alone.

        Returns, per table, whether it was created.
        """
        created = {}
        for table in tables or schemas.ALL_TABLES:
            if self.exists(table):
                created[table] = False
                continue
            empty = self.spark.createDataFrame([], schemas.table_schema(table))
            empty.write.mode("ignore").parquet(self.path(table))
            created[table] = True
        return created

    def scratch(self, label: str) -> str:
        """A folder for intermediate results of this warehouse's jobs."""
        path = f"{self.root}/_work/{label}-{uuid.uuid4().hex[:8]}"
        self._scratch.add(path)
        return path

    def take_over(self, path: str, table: str) -> DataFrame:
        """Append the rows of a scratch folder to a table by moving their files; returns these rows."""
        if path not in self._scratch:
            raise ValueError(f"not a scratch folder of this warehouse: {path}")
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        source, target = hadoop_path(path), self.path(table)
        fs = source.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.mkdirs(hadoop_path(target))
        moved = []
        for status in fs.listStatus(source):
            name = status.getPath().getName()
            if name.startswith("part-"):  # unique names, which Spark gives
                if not fs.rename(status.getPath(), hadoop_path(f"{target}/{name}")):
                    raise OSError(f"could not move {name} to {target}")
                moved.append(f"{target}/{name}")
        return self.spark.read.parquet(*moved)

    def drop_scratch(self, path: str) -> None:
        """Remove intermediate results that nothing reads any more; only folders that ``scratch`` named."""
        if path not in self._scratch:
            raise ValueError(f"not a scratch folder of this warehouse: {path}")
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self._scratch.remove(path)
