"""Tables that are replaced together, by one switch that readers see whole or not at all.

A replacement is written to a folder of its own, next to the tables in use.
Publishing it creates one empty file whose name holds the version, so there is
no half-written pointer; readers follow the newest such file. A writer that
stops before that leaves the earlier tables as they were. One writer at a time.

Under ``root``: ``<version>/<table>/`` and ``published/<number>-<version>``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class VersionedTables:
    spark: SparkSession
    root: str
    _made: dict[str, set[str]] = field(default_factory=dict, init=False, repr=False)

    def _folder(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _published(self) -> list[str]:
        """Names of the switches made so far, oldest first."""
        fs, folder = self._folder(f"{self.root}/published")
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def begin(self) -> str:
        """A new version that nobody reads before it is published."""
        version = uuid.uuid4().hex[:12]
        self._made[version] = set()
        return version

    def target(self, version: str, table: str) -> str:
        """Where to write a table of a version that this object began."""
        self._made[version].add(table)
        return f"{self.root}/{version}/{table}"

    def publish(self, version: str) -> None:
        """Let readers see all tables of the version at once.

        Tables that the version lacks stay as they are. Versions that this object
        made are removed once two later ones replace them: who reads the last
        one can finish.
        """
        names = self._published()
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        fs, switch = self._folder(f"{self.root}/published/{number:010d}-{version}")
        if not fs.createNewFile(switch):
            raise FileExistsError(f"published before: {switch}")
        replaced: set[str] = set()
        for age, name in enumerate([f"-{version}", *reversed(names)]):
            earlier = name.split("-")[1]
            tables = self._made.get(earlier)
            if tables is None:
                continue
            if age >= 2 and tables <= replaced:
                self._remove(earlier)
            replaced |= tables

    def path(self, table: str) -> str | None:
        """The folder readers use for a table; None if no published version holds it."""
        for name in reversed(self._published()):
            fs, folder = self._folder(f"{self.root}/{name.split('-')[1]}/{table}")
            if fs.exists(folder):
                return f"{self.root}/{name.split('-')[1]}/{table}"
        return None

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        if path is None:
            raise FileNotFoundError(f"no published version of {table} under {self.root}")
        return self.spark.read.parquet(path)

    def drop_unpublished(self) -> list[str]:
        """Remove what stopped replacements of this object left behind; returns those versions."""
        published = {name.split("-")[1] for name in self._published()}
        left = [version for version in self._made if version not in published]
        for version in left:
            self._remove(version)
        return left

    def _remove(self, version: str) -> None:
        """Only versions that this object began."""
        del self._made[version]
        fs, folder = self._folder(f"{self.root}/{version}")
        fs.delete(folder, True)
