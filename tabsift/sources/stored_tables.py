"""Versioned Parquet tables, with one numbered version per job run or micro-batch.

Each version is a directory that becomes visible once Spark commits it. It depends only on earlier
versions and its own input, so rewriting it after a restart is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabsift.sources.paths import escape_glob, glob_paths
from tabsift.sources.tables import read_parquet, write_parquet


class SnapshotTable:
    """A table that stores a full snapshot in every version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def latest_version(self, before: float = math.inf) -> int:
        """Return the highest committed version below ``before``, or -1 if there is none."""
        success_markers = glob_paths(
            self._spark, f"{escape_glob(self._path)}/version-*/_SUCCESS"
        )
        versions = (
            int(marker.split("/")[-2].removeprefix("version-"))
            for marker in success_markers
        )
        return max((version for version in versions if version < before), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). The table is empty before version 0."""
        version = self.latest_version() if version is None else version
        return self._read_folders(range(max(version, 0), version + 1))

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``."""
        write_parquet(df.to(self._schema), self._folder(version))

    def _read_folders(self, versions: range) -> DataFrame:
        return read_parquet(self._spark, self._schema, *map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self._path}/version-{version:012d}"


class MergeOnReadTable(SnapshotTable):
    """A table whose versions store deltas, so that write cost is proportional to the size of the change.

    ``merge_fn`` reduces the rows for each key to a single row, for example by keeping the latest or summing them.
    A full snapshot is written every ``snapshot_every`` versions, which bounds the number of deltas a read merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 16,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge_fn
        self._snapshot_every = snapshot_every

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        versions = range(max(version - version % self._snapshot_every, 0), version + 1)
        df = self._read_folders(versions)
        return self._merge(df) if len(versions) > 1 else df

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert ``changes_df`` on top of the previous version and commit it as ``version``."""
        if version and version % self._snapshot_every == 0:
            changes_df = changes_df.unionByName(self.read(version - 1))
        self.write(self._merge(changes_df), version)
