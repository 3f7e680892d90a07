"""Refresh a stored table and its frequent itemsets from a change feed of full-row updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tabsift.functions.cells import column
from tabsift.operators.mining.baskets import Baskets, table_baskets
from tabsift.operators.mining.comparisons import diff_itemsets
from tabsift.operators.mining.frequent import DEFAULT_MIN_SUPPORT, frequent_itemsets
from tabsift.operators.ranking import max_row_per_key
from tabsift.sources.stored_tables import MergeOnReadTable, SnapshotTable
from tabsift.sources.tables import create_local_dataframe


class MinedTable:
    """A stored copy of ``base_df``, which has one row per ``key``, and the frequent itemsets of its ``columns``.

    ``version_schema`` declares the columns that order the updates for a key, such as a timestamp and an ID.
    Base rows are treated as older than any update. ``base_df`` is read only for the initial load, while
    ``table_dir`` is still empty.
    """

    def __init__(
        self,
        base_df: DataFrame,
        table_dir: str,
        key: str,
        version_schema: str,
        columns: Sequence[str],
        min_support: float = DEFAULT_MIN_SUPPORT,
    ):
        spark = base_df.sparkSession
        empty_version_df = create_local_dataframe(spark, [], version_schema)
        self._base = base_df.unionByName(empty_version_df, allowMissingColumns=True)
        self._columns = columns
        self._min_support = min_support
        get_latest_records = partial(
            max_row_per_key, keys=[key], order=empty_version_df.columns
        )
        self.rows = MergeOnReadTable(
            spark,
            f"{table_dir}/rows",
            self._base.schema.toNullable(),
            get_latest_records,
        )
        schema = "items array<string>, frequency bigint, n_rows bigint"
        self.itemsets = SnapshotTable(spark, f"{table_dir}/itemsets", schema)

    def refresh(self, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df``, replace the stored itemsets, and return the diff between old and new itemsets.

        An update replaces the entire row for its key unless a newer version is stored, so reapplying the same
        updates is idempotent. The itemsets are written last, and that write commits the refresh.
        """
        version = self.itemsets.latest_version()
        if version < 0:
            version = 0
            self.rows.write(self._base, version)
            old_baskets = self._mine(version)
        else:
            old_baskets = table_baskets(self.rows.read(version), self._columns)

        aligned_df = self._base.limit(0).unionByName(
            updates_df, allowMissingColumns=True
        )
        self.rows.upsert(
            aligned_df.select(*map(column, self._base.columns)), version + 1
        )
        new_baskets = self._mine(version + 1)
        return diff_itemsets(
            old_baskets,
            self.itemsets.read(version),
            new_baskets,
            self.itemsets.read(version + 1),
        )

    def _mine(self, version: int) -> Baskets:
        baskets = table_baskets(self.rows.read(version), self._columns)
        self.itemsets.write(frequent_itemsets(baskets, self._min_support), version)
        return baskets
