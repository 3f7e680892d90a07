"""Streaming clustering: assign rows to fixed centers, or update the centers incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from tabsift.functions.cells import column, format_year_month
from tabsift.operators.cleaning import filter_complete_rows
from tabsift.operators.clustering.centers import (
    cluster_totals,
    compute_mean_coordinates,
)
from tabsift.operators.clustering.kmeans import load_centers
from tabsift.operators.clustering.prototypes import Prototypes
from tabsift.operators.clustering.selection import describe_centers
from tabsift.operators.points import GROUP, HOT_SLOTS, NUMBERS, SIZE_DIM, WEIGHT
from tabsift.operators.ranking import max_row_per_key
from tabsift.sources.paths import escape_glob, glob_paths
from tabsift.sources.stored_tables import MergeOnReadTable, SnapshotTable
from tabsift.sources.tables import create_local_dataframe, read_parquet, write_parquet
from tabsift.streaming.job import MicroBatchJob, first_deliveries
from tabsift.workspace import checkpoint

_POINTS_SCHEMA = f"{GROUP} bigint, {NUMBERS} array<double>, {HOT_SLOTS} array<bigint>, {WEIGHT} double"
_TOTALS_SCHEMA = f"{GROUP} bigint, cluster int, dim bigint, total double"


class ClusterAssignmentStream(MicroBatchJob):
    """Maintains a table of the nearest prototype for each key, based on the key's latest update.

    ``update_schema`` declares the key column followed by the ordering columns. The merge-on-read table
    selects the latest update, so duplicates and late data need no streaming state.
    """

    def __init__(self, prototypes: Prototypes, folder: str, update_schema: str):
        super().__init__(prototypes.encoding.spark, folder)
        self._prototypes = prototypes
        key_column, *order_columns = self._columns = StructType.fromDDL(
            update_schema
        ).names
        get_latest_per_key = partial(
            max_row_per_key, keys=[key_column], order=order_columns
        )
        schema = f"{update_schema}, cluster bigint, sq_distance double"
        self._table = MergeOnReadTable(
            self._spark, f"{folder}/clusters", schema, get_latest_per_key
        )

    def result(self) -> DataFrame:
        """Return one row per key with the ordering columns, ``cluster`` and ``sq_distance`` of its latest update."""
        return self._table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *self._columns,
            *[column(spec.name) for spec in self._prototypes.encoding.columns],
        )

    def _store(self, batch_df: DataFrame, version: int) -> None:
        self._table.upsert(
            self._prototypes.label(batch_df).select(
                *self._columns, "cluster", "sq_distance"
            ),
            version,
        )


class MonthlyKMeans(MicroBatchJob):
    """Streaming k-means that initializes centers from the prototypes and updates them month by month.

    Each month's rows are assigned to the nearest center as of the end of the previous month. Each center
    then becomes the mean of its prototype and all rows assigned to it so far. The running sums and counts
    are stored per month, so in-order rows are processed once. A late row for a past month changes the
    initial centers of later months, and only those months are recomputed.
    """

    def __init__(
        self, prototypes: Prototypes, folder: str, id_column: str, time_column: str
    ):
        super().__init__(prototypes.encoding.spark, folder)
        self._prototypes = prototypes
        self._id_column = id_column
        self._time_column = time_column
        self._space = prototypes.encoding.space
        self._k = prototypes.examples.n_rows

    def months(self) -> list[str]:
        """Return the months that have stored centers, in ascending order."""
        return self._months_in(f"{self._folder}/centers")

    def result(self, month: str | None = None) -> DataFrame:
        """Return the centers as of ``month`` (default: the latest) as (cluster, feature, center_value, n_rows)."""
        totals = self._totals_after(
            [m for m in self.months() if month is None or m <= month]
        )
        centers = describe_centers(
            compute_mean_coordinates(totals, self._space, self._k),
            self._prototypes.encoding,
        )
        n_rows = (col("total").cast("bigint") - 1).alias("n_rows")
        centers_with_counts = centers.join(
            broadcast(totals.where(col("dim") == SIZE_DIM).select("cluster", n_rows)),
            "cluster",
        )
        return self._prototypes.with_ids(centers_with_counts).select(
            "cluster", "feature", "center_value", "n_rows"
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        encoding = self._prototypes.encoding
        valid_df = filter_complete_rows(
            stream, [spec.name for spec in encoding.numeric]
        ).dropna(subset=self._time_column)
        required_columns = dict.fromkeys(
            [
                self._id_column,
                self._time_column,
                *(spec.name for spec in encoding.columns),
            ]
        )
        return first_deliveries(
            valid_df.select(*map(column, required_columns)), [self._id_column]
        )

    def _store(self, batch_df: DataFrame, version: int) -> None:
        batch_path = f"{self._folder}/points/version-{version}"
        # Look up categorical levels inside the micro-batch, where a large dictionary join can salt its hot keys.
        encoded_df = self._prototypes.encoding.apply(checkpoint(batch_df))
        points = encoded_df.select(
            GROUP,
            NUMBERS,
            HOT_SLOTS,
            WEIGHT,
            format_year_month(self._time_column).alias("month"),
        )
        write_parquet(points, batch_path, partition_by=["month"])
        batch_months = self._months_in(batch_path)
        if not batch_months:
            return
        first_month = batch_months[0]
        stored_months = self.months()
        prev_totals = self._totals_after(
            [month for month in stored_months if month < first_month]
        )
        # The first month's initial centers are unchanged, so its new rows can be added to its existing totals.
        prev_version = self._table(first_month).latest_version(before=version)
        base_totals = (
            prev_totals
            if prev_version < 0
            else self._table(first_month).read(prev_version)
        )
        prev_totals = self._advance(
            first_month, prev_totals, base_totals, escape_glob(batch_path), version
        )
        for month in sorted(
            month for month in {*stored_months, *batch_months} if month > first_month
        ):
            prev_totals = self._advance(
                month,
                prev_totals,
                prev_totals,
                f"{escape_glob(self._folder)}/points/*",
                version,
            )

    def _advance(
        self,
        month: str,
        prev_totals: DataFrame,
        base_totals: DataFrame,
        points_glob: str,
        version: int,
    ) -> DataFrame:
        """Add the month's points under ``points_glob`` to ``base_totals``, then store and return the new totals.

        Each point is assigned to the nearest center computed from ``prev_totals``.
        """
        points = read_parquet(
            self._spark,
            _POINTS_SCHEMA,
            *glob_paths(self._spark, f"{points_glob}/month={month}"),
        )
        centers = load_centers(
            compute_mean_coordinates(prev_totals, self._space, self._k),
            self._space,
            self._k,
        )
        partial_totals = cluster_totals(
            centers.assign(points), self._space
        ).unionByName(base_totals)
        self._table(month).write(
            partial_totals.groupBy(GROUP, "cluster", "dim").agg(
                F.sum("total").alias("total")
            ),
            version,
        )
        return self._table(month).read(version)

    def _totals_after(self, months: Sequence[str]) -> DataFrame:
        """Return the totals of the last stored month in ``months``, or count each prototype as one row if there is none."""
        for table in map(self._table, reversed(months)):
            if (version := table.latest_version()) >= 0:
                return table.read(version)
        initial_sizes = create_local_dataframe(
            self._spark,
            [(0, cluster, SIZE_DIM, 1.0) for cluster in range(self._k)],
            _TOTALS_SCHEMA,
        )
        return initial_sizes.union(self._prototypes.coordinates())

    def _table(self, month: str) -> SnapshotTable:
        return SnapshotTable(
            self._spark, f"{self._folder}/centers/month={month}", _TOTALS_SCHEMA
        )

    def _months_in(self, folder: str) -> list[str]:
        return [
            path.rpartition("=")[2]
            for path in glob_paths(self._spark, f"{escape_glob(folder)}/month=*")
        ]
