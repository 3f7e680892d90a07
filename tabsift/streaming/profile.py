"""Streaming column profiling: inferred kinds, value ranges and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from tabsift.functions.cells import parse_number
from tabsift.operators.cleaning import unpivot_cells
from tabsift.operators.profiling import kind_name
from tabsift.sources.stored_tables import SnapshotTable
from tabsift.sources.tables import create_local_dataframe
from tabsift.streaming.job import MicroBatchJob, first_deliveries

_COUNT_COLUMNS = ("n_cells", "n_blank", "n_numbers", "n_distinct")
_SCHEMA = f"col_name string, {' bigint, '.join(_COUNT_COLUMNS)} bigint, min_value double, max_value double"


class ColumnProfileStream(MicroBatchJob):
    """Maintains an exact profile of ``columns``, deduplicating rows on ``id_column``.

    The streaming state tracks the IDs and cell values already seen. Each micro-batch therefore contains
    only new rows and values, and is merged into the stored profile without rereading older rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, id_column: str, columns: Sequence[str]
    ):
        super().__init__(spark, folder)
        self._id_column = id_column
        self._columns = list(columns)
        self._profile = SnapshotTable(spark, f"{folder}/profile", _SCHEMA)

    def result(self) -> DataFrame:
        """Return ``n_blank``, ``n_numbers``, ``min_value``, ``max_value``, ``kind`` and ``n_slots`` per ``col_name``."""
        empty_profiles = create_local_dataframe(
            self._spark, [(name, 0, 0, 0, 0) for name in self._columns], _SCHEMA
        )
        is_numeric = col("n_numbers") == col("n_cells")
        return _merge_partial_profiles(
            self._profile.read().union(empty_profiles)
        ).select(
            "col_name",
            "n_blank",
            "n_numbers",
            "min_value",
            "max_value",
            kind_name(is_numeric).alias("kind"),
            when(is_numeric, 1).otherwise(col("n_distinct")).alias("n_slots"),
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        selected_df = stream.select(self._id_column, *self._columns)
        new_row_cells = unpivot_cells(
            first_deliveries(selected_df, [self._id_column]), self._columns
        )
        new_distinct_values = first_deliveries(
            unpivot_cells(selected_df, self._columns), ["col_index", "cell"]
        )
        return new_row_cells.withColumn("is_cell", lit(True)).union(
            new_distinct_values.withColumn("is_cell", lit(False))
        )

    def _store(self, batch_df: DataFrame, version: int) -> None:
        is_cell = col("is_cell")
        number = col("number")
        partial_profiles = batch_df.withColumn(
            "number", when(is_cell, parse_number(col("cell")))
        ).select(
            get(lit(self._columns), "col_index").alias("col_name"),
            is_cell.cast("bigint").alias("n_cells"),
            (is_cell & (col("cell") == "")).cast("bigint").alias("n_blank"),
            number.isNotNull().cast("bigint").alias("n_numbers"),
            (~is_cell).cast("bigint").alias("n_distinct"),
            number.alias("min_value"),
            number.alias("max_value"),
        )
        self._profile.write(
            _merge_partial_profiles(
                partial_profiles.unionByName(self._profile.read(version - 1))
            ),
            version,
        )


def _merge_partial_profiles(partial_profiles: DataFrame) -> DataFrame:
    count_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    min_max_aggs = [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    return partial_profiles.groupBy("col_name").agg(*count_aggs, *min_max_aggs)
