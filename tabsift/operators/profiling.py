"""Column profiling: inferred types, numeric ranges, categorical levels and encoded feature layout.

A single profile can cover many tables in the same scans, such as all delivered datasets or a register
partitioned by office.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tabsift.functions.cells import resolve_scalar_columns, parse_number, min_max_scale
from tabsift.operators.cleaning import unpivot_cells
from tabsift.operators.lookup import SizedTable
from tabsift.operators.ranking import with_row_number, top_n_per_group
from tabsift.workspace import checkpoint

# 2 ** 15 registers give the HyperLogLog sketch a standard error of about 0.6%.
_SKETCH_BITS = 15


def kind_name(is_numeric: Column) -> Column:
    """Map ``is_numeric`` to the label ``numeric`` or ``categorical``."""
    return when(is_numeric, "numeric").otherwise("categorical")


def feature_name(col_name: Column, level: Column) -> Column:
    """Build a feature name: the column name, followed by ``=level`` for a one-hot slot."""
    return concat_ws("=", col_name, level)


def indicator_variance(n_ones: Column, n_rows: Column) -> Column:
    """Compute the population variance of a 0/1 slot, with bit-identical results for complementary slots."""
    return (n_ones / n_rows) * ((n_rows - n_ones) / n_rows)


def variance_order() -> Column:
    """Sort by ``variance`` descending, rounded to 12 decimals so that floating-point error does not break ties."""
    return F.round("variance", 12).desc()


class CellProfile:
    """Column profiles for the tables in ``cells``, keyed by the ``by`` columns.

    ``cells`` has one row per cell with ``col_index`` and the trimmed ``cell``. ``fields`` has one row
    per column with ``col_index`` and ``col_name``, including for empty tables. A column is numeric
    if all its cells are finite numbers; a single blank makes it categorical.
    """

    def __init__(self, cells: DataFrame, fields: DataFrame, by: Sequence[str] = ()):
        self._cells = cells.drop("col_name")
        self._fields = fields
        self._by = list(by)
        self._column_key = [*by, "col_index"]

    @classmethod
    def of_table(
        cls, df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
    ) -> CellProfile:
        """Profile ``columns`` of a wide-format table, separately for each ``by`` group."""
        col_names = resolve_scalar_columns(df, columns)
        groups = df.select(*by).distinct() if by else df.sparkSession.range(1)
        fields = groups.select(
            *by, posexplode(lit(col_names)).alias("col_index", "col_name")
        )
        return cls(unpivot_cells(df, col_names, by), fields, by)

    @cached_property
    def statistics(self) -> SizedTable:
        """``n_cells``, ``n_numbers``, ``min_value``, ``max_value`` and ``is_numeric`` for each non-empty column."""
        parsed = self._cells.select(
            *self._column_key, parse_number(col("cell")).alias("number")
        )
        statistics = parsed.groupBy(*self._column_key).agg(
            count("*").alias("n_cells"),
            count("number").alias("n_numbers"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
        return SizedTable.measure(
            statistics.withColumn("is_numeric", col("n_numbers") == col("n_cells"))
        )

    def kinds(self) -> DataFrame:
        """Return each column's inferred ``kind``. Columns with no cells default to numeric."""
        column_stats = self.statistics.join_to(self._fields, self._column_key, "left")
        kind = kind_name(coalesce("is_numeric", lit(True)))
        return column_stats.select(*self._column_key, "col_name", kind.alias("kind"))

    def numeric_ranges(self) -> DataFrame:
        """Return ``min_value`` and ``max_value`` for each non-empty numeric column."""
        numeric_stats = self.statistics.join_to(self._fields, self._column_key).where(
            "is_numeric"
        )
        return numeric_stats.select(
            *self._column_key, "col_name", "min_value", "max_value"
        )

    def category_dictionary(self) -> DataFrame:
        """Return each ``level`` of each categorical column, with ``level_index`` (in code point order) and ``n_rows``."""
        indexed_levels = with_row_number(
            SizedTable.measure(self._level_counts()),
            self._column_key,
            ["level"],
            "level_index",
        )
        return indexed_levels.select(
            *self._column_key, "level", "level_index", "n_rows"
        )

    def feature_layout(self, dictionary: DataFrame | None = None) -> DataFrame:
        """Return each column's ``n_slots`` and ``first_slot``, and its table's ``vector_width``.

        Passing the category dictionary saves a scan.
        """
        levels = self._level_counts() if dictionary is None else dictionary
        cardinalities = SizedTable.measure(
            levels.groupBy(*self._column_key).agg(count("*").alias("n_levels"))
        )
        n_slots = coalesce("n_levels", lit(1))
        table_window = Window.partitionBy(*self._by)
        return cardinalities.join_to(self._fields, self._column_key, "left").select(
            *self._column_key,
            "col_name",
            n_slots.alias("n_slots"),
            (F.sum(n_slots).over(table_window.orderBy("col_index")) - n_slots).alias(
                "first_slot"
            ),
            F.sum(n_slots).over(table_window).alias("vector_width"),
        )

    def numeric_blockers(self, row_id_col: str, min_percent: int = 90) -> DataFrame:
        """Return distinct non-numeric values and their first row ID, for columns at least ``min_percent`` percent numeric."""
        is_mostly_numeric = ~col("is_numeric") & (
            col("n_numbers") * 100 >= col("n_cells") * min_percent
        )
        # Use one predicate over both join sides, so that only cells in mostly numeric columns are reparsed.
        is_invalid_number = (
            when(is_mostly_numeric, parse_number(col("cell"))).otherwise(0.0).isNull()
        )
        invalid_by_value = (
            self._with_statistics()
            .where(is_invalid_number)
            .groupBy(*self._column_key, "cell")
        )
        invalid_counts = invalid_by_value.agg(
            count("*").alias("n_rows"), F.min(row_id_col).alias(f"first_{row_id_col}")
        )
        return self._named(invalid_counts).select(
            *self._column_key, "cell", "col_name", "n_rows", f"first_{row_id_col}"
        )

    def approx_cardinality(self) -> DataFrame:
        """Return each column's exact ``n_rows`` and ``approx_distinct`` value count; only sketches are shuffled."""
        # Hash the values first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64("cell"), _SKETCH_BITS)
        estimates = self._cells.groupBy(*self._column_key).agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
        column_stats = SizedTable.measure(estimates).join_to(
            self._fields, self._column_key, "left"
        )
        return column_stats.fillna(0, ["n_rows", "approx_distinct"])

    def top_variance_slots(self, n: int = 2) -> DataFrame:
        """Return each table's ``n`` highest-variance slots: one-based ``dim``, ``slot``, ``feature`` and ``variance``.

        A selected slot's index is computed by counting the slots before it, which avoids sorting the levels.
        """
        table_keys = self._by or ["_table"]
        slots = checkpoint(self._slot_variances().withColumn("_table", lit(0)))
        top_slots = top_n_per_group(
            slots, table_keys, [variance_order(), "col_index", "level"], n, "dim"
        )
        top_features = self._named(top_slots).select(
            *table_keys,
            "dim",
            struct("col_index", "level").alias("winner"),
            feature_name(col("col_name"), col("level")).alias("feature"),
            "variance",
        )
        slot_positions = slots.select(
            *table_keys, struct("col_index", "level").alias("place")
        )
        grouped = (
            SizedTable.measure(top_features)
            .join_to(slot_positions, table_keys)
            .groupBy(*table_keys, "dim", "feature", "variance")
        )
        indexed_features = grouped.agg(
            count_if(col("place") < col("winner")).alias("slot")
        )
        return indexed_features.select(*self._by, "dim", "slot", "feature", "variance")

    def _with_statistics(self) -> DataFrame:
        return self.statistics.join_to(self._cells, self._column_key)

    def _named(self, df: DataFrame) -> DataFrame:
        return SizedTable.measure(self._fields).join_to(df, self._column_key)

    def _level_counts(self) -> DataFrame:
        categorical_cells = self._with_statistics().where(~col("is_numeric"))
        return categorical_cells.groupBy(
            *self._column_key, col("cell").alias("level")
        ).agg(count("*").alias("n_rows"))

    def _slot_variances(self) -> DataFrame:
        """Compute the variance of each slot; ``level`` is null for numeric columns."""
        scaled_value = min_max_scale(
            parse_number(col("cell")), col("min_value"), col("max_value")
        )
        encoded = self._with_statistics().withColumns(
            {
                "level": when(~col("is_numeric"), col("cell")),
                "value": when(col("is_numeric"), scaled_value),
            }
        )
        variance = coalesce(
            var_pop("value"), indicator_variance(count("*"), F.max("n_cells"))
        )
        return encoded.groupBy(*self._column_key, "level").agg(
            variance.alias("variance")
        )
