"""Convert table rows to baskets (sets of items) for frequent itemset mining."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    concat,
    explode,
    get,
    isnotnull,
    lit,
    try_validate_utf8,
    when,
)

from tabsift.functions.cells import resolve_scalar_columns, column, parse_numeric_column
from tabsift.functions.items import NAME_SEPARATOR, columns_to_items, basket_to_items
from tabsift.operators.cleaning import unpivot_numeric_cells
from tabsift.operators.lookup import join_salted
from tabsift.operators.ranking import exact_quantiles
from tabsift.workspace import checkpoint

# Maximum basket length for which enumerating all subsets is practical.
SHORT_BASKET_LENGTH = 6

# Maximum number of items inlined into a query plan as literals to filter baskets.
MAX_VOCABULARY = 10_000


@dataclass(frozen=True)
class Baskets:
    """A DataFrame of ``items``, ``weight`` (the number of baskets the row represents) and any key columns.

    ``max_items`` is an upper bound on basket length, if known.
    """

    rows: DataFrame
    max_items: int | None = None

    @property
    def is_short(self) -> bool:
        return self.max_items is not None and self.max_items <= SHORT_BASKET_LENGTH

    def where(self, condition: Column) -> Baskets:
        return replace(self, rows=self.rows.where(condition))

    def only(self, vocabulary: Sequence[str] | None) -> Baskets:
        """Filter each basket to the items in ``vocabulary``; None keeps all items."""
        if vocabulary is None:
            return self
        return replace(
            self,
            rows=self.rows.withColumn(
                "items", F.filter("items", lambda item: item.isin(*vocabulary))
            ),
        )

    def numbered(self, vocabulary: Sequence[str]) -> Baskets:
        """Filter like `only`, and replace each item with its index in the sorted ``vocabulary``.

        Requires ``max_items`` and a vocabulary within the `collect_small_vocabulary` limit.
        """
        labels = sorted(set(vocabulary))
        # The indexer would read invalid UTF-8 as U+FFFD. It maps nulls and unseen items to index len(labels).
        input_cols = {
            f"_item_{i}": try_validate_utf8(get("items", i))
            for i in range(self.max_items)
        }
        output_cols = [f"{name}_number" for name in input_cols]
        indexer = StringIndexerModel.from_arrays_of_labels(
            [labels] * len(input_cols), list(input_cols), output_cols, "keep"
        )
        item_indices = array_remove(array(*output_cols), float(len(labels))).cast(
            "array<smallint>"
        )
        indexed_df = indexer.transform(self.rows.withColumns(input_cols)).withColumn(
            "items", item_indices
        )
        return replace(self, rows=indexed_df.drop(*input_cols, *output_cols))

    def merged(self, keep: Sequence[str] = ()) -> Baskets:
        """Deduplicate baskets by their items and the ``keep`` columns, summing the weights."""
        return replace(
            self,
            rows=self.rows.groupBy(*keep, "items").agg(F.sum("weight").alias("weight")),
        )

    def totals(self, group_cols: Sequence[str]) -> DataFrame:
        """Return the number of baskets per group as ``n_rows``."""
        return self.rows.groupBy(*group_cols).agg(F.sum("weight").alias("n_rows"))

    def count(self) -> int:
        """Return the number of baskets, including empty ones."""
        return self.totals([]).first().n_rows or 0

    def item_counts(self, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return the ``frequency`` of each ``item`` per group. The null item holds the total basket count."""
        items_df = self.rows.select(
            *group_cols, "weight", explode(array_append("items", None)).alias("item")
        )
        return items_df.groupBy(*group_cols, "item").agg(
            F.sum("weight").alias("frequency")
        )


def collect_small_vocabulary(items_df: DataFrame) -> list[str] | None:
    """Collect a single column of distinct items for `Baskets.only`, or return None if it exceeds ``MAX_VOCABULARY``.

    Filtering baskets by vocabulary is only an optimization, so results are the same without it.
    """
    vocabulary = [item for (item,) in items_df.take(MAX_VOCABULARY + 1)]
    return vocabulary if len(vocabulary) <= MAX_VOCABULARY else None


def build_row_baskets(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    separator: str = NAME_SEPARATOR,
) -> Baskets:
    """Build one basket per row, with a ``column_value`` item for each non-blank value in ``columns``."""
    col_names = resolve_scalar_columns(df, columns)
    return build_item_baskets(
        df, columns_to_items(col_names, separator), keep, len(col_names)
    )


def table_baskets(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    separator: str = NAME_SEPARATOR,
) -> Baskets:
    """Build baskets like `build_row_baskets`, optimized for mining.

    Narrow tables consist mostly of duplicate rows. They are pre-aggregated and checkpointed, so
    the table is read once and items are built only for its distinct rows.
    """
    col_names = resolve_scalar_columns(df, columns)
    if len(col_names) > SHORT_BASKET_LENGTH:
        return build_row_baskets(df, col_names, keep, separator)
    return _build_weighted_baskets(
        df.withColumn("_weight", lit(1)), col_names, keep, separator
    )


def build_joined_baskets(
    facts_df: DataFrame,
    fact_columns: Sequence[str],
    dimension_df: DataFrame,
    join_key: str,
    dimension_columns: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> Baskets:
    """Build one basket per fact row, adding items and the ``keep`` columns from its matching dimension row, if any.

    The facts are shuffled once, with hot keys salted, and pre-aggregated within the join's output partitions.
    """
    weighted_df = facts_df.select(
        join_key, *map(column, fact_columns), lit(1).alias("_weight")
    )
    lookup_df = dimension_df.where(isnotnull(join_key)).select(
        join_key, *map(column, dimension_columns), *keep
    )
    joined_df = join_salted(weighted_df, lookup_df, [join_key], "left")
    return _build_weighted_baskets(
        joined_df, [*fact_columns, *dimension_columns], keep, NAME_SEPARATOR
    )


def list_baskets(df: DataFrame, array_col: str, keep: Sequence[str] = ()) -> Baskets:
    """Build one basket per row from an array column. A null array becomes an empty basket."""
    return build_item_baskets(df, basket_to_items(column(array_col)), keep)


def build_item_baskets(
    df: DataFrame, items: Column, keep: Sequence[str] = (), max_items: int | None = None
) -> Baskets:
    """Build one basket per row from an expression that evaluates to an itemset."""
    return Baskets(
        df.select(*keep, items.alias("items"), lit(1).cast("bigint").alias("weight")),
        max_items,
    )


def bin_by_quantiles(
    df: DataFrame, columns: Sequence[str], n_bins: int = 4
) -> DataFrame:
    """Replace the finite numbers in ``columns`` with exact equal-frequency bins ``q1``, ``q2``, ...

    Tied values all go to the bin of the first-ranked one. All other values become null.
    """
    boundaries = exact_quantiles(
        unpivot_numeric_cells(df, columns), "col_index", n_bins
    ).collect()
    parsed_df = df.withColumns(
        {name: parse_numeric_column(df, name) for name in columns}
    )

    def get_bin_label(col_index: int, value: Column) -> Column:
        bin_index = sum(
            (
                (value > boundary.value).cast("int")
                for boundary in boundaries
                if boundary.col_index == col_index
            ),
            lit(0),
        )
        return when(value.isNotNull(), concat(lit("q"), (bin_index + 1).cast("string")))

    return parsed_df.withColumns(
        {name: get_bin_label(i, column(name)) for i, name in enumerate(columns)}
    )


def _build_weighted_baskets(
    df: DataFrame, col_names: Sequence[str], keep: Sequence[str], separator: str
) -> Baskets:
    aggregated_df = df.groupBy(*map(column, dict.fromkeys([*keep, *col_names]))).agg(
        F.sum("_weight").alias("_weight")
    )
    baskets_df = aggregated_df.select(
        *keep,
        columns_to_items(col_names, separator).alias("items"),
        col("_weight").alias("weight"),
    )
    return Baskets(checkpoint(baskets_df), len(col_names))
