"""Expose encoded features as named columns or sparse vectors for inspection and downstream tools."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, concat_ws, lit, size, when

from tabsift.functions.arrays import array_without_codegen, sparse_vector
from tabsift.functions.cells import (
    resolve_scalar_columns,
    column,
    parse_numeric_column,
    min_max_scale,
    trim_cell,
)
from tabsift.operators.encoding import EncodedTable, Encoding, encode_table
from tabsift.operators.points import HOT_SLOTS, NO_SLOT, NUMBERS
from tabsift.operators.profiling import feature_name


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with their finite values scaled to [0, 1]; all other values become null."""
    col_names = resolve_scalar_columns(df, columns)
    parsed_df = df.withColumns(
        {name: parse_numeric_column(df, name) for name in col_names}
    )
    ranges = parsed_df.agg(
        *[array(F.min(column(name)), F.max(column(name))) for name in col_names]
    ).first()
    return parsed_df.withColumns(
        {
            name: min_max_scale(column(name), low or 0.0, high or 0.0)
            for name, (low, high) in zip(col_names, ranges)
        }
    )


def one_hot_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode ``columns``, adding a ``<name>_slot`` column for each and the total ``vector_width``."""
    table = encode_table(df, columns, categorical=columns)
    slot_cols = [
        col(HOT_SLOTS)[i].alias(f"{name}_slot") for i, name in enumerate(columns)
    ]
    return table.rows.select(
        *table.own_columns, *slot_cols, lit(table.encoding.width).alias("vector_width")
    )


def assemble_vectors(table: EncodedTable, output_col: str = "features") -> DataFrame:
    """Return the source columns plus a sparse ``pyspark.ml`` feature vector with one entry per encoded column."""
    numeric_values, hot_slots = (
        map(col(array_col).getItem, count()) for array_col in (NUMBERS, HOT_SLOTS)
    )
    entries = [
        (
            (lit(spec.first_slot), next(numeric_values))
            if spec.is_numeric
            else (next(hot_slots), lit(1.0))
        )
        for spec in table.encoding.columns
    ]
    vector = sparse_vector(
        table.encoding.width, *map(array_without_codegen, zip(*entries))
    )
    return table.rows.select(*table.own_columns, vector.alias(output_col))


def preview_encoding(
    df: DataFrame, encoding: Encoding, keep: Sequence[str]
) -> DataFrame:
    """Apply ``encoding`` and return the scaled numeric columns, ``hot_slots`` and the ``n_unseen`` level count."""
    scaled_cols = [
        col(NUMBERS)[i].alias(spec.name) for i, spec in enumerate(encoding.numeric)
    ]
    active_features = [
        when(
            col(HOT_SLOTS)[i] != NO_SLOT,
            feature_name(lit(spec.name), trim_cell(column(spec.name))),
        )
        for i, spec in enumerate(encoding.categorical)
    ]
    n_unseen = size(HOT_SLOTS) - size(array_remove(HOT_SLOTS, NO_SLOT))
    return encoding.apply(df).select(
        *keep,
        *scaled_cols,
        concat_ws(";", *active_features).alias("hot_slots"),
        n_unseen.alias("n_unseen"),
    )
