"""Row-wise data cleaning: trimming, filtering out incomplete rows, and unpivoting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, posexplode_outer, size

from tabsift.functions.arrays import array_without_codegen
from tabsift.functions.cells import (
    resolve_scalar_columns,
    column,
    is_finite_number,
    parse_numeric_column,
    to_string_array,
    trim_cell,
)


def trim_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim ``columns`` in place and add ``n_changed``, the number of cells that were null or padded."""
    column_names = resolve_scalar_columns(df, columns)
    changed_cells = F.filter(
        to_string_array(column_names), lambda cell: ~cell.eqNullSafe(trim_cell(cell))
    )
    return df.withColumns(
        {name: trim_cell(column(name)) for name in column_names}
        | {"n_changed": size(changed_cells)}
    )


def filter_complete_rows(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Keep the rows that have a finite number in all ``numeric_columns``."""
    return df.where(
        reduce(
            and_, [is_finite_number(df, name) for name in numeric_columns], lit(True)
        )
    )


def unpivot_cells(
    df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, a zero-based ``col_index`` and the trimmed ``cell``."""
    cells = df.select(
        *keep,
        posexplode(to_string_array(resolve_scalar_columns(df, columns))).alias(
            "col_index", "cell"
        ),
    )
    return cells.withColumn("cell", trim_cell(col("cell")))


def unpivot_numeric_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per finite numeric cell, with a zero-based ``col_index`` and its ``value``."""
    parsed_df = df.select(
        array_without_codegen(
            parse_numeric_column(df, name)
            for name in resolve_scalar_columns(df, columns)
        ).alias("all")
    )
    return parsed_df.select(posexplode_outer("all").alias("col_index", "value")).where(
        col("value").isNotNull()
    )


def check_no_column_conflicts(df: DataFrame, output_columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if an output column would overwrite an input column."""
    conflicts = sorted({name.lower() for name in df.columns} & set(output_columns))
    if conflicts:
        raise ValueError(
            f"The input already has columns named {conflicts}; rename them first"
        )
