"""Project rows to two dimensions for scatter plots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from tabsift.functions.cells import parse_numeric_column, parse_number
from tabsift.operators.encoding import EncodedTable
from tabsift.operators.lookup import SizedTable
from tabsift.operators.points import HOT_SLOTS, NUMBERS
from tabsift.operators.profiling import CellProfile, variance_order


@dataclass(frozen=True)
class Axis:
    """A plot axis: its output column name, its expression over an encoded row, and its source slot, if any."""

    name: str
    value: Column
    slot: int | None = None

    @property
    def column(self) -> Column:
        return self.value.cast("double").alias(self.name)


def plot_axes(table: EncodedTable) -> list[Axis]:
    """The first two numeric columns unscaled, as ``plot_x`` and ``plot_y``; lacking two, `variance_axes`."""
    if len(table.encoding.numeric) < 2:
        return variance_axes(table)
    axis_specs = zip(("plot_x", "plot_y"), table.encoding.numeric)
    return [
        Axis(name, parse_numeric_column(table.rows, spec.name), spec.first_slot)
        for name, spec in axis_specs
    ]


def variance_axes(table: EncodedTable) -> list[Axis]:
    """Return the two highest-variance slots as ``dim1`` and ``dim2``, padding with null axes if there are fewer."""
    axes = [Axis("dim1", lit(None)), Axis("dim2", lit(None))]
    for index, row in enumerate(
        table.moments().orderBy(variance_order(), "slot").take(len(axes))
    ):
        value = (
            col(NUMBERS)[row.dim]
            if row.dim < table.space.n_numbers
            else array_contains(HOT_SLOTS, row.slot)
        )
        axes[index] = Axis(axes[index].name, value, row.slot)
    return axes


def principal_axes(table: EncodedTable) -> list[Axis]:
    """Return the first two principal components of the scaled numeric columns as ``pc1`` and ``pc2``.

    Spark computes the covariance matrix (columns by columns); only its eigendecomposition runs on the driver.
    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    n_features = table.space.n_numbers
    if n_features < 2:
        raise ValueError("Principal components need at least two numeric columns")
    features = [col(NUMBERS)[index] for index in range(n_features)]
    centered = [
        value - (mean or 0.0)
        for value, mean in zip(features, table.rows.agg(*map(avg, features)).first())
    ]

    index_pairs = list(combinations_with_replacement(range(n_features), 2))
    centered_df = table.rows.select(
        *[value.alias(f"x{index}") for index, value in enumerate(centered)]
    )
    covariance = np.zeros((n_features, n_features))
    for (i, j), value in zip(
        index_pairs,
        centered_df.selectExpr(*[f"avg(x{i} * x{j})" for i, j in index_pairs]).first(),
    ):
        covariance[i, j] = covariance[j, i] = value or 0.0

    axes = []
    for name, eigenvector in zip(
        ("pc1", "pc2"), np.linalg.eigh(covariance).eigenvectors.T[::-1]
    ):
        loadings = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector).round(12).argmax()]
        )
        axes.append(
            Axis(
                name,
                sum(
                    value * weight for value, weight in zip(centered, loadings.tolist())
                ),
            )
        )
    return axes


def numeric_axes_per_table(
    df: DataFrame, profile: CellProfile, by: Sequence[str]
) -> DataFrame:
    """For rows of many tables, each with an array of ``fields``, their own table's first two numeric columns.

    Adds ``x_column``, ``y_column``, ``plot_x`` and ``plot_y``. Tables with fewer numeric columns give no rows.
    """
    numeric_cols = sort_array(collect_list(struct("col_index", "col_name")))
    table_axes = (
        profile.numeric_ranges()
        .groupBy(*by)
        .agg(F.slice(numeric_cols, 1, 2).alias("_axes"))
    )
    x, y = col("_axes")[0], col("_axes")[1]
    projected = (
        SizedTable.measure(table_axes.where(size("_axes") == 2))
        .join_to(df, by)
        .withColumns(
            {
                "x_column": x["col_name"],
                "y_column": y["col_name"],
                "plot_x": parse_number(get("fields", x["col_index"])),
                "plot_y": parse_number(get("fields", y["col_index"])),
            }
        )
    )
    return projected.drop("_axes")
