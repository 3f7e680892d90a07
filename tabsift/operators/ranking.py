"""Skew-tolerant ranking within groups, where one group may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from tabsift.functions.cells import column
from tabsift.operators.lookup import SizedTable
from tabsift.session import get_shuffle_partitions
from tabsift.workspace import checkpoint

_PART = "_part"
_PLACE = "_place"
_SIZE = "_size"
_SHIFT = "_shift"
_BEFORE = "_before"


def with_row_number(
    table: SizedTable, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each ``by`` group in ascending ``order``."""
    if table.is_small:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return table.rows.withColumn(output_col, row_number.cast("bigint") - 1)
    return with_row_number_by_range(table.rows, by, order, output_col)


def with_row_number_by_range(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Distributed version of `with_row_number` for tables of any size.

    Rows are range-partitioned and sorted. Each partition numbers its rows locally and is offset by the group's
    row count in preceding partitions, so the window processes only one row per group and partition.
    """
    partitioned = _range_partition_and_sort(rows, [*by, *order])
    partition_stats = partitioned.groupBy(*by, _PART).agg(
        count("*").alias(_SIZE), F.min(_PLACE).alias(_PLACE)
    )
    n_preceding = F.sum(_SIZE).over(Window.partitionBy(*by).orderBy(_PART)) - col(_SIZE)
    offsets = SizedTable.measure(
        partition_stats.select(*by, _PART, (n_preceding - col(_PLACE)).alias(_SHIFT))
    )
    numbered = offsets.join_to(partitioned, [*by, _PART]).withColumn(
        output_col, col(_PLACE) + col(_SHIFT)
    )
    return numbered.drop(_PART, _PLACE, _SHIFT)


def exact_quantiles(df: DataFrame, by: str, n_bins: int) -> DataFrame:
    """Compute the exact quantile ``value`` for each ``by`` group and each ``cut`` from 1 to ``n_bins - 1``.

    Cut ``c`` of ``n`` values is the value at rank ``ceil(c * n / n_bins)``. Values are aggregated into counts
    and range-partitioned; running totals are then computed only for partitions that contain a cut.
    """
    partitioned = _range_partition_and_sort(
        df.groupBy(by, "value").count(), [by, "value"]
    )
    partition_stats = (
        partitioned.groupBy(by, _PART)
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                _BEFORE: F.sum("size").over(Window.partitionBy(by).orderBy(_PART))
                - col("size"),
                "total": F.sum("size").over(Window.partitionBy(by)),
            }
        )
    )
    cut_points = (
        partition_stats.withColumn("cut", explode(sequence(lit(1), lit(n_bins - 1))))
        .withColumn(
            "rank", expr(f"(cut * total + {n_bins - 1}) div {n_bins}") - col(_BEFORE)
        )
        .where(col("rank").between(1, col("size")))
        .select(by, _PART, "cut", "rank")
    )
    has_reached_rank = F.sum("count").over(
        Window.partitionBy(by, "cut").orderBy("value")
    ) >= col("rank")
    flagged = (
        SizedTable.measure(cut_points)
        .join_to(partitioned, [by, _PART])
        .withColumn("reached", has_reached_rank)
    )
    return (
        flagged.where("reached").groupBy(by, "cut").agg(F.min("value").alias("value"))
    )


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order``, with their one-based rank in ``output_col``.

    Each group is salted and reduced to ``n`` rows per salt first, so its final task ranks only those rows.
    """

    def take_top_n(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(output_col, row_number).where(col(output_col) <= n)

    salted = rows.withColumn(
        _PART, spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
    )
    return take_top_n(take_top_n(salted, [*by, _PART]).drop(_PART, output_col), by)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key, treating nulls as lowest.

    Uses an aggregation so that skewed keys are reduced map-side before the shuffle.
    """
    max_row = max_by(struct(*map(column, rows.columns)), struct(*order))
    return rows.groupBy(*keys).agg(max_row.alias("_greatest")).select("_greatest.*")


def _range_partition_and_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding partition and row IDs. Checkpoint to pin the sampled range boundaries."""
    partitioned = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return checkpoint(
        partitioned.withColumns(
            {_PART: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )
