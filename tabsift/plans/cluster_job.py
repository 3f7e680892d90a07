"""Clustering job: infer column types, encode features, fit k-means, and add cluster labels and plot coordinates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsift.functions.cells import column
from tabsift.operators.cleaning import check_no_column_conflicts
from tabsift.operators.clustering.kmeans import (
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_SEED,
    DEFAULT_TOLERANCE,
    KMeansModel,
    validate_kmeans_params,
    fit_and_label,
    fit_kmeans,
)
from tabsift.operators.clustering.selection import describe_centers
from tabsift.operators.encoding import EncodedTable, Encoding, encode_table
from tabsift.operators.group_encoding import encode_per_group
from tabsift.operators.projection import plot_axes
from tabsift.sources.csv_files import CsvTable, read_csv, resolve_result_path, write_csv
from tabsift.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

# Subdirectories of the clustering job's output directory.
CLUSTERS = "clusters"
CENTERS = "centers"
SUMMARY = "summary"


class NoRowsError(ValueError):
    """Raised when a dataset has a header but no data rows."""


class TooManyLevelsError(ValueError):
    """Raised when a column's cardinality exceeds ``max_levels``, which usually indicates an ID or free text."""


@dataclass(frozen=True)
class ClusteringResult:
    """The input ``rows`` with two plot coordinates and a ``cluster`` label, plus the fitted encoding and model."""

    rows: DataFrame
    encoding: Encoding
    model: KMeansModel

    def centers(self) -> DataFrame:
        """Return the final centers in feature space as ``cluster``, ``slot``, ``feature`` and ``center_value``."""
        return describe_centers(self.model.centers.coordinates(), self.encoding)

    def summary(self) -> DataFrame:
        """Return one row with ``n_rows``, ``n_slots`` and ``wssse`` (sum of squared distances to the final centers)."""
        metrics = (self.encoding.n_rows, self.encoding.width, self.model.wssse)
        return create_local_dataframe(
            self.rows.sparkSession,
            [metrics],
            "n_rows bigint, n_slots bigint, wssse double",
        )


def cluster_table(
    rows: DataFrame,
    columns: Sequence[str] | None = None,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> ClusteringResult:
    """Cluster a table on ``columns`` (default: all), passing the other columns through unchanged.

    The plot coordinates are ``plot_x`` and ``plot_y``, the unscaled values of the first two numeric columns.
    With fewer than two numeric columns they are ``dim1`` and ``dim2``, the two highest-variance feature slots.
    Training stops after ``max_iter`` iterations, or once no center would move farther than ``tolerance``.
    """
    validate_kmeans_params(k, max_iter, tolerance)
    check_no_column_conflicts(
        rows, ["plot_x", "plot_y", "dim1", "dim2", "cluster", "sq_distance"]
    )
    return _cluster_encoded_table(
        encode_table(rows, columns), k, max_iter, seed, tolerance
    )


def cluster_per_group(
    rows: DataFrame,
    group_col: str,
    columns: Sequence[str],
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Encode and cluster each ``group_col`` group independently, adding ``n_slots`` and ``cluster`` columns.

    All groups share each table scan, and a large group is distributed across as many tasks as it needs.
    """
    validate_kmeans_params(k, max_iter, tolerance)
    check_no_column_conflicts(
        rows, ["n_slots", "vector_width", "cluster", "sq_distance"]
    )
    points = encode_per_group(
        rows.withColumn("_key", column(group_col)), columns, ["_key"]
    )
    labelled_df = fit_and_label(
        points, [*rows.columns, "vector_width"], k, max_iter, seed, tolerance
    )
    return labelled_df.select(
        *map(column, rows.columns), col("vector_width").alias("n_slots"), "cluster"
    )


def cluster_dataset(
    dataset: CsvTable,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    max_levels: int | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> ClusteringResult:
    """Validate a CSV dataset and cluster it on all columns. The result uses the column names from the header."""
    validate_kmeans_params(k, max_iter, tolerance)
    table = encode_table(dataset.rows)
    encoding = table.encoding.renamed(dataset.names)
    if not encoding.n_rows:
        raise NoRowsError(
            f"The dataset with header {','.join(dataset.names)!r} has no data rows"
        )
    for spec in encoding.categorical:
        if max_levels is not None and spec.n_slots > max_levels:
            raise TooManyLevelsError(
                f"Column {spec.name!r} has {spec.n_slots} levels, more than the {max_levels} allowed"
            )
    result = _cluster_encoded_table(table, k, max_iter, seed, tolerance)
    added_columns = result.rows.columns[len(dataset.names) :]
    return ClusteringResult(
        result.rows.toDF(*dataset.names, *added_columns), encoding, result.model
    )


def cluster_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    dialect: str = "plain",
    max_levels: int | None = None,
    tolerance: float = DEFAULT_TOLERANCE,
) -> ClusteringResult:
    """Cluster the CSV dataset at ``input_path`` and write three CSV outputs, overwriting any previous ones.

    ``clusters`` contains every row with its untrimmed values, ``centers`` the final centers and ``summary``
    the training cost. Nothing else in ``output_dir`` is modified.
    """
    output_paths = [
        resolve_result_path(spark, output_dir, name, input_path)
        for name in (CLUSTERS, CENTERS, SUMMARY)
    ]
    result = cluster_dataset(
        read_csv(spark, input_path, dialect), k, max_iter, seed, max_levels, tolerance
    )
    centers_df = (
        result.centers().hint("rebalance").sortWithinPartitions("cluster", "slot")
    )
    for df, path in zip((result.rows, centers_df, result.summary()), output_paths):
        write_csv(df, path)
    logger.info(
        "Clustered %d rows of %s: wssse %s",
        result.encoding.n_rows,
        input_path,
        result.model.wssse,
    )
    return result


def _cluster_encoded_table(
    table: EncodedTable, k: int, max_iter: int, seed: int, tolerance: float
) -> ClusteringResult:
    model = fit_kmeans(table, k, max_iter, seed, tolerance)
    axis_columns = [axis.column for axis in plot_axes(table)]
    labelled_df = model.centers.assign(table.rows).select(
        *table.own_columns, *axis_columns, "cluster"
    )
    return ClusteringResult(labelled_df, table.encoding, model)
