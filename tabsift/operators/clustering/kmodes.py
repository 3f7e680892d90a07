"""K-modes: cluster categorical rows around their most frequent values.

A center holds one value per column regardless of cardinality, so no dictionary encoding is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from tabsift.functions.arrays import array_without_codegen, typed_literal
from tabsift.functions.cells import resolve_scalar_columns, to_string_array, trim_cell
from tabsift.operators.cleaning import check_no_column_conflicts
from tabsift.operators.clustering.kmeans import (
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_SEED,
    validate_kmeans_params,
)
from tabsift.sources.tables import create_local_dataframe

CategoryTuple = tuple[str, ...]

_CATEGORY_TUPLE = "_form"
_CANDIDATES_PER_MODE = 16


@dataclass(frozen=True)
class KModesResult:
    """``rows`` is the input plus ``cluster`` and ``mismatches``; ``modes`` has columns (cluster, col_name, level)."""

    rows: DataFrame
    modes: DataFrame


def fit_kmodes(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> KModesResult:
    """Cluster rows by Hamming distance over ``columns``, treating blanks as a regular category.

    ``mismatches`` is a row's distance to the mode of the rows finally assigned to its cluster.
    """
    validate_kmeans_params(k, max_iter)
    check_no_column_conflicts(df, ["cluster", "mismatches"])
    column_names = resolve_scalar_columns(df, columns)
    prepared_df = df.withColumn(
        _CATEGORY_TUPLE, transform(to_string_array(column_names), trim_cell)
    )
    features_df = prepared_df.select(_CATEGORY_TUPLE).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        centers, modes = _run_iterations(features_df, k, max_iter, seed)
    finally:
        features_df.unpersist()

    labelled_df = _label(prepared_df, centers).withColumn(
        "mismatches", get(_hamming_distances(modes), "cluster")
    )
    mode_rows = [
        (cluster, name, level)
        for cluster, mode in enumerate(modes)
        for name, level in zip(column_names, mode)
    ]
    return KModesResult(
        labelled_df.drop(_CATEGORY_TUPLE),
        create_local_dataframe(
            df.sparkSession, mode_rows, "cluster int, col_name string, level string"
        ),
    )


def _run_iterations(
    features_df: DataFrame, k: int, max_iter: int, seed: int
) -> tuple[list[CategoryTuple], list[CategoryTuple]]:
    """Return the final centers and modes of the non-empty clusters. The two are equal once the fit converges."""
    centers, modes = [], {}
    for _ in range(max_iter):
        new_centers = _pad_modes(features_df, list(modes.values()), k, seed)
        if new_centers == centers:
            break
        centers, modes = new_centers, _compute_modes(features_df, new_centers)
    return [centers[cluster] for cluster in modes], list(modes.values())


def _pad_modes(
    features_df: DataFrame, modes: Sequence[CategoryTuple], k: int, seed: int
) -> list[CategoryTuple]:
    """Deduplicate ``modes`` and pad with sampled rows until there are ``k`` centers or no distinct rows remain."""
    centers = list(dict.fromkeys(modes))
    while len(centers) < k:
        candidates_df = features_df.where(
            ~array_contains(
                typed_literal(centers, "array<array<string>>"), col(_CATEGORY_TUPLE)
            )
        )
        sampled_rows = candidates_df.orderBy(xxhash64(_CATEGORY_TUPLE, lit(seed))).take(
            _CANDIDATES_PER_MODE * k
        )
        if not sampled_rows:
            break
        centers += dict.fromkeys(tuple(row[_CATEGORY_TUPLE]) for row in sampled_rows)
    return centers[:k]


def _compute_modes(
    features_df: DataFrame, centers: Sequence[CategoryTuple]
) -> dict[int, CategoryTuple]:
    """Compute the mode of each non-empty cluster; ties go to the lowest value by code point."""
    cells = _label(features_df, centers).select(
        "cluster", posexplode(_CATEGORY_TUPLE).alias("col_index", "level")
    )
    level_counts = cells.groupBy("cluster", "col_index", "level").count()
    modes_df = level_counts.groupBy("cluster", "col_index").agg(
        min_by("level", struct(-col("count"), "level"))
    )
    modes = {}
    for cluster, _, level in sorted(modes_df.collect()):
        modes[cluster] = (*modes.get(cluster, ()), level)
    return modes


def _label(df: DataFrame, centers: Sequence[CategoryTuple]) -> DataFrame:
    distances_df = df.withColumn("cluster", _hamming_distances(centers))
    return distances_df.withColumn(
        "cluster", (array_position("cluster", array_min("cluster")) - 1).cast("int")
    )


def _hamming_distances(centers: Sequence[CategoryTuple]) -> Column:
    """Return an array with the number of columns in which a row differs from each center."""

    def count_mismatches(center: CategoryTuple) -> Column:
        # Hex literals avoid having to escape arbitrary values in SQL.
        comparisons = [
            f"{_CATEGORY_TUPLE}[{col_index}] = string(X'{level.encode().hex()}')"
            for col_index, level in enumerate(center)
        ]
        return expr(f"size(array_remove(array({', '.join(comparisons)}), true))")

    return array_without_codegen(map(count_mismatches, centers)).cast("array<int>")
