"""Interfaces and helpers shared by broadcast and distributed cluster centers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    transform,
    when,
)

from tabsift.functions.arrays import array_without_codegen
from tabsift.functions.vectors import TIE_FACTOR, Block
from tabsift.operators.lookup import ROW_OVERHEAD_BYTES, SizedTable
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NO_SLOT,
    NUMBERS,
    SIZE_DIM,
    WEIGHT,
    FeatureSpace,
    explode_vector_entries,
)

DISTANCES = "_distances"
CENTER_HEADS = "_heads"
COORDINATES_SCHEMA = f"{GROUP} bigint, cluster int, dim bigint, value double"
CLUSTERS_SCHEMA = f"{GROUP} bigint, cluster int, n_rows bigint, wssse double"

# Squared distances up to this value are floating-point error from averaging identical rows.
NEGLIGIBLE_DISTANCE = 1e-24

# In-memory size of one coordinate: its index plus its value.
COORDINATE_BYTES = 16

# Function applied to a task's points and the candidate rows of their groups (None until some are sampled).
BlockMapper = Callable[[Iterable[Block], pa.Table | None], Iterator[pa.RecordBatch]]


class Centers(ABC):
    """Up to ``k`` centers for each group of a `FeatureSpace`, numbered from 0."""

    def __init__(self, space: FeatureSpace, k: int):
        self.space = space
        self.k = k

    @abstractmethod
    def coordinates(self) -> DataFrame:
        """Return the centers as (group, cluster, dim, value) rows, omitting one-hot slots that are 0."""

    @abstractmethod
    def with_distances(self, df: DataFrame) -> DataFrame:
        """Add `DISTANCES` to encoded rows: the squared distance to each center, or infinity for a missing center."""

    @abstractmethod
    def in_order(self) -> Centers:
        """Renumber the centers in ascending order of their numeric coordinates; return ``self`` if already sorted."""

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each encoded row's nearest ``cluster`` and its ``sq_distance``; ties go to the lowest cluster id."""
        return with_nearest_cluster(self.with_distances(df))


@dataclass(frozen=True)
class IterationStats:
    """Statistics for a set of centers, computed in one pass over all points."""

    means: Centers  # each center updated to the mean of its rows; unchanged for empty clusters
    clusters: Callable[[], DataFrame]  # size and cost of each non-empty cluster
    wssse: float  # sum of squared distances from the rows to their nearest center
    wssse_at_means: (
        float  # sum of squared distances from the rows to their cluster mean
    )
    n_moved: int  # number of rows reassigned relative to the previous centers, if given
    squared_shift: float  # maximum squared distance from a center to its cluster mean
    has_vacancy: (
        bool  # whether some group has an empty cluster and a row that could reseed it
    )


class Scanner(ABC):
    """Holds points for repeated passes."""

    @abstractmethod
    def add_candidates(self, candidates: DataFrame) -> None:
        """Store a few more candidate rows per group for later calls to `visit`."""

    @abstractmethod
    def visit(self, mapper: BlockMapper, schema: str) -> DataFrame:
        """Apply ``mapper`` to all points, together with the candidates of their groups."""

    @abstractmethod
    def steps(
        self, center_pairs: Sequence[tuple[Centers, Centers | None]]
    ) -> list[IterationStats]:
        """Compute iteration statistics over the points for each (current, previous) pair of centers."""

    def close(self) -> None:
        """Release any cached data."""


def slot_coordinates_column_name(place: int) -> str:
    """Return the name of the column holding each center's coordinate in a row's active slot for category ``place``."""
    return f"_shares_{place}"


def with_distances_from_lookup(
    df: DataFrame, centers: Centers, col_indices: Iterable[int]
) -> DataFrame:
    """Add `DISTANCES` to rows that already have `CENTER_HEADS` and the slot coordinates for ``col_indices``.

    `CENTER_HEADS` holds each center's numeric coordinates and its squared norm over all one-hot slots.
    A row's squared distance to a center is the squared distance between their numeric features, plus
    that squared norm, plus ``1 - 2 * coordinate`` for each of the row's active slots.
    """
    slot_columns = list(map(slot_coordinates_column_name, col_indices))
    dims = range(centers.space.n_numbers)

    def squared_distance(cluster: int) -> Column:
        center = f"{CENTER_HEADS}[{cluster}]"
        dot_product = " + ".join(
            ["0D", *[f"coalesce({name}[{cluster}], 0D)" for name in slot_columns]]
        )
        categorical_term = (
            f"greatest({center}.length + _n_set - 2 * ({dot_product}), 0D)"
        )
        numeric_terms = [
            f"pow({NUMBERS}[{dim}] - {center}.numbers[{dim}], 2)" for dim in dims
        ]
        return expr(
            f"if({center} IS NULL, double('inf'), {' + '.join([categorical_term, *numeric_terms])})"
        )

    slot_counts_df = df.withColumn("_n_set", F.size(array_remove(HOT_SLOTS, NO_SLOT)))
    return slot_counts_df.withColumn(
        DISTANCES, array_without_codegen(map(squared_distance, range(centers.k)))
    )


def with_nearest_cluster(df: DataFrame) -> DataFrame:
    """Replace `DISTANCES` with the nearest ``cluster`` and its ``sq_distance``."""
    is_nearest = transform(
        DISTANCES, lambda distance: distance <= col("_least") * TIE_FACTOR
    )
    cluster = when(isnotnull("_least"), array_position(is_nearest, True) - 1).cast(
        "int"
    )
    min_distance_df = df.withColumn("_least", array_min(DISTANCES))
    return min_distance_df.withColumns(
        {"cluster": cluster, "sq_distance": col("_least")}
    ).drop(DISTANCES, "_least")


def collect_dense_array(index_col: str, size: int) -> Column:
    """Aggregate ``value`` into a dense array of length ``size``, indexed by ``index_col``; missing entries are 0."""
    values = [
        F.sum(when(col(index_col) == index, col("value")).otherwise(0.0))
        for index in range(size)
    ]
    return array(*values).cast("array<double>")


def cluster_totals(
    labelled_df: DataFrame, space: FeatureSpace, *extra_aggs: Column
) -> DataFrame:
    """Compute each cluster's weighted ``total`` in every dimension its rows use; `SIZE_DIM` holds the cluster size."""
    total = F.sum(col(WEIGHT) * col("value")).alias("total")
    return (
        explode_vector_entries(labelled_df, space)
        .groupBy(GROUP, "cluster", "dim")
        .agg(total, *extra_aggs)
    )


def sum_of_squares() -> Column:
    """Return the weighted sum of squares, the extra `cluster_totals` aggregate that `cluster_scatter` requires."""
    return F.sum(col(WEIGHT) * col("value") * col("value")).alias("total_square")


def cluster_scatter(totals: DataFrame) -> DataFrame:
    """Compute each cluster's ``size`` and ``scatter``, the sum of squared distances from its rows to their mean."""
    is_size_dim = col("dim") == SIZE_DIM
    total = col("total")
    size = F.max(when(is_size_dim, total))
    scatter = (
        F.sum(when(~is_size_dim, col("total_square")))
        - F.sum(when(~is_size_dim, total * total)) / size
    )
    return totals.groupBy(GROUP, "cluster").agg(
        size.alias("size"), greatest(scatter, lit(0.0)).alias("scatter")
    )


def compute_mean_coordinates(
    totals: DataFrame,
    space: FeatureSpace,
    k: int,
    fallback_centers: Centers | None = None,
) -> DataFrame:
    """Compute the coordinates of the cluster means from materialized `cluster_totals`.

    Clusters that have no totals keep their coordinates from ``fallback_centers``.
    """
    join_keys = [GROUP, "cluster"]
    is_size_dim = col("dim") == SIZE_DIM
    n_clusters = space.n_groups * k
    sizes_df = totals.where(is_size_dim).select(*join_keys, col("total").alias("size"))
    sizes = SizedTable(sizes_df, n_clusters, n_clusters * ROW_OVERHEAD_BYTES)
    mean = col("total") / col("size")
    means = sizes.join_to(totals.where(~is_size_dim), join_keys).select(
        *join_keys, "dim", mean.alias("value")
    )
    if fallback_centers is None:
        return means
    empty_cluster_coords = sizes.join_to(
        fallback_centers.coordinates(), join_keys, "left"
    ).where(col("size").isNull())
    return means.unionByName(empty_cluster_coords.drop("size"))
