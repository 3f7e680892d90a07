"""Cluster centers small enough to broadcast, so a pass over the points transfers only partial sums."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, when
from pyspark.sql.types import StructType

from tabsift.functions import vectors
from tabsift.functions.arrays import typed_literal
from tabsift.functions.cells import column
from tabsift.operators.clustering.centers import (
    CLUSTERS_SCHEMA,
    COORDINATE_BYTES,
    COORDINATES_SCHEMA,
    DISTANCES,
    CENTER_HEADS,
    NEGLIGIBLE_DISTANCE,
    Centers,
    Scanner,
    IterationStats,
    BlockMapper,
    slot_coordinates_column_name,
    with_distances_from_lookup,
)
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NO_SLOT,
    NUMBERS,
    WEIGHT,
    Points,
    FeatureSpace,
)
from tabsift.session import get_broadcast_limit

# Centers with up to this many coordinates, including zeros, are inlined as literals so labelling stays in the JVM.
_MAX_LITERAL_COORDINATES = 30_000
# Above this many terms (centers times columns), the inlined expression would take too long to compile.
_MAX_EXPRESSION_TERMS = 400


class BroadcastCenters(Centers):
    """Centers stored as a sparse array of shape (groups, clusters, dims)."""

    def __init__(
        self, spark: SparkSession, array: vectors.SparseEntries, space: FeatureSpace
    ):
        super().__init__(space, array.shape[1])
        self.spark = spark
        self.array = array

    @classmethod
    def collect(
        cls, coordinates: DataFrame, space: FeatureSpace, k: int
    ) -> BroadcastCenters:
        """Collect the centers to the driver. The caller must check that they are small enough."""
        table = coordinates.select(GROUP, "cluster", "dim", "value").toArrow()
        return cls._of(
            coordinates.sparkSession,
            [values.to_numpy() for values in table.columns],
            space,
            k,
        )

    @classmethod
    def _of(
        cls,
        spark: SparkSession,
        columns: Sequence[np.ndarray],
        space: FeatureSpace,
        k: int,
    ) -> BroadcastCenters:
        (group, cluster, dim, value), width = columns, space.n_dims + vectors.N_TOTALS
        flat_indices = (group * k + cluster) * width + dim
        return cls(
            spark,
            vectors.SparseEntries.summed(
                (space.n_groups, k, width), [(flat_indices, value)]
            ),
            space,
        )

    def coordinates(self) -> DataFrame:
        return _arrays_to_dataframe(
            self.spark, [*self.array.indices(), self.array.values], COORDINATES_SCHEMA
        )

    def with_distances(self, df: DataFrame) -> DataFrame:
        array = self.array
        n_numeric = self.space.n_numbers
        n_categorical = len(self.space.slot_ranges)
        if (
            np.prod(array.shape) <= _MAX_LITERAL_COORDINATES
            and self.k * (n_numeric + n_categorical) <= _MAX_EXPRESSION_TERMS
        ):
            distances_df = with_distances_from_lookup(
                df.withColumns(self._literals()), self, range(n_categorical)
            )
            return distances_df.select(*map(column, df.columns), DISTANCES)

        compute_distances = self.distances()

        @arrow_udf("array<double>")
        def squared_distances(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                distances = compute_distances(vectors.block_from_arrow(*columns))
                offsets = np.arange(
                    0, distances.size + 1, len(distances), dtype=np.int32
                )
                yield pa.ListArray.from_arrays(
                    offsets, pa.array(distances.T.ravel(), from_pandas=True)
                )

        return df.withColumn(DISTANCES, squared_distances(GROUP, NUMBERS, HOT_SLOTS))

    def distances(self) -> vectors.DistanceCalculator:
        """Return the calculator that tasks use to compute distances from rows to these centers."""
        return vectors.DistanceCalculator(self.array, self.space.n_numbers)

    def in_order(self) -> Centers:
        numeric_coords = self.array.dense(range(self.space.n_numbers)).transpose(
            2, 0, 1
        )
        order = np.lexsort([*numeric_coords[::-1], self.array.per_center() == 0])
        if (order == np.arange(self.k)).all():
            return self
        group, cluster, dim = self.array.indices()
        new_cluster_ids = order.argsort(axis=1)[group, cluster]
        return self._of(
            self.spark,
            [group, new_cluster_ids, dim, self.array.values],
            self.space,
            self.k,
        )

    def _literals(self) -> dict[str, Column]:
        """Build the columns that `with_distances_from_lookup` reads, as lookups into literal arrays."""
        n_numeric = self.space.n_numbers
        group = col(GROUP).cast("int")
        numeric_coords = self.array.dense(range(n_numeric)).tolist()
        squared_norms = vectors.squared_slot_norms(self.array, n_numeric)
        center_heads = [
            [
                (
                    {"numbers": center, "length": squared_norm}
                    if squared_norm < np.inf
                    else None
                )
                for center, squared_norm in zip(*group_values)
            ]
            for group_values in zip(numeric_coords, squared_norms.tolist())
        ]
        lookup_columns = {
            CENTER_HEADS: get(
                typed_literal(
                    center_heads,
                    "array<array<struct<numbers: array<double>, length: double>>>",
                ),
                group,
            )
        }
        for col_index, slots in enumerate(self.space.slot_ranges):
            slot_coords = self.array.dense(
                range(n_numeric + slots.start, n_numeric + slots.stop)
            ).swapaxes(1, 2)
            group_coords = get(
                typed_literal(slot_coords.tolist(), "array<array<array<double>>>"),
                group,
            )
            slot = col(HOT_SLOTS)[col_index]
            lookup_columns[slot_coordinates_column_name(col_index)] = when(
                slot != NO_SLOT, get(group_coords, (slot - slots.start).cast("int"))
            )
        return lookup_columns


class BlockScanner(Scanner):
    """Caches the points as packed blocks, without a shuffle. Lost blocks are recomputed from the source."""

    def __init__(self, points: Points):
        self._space = points.space
        self._candidates: list[pa.Table] = []
        self._blocks = self._cache(points.rows)

    def add_candidates(self, candidates: DataFrame) -> None:
        self._candidates.append(candidates.toArrow())

    def visit(self, mapper: BlockMapper, schema: str) -> DataFrame:
        candidates = pa.concat_tables(self._candidates) if self._candidates else None

        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return mapper(
                (
                    chunk
                    for block in vectors.unpack_blocks(batches)
                    for chunk in block.pieces()
                ),
                candidates,
            )

        return self._blocks.mapInArrow(map_partition, schema)

    def steps(
        self, center_pairs: Sequence[tuple[BroadcastCenters, BroadcastCenters | None]]
    ) -> list[IterationStats]:
        calculators = [
            (centers.distances(), previous and previous.distances())
            for centers, previous in center_pairs
        ]

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            accumulators = [
                vectors.ClusterAccumulator(current, previous)
                for current, previous in calculators
            ]
            for block in vectors.unpack_blocks(batches):
                for acc in accumulators:
                    acc.add(block)
            for model_id, (_, flat_indices, totals) in enumerate(
                acc.totals() for acc in accumulators
            ):
                yield pa.record_batch(
                    [np.full(len(flat_indices), model_id), flat_indices, totals],
                    ["model", "place", "total"],
                )

        partial_sums = self._blocks.mapInArrow(
            aggregate_partition, "model bigint, place bigint, total double"
        )
        bytes_per_task = (
            sum(centers.k for centers, _ in center_pairs)
            * self._space.n_coordinates
            * COORDINATE_BYTES
        )
        if self._n_tasks * bytes_per_task > get_broadcast_limit(
            partial_sums.sparkSession
        ):
            partial_sums = partial_sums.groupBy("model", "place").sum("total")
        model_ids, flat_indices, totals = (
            values.to_numpy() for values in partial_sums.toArrow().columns
        )
        return [
            _step(
                centers,
                flat_indices[model_ids == model_id],
                totals[model_ids == model_id],
            )
            for model_id, (centers, _) in enumerate(center_pairs)
        ]

    def close(self) -> None:
        self._blocks.unpersist()

    def _cache(self, df: DataFrame) -> DataFrame:
        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                vectors.pack_block(vectors.block_from_arrow(*batch.columns))
                for batch in batches
            )

        blocks = df.select(GROUP, NUMBERS, HOT_SLOTS, WEIGHT).mapInArrow(
            pack_batches, vectors.PACKED_SCHEMA
        )
        return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    @cached_property
    def _n_tasks(self) -> int:
        return self._blocks.rdd.getNumPartitions()


def _step(
    centers: BroadcastCenters, flat_indices: np.ndarray, partial_sums: np.ndarray
) -> IterationStats:
    old_coords = centers.array
    totals = vectors.SparseEntries.summed(
        old_coords.shape, [(flat_indices, partial_sums)]
    )
    width = old_coords.shape[2]
    sizes, costs, moved_counts = totals.dense(
        range(width - vectors.N_TOTALS, width)
    ).transpose(2, 0, 1)
    means = vectors.means(totals, old_coords)
    deltas = vectors.SparseEntries.summed(
        old_coords.shape,
        [(means.places, means.values), (old_coords.places, -old_coords.values)],
    )
    squared_shifts = deltas.per_center(deltas.values**2)
    return build_iteration_stats(
        centers.spark,
        BroadcastCenters(centers.spark, means, centers.space),
        sizes,
        costs,
        moved_counts,
        squared_shifts,
    )


def build_iteration_stats(
    spark: SparkSession,
    means: Centers,
    sizes: np.ndarray,
    costs: np.ndarray,
    moved_counts: np.ndarray,
    squared_shifts: np.ndarray,
) -> IterationStats:
    """Build the statistics of one pass from arrays indexed by group and cluster."""
    non_empty = np.nonzero(sizes)
    has_variance = costs.sum(axis=1) > NEGLIGIBLE_DISTANCE * sizes.sum(axis=1)
    return IterationStats(
        means=means,
        clusters=lambda: _arrays_to_dataframe(
            spark,
            [*non_empty, sizes[non_empty].round(), costs[non_empty]],
            CLUSTERS_SCHEMA,
        ),
        wssse=float(costs.sum()),
        wssse_at_means=float(costs.sum() - (sizes * squared_shifts).sum()),
        n_moved=round(moved_counts.sum()),
        squared_shift=float(squared_shifts.max(initial=0)),
        has_vacancy=bool((has_variance & (sizes == 0).any(axis=1)).any()),
    )


def _arrays_to_dataframe(
    spark: SparkSession, columns: Sequence[np.ndarray], schema: str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), names=struct_type.names), struct_type
    )
