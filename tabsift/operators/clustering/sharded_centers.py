"""Sharded centers, used when the categorical slots are too many to broadcast but all groups' numeric coordinates fit.

The cached points are not reshuffled. Each pass shuffles only each block's partial sums for the slots it uses,
and the updated means returned for those slots.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from tabsift.functions import center_shards as shards
from tabsift.functions.cells import column
from tabsift.operators.clustering.broadcast_centers import (
    BlockScanner,
    build_iteration_stats,
)
from tabsift.operators.clustering.centers import (
    COORDINATES_SCHEMA,
    Centers,
    IterationStats,
    collect_dense_array,
)
from tabsift.operators.clustering.table_centers import TableCenters
from tabsift.operators.lookup import shuffle_left_join
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NUMBERS,
    WEIGHT,
    Points,
    FeatureSpace,
)
from tabsift.workspace import checkpoint

# Approximate number of values a task processes at a time, for both row blocks and center shards.
_TASK_VALUES = 1 << 21
_BLOCKS_PER_PART = 16


class ShardedCenters(TableCenters):
    """Centers stored as checkpointed `ShardScanner` messages. The responses are valid only for that scanner's blocks."""

    def __init__(
        self,
        messages_df: DataFrame,
        broadcast_centers: shards.BroadcastCenters,
        space: FeatureSpace,
        owner: object,
    ):
        k = broadcast_centers.lengths.shape[1]
        group, cluster, dim = np.nonzero(
            np.broadcast_to(
                np.isfinite(broadcast_centers.lengths)[..., None],
                broadcast_centers.numbers.shape,
            )
        )
        slots_df = _unpack_coordinates(messages_df, shards.CENTER_SLICES, k).withColumn(
            "dim", col("dim") + space.n_numbers
        )
        numeric_table = pa.table(
            [group, cluster, dim, broadcast_centers.numbers[group, cluster, dim]],
            names=slots_df.columns,
        )
        super().__init__(
            slots_df.union(
                messages_df.sparkSession.createDataFrame(numeric_table, slots_df.schema)
            ),
            space,
            k,
        )
        self.parcels = messages_df
        self.heads = broadcast_centers
        self.owner = owner

    def in_order(self) -> Centers:
        order = np.lexsort(
            [*self.heads.numbers.transpose(2, 0, 1)[::-1], np.isinf(self.heads.lengths)]
        )
        if (order == np.arange(self.k)).all():
            return self
        broadcast_centers = shards.BroadcastCenters(
            *(array[np.arange(len(order))[:, None], order] for array in self.heads)
        )
        messages_df = checkpoint(
            self.parcels.mapInArrow(
                partial(shards.renumber_clusters, order), shards.MESSAGE_SCHEMA
            )
        )
        return ShardedCenters(messages_df, broadcast_centers, self.space, self.owner)


class ShardScanner(BlockScanner):
    """Caches the points as numbered blocks, checkpointed so that a lost block is recovered with the same slots.

    The ``keep`` columns are stored alongside the blocks as passthrough columns and are not used during a pass.
    """

    def __init__(self, points: Points, k: int, keep: Sequence[str] = ()):
        self._k = k
        self._keep = list(keep)
        # Alias the columns because Arrow functions do not accept column names containing dots.
        self._carried = [
            column(name).alias(f"_carried_{i}") for i, name in enumerate(keep)
        ]
        self._labelled_schema = points.rows.select(
            *self._carried, lit(0).alias("cluster")
        ).schema
        self._identity = object()
        super().__init__(points)

    def steps(
        self, pairs: Sequence[tuple[Centers, Centers | None]]
    ) -> list[IterationStats]:
        return [
            self._step(self._sharded(centers), previous and self._sharded(previous))
            for centers, previous in pairs
        ]

    def label(self, centers: Centers) -> DataFrame:
        """Return each point's ``keep`` columns and nearest ``cluster``. The result stays valid after the scanner is released."""
        sharded_centers = self._sharded(centers)
        responses_df = _filter_by_kind(sharded_centers.parcels, shards.RESPONSE)
        labels_df = checkpoint(
            self._meet(
                responses_df,
                partial(shards.label_block, sharded_centers.heads),
                shards.LABELS_SCHEMA,
            )
        )
        blocks_df = shuffle_left_join(
            self._stored.select("block", "carried"), labels_df, "block"
        )
        return blocks_df.mapInArrow(
            shards.unpack_labelled_rows, self._labelled_schema
        ).toDF(*self._keep, "cluster")

    def _cache(self, rows: DataFrame) -> DataFrame:
        rows_per_block = _TASK_VALUES // (
            self._space.n_numbers + len(self._space.slot_ranges) + self._k
        )
        selected_df = rows.select(GROUP, NUMBERS, HOT_SLOTS, WEIGHT, *self._carried)
        packed_df = selected_df.mapInArrow(
            partial(shards.pack_blocks, rows_per_block), shards.BLOCK_SCHEMA
        )
        self._stored = checkpoint(
            packed_df.withColumn("block", monotonically_increasing_id())
        )
        n_blocks, n_keys = self._stored.agg(count("*"), F.sum("n_keys")).first()
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._n_shards = max(
            1, min(n_cores, n_blocks), math.ceil((n_keys or 0) * self._k / _TASK_VALUES)
        )
        self._n_parts = max(1, min(3 * n_cores, n_blocks), n_blocks // _BLOCKS_PER_PART)
        blocks_df = (
            self._stored.drop("carried")
            .repartition(self._n_parts, "block")
            .sortWithinPartitions("block")
        )
        # Spark only reuses a cached DataFrame's partitioning once the cache is materialized.
        blocks_df.persist().count()
        return blocks_df

    def _meet(
        self,
        responses_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its responses and apply ``func``. Only the responses are shuffled."""
        cogrouped = self._blocks.groupBy("block").cogroup(
            responses_df.repartition(self._n_parts, "block").groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, responses: func(block, responses), schema
        )

    def _step(
        self, centers: ShardedCenters, previous: ShardedCenters | None
    ) -> IterationStats:
        responses_df = _filter_by_kind(centers.parcels, shards.RESPONSE)
        if previous:
            responses_df = responses_df.union(
                _filter_by_kind(previous.parcels, shards.RESPONSE).withColumn(
                    "kind", lit(shards.PREVIOUS)
                )
            )
        aggregate_block = partial(
            shards.aggregate_block,
            centers.heads,
            previous and previous.heads,
            self._n_shards,
        )
        partial_sums_df = self._meet(
            responses_df, aggregate_block, shards.MESSAGE_SCHEMA
        )
        return self._move(
            centers.heads,
            partial_sums_df.union(
                _filter_by_kind(centers.parcels, shards.CENTER_SLICES)
            ),
        )

    def _sharded(self, centers: Centers) -> ShardedCenters:
        """Convert ``centers`` to `ShardedCenters` with responses for this scanner's blocks."""
        if isinstance(centers, ShardedCenters) and centers.owner is self._identity:
            return centers
        coordinates_df = centers.coordinates()
        n_numeric = self._space.n_numbers
        k = centers.k
        center_rows = (
            coordinates_df.groupBy(GROUP, "cluster")
            .agg(collect_dense_array("dim", n_numeric))
            .collect()
        )
        broadcast_centers = shards.BroadcastCenters(
            np.zeros((self._space.n_groups, k, n_numeric)),
            np.full((self._space.n_groups, k), np.inf),
        )
        for group, cluster, numeric_values in center_rows:
            (
                broadcast_centers.numbers[group, cluster],
                broadcast_centers.lengths[group, cluster],
            ) = (numeric_values, 0)
        slots_df = coordinates_df.where(col("dim") >= n_numeric).select(
            GROUP, "cluster", col("dim") - n_numeric, "value"
        )
        slices_df = slots_df.mapInArrow(
            partial(shards.entries_to_center_slices, k, self._n_shards),
            shards.MESSAGE_SCHEMA,
        )
        keys_df = self._blocks.select("block", "keys")
        zero_sums_df = keys_df.mapInArrow(
            partial(shards.build_zero_sums, k, self._n_shards), shards.MESSAGE_SCHEMA
        )
        return self._move(broadcast_centers, zero_sums_df.union(slices_df)).means

    def _move(
        self, before: shards.BroadcastCenters, messages_df: DataFrame
    ) -> IterationStats:
        """Update the centers to their cluster means, given the center slices and the blocks' partial sums."""
        shape = n_groups, k, n_numeric = before.numbers.shape
        by_shard = messages_df.repartitionById(self._n_shards, "shard").groupBy("shard")
        updated_df = checkpoint(
            by_shard.applyInArrow(
                lambda messages: shards.update_shard_centers(shape, messages),
                shards.MESSAGE_SCHEMA,
            )
        )
        totals_df = (
            _unpack_coordinates(updated_df, shards.TOTALS, k)
            .groupBy(GROUP, "cluster", "dim")
            .sum("value")
        )
        *indices, values = (array.to_numpy() for array in totals_df.toArrow().columns)
        totals = np.zeros((n_groups, k, n_numeric + shards.N_METRICS))
        totals[tuple(indices)] = values
        sizes, costs, n_moved, sq_norms, shifts = totals[..., n_numeric:].transpose(
            2, 0, 1
        )
        divisors = sizes[..., None]
        numeric_means = np.divide(
            totals[..., :n_numeric],
            divisors,
            out=before.numbers.copy(),
            where=divisors > 0,
        )
        broadcast_centers = shards.BroadcastCenters(
            numeric_means,
            np.where((sizes > 0) | np.isfinite(before.lengths), sq_norms, np.inf),
        )
        means = ShardedCenters(
            updated_df, broadcast_centers, self._space, self._identity
        )
        shifts = shifts + np.square(numeric_means - before.numbers).sum(axis=2)
        return build_iteration_stats(
            messages_df.sparkSession, means, sizes, costs, n_moved, shifts
        )


def _filter_by_kind(messages_df: DataFrame, kind: str) -> DataFrame:
    return messages_df.where(col("kind") == kind)


def _unpack_coordinates(messages_df: DataFrame, kind: str, k: int) -> DataFrame:
    unpack = partial(shards.messages_to_entries, k, [GROUP, "cluster", "dim", "value"])
    return _filter_by_kind(messages_df, kind).mapInArrow(unpack, COORDINATES_SCHEMA)
