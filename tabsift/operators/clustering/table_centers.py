"""Centers too large to broadcast, stored as a distributed table and joined to the points.

Computing distances takes one lookup join per categorical column. Only the lookups for
high-cardinality columns shuffle the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache, cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsift.functions.arrays import typed_literal
from tabsift.functions.cells import column
from tabsift.functions.vectors import block_from_arrow
from tabsift.operators.clustering.centers import (
    DISTANCES,
    CENTER_HEADS,
    NEGLIGIBLE_DISTANCE,
    Centers,
    Scanner,
    IterationStats,
    BlockMapper,
    cluster_totals,
    compute_mean_coordinates,
    slot_coordinates_column_name,
    collect_dense_array,
    with_distances_from_lookup,
    with_nearest_cluster,
)
from tabsift.operators.lookup import SizedTable, find_hot_keys
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NUMBERS,
    SIZE_DIM,
    WEIGHT,
    Points,
    FeatureSpace,
)
from tabsift.workspace import checkpoint

# During initialization, a group's distinct points are cogrouped with its candidates in partitions of about this size.
_POINTS_PER_PARTITION = 50_000


class TableCenters(Centers):
    """Centers stored as a checkpointed table of coordinates."""

    def __init__(self, coordinates_df: DataFrame, space: FeatureSpace, k: int):
        super().__init__(space, k)
        self._source = coordinates_df.select(GROUP, "cluster", "dim", "value")

    def coordinates(self) -> DataFrame:
        return self._stored

    def with_distances(
        self, rows: DataFrame, hot_keys: Callable[[int | None], DataFrame] | None = None
    ) -> DataFrame:
        """Add the squared distance to each center.

        Callers that reuse the same ``rows`` can pass a memoized `_find_encoded_hot_keys` for them as ``hot_keys``.
        """
        joined_df = rows
        hot_keys = hot_keys or partial(_find_encoded_hot_keys, rows)
        for col_index, slot_lookup in self._shares.items():
            keyed_df = joined_df.withColumn("_slot", col(HOT_SLOTS)[col_index])
            joined_df = slot_lookup.join_to(
                keyed_df, [GROUP, "_slot"], "left", partial(hot_keys, col_index)
            )
        if self.space.n_groups == 1:
            joined_df = joined_df.withColumn(
                CENTER_HEADS, self._heads.rows.select(CENTER_HEADS).scalar()
            )
        else:
            joined_df = self._heads.join_to(
                joined_df, [GROUP], "left", partial(hot_keys, None)
            )
        return with_distances_from_lookup(joined_df, self, self._shares).select(
            *map(column, rows.columns), DISTANCES
        )

    def in_order(self) -> Centers:
        new_index = (
            row_number().over(Window.partitionBy(GROUP).orderBy("numbers", "cluster"))
            - 1
        )
        index_lookup = SizedTable.measure(
            self._per_cluster().select(GROUP, "cluster", new_index.alias("place"))
        )
        if index_lookup.rows.where(col("place") != col("cluster")).isEmpty():
            return self
        renumbered_df = index_lookup.join_to(
            self._stored, [GROUP, "cluster"]
        ).withColumn("cluster", col("place"))
        return TableCenters(renumbered_df, self.space, self.k)

    @cached_property
    def _stored(self) -> DataFrame:
        return checkpoint(self._source)

    @cached_property
    def _shares(self) -> dict[int, SizedTable]:
        """One lookup table per `HOT_SLOTS` index, holding every cluster's coordinate by group and slot."""
        slots_df = self._stored.withColumn(
            "_slot", col("dim") - self.space.n_numbers
        ).where(col("_slot") >= 0)
        slot_values_df = slots_df.groupBy(GROUP, "_slot").agg(
            collect_dense_array("cluster", self.k).alias("shares")
        )
        range_ends = typed_literal(
            [slot_range.stop for slot_range in self.space.slot_ranges], "array<bigint>"
        )
        indexed_df = checkpoint(
            slot_values_df.withColumn(
                "place", size(F.filter(range_ends, lambda end: end <= col("_slot")))
            )
        )
        return {
            col_index: replace(
                lookup,
                rows=lookup.rows.select(
                    GROUP,
                    "_slot",
                    col("shares").alias(slot_coordinates_column_name(col_index)),
                ),
            )
            for col_index, lookup in SizedTable.measure_parts(
                indexed_df, "place"
            ).items()
        }

    @cached_property
    def _heads(self) -> SizedTable:
        """Per group, an array of each center's numeric coordinates and squared norm (null for missing centers)."""
        center_map = map_from_entries(
            collect_list(struct("cluster", struct("numbers", "length")))
        )
        groups_df = self._per_cluster().groupBy(GROUP).agg(center_map.alias("found"))
        center_array = array(*[col("found")[cluster] for cluster in range(self.k)])
        return SizedTable.measure(
            groups_df.select(GROUP, center_array.alias(CENTER_HEADS))
        )

    def _per_cluster(self) -> DataFrame:
        slot_value = when(col("dim") >= self.space.n_numbers, col("value")).otherwise(
            0.0
        )
        return self._stored.groupBy(GROUP, "cluster").agg(
            collect_dense_array("dim", self.space.n_numbers).alias("numbers"),
            F.sum(slot_value * slot_value).alias("length"),
        )


class JoinScanner(Scanner):
    """Deduplicates and checkpoints the points with summed weights, since every pass shuffles them."""

    def __init__(self, points: Points):
        self._space = points.space
        self._points = checkpoint(
            points.rows.groupBy(GROUP, NUMBERS, HOT_SLOTS).agg(
                F.sum(WEIGHT).alias(WEIGHT)
            )
        )
        self._hot_keys = cache(partial(_find_encoded_hot_keys, self._points))
        self._candidates: DataFrame | None = None

    def add_candidates(self, candidates_df: DataFrame) -> None:
        self._candidates = checkpoint(
            candidates_df
            if self._candidates is None
            else self._candidates.union(candidates_df)
        )

    def visit(self, mapper: BlockMapper, schema: str) -> DataFrame:
        point_cols = self._points.columns
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        if self._candidates is None:
            return self._points.mapInArrow(
                lambda rows: mapper((block_from_arrow(*b.columns) for b in rows), None),
                schema,
            )

        def map_partition(points: pa.Table, candidates: pa.Table) -> pa.Table:
            blocks = [
                block_from_arrow(*batch.columns)
                for batch in points.select(point_cols).to_batches()
                if len(batch)
            ]
            return pa.Table.from_batches(mapper(blocks, candidates), arrow_schema)

        def group_by_partition(rows: DataFrame, partition_expr: str) -> GroupedData:
            joined_df = self._parts.join_to(
                rows, [GROUP], hot_keys=partial(self._hot_keys, None)
            )
            return (
                joined_df.withColumn("_part", expr(partition_expr))
                .drop("_n_parts")
                .groupBy(GROUP, "_part")
            )

        grouped_points = group_by_partition(
            self._points, f"pmod(xxhash64({NUMBERS}, {HOT_SLOTS}), _n_parts)"
        )
        grouped_candidates = group_by_partition(
            self._candidates, "explode(sequence(0L, _n_parts - 1))"
        )
        return grouped_points.cogroup(grouped_candidates).applyInArrow(
            map_partition, schema
        )

    def steps(
        self, pairs: Sequence[tuple[Centers, Centers | None]]
    ) -> list[IterationStats]:
        return [self._step(centers, previous) for centers, previous in pairs]

    @cached_property
    def _parts(self) -> SizedTable:
        n_partitions = ceil(count("*") / _POINTS_PER_PARTITION).alias("_n_parts")
        return SizedTable.measure(self._points.groupBy(GROUP).agg(n_partitions))

    def _step(self, centers: Centers, previous: Centers | None) -> IterationStats:
        cost = F.sum(col(WEIGHT) * col("sq_distance")).alias("wssse")
        moved_weight = F.sum(
            when(col("cluster") != col("before"), col(WEIGHT)).otherwise(0.0)
        ).alias("moved")
        totals_df = checkpoint(
            cluster_totals(
                self._label(centers, previous), self._space, cost, moved_weight
            )
        )
        clusters_df = totals_df.where(col("dim") == SIZE_DIM)
        means = TableCenters(
            compute_mean_coordinates(totals_df, self._space, centers.k, centers),
            self._space,
            centers.k,
        )
        signed_coordinates_df = means.coordinates().union(
            centers.coordinates().withColumn("value", -col("value"))
        )
        shifts_df = signed_coordinates_df.groupBy(GROUP, "cluster", "dim").agg(
            F.pow(F.sum("value"), 2).alias("shift")
        )
        cluster_stats_df = clusters_df.join(
            shifts_df.groupBy(GROUP, "cluster").agg(F.sum("shift").alias("shift")),
            [GROUP, "cluster"],
        )
        group_stats_df = cluster_stats_df.groupBy(GROUP).agg(
            F.sum("wssse").alias("wssse"),
            F.sum(col("total") * col("shift")).alias("gain"),
            F.sum("moved").alias("moved"),
            F.max("shift").alias("shift"),
            (
                (F.sum("wssse") > NEGLIGIBLE_DISTANCE * F.sum("total"))
                & (count("*") < centers.k)
            ).alias("has_vacancy"),
        )
        summary_df = group_stats_df.agg(
            F.sum("wssse"),
            F.sum("gain"),
            F.sum("moved"),
            F.max("shift"),
            bool_or("has_vacancy"),
        )
        wssse, gain, n_moved, squared_shift, has_empty_cluster = (
            value or 0.0 for value in summary_df.first()
        )
        n_rows = F.round("total").cast("bigint").alias("n_rows")
        return IterationStats(
            means=means,
            clusters=lambda: clusters_df.select(GROUP, "cluster", n_rows, "wssse"),
            wssse=wssse,
            wssse_at_means=wssse - gain,
            n_moved=round(n_moved),
            squared_shift=squared_shift,
            has_vacancy=bool(has_empty_cluster),
        )

    def _label(self, centers: Centers, previous: Centers | None) -> DataFrame:
        """Label the points with their current (``cluster``) and previous (``before``) cluster using one set of joins."""
        k = centers.k
        if previous is None:
            if not isinstance(centers, TableCenters):
                centers = TableCenters(centers.coordinates(), self._space, k)
            labelled_df = with_nearest_cluster(
                centers.with_distances(self._points, self._hot_keys)
            )
            return labelled_df.withColumn("before", col("cluster"))
        previous_coordinates_df = previous.coordinates().withColumn(
            "cluster", col("cluster") + k
        )
        combined_centers = TableCenters(
            centers.coordinates().union(previous_coordinates_df), self._space, 2 * k
        )
        distance_slices = {
            "_now": F.slice(DISTANCES, 1, k),
            DISTANCES: F.slice(DISTANCES, k + 1, k),
        }
        previous_labels_df = with_nearest_cluster(
            combined_centers.with_distances(self._points, self._hot_keys).withColumns(
                distance_slices
            )
        )
        return with_nearest_cluster(
            previous_labels_df.withColumnsRenamed(
                {"cluster": "before", "_now": DISTANCES}
            )
        )


def _find_encoded_hot_keys(rows: DataFrame, place: int | None) -> DataFrame:
    """Return the most frequent groups in ``rows``, or the most frequent slots of the categorical column at index ``place``."""
    if place is None:
        return find_hot_keys(rows, [GROUP])
    return find_hot_keys(
        rows.withColumn("_slot", col(HOT_SLOTS)[place]), [GROUP, "_slot"]
    )
