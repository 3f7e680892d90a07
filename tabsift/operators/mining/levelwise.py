"""Level-wise mining for baskets that are too long for subset enumeration.

Implements count distribution (Agrawal and Shafer, "Parallel Mining of Association Rules", 1996): baskets
stay in their partitions as bitmaps, each level's candidates are broadcast, and only partial counts are
shuffled. A level too large to broadcast stays distributed and is cogrouped with the bitmaps on a grid.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tabsift.functions import bitmaps
from tabsift.functions.items import subsets
from tabsift.operators.lookup import ROW_OVERHEAD_BYTES, SizedTable
from tabsift.operators.points import GROUP
from tabsift.session import get_broadcast_limit, get_shuffle_partitions
from tabsift.workspace import checkpoint

# Once at most this many candidates remain, count them all in one final pass, regardless of itemset size.
_MAX_LAST_PASS_CANDIDATES = 20_000

# Target size of a grid cell, applied separately to a group's candidates and to its bitmaps.
_CELL_BYTES = 32 << 20

# Chunk size for pair generation: a task pairs this many of a prefix's suffix items with all later ones.
_FIRST_ITEMS_PER_TASK = 64


def mine_levelwise(
    baskets: DataFrame,
    singletons: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
    max_size: float = math.inf,
) -> DataFrame:
    """Return ``singletons`` and all larger itemsets that ``keep`` accepts, with their exact frequencies.

    ``baskets`` has columns (`GROUP`, items, weight). ``singletons`` has (`GROUP`, items, frequency) plus any
    group-level columns, which are passed through. ``keep`` filters the counted candidates and must be
    anti-monotone: if it accepts an itemset, it must also have accepted all of its subsets.
    """
    weighted_baskets = baskets.select(GROUP, "items", "weight")
    blocks = checkpoint(
        weighted_baskets.mapInArrow(bitmaps.pack_baskets, bitmaps.BLOCK_SCHEMA)
    )
    passthrough_cols = [
        name for name in singletons.columns if name not in (GROUP, "items", "frequency")
    ]
    levels, is_last_pass = [singletons], False
    while not is_last_pass and len(levels) < max_size:
        prefix_groups = checkpoint(_group_by_prefix(levels[-1], passthrough_cols))
        workload = prefix_groups.agg(*_workload_aggregates(passthrough_cols)).first()
        if not workload.n_remaining:
            break
        is_last_pass = workload.n_remaining <= _MAX_LAST_PASS_CANDIDATES
        size_col = "subset_bytes" if is_last_pass else "pair_bytes"
        can_broadcast = workload[size_col] <= get_broadcast_limit(blocks.sparkSession)
        extensions = (
            _explode_suffix_subsets(prefix_groups)
            if is_last_pass
            else _explode_suffix_pairs(prefix_groups, spread=not can_broadcast)
        )
        candidates = extensions.select(
            GROUP, concat("prefix", "added").alias("items"), *passthrough_cols
        )
        if can_broadcast:
            levels.append(keep(_count_by_broadcast(blocks, candidates)))
        else:
            candidate_sizes = (
                prefix_groups.groupBy(GROUP)
                .agg(*_workload_aggregates(passthrough_cols))
                .select(GROUP, col(size_col).alias("n_bytes"))
            )
            levels.append(
                keep(_count_candidates_in_grid(blocks, candidates, candidate_sizes))
            )
    return reduce(DataFrame.unionByName, levels)


def _group_by_prefix(level: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Group itemsets that differ only in their last item. ``tails`` is bounded by the group's vocabulary size."""
    prefix = F.slice("items", 1, size("items") - 1)
    suffixes = sort_array(collect_list(element_at("items", -1)))
    return (
        level.groupBy(GROUP, *passthrough_cols, prefix.alias("prefix"))
        .agg(suffixes.alias("tails"))
        .where(size("tails") > 1)
    )


def _workload_aggregates(passthrough_cols: list[str]) -> list[Column]:
    """Build aggregates over prefix groups: remaining candidate count, and byte bounds for the next and all remaining levels."""
    n_suffixes = size("tails").cast("double")
    max_item_bytes = array_max(transform("tails", lambda item: octet_length(item)))
    fixed_bytes = (
        octet_length(struct("prefix", *passthrough_cols).cast("string"))
        + ROW_OVERHEAD_BYTES
    )
    n_pairs = n_suffixes * (n_suffixes - 1) / 2
    n_subsets = F.pow(2, n_suffixes) - n_suffixes - 1
    return [
        F.sum(n_subsets).alias("n_remaining"),
        F.sum(n_pairs * (fixed_bytes + 2 * max_item_bytes)).alias("pair_bytes"),
        F.sum(n_subsets * (fixed_bytes + n_suffixes * max_item_bytes)).alias(
            "subset_bytes"
        ),
    ]


def _explode_suffix_pairs(prefix_groups: DataFrame, spread: bool) -> DataFrame:
    """Emit each pair of a prefix's suffix items as ``added``. ``spread`` repartitions a prefix's pairs across tasks."""
    chunks = prefix_groups.withColumn(
        "skip", explode(sequence(lit(0), size("tails") - 2, lit(_FIRST_ITEMS_PER_TASK)))
    )
    if spread:
        chunks = chunks.repartition(
            get_shuffle_partitions(prefix_groups.sparkSession), GROUP, "prefix", "skip"
        )
    chunk_items = F.slice("tails", col("skip") + 1, _FIRST_ITEMS_PER_TASK)
    later_items = F.slice("tails", col("skip") + col("place") + 2, size("tails"))
    pairs = chunks.select(
        "*", posexplode(chunk_items).alias("place", "first")
    ).withColumn("second", explode(later_items))
    return pairs.withColumn("added", array("first", "second"))


def _explode_suffix_subsets(prefix_groups: DataFrame) -> DataFrame:
    return prefix_groups.withColumn("added", explode(subsets(col("tails")))).where(
        size("added") > 1
    )


def _count_candidates_in_grid(
    blocks: DataFrame, candidates: DataFrame, candidate_sizes: DataFrame
) -> DataFrame:
    """Count candidates in one job by cogrouping each slice of a group's candidates with each bucket of its bitmaps."""
    keyed_blocks = blocks.withColumnRenamed("group", GROUP)
    block_bytes = (
        length("bits") + octet_length(array_join("items", ",")) + ROW_OVERHEAD_BYTES
    )
    bucket_counts = keyed_blocks.groupBy(GROUP).agg(
        ceil(F.sum(block_bytes) / _CELL_BYTES).alias("_n_buckets")
    )
    slice_counts = candidate_sizes.select(
        GROUP, ceil(col("n_bytes") / _CELL_BYTES).alias("_n_slices")
    )
    grid = SizedTable.measure(bucket_counts.join(slice_counts, GROUP))
    cell_keys = [GROUP, "_slice", "_bucket"]
    # The blocks are checkpointed, so the generated IDs are stable across task retries.
    replicated_blocks = grid.join_to(
        keyed_blocks.withColumn("_number", monotonically_increasing_id()), [GROUP]
    ).selectExpr(
        "*",
        "pmod(xxhash64(_number), _n_buckets) AS _bucket",
        "explode(sequence(0L, _n_slices - 1)) AS _slice",
    )
    replicated_candidates = grid.join_to(candidates, [GROUP]).selectExpr(
        "*",
        "pmod(xxhash64(items), _n_slices) AS _slice",
        "explode(sequence(0L, _n_buckets - 1)) AS _bucket",
    )
    block_cols = keyed_blocks.columns
    candidate_cols = candidates.columns

    def count_cell(cell_blocks: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return bitmaps.count_candidates(
            cell_blocks.select(block_cols).to_batches(),
            cell_candidates.select(candidate_cols),
        )

    left, right = (
        df.drop("_n_buckets", "_n_slices").groupBy(*cell_keys)
        for df in (replicated_blocks, replicated_candidates)
    )
    return _sum_partial_counts(
        left.cogroup(right).applyInArrow(
            count_cell, f"{candidates.schema.toDDL()}, frequency bigint"
        )
    )


def _count_by_broadcast(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    broadcast_candidates = blocks.sparkSession.sparkContext.broadcast(
        candidates.toArrow().sort_by(GROUP)
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from bitmaps.count_candidates(
            batches, broadcast_candidates.value
        ).to_batches()

    try:
        return _sum_partial_counts(
            blocks.mapInArrow(
                count_partition, f"{candidates.schema.toDDL()}, frequency bigint"
            )
        )
    finally:
        broadcast_candidates.destroy()


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return checkpoint(
        partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
            F.sum("frequency").alias("frequency")
        )
    )
