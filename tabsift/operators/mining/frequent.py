"""Exact frequent itemset mining over a whole table or per group.

Every step is a sum that is either pre-aggregated map-side or salted across tasks. Skewed items, skewed
groups and heavily duplicated rows therefore never land on one task, and task memory does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tabsift.functions.cells import resolve_scalar_columns, column
from tabsift.functions.items import format_itemset, subsets
from tabsift.operators.lookup import SizedTable
from tabsift.operators.mining.baskets import (
    SHORT_BASKET_LENGTH,
    Baskets,
    collect_small_vocabulary,
    table_baskets,
)
from tabsift.operators.mining.levelwise import mine_levelwise
from tabsift.operators.points import GROUP
from tabsift.session import get_shuffle_partitions
from tabsift.workspace import checkpoint

# The mining job's default minimum fraction of rows that must contain an itemset.
DEFAULT_MIN_SUPPORT = 0.05

# Probability that a given itemset's sampled support falls outside the error bound.
_FAILURE_PROBABILITY = 1e-9

# Up to this many groups, each task sees enough baskets per group for map-side aggregation to be effective.
_FEW_GROUPS_THRESHOLD = 100

# Above that threshold, the approximate maximum number of basket rows whose subsets one task enumerates.
_ROWS_PER_TASK = 100_000

# Assign several slices (salt buckets) to each task to balance the load.
_SLICES_PER_TASK = 4


def frequent_itemsets(
    baskets: Baskets,
    min_support: float = DEFAULT_MIN_SUPPORT,
    by: Sequence[str] = (),
    min_count: int = 1,
    include_empty: bool = False,
) -> DataFrame:
    """Find itemsets in at least ``ceil(min_support * n_rows)`` and ``min_count`` baskets of their ``by`` group.

    Returns the ``by`` columns, ``items``, ``frequency`` and the group's ``n_rows``, which includes empty
    baskets. ``include_empty`` adds the empty itemset, so that every group has a row.
    """
    validate_min_support(min_support)
    is_frequent = col("frequency") >= greatest(
        ceil(col("n_rows") * float(min_support)), lit(min_count)
    )
    counts = checkpoint(baskets.item_counts(by))
    totals = counts.where(col("item").isNull()).select(
        *by, col("frequency").alias("n_rows")
    )
    item_counts = counts.where(col("item").isNotNull())
    if by:
        group_totals = SizedTable.measure(totals)
        singletons, pruned = _prune_infrequent_items_per_group(
            baskets, group_totals.join_to(item_counts, by).where(is_frequent), by
        )
    else:
        n_rows = lit(sum(total.n_rows for total in totals.collect())).cast("bigint")
        singletons, pruned = _prune_infrequent_items(
            baskets, item_counts.withColumn("n_rows", n_rows).where(is_frequent), n_rows
        )

    if baskets.is_short:
        if by and group_totals.n_rows > _FEW_GROUPS_THRESHOLD:
            itemsets = _mine_partitioned_groups(baskets, pruned, by, is_frequent)
        else:
            itemsets = _count_subsets(pruned.merged([*by, "n_rows"]).rows, by).where(
                is_frequent
            )
    else:
        baskets_df = (
            pruned.merged([GROUP]).rows
            if _should_deduplicate(singletons)
            else pruned.rows
        )
        itemsets = mine_levelwise(
            baskets_df, singletons, lambda level: level.where(is_frequent)
        )

    result = itemsets.select(*by, "items", "frequency", "n_rows")
    return (
        result.union(totals.select(*by, array(), "n_rows", "n_rows"))
        if include_empty
        else result
    )


def approx_frequent_itemsets(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
    error: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Return ``items`` and ``approx_support`` for the frequent itemsets in a random sample of a table.

    The sample is sized with Hoeffding's bound so that each support is within ``error`` of the true value
    with high probability. The sample size is independent of the table; smaller tables are mined exactly.
    """
    col_names = resolve_scalar_columns(df, columns)
    n_rows = df.count()
    sample_size = math.log(2 / _FAILURE_PROBABILITY) / (2 * error**2)
    if n_rows > sample_size:
        df = checkpoint(
            df.select(*map(column, col_names))
            .sample(sample_size / n_rows, seed=seed)
            .hint("rebalance")
        )
    itemsets = frequent_itemsets(table_baskets(df, col_names), min_support)
    return itemsets.select(
        "items", (col("frequency") / col("n_rows")).alias("approx_support")
    )


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Replace the ``items`` array with an ``itemset`` string column, preserving column order."""
    return itemsets.withColumn("items", format_itemset("items")).withColumnRenamed(
        "items", "itemset"
    )


def validate_min_support(min_support: float) -> None:
    """Raise ``ValueError`` unless ``min_support`` is in (0, 1]."""
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )


def _should_deduplicate(singletons: DataFrame) -> bool:
    """Return whether pruned baskets are short enough on average for deduplication to be worth the shuffle."""
    mean_lengths = singletons.groupBy(GROUP).agg(
        F.sum(col("frequency") / col("n_rows")).alias("mean_length")
    )
    return mean_lengths.where(col("mean_length") > SHORT_BASKET_LENGTH).isEmpty()


def _count_subsets(distinct_baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the frequency of every non-empty subset of the deduplicated baskets."""
    exploded = distinct_baskets.withColumn(
        "items", explode(subsets(col("items")))
    ).where(size("items") > 0)
    return exploded.groupBy(*by, "n_rows", "items").agg(
        F.sum("weight").alias("frequency")
    )


def _mine_partitioned_groups(
    baskets: Baskets, pruned: Baskets, by: Sequence[str], is_frequent: Column
) -> DataFrame:
    """Mine frequent itemsets for many groups, repartitioning the ``pruned`` baskets by group before counting.

    Without co-location, a group's subsets would rarely repeat within a task, so map-side aggregation would hold
    nearly all of them in memory. Large groups are salted into slices in proportion to their share of ``baskets``.
    """
    n_basket_rows, n_baskets = baskets.rows.agg(count("*"), F.sum("weight")).first()
    n_tasks = max(
        get_shuffle_partitions(baskets.rows.sparkSession),
        math.ceil(n_basket_rows / _ROWS_PER_TASK),
    )
    n_slices = floor(col("n_rows") / (n_baskets or 1) * n_tasks * _SLICES_PER_TASK) + 1
    # Salt with the partition ID: it is stable across task retries and spreads duplicate rows over slices.
    salted = pruned.rows.withColumn(
        "_slice", pmod(xxhash64("items", spark_partition_id()), n_slices)
    )
    repartitioned = replace(pruned, rows=salted.repartition(n_tasks, *by, "_slice"))
    partial_counts = _count_subsets(
        repartitioned.merged([*by, "_slice", "n_rows"]).rows, [*by, "_slice"]
    )
    # Counts for single-slice groups are already final, so drop their infrequent subsets before the shuffle.
    candidates = partial_counts.where(is_frequent | (n_slices > 1))
    return (
        candidates.groupBy(*by, "n_rows", "items")
        .agg(F.sum("frequency").alias("frequency"))
        .where(is_frequent)
    )


def _prune_infrequent_items(
    baskets: Baskets, frequent_items: DataFrame, n_rows: Column
) -> tuple[DataFrame, Baskets]:
    """Return the frequent 1-itemsets and the baskets filtered to those items, all assigned to group 0."""
    group_id = lit(0).cast("bigint").alias(GROUP)
    singletons = checkpoint(
        frequent_items.select(
            group_id, "n_rows", array("item").alias("items"), "frequency"
        )
    )
    pruned = baskets.only(collect_small_vocabulary(singletons.select(explode("items"))))
    return singletons, replace(
        pruned,
        rows=pruned.rows.select(group_id, n_rows.alias("n_rows"), "items", "weight"),
    )


def _prune_infrequent_items_per_group(
    baskets: Baskets, frequent_items: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, Baskets]:
    """Per-group version of `_prune_infrequent_items`.

    A group's vocabulary has at most (mean basket length / min_support) items, regardless of its row count.
    """
    item_lists = frequent_items.groupBy(*by, "n_rows").agg(
        collect_list(struct("frequency", "item")).alias("singles")
    )
    by_frequency_desc = sort_array("singles", asc=False)
    vocabularies = SizedTable.measure(
        item_lists.select(
            *by,
            monotonically_increasing_id().alias(GROUP),
            "n_rows",
            by_frequency_desc["item"].alias("vocabulary"),
            by_frequency_desc["frequency"].alias("frequencies"),
        )
    )
    singletons = vocabularies.rows.select(
        "*", posexplode("vocabulary").alias("place", "item")
    ).select(
        *by,
        GROUP,
        "n_rows",
        array("item").alias("items"),
        get("frequencies", "place").alias("frequency"),
    )
    filtered_items = F.filter("items", lambda item: array_contains("vocabulary", item))
    pruned = vocabularies.join_to(baskets.rows, by).select(
        *by, GROUP, "n_rows", filtered_items.alias("items"), "weight"
    )
    return singletons, replace(baskets, rows=pruned)
