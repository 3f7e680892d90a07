"""Condensed representations of mining results, and a sweep for tuning the support threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    size,
    when,
)

from tabsift.operators.mining.baskets import Baskets
from tabsift.operators.mining.containment import ItemsetList
from tabsift.operators.mining.frequent import frequent_itemsets
from tabsift.sources.tables import create_local_dataframe


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no superset of equal frequency, with an ``is_maximal`` flag.

    Both properties can be determined from immediate supersets alone. Each itemset emits its frequency
    keyed by its immediate subsets, and a single aggregation takes the maximum.
    """
    superset_counts = itemsets.withColumn("extra", explode("items")).select(
        array_remove("items", col("extra")).alias("items"),
        col("frequency").alias("above"),
    )
    with_superset_max = (
        itemsets.select("items", "frequency")
        .unionByName(superset_counts, allowMissingColumns=True)
        .groupBy("items")
        .agg(
            F.max("frequency").alias("frequency"),
            coalesce(F.max("above"), lit(0)).alias("above"),
        )
    )
    closed = with_superset_max.where(col("above") < col("frequency"))
    return closed.select("items", "frequency", (col("above") == 0).alias("is_maximal"))


def support_sweep(baskets: Baskets, supports_per_mille: Sequence[int]) -> DataFrame:
    """Compute ``min_count``, ``n_itemsets``, ``max_items`` and ``n_covered`` for each support threshold.

    A basket is covered if it contains a frequent itemset of two or more items, and hence a frequent
    pair. The baskets are mined once, at the lowest support.
    """
    n_baskets = baskets.count()
    min_counts = [
        max(1, -(-per_mille * n_baskets // 1000)) for per_mille in supports_per_mille
    ]
    # The integer min_count is the effective threshold; min_support only has to be safely below it.
    itemsets = frequent_itemsets(
        baskets, min(supports_per_mille) / 2000, min_count=min(min_counts)
    )

    def agg_per_support(agg_func, value: Column) -> Column:
        masked_values = [
            when(col("frequency") >= min_count, value) for min_count in min_counts
        ]
        return array(*[coalesce(agg_func(masked), lit(0)) for masked in masked_values])

    n_itemsets, max_items = itemsets.agg(
        agg_per_support(F.sum, lit(1)), agg_per_support(F.max, size("items"))
    ).first()
    pairs = ItemsetList(
        itemsets.where(size("items") == 2).select(
            col("items").alias("wanted"), "frequency"
        )
    )
    matched_pairs = pairs.matches(baskets.only(pairs.vocabulary).merged())
    max_pair_counts = matched_pairs.groupBy("items", "weight").agg(
        F.max("frequency").alias("frequency")
    )
    (n_covered,) = max_pair_counts.agg(agg_per_support(F.sum, col("weight"))).first()
    return create_local_dataframe(
        itemsets.sparkSession,
        zip(supports_per_mille, min_counts, n_itemsets, max_items, n_covered),
        "support_per_mille int, min_count bigint, n_itemsets bigint, max_items int, n_covered bigint",
    )
