"""Compare itemset frequencies across classes, time periods or table versions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from tabsift.operators.lookup import SizedTable
from tabsift.operators.mining.baskets import Baskets
from tabsift.operators.mining.containment import ItemsetList
from tabsift.operators.mining.frequent import DEFAULT_MIN_SUPPORT, frequent_itemsets
from tabsift.operators.ranking import with_row_number


def contrast_itemsets(
    baskets: Baskets, is_target: Column, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return the itemsets frequent in target baskets, with ``target_frequency``, ``rest_frequency`` and ``growth``.

    Growth is the ratio of target to non-target support, and is null if no non-target basket contains the itemset.
    """
    target_baskets = baskets.where(is_target)
    rest_baskets = baskets.where(~is_target.eqNullSafe(True))
    frequent_df = frequent_itemsets(target_baskets, min_support).toDF(
        "wanted", "target_frequency", "n_rows"
    )
    counts_df = ItemsetList(frequent_df).with_frequencies(rest_frequency=rest_baskets)
    growth = try_divide(
        col("target_frequency") / col("n_rows"),
        col("rest_frequency") / max(rest_baskets.count(), 1),
    )
    return counts_df.select(
        col("wanted").alias("items"),
        "target_frequency",
        "rest_frequency",
        growth.alias("growth"),
    )


def itemset_trend(
    baskets: Baskets, period_col: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return ``frequency``, ``support`` and ``relative_support`` per period for each globally frequent itemset.

    Relative support is the period's support divided by the overall support. Baskets with a null period
    count only toward the overall support.
    """
    overall_support = (col("frequency") / col("n_rows")).alias("overall")
    itemsets = ItemsetList(
        frequent_itemsets(baskets, min_support).select(
            col("items").alias("wanted"), overall_support
        )
    )
    dated_baskets = baskets.where(col(period_col).isNotNull())
    period_totals = SizedTable.measure(dated_baskets.totals([period_col]))
    periods = replace(
        period_totals,
        rows=with_row_number(period_totals, [], [period_col], "_number").drop("n_rows"),
    )
    period_indices = F.slice(
        sequence(lit(0).cast("bigint"), lit(period_totals.n_rows)),
        1,
        period_totals.n_rows,
    )
    itemset_periods_df = itemsets.table.rows.select(
        "*", explode(period_indices).alias("_number"), lit(0).alias("frequency")
    )
    zero_counts_df = periods.join_to(itemset_periods_df, ["_number"]).drop("_number")

    grouped_counts = (
        itemsets.frequencies(dated_baskets, [period_col])
        .unionByName(zero_counts_df)
        .groupBy("wanted", "overall", period_col)
    )
    support = col("frequency") / col("n_rows")
    return period_totals.join_to(
        grouped_counts.agg(F.sum("frequency").alias("frequency")), [period_col]
    ).select(
        col("wanted").alias("items"),
        period_col,
        "frequency",
        support.alias("support"),
        (support / col("overall")).alias("relative_support"),
    )


def diff_itemsets(
    old_baskets: Baskets,
    old_itemsets_df: DataFrame,
    new_baskets: Baskets,
    new_itemsets_df: DataFrame,
) -> DataFrame:
    """Return the itemsets frequent in either version of a table, with exact counts in both and a ``status``."""
    combined_df = old_itemsets_df.select("items", lit(False).alias("is_new")).union(
        new_itemsets_df.select("items", lit(True))
    )
    status = (
        when(count("*") == 2, "kept")
        .when(bool_or("is_new"), "added")
        .otherwise("dropped")
    )
    all_itemsets = ItemsetList(
        combined_df.groupBy(col("items").alias("wanted")).agg(status.alias("status"))
    )
    counts_df = all_itemsets.with_frequencies(
        old_frequency=old_baskets, new_frequency=new_baskets
    )
    return counts_df.select(
        col("wanted").alias("items"), "old_frequency", "new_frequency", "status"
    )


def merge_local_itemsets(
    local_itemsets_df: DataFrame,
    baskets: Baskets,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Merge the itemsets that each node mined from its partition of ``baskets`` at the same minimum support.

    Returns ``n_nodes``, their ``reported_frequency``, the exact ``frequency`` and ``is_frequent``. A globally
    frequent itemset is frequent on at least one node, so a single recount of the candidates finds them all.
    """
    candidates_df = local_itemsets_df.groupBy(col("items").alias("wanted")).agg(
        count("*").cast("int").alias("n_nodes"),
        F.sum("frequency").alias("reported_frequency"),
    )
    counts_df = (
        ItemsetList(candidates_df)
        .with_frequencies(frequency=baskets)
        .withColumnRenamed("wanted", "items")
    )
    return counts_df.withColumn(
        "is_frequent", col("frequency") >= min_support * baskets.count()
    )
