"""Set containment joins between baskets and a given list of itemsets, frequent or not."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    explode,
    forall,
    get,
    lit,
    transform,
)

from tabsift.functions.arrays import typed_literal
from tabsift.functions.items import as_itemset, subsets
from tabsift.operators.lookup import SizedTable
from tabsift.operators.mining.baskets import Baskets, collect_small_vocabulary
from tabsift.workspace import checkpoint


class ItemsetList:
    """A table of itemsets in the array column ``wanted``. Item order, duplicates and nulls are ignored.

    A null or empty itemset matches every basket.
    """

    def __init__(self, rows: DataFrame):
        self.table = SizedTable.measure(
            rows.withColumn("wanted", as_itemset(col("wanted")))
        )

    @cached_property
    def vocabulary(self) -> list[str] | None:
        """The distinct items across all itemsets, or None if there are too many to collect."""
        return collect_small_vocabulary(
            self.table.rows.select(explode("wanted")).distinct()
        )

    def numbered(self) -> ItemsetList:
        """Replace each item with its index in the sorted `vocabulary`, consistent with `Baskets.numbered`."""
        labels = typed_literal(sorted(set(self.vocabulary)), "array<string>")
        item_indices = transform(
            "wanted", lambda item: array_position(labels, item) - 1
        )
        return ItemsetList(
            self.table.rows.withColumn("wanted", item_indices.cast("array<smallint>"))
        )

    def matches(self, baskets: Baskets) -> DataFrame:
        """Join each basket row to the itemsets it contains, keeping the columns of both.

        This is an equi-join. Short baskets join on each of their subsets. Long baskets join on each
        itemset's first item, then filter on the remaining items.
        """
        if baskets.is_short:
            return self.table.join_to(
                baskets.rows.withColumn("wanted", explode(subsets(col("items")))),
                ["wanted"],
            )
        table = self.table
        keyed_itemsets = SizedTable(
            table.rows.withColumn("_anchor", get("wanted", 0)),
            table.n_rows,
            2 * table.n_bytes,
        )
        probe_df = baskets.rows.withColumn(
            "_anchor", explode(array_append("items", None))
        )
        contains_all = forall("wanted", lambda item: array_contains("items", item))
        return (
            keyed_itemsets.join_to(probe_df, ["_anchor"])
            .where(contains_all)
            .drop("_anchor")
        )

    def frequencies(
        self, baskets: Baskets, group_cols: Sequence[str] = (), name: str = "frequency"
    ) -> DataFrame:
        """Count the baskets containing each itemset per group as column ``name``, omitting unmatched itemsets."""
        matched_df = self.matches(baskets.only(self.vocabulary).merged(group_cols))
        return matched_df.groupBy(*group_cols, *self.table.rows.columns).agg(
            F.sum("weight").alias(name)
        )

    def with_frequencies(self, **baskets_by_name: Baskets) -> DataFrame:
        """Return all itemsets with one frequency column per keyword argument, using 0 where no basket matches."""
        frequency_dfs = [
            self.frequencies(baskets, name=name)
            for name, baskets in baskets_by_name.items()
        ]
        combined_df = self.table.rows
        for frequency_df in frequency_dfs:
            combined_df = combined_df.unionByName(
                frequency_df, allowMissingColumns=True
            )
        sum_exprs = [
            coalesce(F.sum(name), lit(0)).alias(name) for name in baskets_by_name
        ]
        return combined_df.groupBy(*self.table.rows.columns).agg(*sum_exprs)

    def summarise_per_basket(
        self, baskets: Baskets, *agg_exprs: Column, distinct: Baskets | None = None
    ) -> DataFrame:
        """Add ``agg_exprs``, computed over the matching itemsets, to each basket row; null if none match.

        The aggregates are computed once per distinct basket. ``distinct`` optionally supplies the same
        baskets in a form that is cheaper to scan.
        """
        matched_df = self.matches((distinct or baskets).only(self.vocabulary).merged())
        summaries = SizedTable.measure(matched_df.groupBy("items").agg(*agg_exprs))
        return summaries.join_to(baskets.only(self.vocabulary).rows, ["items"], "left")


def outlier_scores(
    baskets: Baskets, itemsets_df: DataFrame, distinct: Baskets | None = None
) -> DataFrame:
    """Return each basket row with ``n_itemsets``, the number of frequent itemsets it contains, and a ``score``.

    The score is the summed frequency of those itemsets divided by that of all itemsets, so outliers score low
    (He et al., "FP-Outlier: Frequent Pattern Based Outlier Detection", 2005).
    """
    patterns = ItemsetList(
        itemsets_df.select(col("items").alias("wanted"), "frequency")
    )
    (total_frequency,) = patterns.table.rows.agg(F.sum("frequency")).first()
    agg_exprs = [
        count("*").cast("int").alias("n_itemsets"),
        (F.sum("frequency") / (total_frequency or 1)).alias("score"),
    ]
    scored_df = patterns.summarise_per_basket(baskets, *agg_exprs, distinct=distinct)
    return scored_df.drop("items", "weight").fillna(0, ["n_itemsets", "score"])


def aggregate_by_pattern(
    baskets: Baskets, patterns: ItemsetList, record: str, party: str, amount: str
) -> DataFrame:
    """Aggregate matching baskets per ``pattern_id`` into ``frequency``, distinct ``n_parties`` and ``total`` amount.

    Baskets with the same ``record`` are duplicate deliveries of one record, so its ``amount`` is counted once.
    """
    deduplicated_df = (
        baskets.only(patterns.vocabulary).merged([record, party, amount]).rows
    )
    sum_exprs = [F.sum("weight").alias("weight"), F.sum(amount).alias(amount)]
    party_baskets = Baskets(
        checkpoint(deduplicated_df.groupBy(party, "items").agg(*sum_exprs)),
        baskets.max_items,
    )
    pattern_matches = SizedTable.measure(
        patterns.matches(party_baskets.merged()).select("items", "pattern_id")
    )
    matched_df = (
        pattern_matches.join_to(party_baskets.rows, ["items"])
        .groupBy("pattern_id", party)
        .agg(*sum_exprs)
    )
    all_patterns_df = matched_df.unionByName(
        patterns.table.rows.select("pattern_id"), allowMissingColumns=True
    )
    return all_patterns_df.groupBy("pattern_id").agg(
        coalesce(F.sum("weight"), lit(0)).alias("frequency"),
        count(party).alias("n_parties"),
        coalesce(F.sum(amount), lit(0)).alias("total"),
    )
