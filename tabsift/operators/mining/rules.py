"""Derive association rules from frequent itemsets and apply them to baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    col,
    count,
    explode,
    size,
)

from tabsift.operators.lookup import SizedTable
from tabsift.operators.mining.baskets import Baskets, collect_small_vocabulary
from tabsift.operators.mining.containment import ItemsetList

DEFAULT_MIN_CONFIDENCE = 0.8


def association_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Derive rules from an ``antecedent`` itemset to one ``consequent``, with ``frequency``, ``confidence`` and ``lift``.

    ``itemsets`` must be the frequent itemsets of a single table. The source table is not rescanned,
    since every subset of a frequent itemset is also in ``itemsets``.
    """
    itemset_counts = SizedTable.measure(itemsets.select("items", "frequency", "n_rows"))

    def join_frequency(df: DataFrame, output_col: str) -> DataFrame:
        counts = itemset_counts.rows.select("items", col("frequency").alias(output_col))
        return SizedTable(
            counts, itemset_counts.n_rows, itemset_counts.n_bytes
        ).join_to(df, ["items"])

    candidates = itemset_counts.rows.where(size("items") > 1).withColumn(
        "consequent", explode("items")
    )
    rules = join_frequency(
        candidates.withColumn("items", array_remove("items", col("consequent"))),
        "n_antecedent",
    )
    confidence = col("frequency") / col("n_antecedent")
    confident_rules = rules.where(confidence >= min_confidence).withColumnRenamed(
        "items", "antecedent"
    )
    return join_frequency(
        confident_rules.withColumn("items", array("consequent")), "n_consequent"
    ).select(
        "antecedent",
        "consequent",
        "frequency",
        confidence.alias("confidence"),
        (confidence / (col("n_consequent") / col("n_rows"))).alias("lift"),
    )


def recommend_items(baskets: Baskets, rules: DataFrame) -> DataFrame:
    """Return one row per basket row and missing ``consequent``, for rules whose antecedent the basket contains.

    ``n_rules`` is the number of matching rules and ``confidence`` is their maximum. Rules are evaluated
    once per distinct basket.
    """
    antecedents = ItemsetList(
        rules.select(col("antecedent").alias("wanted"), "consequent", "confidence")
    )
    rule_items = antecedents.table.rows.select(
        explode(array_append("wanted", col("consequent")))
    ).distinct()
    pruned = baskets.only(collect_small_vocabulary(rule_items))
    applicable_rules = antecedents.matches(pruned.merged()).where(
        ~array_contains("items", col("consequent"))
    )
    recommendations = applicable_rules.groupBy("items", "consequent").agg(
        F.max("confidence").alias("confidence"), count("*").cast("int").alias("n_rules")
    )
    return (
        SizedTable.measure(recommendations)
        .join_to(pruned.rows, ["items"])
        .drop("items", "weight")
    )
