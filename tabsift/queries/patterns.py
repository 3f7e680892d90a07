"""Itemset-based claim analysis: association rules, contrast sets, trends and outlier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsift.functions.cells import format_year_month, trim_cell
from tabsift.functions.items import format_itemset
from tabsift.operators.mining import comparisons, containment, rules
from tabsift.operators.mining.baskets import build_row_baskets, table_baskets
from tabsift.operators.mining.frequent import format_itemsets, frequent_itemsets
from tabsift.queries import sql
from tabsift.queries.inputs import (
    CLAIM_ITEM_COLUMNS,
    load_claim_baskets,
    load_service_baskets,
)
from tabsift.sources.tables import read_table

_CIRCUMSTANCES = ("care_type", "channel", "network", "diagnosis")

_CONFIDENT_RULES = """
    rules AS (
        SELECT part.items, part.itemset AS antecedent, one.itemset AS consequent, whole.frequency,
               whole.frequency / part.frequency AS confidence, confidence / (one.frequency / one.n_rows) AS lift
        FROM frequent whole
        JOIN frequent one ON len(one.items) = 1 AND list_contains(whole.items, one.itemset)
        JOIN frequent part ON part.items = [item FOR item IN whole.items IF item <> one.itemset]
        WHERE 5 * whole.frequency >= 4 * part.frequency)"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between claim attributes with at least 5% support and 80% confidence."""
    rules_df = rules.association_rules(
        frequent_itemsets(load_claim_baskets(spark, data_dir))
    )
    return rules_df.withColumn("antecedent", format_itemset("antecedent"))


ASSOCIATION_RULES_SQL = f"""
    WITH RECURSIVE {sql.claim_baskets_cte()}, {sql.frequent()}, {_CONFIDENT_RULES} SELECT * EXCLUDE (items) FROM rules"""


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend services missing from each claim by applying association rules to its billed services."""
    baskets = load_service_baskets(spark, data_dir, ["claim_id"])
    recommendations = rules.recommend_items(
        baskets, rules.association_rules(frequent_itemsets(baskets, min_support=0.01))
    )
    return recommendations.withColumnRenamed("consequent", "service").distinct()


RULE_SUGGESTIONS_SQL = f"""
    WITH RECURSIVE {sql.SERVICE_BASKETS_CTE}, {sql.frequent("ceil(n_rows / 100)")}, {_CONFIDENT_RULES}
    SELECT claim_id, consequent AS service, max(confidence) AS confidence, count(*)::INTEGER AS n_rules
    FROM (SELECT DISTINCT ON (claim_id) * FROM baskets) b
    JOIN rules r ON list_has_all(b.items, r.items) AND NOT list_contains(b.items, consequent)
    GROUP BY ALL"""


def contrast_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the frequent itemsets of denied claims and compare their support against all other claims."""
    claims = read_table(spark, data_dir, "claims").withColumn(
        "is_denied", trim_cell(col("outcome")) == "denied"
    )
    contrasts = comparisons.contrast_itemsets(
        table_baskets(claims, _CIRCUMSTANCES, ["is_denied"]), col("is_denied")
    )
    return format_itemsets(contrasts).withColumnRenamed(
        "target_frequency", "denied_frequency"
    )


CONTRAST_ITEMSETS_SQL = f"""
    WITH RECURSIVE baskets AS (
        SELECT {sql.trim_sql("outcome")} = 'denied' AS grp, {sql.row_items_sql(_CIRCUMSTANCES)} AS items FROM claims),
    {sql.frequent()}
    SELECT itemset, frequency AS denied_frequency, coalesce(sum(weight), 0)::BIGINT AS rest_frequency,
           (frequency / f.n_rows) / (sum(weight) / max(rest.n_rows)) AS growth
    FROM frequent f LEFT JOIN (SELECT * FROM distinct_baskets WHERE NOT grp) rest ON list_has_all(sorted, items)
    WHERE f.grp GROUP BY itemset, frequency, f.n_rows"""


def itemset_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly support of each frequent claim itemset, to detect trends and seasonality."""
    claims = read_table(spark, data_dir, "claims").withColumn(
        "served_month", format_year_month("served_at")
    )
    baskets = table_baskets(claims, CLAIM_ITEM_COLUMNS, ["served_month"])
    return format_itemsets(comparisons.itemset_trend(baskets, "served_month"))


ITEMSET_MONTHLY_TREND_SQL = f"""
    WITH RECURSIVE {sql.claim_baskets_cte()}, {sql.frequent()},
    monthly AS (
        SELECT itemset, strftime(served_at, '%Y-%m') AS served_month, f.frequency / n_rows AS overall,
               count(*) FILTER (list_has_all(b.items, f.items)) AS n_holding, count(*) AS n_served
        FROM frequent f JOIN baskets b ON served_at IS NOT NULL GROUP BY ALL)
    SELECT itemset, served_month, n_holding AS frequency, n_holding / n_served AS support,
           support / overall AS relative_support
    FROM monthly"""


def pattern_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim row count, distinct provider count and total billed amount for each watchlist pattern."""
    baskets = build_row_baskets(
        read_table(spark, data_dir, "claims"),
        CLAIM_ITEM_COLUMNS,
        ["claim_id", "provider_id", "amount"],
    )
    watchlist = containment.ItemsetList(read_table(spark, data_dir, "watch_patterns"))
    totals = containment.aggregate_by_pattern(
        baskets, watchlist, record="claim_id", party="provider_id", amount="amount"
    )
    renamed_df = totals.toDF("pattern_id", "frequency", "n_providers", "total_amount")
    return renamed_df.withColumn(
        "total_amount", col("total_amount").cast("decimal(22,2)")
    )


PATTERN_SUPPORT_SQL = f"""
    WITH {sql.claim_baskets_cte()},
    deliveries AS (SELECT *, row_number() OVER (PARTITION BY claim_id) AS delivery FROM baskets)
    SELECT pattern_id, count(claim_id) AS frequency, count(DISTINCT provider_id) AS n_providers,
           coalesce(sum(amount) FILTER (delivery = 1), 0)::DECIMAL(22, 2) AS total_amount
    FROM watch_patterns LEFT JOIN deliveries ON list_has_all(items, list_distinct(coalesce(wanted, [])))
    GROUP BY pattern_id"""


def itemset_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each claim by the frequent itemsets it contains; low scores indicate outliers."""
    distinct_baskets = load_claim_baskets(spark, data_dir)
    row_baskets = build_row_baskets(
        read_table(spark, data_dir, "claims"), CLAIM_ITEM_COLUMNS, ["claim_id"]
    )
    return containment.outlier_scores(
        row_baskets, frequent_itemsets(distinct_baskets), distinct_baskets
    ).distinct()


ITEMSET_OUTLIER_SCORES_SQL = f"""
    WITH RECURSIVE {sql.claim_baskets_cte()}, {sql.frequent()}
    SELECT claim_id, count(itemset)::INTEGER AS n_itemsets,
           coalesce(sum(frequency) / (SELECT sum(frequency) FROM frequent), 0) AS score
    FROM (SELECT DISTINCT ON (claim_id) * FROM baskets) b LEFT JOIN frequent f ON list_has_all(b.items, f.items)
    GROUP BY claim_id"""
