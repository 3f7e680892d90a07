"""Frequent itemset queries over claims, members and surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tabsift.functions.items import has_item_from_columns
from tabsift.operators.mining import frequent, summaries, top_k
from tabsift.operators.mining.baskets import (
    build_joined_baskets,
    bin_by_quantiles,
    table_baskets,
)
from tabsift.plans import mine_job, nodes
from tabsift.plans.refresh_job import MinedTable
from tabsift.queries import sql
from tabsift.queries.inputs import (
    ANSWER_COLUMNS,
    CLAIM_ITEM_COLUMNS,
    MEMBER_CATEGORICAL_COLUMNS,
    MEMBER_COLUMNS,
    MEMBER_ITEM_COLUMNS,
    UPDATE_ORDER_SCHEMA,
    load_answer_baskets,
    load_claim_baskets,
    load_segmented_members,
    load_service_baskets,
)
from tabsift.sources.tables import read_table
from tabsift.workspace import new_workspace_path

_BINNED = ("age", "bmi", "blood_pressure", "premium")
_SWEPT_SUPPORTS = (5, 10, 20, 50, 100, 200)

_ANSWER_ITEMSETS = f"baskets AS (SELECT 0 AS grp, {sql.row_items_sql(ANSWER_COLUMNS)} AS items FROM surveys), {sql.frequent()}"


def mine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the itemsets of claim attributes that occur in at least 5% of claim rows."""
    return mine_job.mine_table(
        read_table(spark, data_dir, "claims"), CLAIM_ITEM_COLUMNS
    )


MINE_TABLE_SQL = f"WITH RECURSIVE {sql.claim_baskets_cte()}, {sql.frequent()} SELECT itemset, frequency FROM frequent"


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the itemsets of services that are billed together in at least 5% of claim rows."""
    itemsets = frequent.frequent_itemsets(load_service_baskets(spark, data_dir))
    return frequent.format_itemsets(
        itemsets.select("items", size("items").alias("n_items"), "frequency")
    )


FREQUENT_ITEMSETS_SQL = f"""
    WITH RECURSIVE {sql.SERVICE_BASKETS_CTE}, {sql.frequent()}
    SELECT itemset, len(items)::INTEGER AS n_items, frequency FROM frequent"""


def format_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the frequent itemsets of member categories as a report with their size and support."""
    itemsets = frequent.frequent_itemsets(
        table_baskets(read_table(spark, data_dir, "members"), MEMBER_ITEM_COLUMNS)
    )
    support = (col("frequency") / col("n_rows")).alias("support")
    return frequent.format_itemsets(
        itemsets.select("items", size("items").alias("n_items"), "frequency", support)
    )


FORMAT_ITEMSETS_SQL = f"""
    WITH RECURSIVE baskets AS (SELECT 0 AS grp, {sql.row_items_sql(MEMBER_ITEM_COLUMNS)} AS items FROM members), {sql.frequent()}
    SELECT itemset, len(items)::INTEGER AS n_items, frequency, frequency / n_rows AS support FROM frequent"""


def itemsets_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all nine member columns, treating numbers as strings, and round-trip the itemsets through CSV."""
    baskets = table_baskets(read_table(spark, data_dir, "members"), MEMBER_COLUMNS)
    return _round_trip_csv(frequent.frequent_itemsets(baskets))


ITEMSETS_CSV_SINK_SQL = f"""
    WITH RECURSIVE baskets AS (SELECT 0 AS grp, {sql.row_items_sql(MEMBER_COLUMNS)} AS items FROM members), {sql.frequent()}
    SELECT itemset, frequency FROM frequent"""


def mine_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the survey answers, which yield thousands of frequent itemsets, and round-trip the result through CSV."""
    return _round_trip_csv(
        frequent.frequent_itemsets(load_answer_baskets(spark, data_dir))
    )


MINE_WIDE_TABLE_SQL = (
    f"WITH RECURSIVE {_ANSWER_ITEMSETS} SELECT itemset, frequency FROM frequent"
)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets of survey answers, flagging the maximal ones."""
    itemsets = frequent.frequent_itemsets(load_answer_baskets(spark, data_dir))
    return frequent.format_itemsets(summaries.closed_itemsets(itemsets))


CLOSED_ITEMSETS_SQL = f"""
    WITH RECURSIVE {_ANSWER_ITEMSETS}
    SELECT f.itemset, f.frequency, count(larger.itemset) = 0 AS is_maximal
    FROM frequent f
    LEFT JOIN frequent larger ON len(larger.items) = len(f.items) + 1 AND list_has_all(larger.items, f.items)
    GROUP BY f.itemset, f.frequency HAVING coalesce(max(larger.frequency), 0) < f.frequency"""


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent itemsets of survey answers from a sample, with a support error bound of 0.01."""
    approx_itemsets = frequent.approx_frequent_itemsets(
        read_table(spark, data_dir, "surveys"), ANSWER_COLUMNS, error=0.01
    )
    return frequent.format_itemsets(approx_itemsets)


def top_k_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent itemsets of two or more services, without requiring a minimum support."""
    return frequent.format_itemsets(
        top_k.top_k_itemsets(load_service_baskets(spark, data_dir), 100)
    )


TOP_K_ITEMSETS_SQL = f"""
    WITH RECURSIVE {sql.SERVICE_BASKETS_CTE},
    hundredth_pair AS (
        SELECT count(*) AS n FROM baskets, unnest(items) a(x), unnest(items) b(y)
        WHERE x < y GROUP BY x, y ORDER BY n DESC LIMIT 1 OFFSET 99),
    {sql.frequent("coalesce((SELECT n FROM hundredth_pair), 1)", max_size=6)}
    SELECT (row_number() OVER (ORDER BY frequency DESC, len(items), itemset))::INTEGER AS place, itemset, frequency
    FROM frequent WHERE len(items) >= 2 QUALIFY place <= 100"""


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, maximum size and coverage of frequent service itemsets at each minimum support."""
    return summaries.support_sweep(
        load_service_baskets(spark, data_dir), _SWEPT_SUPPORTS
    )


SUPPORT_SWEEP_SQL = f"""
    WITH RECURSIVE {sql.SERVICE_BASKETS_CTE}, {sql.frequent(f"ceil({min(_SWEPT_SUPPORTS)} * n_rows / 1000)")},
    supports AS (
        SELECT support_per_mille,
               greatest(ceil(support_per_mille * (SELECT count(*) FROM baskets) / 1000), 1)::BIGINT AS min_count
        FROM (SELECT unnest({list(_SWEPT_SUPPORTS)}) AS support_per_mille)),
    covered AS (
        SELECT weight, max(frequency) AS frequency
        FROM distinct_baskets JOIN frequent ON len(items) >= 2 AND list_has_all(sorted, items) GROUP BY sorted, weight)
    SELECT *, (SELECT count(*) FROM frequent WHERE frequency >= min_count) AS n_itemsets,
           (SELECT coalesce(max(len(items)), 0)::INTEGER FROM frequent WHERE frequency >= min_count) AS max_items,
           (SELECT coalesce(sum(weight), 0)::BIGINT FROM covered WHERE frequency >= min_count) AS n_covered
    FROM supports"""


def binned_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent member itemsets with age, BMI, blood pressure and premium binned into quartiles."""
    return mine_job.mine_table(
        bin_by_quantiles(read_table(spark, data_dir, "members"), _BINNED),
        MEMBER_COLUMNS,
    )


BINNED_ITEMSETS_SQL = f"""
    WITH RECURSIVE labels AS (
        SELECT row_id, col_name,
               CASE WHEN col_name NOT IN {_BINNED} THEN nullif(cell, '') WHEN number IS NOT NULL
                    THEN 'q' || 1 + 4 * (rank() OVER (PARTITION BY col_name ORDER BY number NULLS LAST) - 1)
                                    // count(number) OVER (PARTITION BY col_name) END AS label
        FROM ({sql.unpivot_cells_sql("members", "member_id", MEMBER_COLUMNS)})),
    baskets AS (SELECT 0 AS grp, list_distinct(list(col_name || '_' || label)) AS items FROM labels GROUP BY row_id),
    {sql.frequent()}
    SELECT itemset, frequency FROM frequent"""


def joined_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine claims joined with their members' categorical columns, flagging itemsets that span both tables."""
    claims, members = (
        read_table(spark, data_dir, name) for name in ("claims", "members")
    )
    itemsets = frequent.frequent_itemsets(
        build_joined_baskets(
            claims, CLAIM_ITEM_COLUMNS, members, "member_id", MEMBER_CATEGORICAL_COLUMNS
        )
    )
    spans_both = has_item_from_columns(
        "items", CLAIM_ITEM_COLUMNS
    ) & has_item_from_columns("items", MEMBER_CATEGORICAL_COLUMNS)
    return frequent.format_itemsets(
        itemsets.select("items", "frequency", spans_both.alias("spans_both"))
    )


JOINED_ITEMSETS_SQL = f"""
    WITH RECURSIVE baskets AS (
        SELECT 0 AS grp, {sql.row_items_sql((*CLAIM_ITEM_COLUMNS, *MEMBER_CATEGORICAL_COLUMNS))} AS items
        FROM claims LEFT JOIN members USING (member_id)),
    {sql.frequent()}
    SELECT itemset, frequency,
           len([item FOR item IN items IF split_part(item, '_', 1) IN {MEMBER_CATEGORICAL_COLUMNS}])
               BETWEEN 1 AND len(items) - 1 AS spans_both
    FROM frequent"""


def itemsets_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent claim itemsets per provider, with a minimum support of 5% and a minimum count of five."""
    baskets = load_claim_baskets(spark, data_dir, ["provider_id"]).where(
        col("provider_id").isNotNull()
    )
    return frequent.format_itemsets(
        frequent.frequent_itemsets(baskets, by=["provider_id"], min_count=5)
    )


ITEMSETS_PER_PROVIDER_SQL = f"""
    WITH RECURSIVE {sql.claim_baskets_cte("provider_id")}, {sql.frequent("greatest(ceil(n_rows / 20), 5)")}
    SELECT grp AS provider_id, itemset, frequency, n_rows FROM frequent WHERE grp IS NOT NULL"""


def cluster_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent claim itemsets per member segment."""
    claims = read_table(spark, data_dir, "claims")
    members = load_segmented_members(spark, data_dir)
    baskets = build_joined_baskets(
        claims, CLAIM_ITEM_COLUMNS, members, "member_id", keep=["cluster"]
    )
    itemsets = frequent.frequent_itemsets(
        baskets.where(col("cluster").isNotNull()), by=["cluster"]
    )
    return frequent.format_itemsets(itemsets).withColumnRenamed("cluster", "persona_id")


CLUSTER_ITEMSETS_SQL = f"""
    WITH RECURSIVE {sql.SEGMENTS_CTE}, {sql.claim_baskets_cte("persona_id", "claims JOIN segments USING (member_id)")},
    {sql.frequent()}
    SELECT grp AS persona_id, itemset, frequency, n_rows FROM frequent"""


def merge_node_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge per-node itemsets into an exact global result, showing where the local results undercount."""
    baskets = load_claim_baskets(spark, data_dir, ["node_name"])
    return nodes.merge_node_itemsets(
        baskets, "node_name", new_workspace_path(spark, "node-itemsets")
    )


MERGE_NODE_ITEMSETS_SQL = f"""
    WITH RECURSIVE {sql.claim_baskets_cte("node_name")}, {sql.frequent()},
    reported AS (
        SELECT items, itemset, count(*)::INTEGER AS n_nodes, sum(frequency)::BIGINT AS reported_frequency
        FROM frequent GROUP BY ALL)
    SELECT itemset, n_nodes, reported_frequency, sum(weight)::BIGINT AS frequency,
           20 * sum(weight) >= (SELECT count(*) FROM claims) AS is_frequent
    FROM reported JOIN distinct_baskets ON list_has_all(sorted, items) GROUP BY itemset, n_nodes, reported_frequency"""


def refresh_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert member updates into a stored copy of the members table and report how its itemsets change."""
    members, updates = (
        read_table(spark, data_dir, name) for name in ("members", "member_updates")
    )
    mined_table = MinedTable(
        members,
        new_workspace_path(spark, "register"),
        "member_id",
        UPDATE_ORDER_SCHEMA,
        MEMBER_ITEM_COLUMNS,
    )
    return frequent.format_itemsets(mined_table.refresh(updates))


REFRESH_ITEMSETS_SQL = f"""
    WITH RECURSIVE {sql.LATEST_UPDATES_CTE},
    baskets AS (
        SELECT 'old' AS grp, {sql.row_items_sql(MEMBER_ITEM_COLUMNS)} AS items FROM members
        UNION ALL SELECT 'new', {sql.row_items_sql(MEMBER_ITEM_COLUMNS)} FROM members ANTI JOIN latest_updates USING (member_id)
        UNION ALL SELECT 'new', {sql.row_items_sql(MEMBER_ITEM_COLUMNS)} FROM latest_updates),
    {sql.frequent()},
    either AS (
        SELECT items, itemset,
               CASE WHEN count(*) = 2 THEN 'kept' WHEN min(grp) = 'new' THEN 'added' ELSE 'dropped' END AS status
        FROM frequent GROUP BY items, itemset)
    SELECT itemset, coalesce(sum(weight) FILTER (grp = 'old'), 0)::BIGINT AS old_frequency,
           coalesce(sum(weight) FILTER (grp = 'new'), 0)::BIGINT AS new_frequency, status
    FROM either JOIN distinct_baskets ON list_has_all(sorted, items) GROUP BY itemset, status"""


def _round_trip_csv(itemsets: DataFrame) -> DataFrame:
    path = new_workspace_path(itemsets.sparkSession, "itemsets")
    mine_job.write_itemsets(itemsets, path)
    return mine_job.read_itemsets(itemsets.sparkSession, path)
