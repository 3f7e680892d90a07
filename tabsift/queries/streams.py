"""Streaming queries. Each processes the currently available files of a table and then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tabsift.operators.mining.frequent import format_itemsets
from tabsift.queries import sql
from tabsift.queries.inputs import (
    CLAIM_ITEM_COLUMNS,
    MEMBER_COLUMNS,
    UPDATE_ORDER_SCHEMA,
    load_line_archive,
    load_members_and_personas,
)
from tabsift.sources.tables import read_table, stream_table
from tabsift.streaming.clusters import ClusterAssignmentStream, MonthlyKMeans
from tabsift.streaming.ingest import CsvIngest
from tabsift.streaming.itemsets import DailyPatternSupport, MonthlyItemsets, RecordSpec
from tabsift.streaming.profile import ColumnProfileStream
from tabsift.workspace import new_workspace_path

CLAIM_RECORDS = RecordSpec("claim_id", "served_at", CLAIM_ITEM_COLUMNS)

_SERVED_CLAIMS = "(SELECT DISTINCT * FROM claims WHERE served_at IS NOT NULL)"


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of raw CSV lines and return the stored table of cleaned rows."""
    job = CsvIngest(
        load_line_archive(spark, data_dir), new_workspace_path(spark, "ingest")
    )
    return job.catch_up(stream_table(spark, data_dir, "csv_lines")).withColumn(
        "cells", array_join("cells", ",")
    )


STREAM_CSV_INGEST_SQL = f"""
    WITH {sql.CSV_LINES_CTE}
    SELECT line_id, dataset_path, string_agg(cell, ',' ORDER BY col_index) AS cells,
           len(string_split(line_text, ',')) <> len(string_split(header, ',')) AS is_ragged
    FROM data_lines JOIN cells ON row_id = line_id GROUP BY line_id, dataset_path, is_ragged"""


def stream_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally profile the type, range and cardinality of each member column over the update stream."""
    job = ColumnProfileStream(
        spark, new_workspace_path(spark, "update-profile"), "update_id", MEMBER_COLUMNS
    )
    return job.catch_up(stream_table(spark, data_dir, "member_updates"))


STREAM_COLUMN_PROFILE_SQL = f"""
    WITH updates AS (SELECT DISTINCT * FROM member_updates)
    SELECT col_name, count(*) FILTER (cell = '') AS n_blank, count(number) AS n_numbers,
           min(number) AS min_value, max(number) AS max_value,
           CASE WHEN count(number) = count(cell) THEN 'numeric' ELSE 'categorical' END AS kind,
           CASE WHEN kind = 'numeric' THEN 1 ELSE count(DISTINCT cell) END AS n_slots
    FROM (SELECT unnest({list(MEMBER_COLUMNS)}) AS col_name)
    LEFT JOIN ({sql.unpivot_cells_sql("updates", "update_id", MEMBER_COLUMNS)}) USING (col_name) GROUP BY col_name"""


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the update stream and return the stored table of each updated member's current segment."""
    _, personas = load_members_and_personas(spark, data_dir)
    job = ClusterAssignmentStream(
        personas,
        new_workspace_path(spark, "current-segments"),
        f"member_id bigint, {UPDATE_ORDER_SCHEMA}",
    )
    assignments_df = job.catch_up(stream_table(spark, data_dir, "member_updates"))
    return assignments_df.select(
        "member_id", "update_id", col("cluster").alias("persona_id"), "sq_distance"
    )


STREAM_ASSIGN_CLUSTERS_SQL = (
    f"WITH {sql.UPDATE_SEGMENTS_CTE} SELECT * FROM update_segments"
)


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persona centers after running streaming k-means over member updates, one month per step."""
    _, personas = load_members_and_personas(spark, data_dir)
    job = MonthlyKMeans(
        personas,
        new_workspace_path(spark, "drifting-centers"),
        "update_id",
        "received_at",
    )
    centers_df = job.catch_up(stream_table(spark, data_dir, "member_updates"))
    return centers_df.toDF("persona_id", "feature", "center_value", "n_updates")


STREAM_KMEANS_SQL = f"""
    WITH RECURSIVE {sql.SEGMENTS_CTE},
    updates AS (
        SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', received_at)) AS step
        FROM (SELECT DISTINCT * FROM member_updates)),
    update_vectors AS MATERIALIZED (
        SELECT v.*, step
        FROM ({sql.dense(sql.complete_rows_sql(sql.unpivot_cells_sql("updates", "update_id", MEMBER_COLUMNS)))}) v
        JOIN updates ON update_id = row_id),
    centers AS (
        SELECT 0::BIGINT AS step, *, 1::BIGINT AS n FROM persona_vectors
        UNION ALL
        (WITH arrived AS (SELECT * FROM update_vectors WHERE step = (SELECT max(step) + 1 FROM centers))
         SELECT step + 1, persona_id, feature,
                coalesce((n * value + total) / (n + n_new), value), n + coalesce(n_new, 0)
         FROM centers LEFT JOIN (
             SELECT persona_id, feature, sum(value) AS total, count(*) AS n_new
             FROM arrived JOIN ({sql.nearest("arrived", "centers")}) USING (row_id) GROUP BY ALL
         ) USING (persona_id, feature)
         WHERE step < (SELECT max(step) FROM updates)))
    SELECT persona_id, feature, value AS center_value, n - 1 AS n_updates
    FROM centers QUALIFY step = max(step) OVER ()"""


def stream_monthly_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine exact frequent itemsets per month from the claim stream, handling late and duplicate claims."""
    job = MonthlyItemsets(
        spark, new_workspace_path(spark, "monthly-itemsets"), CLAIM_RECORDS
    )
    itemsets_df = job.catch_up(stream_table(spark, data_dir, "claims"))
    return format_itemsets(itemsets_df).withColumnRenamed("month", "served_month")


STREAM_MONTHLY_ITEMSETS_SQL = f"""
    WITH RECURSIVE {sql.claim_baskets_cte("strftime(served_at, '%Y-%m')", _SERVED_CLAIMS)}, {sql.frequent()}
    SELECT grp AS served_month, itemset, frequency, n_rows FROM frequent"""


def stream_pattern_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each watched pattern's daily support in the claim stream and flag the days on which it is frequent."""
    patterns_df = read_table(spark, data_dir, "watch_patterns")
    job = DailyPatternSupport(
        patterns_df, new_workspace_path(spark, "daily-patterns"), CLAIM_RECORDS
    )
    return job.catch_up(stream_table(spark, data_dir, "claims")).withColumnRenamed(
        "day", "served_day"
    )


STREAM_PATTERN_SUPPORT_SQL = f"""
    WITH {sql.claim_baskets_cte("served_at::DATE", _SERVED_CLAIMS)}
    SELECT pattern_id, grp AS served_day, count(*) AS frequency, n_rows, 20 * count(*) >= n_rows AS is_frequent
    FROM watch_patterns JOIN (SELECT grp, items, count(*) OVER (PARTITION BY grp) AS n_rows FROM baskets)
        ON list_has_all(items, list_distinct(coalesce(wanted, [])))
    GROUP BY pattern_id, grp, n_rows"""
