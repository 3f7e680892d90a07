"""Column profiling queries for inspecting a table before encoding or mining it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsift.operators import column_reports
from tabsift.operators.profiling import CellProfile
from tabsift.queries import sql
from tabsift.queries.inputs import (
    CLAIM_ITEM_COLUMNS,
    MEMBER_CATEGORICAL_COLUMNS,
    MEMBER_COLUMNS,
    LAB_READING_COLUMNS,
    load_line_archive,
)
from tabsift.sources.tables import read_table

_CLAIM_TEXTS = ("node_name", *CLAIM_ITEM_COLUMNS, "remark")


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each column of each source dataset is numeric or categorical, using all rows."""
    return load_line_archive(spark, data_dir).profile().kinds()


INFER_COLUMN_KINDS_SQL = f"""
    WITH {sql.CSV_LINES_CTE}, {sql.ENCODING_CTE}
    SELECT h.*, CASE WHEN NOT is_numeric THEN 'categorical' ELSE 'numeric' END AS kind
    FROM header_fields h LEFT JOIN column_stats s ON grp = dataset_path AND s.col_index = h.col_index"""


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of every categorical column in the source datasets, with no cardinality limit."""
    return load_line_archive(spark, data_dir).profile().category_dictionary()


CATEGORY_DICTIONARY_SQL = f"""
    WITH {sql.CSV_LINES_CTE}, {sql.ENCODING_CTE}
    SELECT grp AS dataset_path, col_index, level,
           slot - min(slot) OVER (PARTITION BY grp, col_index) AS level_index, n_rows
    FROM slots WHERE level IS NOT NULL"""


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position in the feature vector, and the vector width, for every source dataset."""
    return load_line_archive(spark, data_dir).profile().feature_layout()


FEATURE_LAYOUT_SQL = f"""
    WITH {sql.CSV_LINES_CTE}, {sql.ENCODING_CTE},
    widths AS (
        SELECT h.*, count(*) AS n_slots
        FROM header_fields h LEFT JOIN slots s ON grp = dataset_path AND s.col_index = h.col_index GROUP BY ALL)
    SELECT *, (sum(n_slots) OVER (PARTITION BY dataset_path ORDER BY col_index) - n_slots)::BIGINT AS first_slot,
           (sum(n_slots) OVER (PARTITION BY dataset_path))::BIGINT AS vector_width
    FROM widths"""


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of every numeric column in the source datasets."""
    return load_line_archive(spark, data_dir).profile().numeric_ranges()


NUMERIC_RANGES_SQL = f"""
    WITH {sql.CSV_LINES_CTE}, {sql.ENCODING_CTE}
    SELECT grp AS dataset_path, col_index, col_name, low AS min_value, high AS max_value
    FROM column_stats WHERE is_numeric"""


def numeric_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the non-numeric values that cause a column that is at least 90% numeric to be inferred as categorical."""
    return load_line_archive(spark, data_dir).profile().numeric_blockers("line_id")


NUMERIC_BLOCKERS_SQL = f"""
    WITH {sql.CSV_LINES_CTE}, {sql.ENCODING_CTE}
    SELECT grp AS dataset_path, col_index, cell, col_name, count(*) AS n_rows, min(row_id) AS first_line_id
    FROM cells JOIN column_stats USING (grp, col_index, col_name)
    WHERE number IS NULL AND 10 * n_numbers >= 9 * n_cells GROUP BY ALL"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's approximate distinct count, a cheap estimate of its one-hot width."""
    return load_line_archive(spark, data_dir).profile().approx_cardinality()


def node_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each member column's kind per node; models from nodes with different kinds are not comparable."""
    return CellProfile.of_table(
        read_table(spark, data_dir, "members"), MEMBER_COLUMNS, by=["node_name"]
    ).kinds()


NODE_COLUMN_KINDS_SQL = f"""
    SELECT node_name, col_index, col_name,
           CASE WHEN count(number) = count(*) THEN 'numeric' ELSE 'categorical' END AS kind
    FROM members JOIN ({sql.unpivot_cells_sql("members", "member_id", MEMBER_COLUMNS)}) ON row_id = member_id GROUP BY ALL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank counts, distinct counts and the most frequent values for the claims table's string columns."""
    return column_reports.column_profile(
        read_table(spark, data_dir, "claims"), _CLAIM_TEXTS
    )


COLUMN_PROFILE_SQL = f"""
    WITH counts AS (
        SELECT col_name, cell, count(*) AS n FROM ({sql.unpivot_cells_sql("claims", "claim_id", _CLAIM_TEXTS)}) GROUP BY ALL)
    SELECT col_name, coalesce(max(n) FILTER (cell = ''), 0) AS n_blank, count(*) FILTER (cell <> '') AS n_distinct,
           count(*) FILTER (cell <> '' AND 20 * n >= (SELECT count(*) FROM claims)) AS n_frequent,
           first(cell ORDER BY n DESC, cell) FILTER (cell <> '') AS top_value,
           coalesce(max(n) FILTER (cell <> ''), 0) AS top_count
    FROM (SELECT unnest({list(_CLAIM_TEXTS)}) AS col_name) LEFT JOIN counts USING (col_name) GROUP BY col_name"""


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between member updates and the members table, to decide when to refit."""
    updates = (
        read_table(spark, data_dir, "member_updates")
        .select("update_id", *MEMBER_CATEGORICAL_COLUMNS)
        .distinct()
    )
    drift = column_reports.category_drift(
        read_table(spark, data_dir, "members"), updates, MEMBER_CATEGORICAL_COLUMNS
    )
    return drift.toDF(
        "col_name",
        "level",
        "n_members",
        "n_updates",
        "member_share",
        "update_share",
        "status",
    )


CATEGORY_DRIFT_SQL = f"""
    WITH updates AS (SELECT DISTINCT * FROM member_updates),
    counts AS (
        SELECT col_name, cell AS level, count(*) FILTER (is_member) AS n_members,
               count(*) FILTER (NOT is_member) AS n_updates
        FROM (SELECT *, true AS is_member FROM ({sql.unpivot_cells_sql("members", "member_id", MEMBER_CATEGORICAL_COLUMNS)})
              UNION ALL SELECT *, false FROM ({sql.unpivot_cells_sql("updates", "update_id", MEMBER_CATEGORICAL_COLUMNS)}))
        GROUP BY ALL)
    SELECT *, n_members / (SELECT nullif(count(*), 0) FROM members) AS member_share,
           n_updates / (SELECT nullif(count(*), 0) FROM updates) AS update_share,
           CASE WHEN n_members = 0 THEN 'new' WHEN n_updates = 0 THEN 'absent' ELSE 'shared' END AS status
    FROM counts"""


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the lab readings, for bin edges and ranges that are robust to outliers."""
    return column_reports.approx_quantiles(
        read_table(spark, data_dir, "lab_panels"),
        LAB_READING_COLUMNS,
        (1, 25, 50, 75, 99),
    )
