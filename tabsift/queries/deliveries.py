"""Queries that parse, clean and validate ingested data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, get, size

from tabsift.functions.items import format_itemset
from tabsift.operators import cleaning
from tabsift.plans.audit_job import audit_files
from tabsift.queries import sql
from tabsift.queries.inputs import MEMBER_COLUMNS, load_line_archive
from tabsift.sources.csv_files import read_csv
from tabsift.sources.tables import read_table
from tabsift.workspace import new_workspace_path

_VISIT_COLUMNS = (
    "visit_ref",
    "care",
    "care_level",
    "wait_min",
    "cost",
    "ward",
    "referred",
    "comment",
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visits dataset from quoted CSV files as eight untrimmed string columns."""
    csv_path = load_line_archive(spark, data_dir).restore(
        "visits.v2.csv", new_workspace_path(spark, "visits")
    )
    visits_df = read_csv(spark, csv_path, dialect="quoted").rows
    fields = array(*visits_df.columns)
    return visits_df.select(
        *[get(fields, index).alias(name) for index, name in enumerate(_VISIT_COLUMNS)]
    )


CSV_SCAN_SQL = f"""
    WITH {sql.CSV_LINES_CTE},
    visits AS (
        SELECT [CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS parts
        FROM data_lines WHERE dataset_path = 'visits.v2.csv' AND {sql.trim_sql("line_text")} <> '')
    SELECT {", ".join(f"nullif(parts[{index}], '') AS {name}" for index, name in enumerate(_VISIT_COLUMNS, 1))}
    FROM visits"""


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested lines without header rows, including the repeats left by concatenating files."""
    return (
        load_line_archive(spark, data_dir)
        .data_lines()
        .select("line_id", "dataset_path", "line_text")
    )


DROP_HEADER_ROWS_SQL = (
    f"WITH {sql.CSV_LINES_CTE} SELECT line_id, dataset_path, line_text FROM data_lines"
)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ingested row into named, untrimmed cells, padding short lines with nulls and truncating long ones."""
    return (
        load_line_archive(spark, data_dir)
        .fields()
        .select("line_id", "col_index", "col_name", "cell")
    )


SPLIT_FIELDS_SQL = f"WITH {sql.CSV_LINES_CTE} SELECT line_id, col_index, col_name, field AS cell FROM fields"


def trim_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the member columns the same way the jobs do, and count the changed values per member."""
    members_df = read_table(spark, data_dir, "members").select(
        "member_id", *MEMBER_COLUMNS
    )
    return cleaning.trim_cells(members_df, MEMBER_COLUMNS)


TRIM_CELLS_SQL = f"""
    SELECT member_id, {", ".join(f"{sql.trim_sql(name)} AS {name}" for name in MEMBER_COLUMNS)},
           {" + ".join(f"(m.{name} IS DISTINCT FROM {sql.trim_sql('m.' + name)})::INTEGER" for name in MEMBER_COLUMNS)}
               AS n_changed
    FROM members m"""


def rows_to_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each ingested row to the set of ``column_value`` items used for itemset mining."""
    items_df = load_line_archive(spark, data_dir).items()
    return items_df.select(
        "line_id",
        size("items").alias("n_items"),
        format_itemset("items").alias("item_list"),
    )


ROWS_TO_ITEMS_SQL = f"""
    WITH {sql.CSV_BASKETS_CTE}
    SELECT row_id AS line_id, len(items)::INTEGER AS n_items, coalesce(array_to_string(items, ';'), '') AS item_list
    FROM baskets"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid lines in each ingested file, and write the invalid ones to a quarantine table."""
    return audit_files(
        load_line_archive(spark, data_dir), new_workspace_path(spark, "audit")
    )


CSV_FILE_AUDIT_SQL = f"""
    WITH {sql.CSV_LINES_CTE},
    judged AS (
        SELECT *, len(string_split(line_text, ',')) - len(string_split(header, ',')) AS excess,
               CASE WHEN line_text = header THEN 'header' WHEN {sql.trim_sql("line_text")} = '' THEN 'blank'
                    WHEN excess < 0 THEN 'short' WHEN excess > 0 THEN 'long' ELSE 'good' END AS reason
        FROM csv_lines JOIN headers USING (dataset_path))
    SELECT dataset_path, file_name,
           count(*) FILTER (reason = 'header') AS n_header, count(*) FILTER (reason = 'blank') AS n_blank,
           count(*) FILTER (reason = 'short') AS n_short, count(*) FILTER (reason = 'long') AS n_long,
           count(*) FILTER (reason = 'good') AS n_good, count(*) FILTER (contains(line_text, '"')) AS n_quoted,
           arg_min(reason = 'header', line_id) AS header_matches
    FROM judged GROUP BY dataset_path, file_name"""
