"""Shared SQL fragments for the DuckDB reference queries that define the expected results.

They favor simplicity, using dense vectors and nested loops, and are only suitable for small datasets.
"""

from __future__ import annotations

from collections.abc import Sequence

from tabsift.queries.inputs import (
    CLAIM_ITEM_COLUMNS,
    MEMBER_COLUMNS,
    MEMBER_NUMERIC_COLUMNS,
)


def trim_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to a trimmed string, treating null as empty."""
    return rf"regexp_replace(coalesce(CAST({expr} AS VARCHAR), ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(text_expr: str) -> str:
    """Build SQL that parses trimmed text as a double, or yields null if it is not a finite decimal literal."""
    cast_expr = f"TRY_CAST(rtrim({text_expr}, 'dDfF') AS DOUBLE)"
    is_literal = rf"regexp_full_match({text_expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')"
    return f"CASE WHEN {is_literal} AND isfinite({cast_expr}) THEN {cast_expr} END"


def unpivot_cells_sql(table: str, id_column: str, columns: Sequence[str]) -> str:
    """Build SQL that unpivots a table into rows of (grp, row_id, col_index, col_name, cell, number)."""
    return f"""
        SELECT 0 AS grp, row_id, col_index, col_name, {trim_sql("raw")} AS cell, {number("cell")} AS number
        FROM (SELECT {id_column} AS row_id, unnest(range({len(columns)}))::INTEGER AS col_index,
                     unnest({list(columns)}) AS col_name,
                     unnest([{", ".join(f"{name}::VARCHAR" for name in columns)}]) AS raw
              FROM {table})"""


def complete_rows_sql(cells_sql: str) -> str:
    """Build SQL that filters member cells to the rows whose five numeric features are all finite."""
    is_number = f"col_name IN {MEMBER_NUMERIC_COLUMNS} AND number IS NOT NULL"
    return f"SELECT * FROM ({cells_sql}) QUALIFY count_if({is_number}) OVER (PARTITION BY row_id) = {len(MEMBER_NUMERIC_COLUMNS)}"


def dense(cells_sql: str) -> str:
    """Build SQL that encodes cells as (row_id, feature, value) for every feature in ``slots``, including zeros."""
    return f"""
        SELECT row_id, feature, CASE WHEN level IS NULL THEN {_MIN_MAX_SCALE_SQL} ELSE (cell = level)::DOUBLE END AS value
        FROM ({cells_sql}) JOIN slots USING (col_name)"""


def nearest(vectors_table: str, centers_table: str = "persona_vectors") -> str:
    """Build SQL that returns each dense vector's nearest center as (row_id, persona_id, sq_distance)."""
    return f"""
        SELECT row_id, persona_id, sum((v.value - c.value) ** 2) AS sq_distance
        FROM {vectors_table} v JOIN {centers_table} c USING (feature) GROUP BY row_id, persona_id
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(sq_distance, 12), persona_id) = 1"""


def row_items_sql(columns: Sequence[str]) -> str:
    """Build SQL for the list of a row's distinct ``column_value`` items."""
    return f"""list_distinct([{", ".join(f"'{name}_' || nullif({trim_sql(name)}, '')" for name in columns)}])"""


def claim_baskets_cte(group_expr: str = "0", source: str = "claims") -> str:
    """Build the ``baskets`` CTE: claims with a ``grp`` key and their attributes as ``items``."""
    return f"baskets AS (SELECT *, {group_expr} AS grp, {row_items_sql(CLAIM_ITEM_COLUMNS)} AS items FROM {source})"


def frequent(min_count: str = "ceil(n_rows / 20)", max_size: int = 1000) -> str:
    """Build recursive CTEs that mine ``baskets`` (grp, items) into ``frequent`` (grp, items, itemset, frequency, n_rows)."""
    return f"""
    distinct_baskets AS (
        SELECT grp, list_sort(items) AS sorted, count(*) AS weight,
               (sum(count(*)) OVER (PARTITION BY grp))::BIGINT AS n_rows
        FROM baskets GROUP BY grp, sorted),
    held AS (
        SELECT grp, n_rows, weight, []::VARCHAR[] AS items, sorted AS rest FROM distinct_baskets
        UNION ALL
        SELECT grp, n_rows, weight, list_append(items, item), rest[place + 1:]
        FROM (SELECT *, unnest(rest) AS item, generate_subscripts(rest, 1) AS place
              FROM held WHERE len(items) < {max_size})
        QUALIFY sum(weight) OVER (PARTITION BY grp, items, item) >= {min_count}),
    frequent AS (
        SELECT grp, items, array_to_string(items, ';') AS itemset, sum(weight)::BIGINT AS frequency, n_rows
        FROM held WHERE len(items) > 0 GROUP BY grp, items, n_rows)"""


_MIN_MAX_SCALE_SQL = (
    "CASE WHEN high > low THEN (number - low) / (high - low) ELSE 0 * number END"
)

SERVICE_BASKETS_CTE = f"""
    baskets AS (
        SELECT 0 AS grp, claim_id,
               list_distinct([nullif({trim_sql("service")}, '') FOR service IN coalesce(services, [])]) AS items
        FROM claims)"""

# Parses csv_lines into headers, header_fields, data_lines, fields and cells, with the dataset path as grp.
CSV_LINES_CTE = f"""
    headers AS (SELECT dataset_path, arg_min(line_text, line_id) AS header FROM csv_lines GROUP BY dataset_path),
    header_fields AS (
        SELECT dataset_path, (generate_subscripts(string_split(header, ','), 1) - 1)::INTEGER AS col_index,
               unnest(string_split(header, ',')) AS col_name
        FROM headers),
    data_lines AS (SELECT * FROM csv_lines JOIN headers USING (dataset_path) WHERE line_text <> header),
    fields AS (
        SELECT line_id, dataset_path, col_index, col_name, string_split(line_text, ',')[col_index + 1] AS field
        FROM data_lines JOIN header_fields USING (dataset_path)),
    cells AS (
        SELECT dataset_path AS grp, line_id AS row_id, col_index, col_name,
               {trim_sql("field")} AS cell, {number("cell")} AS number
        FROM fields)"""

# Extends CSV_LINES_CTE with one basket per data line.
CSV_BASKETS_CTE = f"""{CSV_LINES_CTE},
    baskets AS (
        SELECT grp, row_id, list_sort(list_distinct(list(col_name || '_' || nullif(cell, '')))) AS items
        FROM cells GROUP BY grp, row_id)"""

# Reads cells and defines column_stats, encoded (each row's sparse entries) and slots (per-feature mean and variance).
ENCODING_CTE = f"""
    column_stats AS (
        SELECT grp, col_index, col_name, count(*) AS n_cells, count(number) AS n_numbers,
               count(number) = count(*) AS is_numeric, min(number) AS low, max(number) AS high
        FROM cells GROUP BY grp, col_index, col_name),
    encoded AS (
        SELECT grp, row_id, col_index, n_cells, low, high, CASE WHEN NOT is_numeric THEN cell END AS level,
               concat_ws('=', col_name, level) AS feature, CASE WHEN is_numeric THEN {_MIN_MAX_SCALE_SQL} ELSE 1 END AS value
        FROM cells JOIN column_stats USING (grp, col_index, col_name)),
    slots AS (
        SELECT grp, col_index, level, feature, low, high, count(*) AS n_rows, sum(value) / n_cells AS mean,
               CASE WHEN level IS NULL THEN var_pop(value) ELSE count(*) * (n_cells - count(*)) / n_cells ** 2 END
                   AS variance,
               row_number() OVER (PARTITION BY grp ORDER BY col_index, level) - 1 AS slot
        FROM encoded GROUP BY grp, col_index, level, feature, low, high, n_cells)"""

# Encodes personas and members with valid numeric features as dense vectors; segments holds each member's nearest persona.
SEGMENTS_CTE = f"""
    cells AS ({complete_rows_sql(unpivot_cells_sql("members", "member_id", MEMBER_COLUMNS))}),
    slots AS (
        SELECT col_name, col_name AS feature, NULL::VARCHAR AS level, min(number) AS low, max(number) AS high
        FROM (SELECT unnest({list(MEMBER_NUMERIC_COLUMNS)}) AS col_name) LEFT JOIN cells USING (col_name) GROUP BY col_name
        UNION SELECT col_name, col_name || '=' || cell, cell, NULL, NULL
        FROM cells WHERE col_name NOT IN {MEMBER_NUMERIC_COLUMNS}),
    member_vectors AS MATERIALIZED ({dense("SELECT * FROM cells")}),
    persona_vectors AS MATERIALIZED (
        SELECT row_id AS persona_id, feature, value FROM ({dense(unpivot_cells_sql("personas", "persona_id", MEMBER_COLUMNS))})),
    segments AS (SELECT row_id AS member_id, persona_id, sq_distance FROM ({nearest("member_vectors")}))"""

LATEST_UPDATES_CTE = """
    latest_updates AS (
        SELECT * FROM member_updates
        QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1)"""

# Extends SEGMENTS_CTE with update_segments, the nearest persona for each member's latest update.
UPDATE_SEGMENTS_CTE = f"""{SEGMENTS_CTE}, {LATEST_UPDATES_CTE},
    update_vectors AS ({dense(complete_rows_sql(unpivot_cells_sql("latest_updates", "member_id", MEMBER_COLUMNS)))}),
    update_segments AS (
        SELECT member_id, update_id, persona_id, sq_distance
        FROM latest_updates LEFT JOIN ({nearest("update_vectors")}) ON row_id = member_id)"""
