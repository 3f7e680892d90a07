"""Queries that compute feature vectors and plot coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabsift.operators import encoding, features, projection
from tabsift.queries import sql
from tabsift.queries.inputs import (
    ANSWER_COLUMNS,
    CLAIM_ITEM_COLUMNS,
    MEMBER_CATEGORICAL_COLUMNS,
    MEMBER_COLUMNS,
    MEMBER_NUMERIC_COLUMNS,
    LAB_READING_COLUMNS,
    load_complete_members,
    load_complete_panels,
    load_line_archive,
)
from tabsift.sources.tables import read_table
from tabsift.workspace import new_workspace_path

_ALL_MEMBERS = f"cells AS ({sql.unpivot_cells_sql('members', 'member_id', MEMBER_COLUMNS)}), {sql.ENCODING_CTE}"


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the lab readings to [0, 1]. Missing and non-finite readings become null."""
    return features.minmax_scale(
        read_table(spark, data_dir, "lab_panels").select(
            "panel_id", *LAB_READING_COLUMNS
        ),
        LAB_READING_COLUMNS,
    )


MINMAX_SCALE_SQL = f"""
    WITH cells AS ({sql.unpivot_cells_sql("lab_panels", "panel_id", LAB_READING_COLUMNS)}), {sql.ENCODING_CTE},
    scaled AS (
        SELECT row_id, col_name, coalesce((number - low) / nullif(high - low, 0), 0 * number) AS value
        FROM cells JOIN column_stats USING (col_name))
    SELECT row_id AS panel_id, {", ".join(f"max(value) FILTER (col_name = '{name}') AS {name}" for name in LAB_READING_COLUMNS)}
    FROM scaled GROUP BY row_id"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot slot for each of the five attributes of every claims row. No level is dropped."""
    encoded_df = features.one_hot_encode(
        read_table(spark, data_dir, "claims"), CLAIM_ITEM_COLUMNS
    )
    output_columns = [*(f"{name}_slot" for name in CLAIM_ITEM_COLUMNS), "vector_width"]
    return encoded_df.select(
        "claim_id", *[col(name).cast("int") for name in output_columns]
    )


ONE_HOT_ENCODE_SQL = f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS delivery, * FROM claims),
    cells AS (SELECT * REPLACE (NULL::DOUBLE AS number) FROM ({sql.unpivot_cells_sql("numbered", "delivery", CLAIM_ITEM_COLUMNS)})),
    {sql.ENCODING_CTE},
    vectors AS (
        SELECT row_id, list(slot::INTEGER ORDER BY slot) AS hot FROM encoded JOIN slots USING (feature) GROUP BY row_id)
    SELECT claim_id, {", ".join(f"hot[{index}] AS {name}_slot" for index, name in enumerate(CLAIM_ITEM_COLUMNS, 1))},
           (SELECT count(*)::INTEGER FROM slots) AS vector_width
    FROM numbered JOIN vectors ON row_id = delivery"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero slots of each member's feature vector, interleaving numeric and one-hot slots in column order."""
    encoded_members = encoding.encode_table(
        read_table(spark, data_dir, "members"), MEMBER_COLUMNS
    )
    return encoded_members.slot_values(["member_id"]).withColumn(
        "slot", col("slot").cast("int")
    )


ASSEMBLE_FEATURES_SQL = f"""
    WITH {_ALL_MEMBERS}
    SELECT row_id AS member_id, slot::INTEGER AS slot, feature, value AS slot_value
    FROM encoded JOIN slots USING (feature) WHERE value <> 0"""


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population variance of each slot of the member feature vectors."""
    encoded_members = encoding.encode_table(
        read_table(spark, data_dir, "members"), MEMBER_COLUMNS
    )
    return encoded_members.moments().select(
        col("slot").cast("int"), "feature", "mean", "variance"
    )


FEATURE_MOMENTS_SQL = f"WITH {_ALL_MEMBERS} SELECT slot::INTEGER AS slot, feature, mean, variance FROM slots"


def encode_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the encoding fitted on the members table, reload it, and apply it to the deduplicated member updates."""
    encoding_dir = new_workspace_path(spark, "encoding")
    load_complete_members(spark, data_dir).encoding.save(encoding_dir)
    updates_df = (
        read_table(spark, data_dir, "member_updates")
        .select("update_id", *MEMBER_COLUMNS)
        .distinct()
    )
    return features.preview_encoding(
        updates_df, encoding.Encoding.load(spark, encoding_dir), ["update_id"]
    )


ENCODE_NEW_ROWS_SQL = f"""
    WITH {sql.SEGMENTS_CTE}, updates AS (SELECT DISTINCT * FROM member_updates)
    SELECT row_id AS update_id,
           {", ".join(f"max(value) FILTER (feature = '{name}') AS {name}" for name in MEMBER_NUMERIC_COLUMNS)},
           coalesce(string_agg(feature, ';' ORDER BY list_position({list(MEMBER_COLUMNS)}, col_name))
                        FILTER (level IS NOT NULL AND value = 1), '') AS hot_slots,
           ({len(MEMBER_CATEGORICAL_COLUMNS)} - count(*) FILTER (level IS NOT NULL AND value = 1))::INTEGER AS n_unseen
    FROM ({sql.dense(sql.unpivot_cells_sql("updates", "update_id", MEMBER_COLUMNS))}) JOIN slots USING (feature)
    GROUP BY row_id"""


def plot_axes_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row's unscaled values in its dataset's first two numeric columns."""
    archive = load_line_archive(spark, data_dir)
    coordinates_df = projection.numeric_axes_per_table(
        archive.data_lines(), archive.profile(), ["dataset_path"]
    )
    return coordinates_df.select(
        "line_id", "dataset_path", "x_column", "y_column", "plot_x", "plot_y"
    )


PLOT_AXES_NUMERIC_SQL = f"""
    WITH {sql.CSV_LINES_CTE}, {sql.ENCODING_CTE},
    numbers AS (
        SELECT row_id, grp, list(col_name ORDER BY col_index) AS names, list(number ORDER BY col_index) AS numbers
        FROM cells JOIN column_stats USING (grp, col_index, col_name) WHERE is_numeric GROUP BY ALL)
    SELECT row_id AS line_id, grp AS dataset_path, names[1] AS x_column, names[2] AS y_column,
           numbers[1] AS plot_x, numbers[2] AS plot_y
    FROM numbers WHERE len(names) >= 2"""


def top_variance_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two highest-variance feature slots of each ingested dataset."""
    return load_line_archive(spark, data_dir).profile().top_variance_slots(2)


_WIDEST_SLOTS = """
    SELECT *, (row_number() OVER (PARTITION BY grp ORDER BY round(variance, 12) DESC, slot))::INTEGER AS dim
    FROM slots QUALIFY dim <= 2"""

TOP_VARIANCE_DIMS_SQL = f"""
    WITH {sql.CSV_LINES_CTE}, {sql.ENCODING_CTE}
    SELECT grp AS dataset_path, dim, slot, feature, variance FROM ({_WIDEST_SLOTS})"""


def plot_axes_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each survey onto the two highest-variance feature slots, since the table has only one numeric column."""
    encoded_surveys = encoding.encode_table(
        read_table(spark, data_dir, "surveys"), ANSWER_COLUMNS
    )
    axes = projection.variance_axes(encoded_surveys)
    slot_columns = [
        lit(axis.slot).cast("int").alias(f"{axis.name}_slot") for axis in axes
    ]
    return encoded_surveys.rows.select(
        "survey_id", *[axis.column for axis in axes], *slot_columns
    )


PLOT_AXES_VARIANCE_SQL = f"""
    WITH cells AS ({sql.unpivot_cells_sql("surveys", "survey_id", ANSWER_COLUMNS)}), {sql.ENCODING_CTE}, axes AS ({_WIDEST_SLOTS})
    SELECT row_id AS survey_id,
           coalesce(max(value) FILTER (dim = 1), 0) AS dim1, coalesce(max(value) FILTER (dim = 2), 0) AS dim2,
           (SELECT slot::INTEGER FROM axes WHERE dim = 1) AS dim1_slot,
           (SELECT slot::INTEGER FROM axes WHERE dim = 2) AS dim2_slot
    FROM encoded LEFT JOIN axes USING (feature) GROUP BY row_id"""


def plot_axes_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the complete lab panels onto the first two principal components of their scaled readings."""
    encoded_panels = load_complete_panels(spark, data_dir)
    return encoded_panels.rows.select(
        "panel_id", *[axis.column for axis in projection.principal_axes(encoded_panels)]
    )
