"""Member segmentation queries. Each member with valid numeric features is assigned to the nearest persona."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabsift.operators.clustering import reports
from tabsift.operators.projection import plot_axes
from tabsift.operators.ranking import max_row_per_key
from tabsift.queries import sql
from tabsift.queries.inputs import (
    MEMBER_CATEGORICAL_COLUMNS,
    MEMBER_NUMERIC_COLUMNS,
    UPDATE_ORDER_COLUMNS,
    load_members_and_personas,
    load_segmented_members,
)
from tabsift.sources.csv_files import read_csv_result, write_csv
from tabsift.sources.tables import read_table
from tabsift.workspace import new_workspace_path

_MEMBER_TERMS = {
    "cluster": "persona_id",
    "top_cluster": "top_persona_id",
    "n_rows": "n_members",
}

_PLOTTED = f"""{sql.SEGMENTS_CTE},
    plotted AS (
        SELECT *, {sql.number(sql.trim_sql("age"))} AS plot_x, {sql.number(sql.trim_sql("bmi"))} AS plot_y
        FROM segments JOIN members USING (member_id))"""


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's nearest persona and squared distance, or nulls if a numeric feature is missing."""
    _, personas = load_members_and_personas(spark, data_dir)
    labelled_df = personas.label(read_table(spark, data_dir, "members"))
    return labelled_df.select("member_id", "cluster", "sq_distance").withColumnsRenamed(
        _MEMBER_TERMS
    )


KMEANS_ASSIGN_SQL = f"""
    WITH {sql.SEGMENTS_CTE} SELECT member_id, persona_id, sq_distance FROM members LEFT JOIN segments USING (member_id)"""


def kmeans_wssse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count and within-set sum of squared errors (WSSSE) for each persona."""
    members, personas = load_members_and_personas(spark, data_dir)
    return reports.cluster_costs(
        personas.assign(members.rows), personas.ids
    ).withColumnsRenamed(_MEMBER_TERMS)


KMEANS_WSSSE_SQL = f"""
    WITH {sql.SEGMENTS_CTE}
    SELECT persona_id, count(member_id) AS n_members, coalesce(sum(sq_distance), 0) AS wssse,
           sum(wssse) OVER () AS total_wssse
    FROM personas LEFT JOIN segments USING (persona_id) GROUP BY persona_id"""


def clustered_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the segmented members through CSV, preserving whitespace, quotes and line breaks."""
    labelled_df = _load_members_for_plot(spark, data_dir)
    path = new_workspace_path(spark, "segmented-members")
    write_csv(labelled_df, path)
    exported_df = read_csv_result(
        spark, path, labelled_df.schema.toNullable().toDDL(), multi_line=True
    )
    return exported_df.select(
        "member_id", "region", "occupation", "plot_x", "plot_y", "cluster"
    ).fillna("")


CLUSTERED_CSV_SINK_SQL = f"""
    WITH {_PLOTTED}
    SELECT member_id, coalesce(region, '') AS region, coalesce(occupation, '') AS occupation, plot_x, plot_y,
           persona_id AS cluster
    FROM plotted"""


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, unscaled numeric means and most frequent categorical values."""
    profiles_df = reports.cluster_profiles(
        load_segmented_members(spark, data_dir),
        MEMBER_NUMERIC_COLUMNS,
        MEMBER_CATEGORICAL_COLUMNS,
    )
    return profiles_df.withColumnsRenamed(_MEMBER_TERMS)


CLUSTER_PROFILES_SQL = f"""
    WITH {sql.SEGMENTS_CTE},
    counts AS (
        SELECT persona_id, col_name, cell, count(*) AS n, sum(number) AS total
        FROM segments JOIN cells ON row_id = member_id GROUP BY ALL),
    summaries AS (
        SELECT persona_id, col_name, sum(n)::BIGINT AS n_members, sum(total) / sum(n) AS mean,
               first(cell ORDER BY n DESC, cell) AS top
        FROM counts GROUP BY ALL)
    SELECT persona_id, n_members,
           {", ".join(f"max(mean) FILTER (col_name = '{name}') AS avg_{name}" for name in MEMBER_NUMERIC_COLUMNS)},
           {", ".join(f"max(top) FILTER (col_name = '{name}') AS top_{name}" for name in MEMBER_CATEGORICAL_COLUMNS)}
    FROM summaries GROUP BY ALL"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 members of each segment that are farthest from its persona."""
    outliers_df = reports.cluster_outliers(
        load_segmented_members(spark, data_dir), "member_id", 20
    )
    return outliers_df.withColumnsRenamed(_MEMBER_TERMS)


CLUSTER_OUTLIERS_SQL = f"""
    WITH {sql.SEGMENTS_CTE}
    SELECT persona_id,
           (row_number() OVER (PARTITION BY persona_id ORDER BY round(sq_distance, 9) DESC, member_id))::INT AS place,
           member_id, sq_distance
    FROM segments QUALIFY place <= 20"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-segment and overall silhouette scores over all segmented members."""
    members, personas = load_members_and_personas(spark, data_dir)
    scores_df = reports.silhouette(
        personas.assign(members.rows), members.space, personas.ids
    )
    return scores_df.withColumnsRenamed(_MEMBER_TERMS)


CLUSTER_SILHOUETTE_SQL = f"""
    WITH {sql.SEGMENTS_CTE},
    vectors AS (
        SELECT member_id, persona_id, list(value ORDER BY feature) AS vector
        FROM segments JOIN member_vectors ON row_id = member_id GROUP BY ALL),
    gaps AS (
        SELECT x.member_id, x.persona_id, y.persona_id AS other, avg(list_distance(x.vector, y.vector) ** 2) AS gap
        FROM vectors x JOIN vectors y ON x.member_id <> y.member_id GROUP BY ALL),
    scores AS (
        SELECT persona_id, min(gap) FILTER (other = persona_id) AS a, min(gap) FILTER (other <> persona_id) AS b,
               coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
        FROM segments LEFT JOIN gaps USING (member_id, persona_id) GROUP BY member_id, persona_id)
    SELECT persona_id, count(*) AS n_members, avg(score) AS silhouette,
           (SELECT avg(score) FROM scores) AS overall_silhouette
    FROM scores GROUP BY persona_id"""


def cluster_plot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin members into a unit grid of age and BMI, returning counts and the largest segment per bin."""
    return reports.plot_grid(
        _load_members_for_plot(spark, data_dir)
    ).withColumnsRenamed(_MEMBER_TERMS)


CLUSTER_PLOT_GRID_SQL = f"""
    WITH {_PLOTTED}
    SELECT x_cell, y_cell, sum(n)::BIGINT AS n_members, count(*)::INTEGER AS n_clusters,
           first(persona_id ORDER BY n DESC, persona_id) AS top_persona_id, max(n) AS top_count
    FROM (SELECT floor(plot_x) AS x_cell, floor(plot_y) AS y_cell, persona_id, count(*) AS n FROM plotted GROUP BY ALL)
    GROUP BY x_cell, y_cell"""


def cluster_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 200 members per segment, with weights, so that small segments stay visible in a plot."""
    points_df = _load_members_for_plot(spark, data_dir).select(
        "member_id", "cluster", "plot_x", "plot_y"
    )
    return reports.sample_per_cluster(points_df, "member_id", 200).withColumnsRenamed(
        _MEMBER_TERMS
    )


def cluster_claim_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims and aggregate them by segment and care type."""
    claims_df = (
        read_table(spark, data_dir, "claims")
        .select("claim_id", "member_id", "care_type", "amount")
        .distinct()
    )
    totals_df = reports.aggregate_facts_by_cluster(
        claims_df,
        load_segmented_members(spark, data_dir),
        "member_id",
        "care_type",
        "amount",
    )
    renamed_df = totals_df.toDF(
        "persona_id", "care_type", "n_claims", "n_members", "total_amount"
    )
    return renamed_df.withColumn(
        "total_amount", col("total_amount").cast("decimal(22,2)")
    )


CLUSTER_CLAIM_COSTS_SQL = f"""
    WITH {sql.SEGMENTS_CTE}
    SELECT persona_id, {sql.trim_sql("care_type")} AS care_type, count(*) AS n_claims,
           count(DISTINCT member_id) AS n_members, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
    FROM (SELECT DISTINCT * FROM claims) LEFT JOIN segments USING (member_id) GROUP BY 1, 2"""


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between segments after applying each member's latest update."""
    members, personas = load_members_and_personas(spark, data_dir)
    updates_df = personas.label(read_table(spark, data_dir, "member_updates"))
    latest_df = max_row_per_key(
        updates_df.select("member_id", *UPDATE_ORDER_COLUMNS, "cluster"),
        ["member_id"],
        UPDATE_ORDER_COLUMNS,
    )
    transitions_df = reports.cluster_migration(
        personas.assign(members.rows), latest_df, "member_id"
    )
    return transitions_df.toDF("from_persona_id", "to_persona_id", "n_members")


CLUSTER_MIGRATION_SQL = f"""
    WITH {sql.UPDATE_SEGMENTS_CTE}
    SELECT old.persona_id AS from_persona_id, new.persona_id AS to_persona_id, count(*) AS n_members
    FROM update_segments new LEFT JOIN segments old USING (member_id) GROUP BY ALL"""


def _load_members_for_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segmented members' original columns, followed by ``plot_x``, ``plot_y`` and ``cluster``."""
    members, personas = load_members_and_personas(spark, data_dir)
    axis_columns = [axis.column for axis in plot_axes(members)]
    return personas.assign(members.rows).select(
        *members.own_columns, *axis_columns, "cluster"
    )
