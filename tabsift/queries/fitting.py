"""Queries that fit k-means and k-modes clustering models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabsift.operators.clustering import selection
from tabsift.operators.clustering.kmeans import (
    DEFAULT_MAX_ITER,
    fit_kmeans,
    refine_centers,
)
from tabsift.operators.clustering.kmodes import fit_kmodes
from tabsift.operators.encoding import encode_table
from tabsift.plans import cluster_job, nodes
from tabsift.plans.saved_model import ClusterModel
from tabsift.queries import sql
from tabsift.queries.inputs import (
    CLAIM_ITEM_COLUMNS,
    MEMBER_COLUMNS,
    QUESTION_COLUMNS,
    load_complete_members,
    load_complete_panels,
    load_members_and_personas,
)
from tabsift.sources.csv_files import write_csv
from tabsift.sources.tables import read_table
from tabsift.workspace import new_workspace_path


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all members into five k-means clusters and add plot coordinates, inferring the column kinds."""
    clustered = cluster_job.cluster_table(
        read_table(spark, data_dir, "members"), MEMBER_COLUMNS
    ).rows
    return clustered.select("member_id", *clustered.columns[-3:]).toDF(
        "member_id", "plot_x", "plot_y", "cluster"
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the complete lab panels and return each cluster's scaled center, size and cost."""
    panels = load_complete_panels(spark, data_dir)
    return selection.describe_model(fit_kmeans(panels), panels.encoding)


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means costs on the complete lab panels for k from 2 to 8, to help choose k."""
    return selection.compare_cluster_counts(
        load_complete_panels(spark, data_dir), range(2, 9)
    )


def kmeans_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete lab panel's cluster and its stability across three random initializations."""
    return selection.label_stability(
        load_complete_panels(spark, data_dir), ["panel_id"]
    )


def kmeans_on_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on a 10% sample of the complete lab panels, then assign all of them to clusters."""
    panels = load_complete_panels(spark, data_dir)
    return (
        selection.fit_on_sample(panels)
        .centers.assign(panels.rows)
        .select("panel_id", "cluster", "sq_distance")
    )


def kmeans_many_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster claim rows by their attributes and provider ID, which is one-hot encoded with one slot per provider."""
    columns = ("provider_id", *CLAIM_ITEM_COLUMNS)
    claims = encode_table(
        read_table(spark, data_dir, "claims"), columns, categorical=columns
    )
    n_slots = lit(claims.encoding.width).cast("bigint").alias("n_slots")
    return (
        fit_kmeans(claims)
        .centers.assign(claims.rows)
        .select("claim_id", n_slots, "cluster")
    )


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded centers after 20 k-means iterations on the complete members, initialized from the personas."""
    members, personas = load_members_and_personas(spark, data_dir)
    refined_centers = refine_centers(members, personas.centers()).centers
    centers_df = selection.describe_centers(
        refined_centers.coordinates(), members.encoding
    )
    return personas.with_ids(centers_df).select(
        col("cluster").alias("persona_id"), "feature", "center_value"
    )


_ITERATIONS = f"""{sql.SEGMENTS_CTE},
    centers AS (
        SELECT 0 AS iteration, * FROM persona_vectors
        UNION ALL
        SELECT iteration + 1, persona_id, feature, coalesce(mean, value)
        FROM centers LEFT JOIN (
            SELECT persona_id, feature, avg(value) AS mean
            FROM member_vectors JOIN ({sql.nearest("member_vectors", "centers")}) USING (row_id) GROUP BY ALL
        ) USING (persona_id, feature)
        WHERE iteration < {DEFAULT_MAX_ITER})"""

KMEANS_CENTERS_SQL = f"""
    WITH RECURSIVE {_ITERATIONS}
    SELECT persona_id, feature, value AS center_value FROM centers WHERE iteration = {DEFAULT_MAX_ITER}"""


def kmeans_cost_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and reassignment count per `kmeans_centers` iteration, to check convergence within 20."""
    members, personas = load_members_and_personas(spark, data_dir)
    return selection.cost_trace(members, personas.centers())


KMEANS_COST_TRACE_SQL = f"""
    WITH RECURSIVE {_ITERATIONS},
    labels AS (
        SELECT iteration, row_id, persona_id, sum((v.value - c.value) ** 2) AS sq_distance
        FROM member_vectors v JOIN centers c USING (feature) GROUP BY iteration, row_id, persona_id
        QUALIFY row_number() OVER (PARTITION BY iteration, row_id ORDER BY round(sq_distance, 12), persona_id) = 1)
    SELECT iteration, coalesce(sum(sq_distance), 0) AS wssse, count(*) FILTER (persona_id <> earlier) AS n_moved
    FROM (SELECT *, lag(persona_id) OVER (PARTITION BY row_id ORDER BY iteration) AS earlier FROM labels)
    RIGHT JOIN (SELECT DISTINCT iteration FROM centers) USING (iteration)
    GROUP BY iteration"""


def kmeans_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each node's members independently, using per-node column kinds, ranges and category levels."""
    clustered = cluster_job.cluster_per_group(
        read_table(spark, data_dir, "members"), "node_name", MEMBER_COLUMNS
    )
    return clustered.select(
        "member_id", "node_name", col("n_slots").cast("int"), "cluster"
    )


def kmeans_merge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete member's node-local cluster and the global cluster from merging the nodes' centers."""
    members = load_complete_members(spark, data_dir)
    merged = nodes.merge_node_clusters(
        members, "node_name", new_workspace_path(spark, "node-clusters")
    )
    return merged.select("member_id", "node_name", "local_cluster", "global_cluster")


def kmeans_score_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the complete members, then reload it to score all members and their updates."""
    members = load_complete_members(spark, data_dir)
    model_path = new_workspace_path(spark, "model")
    ClusterModel(members.encoding, fit_kmeans(members).centers).save(model_path)
    members_df = read_table(spark, data_dir, "members").select(
        lit("member"), "member_id", *MEMBER_COLUMNS
    )
    updates_df = read_table(spark, data_dir, "member_updates").select(
        lit("update"), "update_id", *MEMBER_COLUMNS
    )
    scoring_df = members_df.union(updates_df.distinct()).toDF(
        "origin", "row_id", *MEMBER_COLUMNS
    )
    return (
        ClusterModel.load(spark, model_path)
        .label(scoring_df)
        .select("origin", "row_id", "cluster")
    )


def kmodes_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the surveys into five k-modes clusters and write the cluster modes to CSV."""
    result = fit_kmodes(read_table(spark, data_dir, "surveys"), QUESTION_COLUMNS)
    write_csv(result.modes, new_workspace_path(spark, "modes"))
    return result.rows.select("survey_id", "cluster", "mismatches")
