"""Queries that run the file-based clustering and mining jobs, and their request service, on the source datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tabsift.operators.mining.frequent import format_itemsets
from tabsift.plans import cluster_job, mine_job, requests
from tabsift.queries import sql
from tabsift.queries.inputs import load_line_archive
from tabsift.sources.csv_files import read_csv_result
from tabsift.sources.tables import read_table
from tabsift.workspace import new_workspace_path


def cluster_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job on the policies files and return each output row's cells, coordinates and cluster."""
    return _cluster_and_read_back(spark, data_dir, "policies.csv").toDF(
        "cells", "plot_x", "plot_y", "cluster"
    )


def cluster_csv_variance_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the mostly categorical lifestyle files, using the two highest-variance features as plot axes."""
    return _cluster_and_read_back(spark, data_dir, "lifestyle.csv").toDF(
        "cells", "dim1", "dim2", "cluster"
    )


def cluster_every_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all source datasets in one run, each with its own encoding, and return every row's cluster."""
    padded_df, columns = load_line_archive(spark, data_dir).padded_rows()
    return cluster_job.cluster_per_group(padded_df, "dataset_path", columns).select(
        "line_id", "dataset_path", "cluster"
    )


def mine_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mining job on the policies files and read back the itemsets and their frequencies."""
    output_dir = new_workspace_path(spark, "mining")
    mine_job.mine_csv(
        spark, _restore_dataset_files(spark, data_dir, "policies.csv"), output_dir
    )
    return mine_job.read_itemsets(spark, f"{output_dir}/{mine_job.ITEMSETS_DIR}")


MINE_CSV_SQL = f"""
    WITH RECURSIVE {sql.CSV_BASKETS_CTE}, {sql.frequent()}
    SELECT itemset, frequency FROM frequent WHERE grp = 'policies.csv'"""


def mine_every_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all source datasets in one run, writing one result per dataset."""
    return format_itemsets(
        mine_job.mine_every_dataset(
            load_line_archive(spark, data_dir), new_workspace_path(spark, "mining")
        )
    )


MINE_EVERY_DATASET_SQL = f"""
    WITH RECURSIVE {sql.CSV_BASKETS_CTE}, {sql.frequent()}
    SELECT grp AS dataset_path, itemset, frequency, n_rows FROM frequent"""


def mine_clustered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the policies files and mine the output, so itemsets containing a cluster label describe that cluster."""
    input_path = _restore_dataset_files(spark, data_dir, "policies.csv")
    return format_itemsets(
        mine_job.mine_clustered_csv(
            spark, input_path, new_workspace_path(spark, "cluster-mining")
        )
    )


def serve_clustering_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all clustering requests, write their results and return one response per request."""
    job_requests = read_table(spark, data_dir, "job_requests")
    archive = load_line_archive(spark, data_dir)
    return requests.serve_clustering_requests(
        job_requests, archive, new_workspace_path(spark, "served")
    ).drop("reason")


def serve_mining_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all mining requests, write their results and return one response per request."""
    job_requests = read_table(spark, data_dir, "job_requests")
    archive = load_line_archive(spark, data_dir)
    return requests.serve_mining_requests(
        job_requests, archive, new_workspace_path(spark, "served")
    ).drop("reason")


SERVE_MINING_REQUESTS_SQL = f"""
    WITH RECURSIVE {sql.CSV_BASKETS_CTE}, {sql.frequent()},
    served AS (
        SELECT request_id,
               output_path || '/' || node_name || '_' || split_part(dataset_name, '.', 1) || '_FP_Growth.dat'
                   AS result_path,
               (SELECT count(*) FROM baskets WHERE grp = dataset_path) AS n_rows,
               (SELECT count(*) FROM frequent WHERE grp = dataset_path) AS n_itemsets,
               request_id = max(request_id) OVER (PARTITION BY result_path) AS is_current
        FROM job_requests SEMI JOIN headers USING (dataset_path) WHERE service = 'mine')
    SELECT request_id, CASE WHEN result_path IS NULL THEN 'missing' ELSE 'ok' END AS status,
           result_path, n_rows, n_itemsets, is_current
    FROM job_requests LEFT JOIN served USING (request_id) WHERE service = 'mine'"""


def _restore_dataset_files(spark: SparkSession, data_dir: str, dataset: str) -> str:
    return load_line_archive(spark, data_dir).restore(
        dataset, new_workspace_path(spark, "delivery")
    )


def _cluster_and_read_back(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    """Run the clustering job and read its output back, concatenating the input columns with commas."""
    output_dir = new_workspace_path(spark, "clustering")
    result = cluster_job.cluster_csv(
        spark, _restore_dataset_files(spark, data_dir, dataset), output_dir
    )
    input_columns = [f"c{spec.index}" for spec in result.encoding.columns]
    schema = (
        f"{' string, '.join(input_columns)} string, x double, y double, cluster int"
    )
    output_df = read_csv_result(
        spark, f"{output_dir}/{cluster_job.CLUSTERS}", schema
    ).fillna("")
    return output_df.select(concat_ws(",", *input_columns), "x", "y", "cluster")
