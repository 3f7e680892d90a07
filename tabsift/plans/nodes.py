"""Merge the local clustering and mining results of nodes (e.g. branch offices) that each hold a shard of a table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct

from tabsift.operators.clustering.kmeans import (
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_SEED,
    fit_kmeans,
)
from tabsift.operators.clustering.sparse_kmeans import fit_sparse_kmeans
from tabsift.operators.encoding import EncodedTable
from tabsift.operators.group_encoding import split_into_groups
from tabsift.operators.mining.baskets import Baskets
from tabsift.operators.mining.comparisons import merge_local_itemsets
from tabsift.operators.mining.frequent import (
    DEFAULT_MIN_SUPPORT,
    format_itemsets,
    frequent_itemsets,
)
from tabsift.operators.points import GROUP
from tabsift.plans.mine_job import write_itemsets_per_group
from tabsift.sources.csv_files import write_csv
from tabsift.sources.tables import read_parquet, write_parquet
from tabsift.workspace import checkpoint

# Subdirectories of these jobs' output directories.
NODE_CENTERS = "node_centers"
GLOBAL_CENTERS = "global_centers"
NODE_ITEMSETS = "node_itemsets"
MERGED_ITEMSETS = "merged_itemsets"


def merge_node_clusters(
    table: EncodedTable,
    node_col: str,
    output_dir: str,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster each node's rows, then cluster the local centers, adding ``local_cluster`` and ``global_cluster``.

    The size and mean of each local cluster are written to ``output_dir/node_centers``. The global centers
    are fitted on that table only and written to ``output_dir/global_centers``.
    """
    slots_df = table.encoding.slots().drop("n_rows")
    grouped_table, node_lookup = split_into_groups(table, [node_col])
    local_model = fit_kmeans(grouped_table, k, max_iter, seed)
    means_df = (
        local_model.last_step.means.coordinates()
        .join(local_model.clusters(), [GROUP, "cluster"])
        .join(slots_df, "dim")
    )
    node_centers_df = node_lookup.join_to(means_df, [GROUP]).select(
        node_col, "cluster", "n_rows", "slot", "feature", "value"
    )
    write_parquet(node_centers_df, f"{output_dir}/{NODE_CENTERS}")

    stored_centers_df = read_parquet(
        table.encoding.spark, node_centers_df.schema, f"{output_dir}/{NODE_CENTERS}"
    )
    point_key = struct(node_col, "cluster").alias("point")
    entries_df = stored_centers_df.select(
        point_key, col("n_rows").cast("double").alias("weight"), "slot", "value"
    )
    numeric_slots = [spec.first_slot for spec in table.encoding.numeric]
    cluster_mapping, centers_df = fit_sparse_kmeans(
        entries_df, k, max_iter, seed, numeric_slots
    )
    global_centers_df = centers_df.join(slots_df, "slot").select(
        "cluster", "slot", "feature", "value"
    )
    write_parquet(global_centers_df, f"{output_dir}/{GLOBAL_CENTERS}")

    local_to_global_df = cluster_mapping.rows.select("point.*", "cluster").toDF(
        node_col, "local_cluster", "global_cluster"
    )
    labelled_df = local_model.centers.assign(grouped_table.rows).select(
        *table.own_columns, col("cluster").alias("local_cluster")
    )
    return replace(cluster_mapping, rows=local_to_global_df).join_to(
        labelled_df, [node_col, "local_cluster"], "left"
    )


def merge_node_itemsets(
    baskets: Baskets,
    node_col: str,
    output_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Mine frequent itemsets per node, then merge them into an exact global result.

    Writes one output per node under ``output_dir/node_itemsets`` and the merged itemsets to
    ``output_dir/merged_itemsets``. Returns the merged itemsets.
    """
    local_itemsets = checkpoint(
        frequent_itemsets(baskets, min_support, [node_col], include_empty=True)
    )
    non_empty_itemsets = local_itemsets.where(size("items") > 0)
    nodes_df = local_itemsets.where(size("items") == 0).select(node_col)
    write_itemsets_per_group(
        non_empty_itemsets, nodes_df, f"{output_dir}/{NODE_ITEMSETS}"
    )
    merged_itemsets = checkpoint(
        format_itemsets(merge_local_itemsets(non_empty_itemsets, baskets, min_support))
    )
    write_csv(merged_itemsets, f"{output_dir}/{MERGED_ITEMSETS}")
    return merged_itemsets
