"""Weighted k-means for sparse points stored as (slot, value) rows, such as the centers of other models.

Points and centers are never materialized as dense arrays, so the number of slots is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    try_divide,
    xxhash64,
    zip_with,
)

from tabsift.functions.arrays import typed_literal
from tabsift.operators.clustering.centers import (
    DISTANCES,
    collect_dense_array,
    with_nearest_cluster,
)
from tabsift.operators.lookup import SizedTable

# Distances are computed from norms and dot products, so equal points can differ by this much rounding error.
_NOISE_TOLERANCE = 1e-13


def fit_sparse_kmeans(
    entries_df: DataFrame,
    k: int,
    max_iter: int,
    seed: int,
    order_slots: Sequence[int] = (),
) -> tuple[SizedTable, DataFrame]:
    """Cluster materialized (point, weight, slot, value) rows using k-means++ initialization.

    Returns each ``point`` with its ``cluster``, and the centers as rows of (cluster, slot, value).
    Clusters are numbered by their centers' values in ``order_slots``, which should be a short list.
    """
    points_df = (
        entries_df.select("point", "weight")
        .distinct()
        .withColumn("sq_distance", lit(1.0))
    )
    assignments_df = _sample_center(points_df, 0, seed)
    iterations_left = max_iter
    reseeds_left = 3 * k
    cost = math.inf
    while True:
        centers = _compute_cluster_means(
            entries_df, SizedTable.measure(assignments_df), k
        )
        labels = SizedTable.measure(_label(entries_df, centers, k))
        nonempty_clusters, max_sq_distance, new_cost = labels.rows.agg(
            collect_set("cluster"),
            F.max("sq_distance"),
            F.sum(col("weight") * col("sq_distance")),
        ).first()
        if (max_sq_distance or 0) <= _NOISE_TOLERANCE:
            break
        if len(nonempty_clusters) < k and reseeds_left:
            empty_cluster = min(set(range(k)) - set(nonempty_clusters))
            assignments_df = assignments_df.where(
                col("cluster") != empty_cluster
            ).union(_sample_center(labels.rows, empty_cluster, seed + reseeds_left))
            reseeds_left -= 1
        elif iterations_left and new_cost < cost * (1 - _NOISE_TOLERANCE):
            assignments_df = labels.rows.select("point", "cluster")
            cost = new_cost
            iterations_left -= 1
        else:
            break
    sort_key_rows = sorted(
        centers.rows.where(col("slot").isin(list(order_slots))).collect()
    )
    nonempty_clusters.sort(
        key=lambda cluster: [*(row.shares[cluster] for row in sort_key_rows), cluster]
    )
    order = typed_literal(nonempty_clusters, "array<int>")
    cluster_index = (
        (array_position(order, col("cluster")) - 1).cast("int").alias("cluster")
    )
    coordinates_df = centers.rows.select(
        "slot", posexplode("shares").alias("cluster", "value")
    )
    renumbered_df = coordinates_df.select(cluster_index, "slot", "value").where(
        "cluster >= 0"
    )
    return (
        replace(labels, rows=labels.rows.select("point", cluster_index)),
        renumbered_df,
    )


def _sample_center(points_df: DataFrame, cluster: int, seed: int) -> DataFrame:
    """Sample one point to seed ``cluster``, with probability proportional to its weighted squared distance."""
    uniform = (shiftrightunsigned(xxhash64("point", lit(seed)), 11) + 0.5) / 2.0**53
    sampling_key = -log(uniform) / (col("weight") * col("sq_distance"))
    sampled_df = (
        points_df.where(col("sq_distance") > _NOISE_TOLERANCE)
        .orderBy(sampling_key, "point")
        .limit(1)
    )
    return sampled_df.select("point", lit(cluster).alias("cluster"))


def _compute_cluster_means(
    entries_df: DataFrame, assignments: SizedTable, k: int
) -> SizedTable:
    """Return each ``slot`` with ``shares``, an array of its weighted mean per cluster (null for empty clusters)."""
    joined_df = assignments.join_to(entries_df, ["point"])
    sizes = dict(
        joined_df.select("point", "cluster", "weight")
        .distinct()
        .groupBy("cluster")
        .sum("weight")
        .collect()
    )
    by_slot = joined_df.withColumn("value", col("value") * col("weight")).groupBy(
        "slot"
    )
    divisors = typed_literal(
        [sizes.get(cluster) for cluster in range(k)], "array<double>"
    )
    return SizedTable.measure(
        by_slot.agg(
            zip_with(collect_dense_array("cluster", k), divisors, try_divide).alias(
                "shares"
            )
        )
    )


def _label(entries_df: DataFrame, centers: SizedTable, k: int) -> DataFrame:
    center_values = [col("shares")[cluster] for cluster in range(k)]
    value = col("value")
    sq_norms = centers.rows.agg(
        *(F.sum(center_value * center_value) for center_value in center_values)
    ).first()
    distances = [
        F.sum(value * (value - 2 * coalesce(center_value, lit(0.0))))
        + (math.inf if sq_norm is None else sq_norm)
        for center_value, sq_norm in zip(center_values, sq_norms)
    ]
    by_point = centers.join_to(entries_df, ["slot"], "left").groupBy("point", "weight")
    return with_nearest_cluster(
        by_point.agg(
            array(*(greatest(distance, lit(0.0)) for distance in distances)).alias(
                DISTANCES
            )
        )
    )
