"""Reports on rows labelled with a ``cluster``. None of them shuffles an entire cluster into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode_outer,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tabsift.functions.cells import parse_numeric_column, to_string_array, trim_cell
from tabsift.operators.clustering.centers import (
    DISTANCES,
    cluster_scatter,
    cluster_totals,
    compute_mean_coordinates,
    sum_of_squares,
)
from tabsift.operators.clustering.kmeans import DEFAULT_SEED, load_centers
from tabsift.operators.lookup import SizedTable, shuffle_left_join
from tabsift.operators.points import GROUP, HOT_SLOTS, NUMBERS, WEIGHT, FeatureSpace
from tabsift.operators.ranking import top_n_per_group
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint


def cluster_costs(labelled_df: DataFrame, clusters: Sequence[int]) -> DataFrame:
    """Return ``n_rows``, ``wssse`` and the overall ``total_wssse`` for each of ``clusters``, including empty ones."""
    schema = "cluster bigint, n_rows bigint, wssse double"
    zeros_df = create_local_dataframe(
        labelled_df.sparkSession, [(cluster, 0, 0.0) for cluster in clusters], schema
    )
    padded_df = zeros_df.union(labelled_df.select("cluster", lit(1), "sq_distance"))
    costs_df = padded_df.groupBy("cluster").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("wssse").alias("wssse")
    )
    return costs_df.withColumn("total_wssse", _sum_over_clusters("wssse"))


def cluster_profiles(
    labelled_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Profile each cluster in one scan: ``n_rows``, numeric means (``avg_<name>``) and categorical modes (``top_<name>``).

    The mode is the most frequent trimmed value; ties are broken by lowest code point.
    """
    total_cols = [f"total_{i}" for i in range(len(numeric))]
    numeric_exprs = [
        parse_numeric_column(labelled_df, name).alias(total)
        for name, total in zip(numeric, total_cols)
    ]
    features_df = labelled_df.select(
        "cluster",
        *numeric_exprs,
        to_string_array(categorical).cast("array<string>").alias("cells"),
    )
    cells_df = features_df.select(
        "cluster", *total_cols, posexplode_outer("cells").alias("col_index", "cell")
    )
    sum_exprs = [F.sum(total).alias(total) for total in total_cols]
    level_stats_df = cells_df.groupBy(
        "cluster", "col_index", trim_cell(col("cell")).alias("level")
    ).agg(count("*").alias("n_rows"), *sum_exprs)
    column_stats_df = level_stats_df.groupBy("cluster", "col_index").agg(
        min_by("level", struct(-col("n_rows"), "level")).alias("level"),
        F.sum("n_rows").alias("n_rows"),
        *sum_exprs,
    )
    avg_exprs = [
        F.max(col(total) / col("n_rows")).alias(f"avg_{name}")
        for name, total in zip(numeric, total_cols)
    ]
    mode_exprs = [
        F.max(when(col("col_index") == i, col("level"))).alias(f"top_{name}")
        for i, name in enumerate(categorical)
    ]
    return column_stats_df.groupBy("cluster").agg(
        F.max("n_rows").alias("n_rows"), *avg_exprs, *mode_exprs
    )


def cluster_outliers(labelled_df: DataFrame, id_column: str, n: int = 20) -> DataFrame:
    """Return the ``n`` rows farthest from each center, ranked in ``place``. Near-ties are broken by lowest id."""
    distances_df = labelled_df.select("cluster", id_column, "sq_distance")
    ranked_df = top_n_per_group(
        distances_df,
        ["cluster"],
        [F.round("sq_distance", 9).desc(), id_column],
        n,
        "place",
    )
    return ranked_df.select("cluster", "place", id_column, "sq_distance")


def silhouette(
    labelled_df: DataFrame, space: FeatureSpace, clusters: Sequence[int]
) -> DataFrame:
    """Return ``n_rows``, the mean ``silhouette`` and the ``overall_silhouette`` for each non-empty cluster.

    The silhouette is exact and uses squared distances. A row's mean squared distance to a cluster is
    its squared distance to the cluster's mean plus the cluster's variance, so no pairwise distances are needed.
    """
    k = len(clusters)
    cluster_ids = lit(list(clusters)).cast("array<bigint>")
    cluster_index = (
        array_position(cluster_ids, col("cluster").cast("bigint")) - 1
    ).cast("int")
    points_df = labelled_df.select(
        GROUP, NUMBERS, HOT_SLOTS, WEIGHT, cluster_index.alias("cluster")
    )
    totals_df = checkpoint(cluster_totals(points_df, space, sum_of_squares()))
    cluster_stats = {
        row.cluster: (row.size, row.scatter / row.size)
        for row in cluster_scatter(totals_df).collect()
    }
    sizes, variances = (
        lit(list(values))
        for values in zip(*[cluster_stats.get(i, (0.0, 0.0)) for i in range(k)])
    )

    means = load_centers(compute_mean_coordinates(totals_df, space, k), space, k)
    mean_distances = zip_with(
        DISTANCES, variances, lambda sq_distance, variance: sq_distance + variance
    )
    distances_df = means.with_distances(points_df).select(
        "cluster", mean_distances.alias("to")
    )
    size = get(sizes, "cluster")
    intra_distance = try_divide(get("to", "cluster") * size, size - 1)
    inter_distances = F.filter(
        "to", lambda _, i: (i != col("cluster")) & (get(sizes, i) > 0)
    )
    terms_df = distances_df.select(
        "cluster", intra_distance.alias("own"), array_min(inter_distances).alias("next")
    )
    score = coalesce(
        try_divide(col("next") - col("own"), greatest("own", "next")), lit(0.0)
    )
    scores_df = terms_df.groupBy("cluster").agg(
        count("*").alias("n_rows"), F.sum(score).alias("total")
    )
    return scores_df.select(
        get(cluster_ids, "cluster").alias("cluster"),
        "n_rows",
        (col("total") / col("n_rows")).alias("silhouette"),
        (_sum_over_clusters("total") / _sum_over_clusters("n_rows")).alias(
            "overall_silhouette"
        ),
    )


def plot_grid(plot_df: DataFrame) -> DataFrame:
    """Bin ``plot_x`` and ``plot_y`` into unit cells; return each non-empty cell's row count, cluster count and top cluster."""
    cell_keys = [
        _floor_as_double(col("plot_x")).alias("x_cell"),
        _floor_as_double(col("plot_y")).alias("y_cell"),
    ]
    return (
        plot_df.groupBy(*cell_keys, "cluster")
        .count()
        .groupBy("x_cell", "y_cell")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").cast("int").alias("n_clusters"),
            min_by("cluster", struct(-col("count"), "cluster")).alias("top_cluster"),
            F.max("count").alias("top_count"),
        )
    )


def sample_per_cluster(
    labelled_df: DataFrame, id_column: str, n: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample up to ``n`` rows per cluster; ``weight`` is the number of rows each sampled row represents.

    Sampling is based on a hash of the id, so it is deterministic across partitionings and task retries.
    """
    sizes = SizedTable.measure(
        labelled_df.groupBy("cluster").agg(count("*").alias("_size"))
    )
    sampled_df = top_n_per_group(
        labelled_df,
        ["cluster"],
        [xxhash64(id_column, lit(seed)), id_column],
        n,
        "_place",
    )
    weight = col("_size") / least("_size", lit(n))
    return (
        sizes.join_to(sampled_df, ["cluster"])
        .withColumn("weight", weight)
        .drop("_place", "_size")
    )


def aggregate_facts_by_cluster(
    facts_df: DataFrame, labelled_df: DataFrame, key: str, category: str, amount: str
) -> DataFrame:
    """Return ``n_facts``, distinct ``n_keys`` and the ``total`` amount per cluster and trimmed ``category``.

    Facts are pre-aggregated per key to avoid join skew: even a key with a third of all facts reaches
    the join as a few rows. Facts whose key has no label get a null cluster.
    """
    per_key_df = facts_df.groupBy(key, trim_cell(col(category)).alias(category)).agg(
        count("*").alias("n_facts"), F.sum(amount).alias("total")
    )
    return (
        shuffle_left_join(per_key_df, labelled_df.select(key, "cluster"), key)
        .groupBy("cluster", category)
        .agg(
            F.sum("n_facts").alias("n_facts"),
            count(key).alias("n_keys"),
            coalesce(F.sum("total"), lit(0)).alias("total"),
        )
    )


def cluster_migration(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Count the keys in ``after_df`` per (``from_cluster``, ``to_cluster``) transition. Missing labels are null."""
    previous_labels_df = before_df.select(key, col("cluster").alias("from_cluster"))
    transitions_df = shuffle_left_join(
        after_df.select(key, col("cluster").alias("to_cluster")),
        previous_labels_df,
        key,
    )
    return transitions_df.groupBy("from_cluster", "to_cluster").agg(
        count("*").alias("n_rows")
    )


def _sum_over_clusters(col_name: str) -> Column:
    """Sum a column over an unpartitioned window. Intended for tables with one row per cluster."""
    return F.sum(col_name).over(Window.partitionBy())


def _floor_as_double(value: Column) -> Column:
    """Return the floor as a double, since the built-in ``floor`` overflows beyond 64-bit integers."""
    rounded = rint(value)
    return when(rounded > value, rounded - 1).otherwise(rounded)
