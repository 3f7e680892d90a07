"""K-means model evaluation: centers and costs, choice of k, and sensitivity to initialization."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
)

from tabsift.operators.clustering.centers import Centers
from tabsift.operators.clustering.kmeans import (
    DEFAULT_K,
    DEFAULT_MAX_ITER,
    DEFAULT_SEED,
    KMeansModel,
    fit_kmeans,
    fit_kmeans_models,
    refine_centers,
)
from tabsift.operators.clustering.seeding import FitConfig
from tabsift.operators.encoding import EncodedTable, Encoding
from tabsift.operators.lookup import SizedTable
from tabsift.operators.points import Points
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint


def describe_centers(coordinates_df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return one row per center and slot, including zeros: ``cluster``, ``slot``, ``feature`` and ``center_value``."""
    clusters = [
        row.cluster for row in coordinates_df.select("cluster").distinct().collect()
    ]
    grid_df = encoding.slots().withColumn(
        "cluster", explode(lit(clusters).cast("array<int>"))
    )
    joined_df = grid_df.join(coordinates_df, ["cluster", "dim"], "left")
    return joined_df.select(
        "cluster", "slot", "feature", coalesce("value", lit(0.0)).alias("center_value")
    )


def describe_model(model: KMeansModel, encoding: Encoding) -> DataFrame:
    """Return one row per ``cluster``: its scaled numeric coordinates by column name, ``n_rows`` and ``wssse``."""
    numeric_df = model.centers.coordinates().where(col("dim") < len(encoding.numeric))
    values_by_dim = map_from_entries(collect_list(struct("dim", "value")))
    values_df = numeric_df.groupBy("cluster").agg(values_by_dim.alias("values"))
    feature_cols = [
        col("values")[dim].alias(spec.name) for dim, spec in enumerate(encoding.numeric)
    ]
    return (
        model.clusters()
        .join(values_df, "cluster", "left")
        .select("cluster", *feature_cols, "n_rows", "wssse")
    )


def compare_cluster_counts(
    table: EncodedTable,
    k_values: Sequence[int],
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `describe_model` and ``total_wssse`` for each ``k`` in ``k_values``. All fits share their data passes."""
    models = fit_kmeans_models(table, [FitConfig(k, seed) for k in k_values], max_iter)
    summary_dfs = [
        describe_model(model, table.encoding).select(
            lit(k).alias("k"), "*", lit(model.wssse).alias("total_wssse")
        )
        for k, model in zip(k_values, models)
    ]
    return reduce(DataFrame.union, summary_dfs)


def cost_trace(
    points: Points, initial_centers: Centers, max_iter: int = DEFAULT_MAX_ITER
) -> DataFrame:
    """Return ``wssse`` and ``n_moved`` for each ``iteration`` from 0 to ``max_iter``, padded after convergence."""
    history = list(
        refine_centers(points, initial_centers, max_iter, count_moves=True).history
    )
    final_cost, _ = history[-1]
    history += [(final_cost, 0)] * (max_iter + 1 - len(history))
    rows = [(iteration, *metrics) for iteration, metrics in enumerate(history)]
    return create_local_dataframe(
        points.rows.sparkSession, rows, "iteration int, wssse double, n_moved bigint"
    )


def label_stability(
    table: EncodedTable,
    keep: Sequence[str],
    n_runs: int = 3,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's cluster in independent runs, and its ``stability``. ``run1`` has the lowest WSSSE.

    Stability is the fraction of the row's ``run1`` cluster that shares its label in every other run.
    """
    models = fit_kmeans_models(
        table, [FitConfig(k, seed + run, attempts=1) for run in range(n_runs)], max_iter
    )
    run_cols = [f"run{i + 1}" for i in range(n_runs)]
    labelled_df = table.rows
    for run_col, model in zip(
        run_cols, sorted(models, key=lambda model: model.last_step.wssse_at_means)
    ):
        labelled_df = model.centers.assign(labelled_df).withColumnRenamed(
            "cluster", run_col
        )
    labels_df = checkpoint(labelled_df.select(*keep, *run_cols))
    stability = col("count") / F.sum("count").over(Window.partitionBy(run_cols[0]))
    stability_df = (
        labels_df.groupBy(*run_cols)
        .count()
        .select(*run_cols, stability.alias("stability"))
    )
    return (
        SizedTable.measure(stability_df)
        .join_to(labels_df, run_cols)
        .select(*keep, *run_cols, "stability")
    )


def fit_on_sample(
    table: EncodedTable,
    fraction: float = 0.1,
    min_rows: int = 1000,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
) -> KMeansModel:
    """Fit k-means on a random ``fraction`` of the rows, increased if needed to sample about ``min_rows``."""
    sample_fraction = min(1.0, max(fraction, min_rows / max(table.encoding.n_rows, 1)))
    return fit_kmeans(table.sample(sample_fraction, seed + 1), k, max_iter, seed)
