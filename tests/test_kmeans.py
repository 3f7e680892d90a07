"""Tests for k-means and k-modes on small tables with known results."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, when

from tabsift.operators.clustering.broadcast_centers import BroadcastCenters
from tabsift.operators.clustering.kmeans import fit_kmeans, refine_centers
from tabsift.operators.clustering.kmodes import fit_kmodes
from tabsift.operators.clustering.prototypes import Prototypes
from tabsift.operators.clustering.selection import describe_centers
from tabsift.operators.encoding import encode_table
from tabsift.operators.group_encoding import encode_per_group
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NUMBERS,
    WEIGHT,
    Points,
    FeatureSpace,
)
from tabsift.plans.cluster_job import cluster_per_group, cluster_table
from tabsift.plans.nodes import merge_node_clusters
from tabsift.queries.inputs import load_complete_panels
from tabsift.sources.tables import create_local_dataframe
from tests import brute_force as plain
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

PLANS = [
    (20, "basic", 100),
    (22, " basic ", 120),
    (24, "basic", 110),
    (56, "gold", 880),
    (58, "gold", 900),
    (60, "gold", 890),
]
PLANS_SCHEMA = "age int, plan string, charge int"


def test_finds_two_well_separated_clusters(spark, either_size):
    result = cluster_table(create_local_dataframe(spark, PLANS, PLANS_SCHEMA), k=2)
    assert collect_sorted_rows(result.rows) == [
        (*row, row[0], row[2], int(row[1] == "gold")) for row in PLANS
    ]
    assert [row[-1] for row in collect_sorted_rows(result.centers())] == pytest.approx(
        [0.05, 1, 0, 0.0125, 0.95, 0, 1, 0.9875]
    )
    assert (result.model.wssse, result.model.last_step.wssse_at_means) == pytest.approx(
        (0.010625, 0.010625)
    )


def test_cluster_assignment_uses_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        cluster_table(
            create_local_dataframe(spark, PLANS, PLANS_SCHEMA)
            .repartition(2)
            .checkpoint(),
            k=2,
        ).rows
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("seed", [42, 43, 44])
def test_initial_centers_are_sampled_from_all_rows(spark, seed):
    df = spark.range(0, 400_000, 1, 4).selectExpr(
        "if(id % 40000 = 7, 1000, rand(1)) AS x",
        "if(id % 40000 = 9, 1000, rand(2)) AS y",
    )
    model = fit_kmeans(encode_table(df), max_iter=3, seed=seed)
    assert model.wssse < 0.04
    assert collect_sorted_rows(model.clusters().select("n_rows"))[:2] == [(10,), (10,)]


def test_fit_respects_max_iter_and_tolerance(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr("rand(1) AS x", "rand(2) AS y")
    one_iter_model, multi_iter_model = (
        cluster_table(df, max_iter=max_iter).model for max_iter in (1, 20)
    )
    high_tol_model = cluster_table(df, tolerance=0.02).model
    assert (
        one_iter_model.wssse > multi_iter_model.wssse
        and high_tol_model.wssse > multi_iter_model.wssse
    )
    assert (
        len(one_iter_model.history) <= 3
        and len(high_tol_model.history) < len(multi_iter_model.history) <= 22
    )


def test_broadcast_and_distributed_models_assign_same_labels(sessions):
    def collect_labels(session, n_partitions):
        df = session.range(0, 24_000, 1, n_partitions).selectExpr(
            "id",
            "id % 2 AS node",
            "hash(id, 1) AS x",
            "hash(id, 2) % 50 AS y",
            "concat('c', hash(id) % 4) AS c",
        )
        return collect_sorted_rows(
            cluster_per_group(df, "node", ["x", "y", "c"], max_iter=4).select(
                "id", "cluster"
            )
        )

    assert collect_labels(sessions["broadcast"], 3) == collect_labels(
        sessions["distributed"], 5
    )


def test_high_cardinality_group_does_not_inflate_centers_of_other_groups(spark):
    df = spark.range(6000).selectExpr(
        "if(id < 3000, -1, id % 500) AS node", "concat('v', id) AS code"
    )
    points = encode_per_group(df, ["code"], ["node"])
    centers = fit_kmeans(points, max_iter=2).centers
    assert (
        isinstance(centers, BroadcastCenters)
        and len(centers.array.values) <= 6000 + 5 * 501
    )
    assert (
        centers.assign(points.rows).select("node", "cluster").distinct().count()
        == 5 * 501
    )


def test_python_memory_is_bounded_for_large_high_cardinality_partition(
    spark, monkeypatch
):
    n_rows, n_slots = 1_500_000, 200_000
    df = spark.range(0, n_rows, 1, 1).selectExpr(
        f"0L AS {GROUP}",
        f"array(rand(1)) AS {NUMBERS}",
        f"array(id % {n_slots}) AS {HOT_SLOTS}",
        f"1D AS {WEIGHT}",
    )
    original_map_in_arrow = type(df).mapInArrow

    def map_with_memory_limit(input_df, func, schema):
        def run_with_memory_check(batches):
            tracemalloc.start()
            yield from func(batches)
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak_bytes > 32 << 20:
                raise MemoryError(f"A task took {peak_bytes >> 20} MiB")

        return original_map_in_arrow(input_df, run_with_memory_check, schema)

    monkeypatch.setattr(type(df), "mapInArrow", map_with_memory_limit)
    model = fit_kmeans(Points(df, FeatureSpace(1, (range(n_slots),))), k=2, max_iter=1)
    assert sum(row.n_rows for row in model.clusters().collect()) == n_rows
    assert model.centers.array.dense(range(1, n_slots + 1)).sum(
        axis=2
    ) == pytest.approx(np.ones((1, 2)))


def test_handles_fewer_distinct_rows_than_clusters(spark):
    result = cluster_table(
        create_local_dataframe(
            spark, [(0.1, "a"), (0.7, "b"), (0.3, "b")] * 50, "x double, c string"
        )
    )
    assert collect_sorted_rows(result.model.clusters().select("cluster", "n_rows")) == [
        (0, 50),
        (1, 50),
        (2, 50),
    ]
    assert result.model.wssse == pytest.approx(0)


def test_rare_rows_among_many_duplicates_get_their_own_clusters(spark, either_size):
    df = spark.range(200_000).select(
        when(col("id") < 3, col("id")).otherwise(0).alias("x")
    )
    model = fit_kmeans(encode_table(df), k=3)
    assert collect_sorted_rows(model.clusters().select("cluster", "n_rows")) == [
        (0, 199_998),
        (1, 1),
        (2, 1),
    ]


def test_fit_is_deterministic_and_cost_is_comparable_to_spark_ml(spark, data_dirs):
    panels = load_complete_panels(spark, data_dirs["medium"])
    spark_ml_model = KMeans(k=5, maxIter=20, seed=1).fit(
        panels.rows.select(array_to_vector(NUMBERS).alias("features"))
    )
    costs = [fit_kmeans(panels).wssse for _ in range(2)]
    assert costs[0] == pytest.approx(costs[1])
    assert costs[0] <= 1.01 * spark_ml_model.summary.trainingCost


def test_refine_centers_matches_lloyd_and_preserves_empty_cluster_center(
    spark, either_size
):
    rows = [(0, "a"), (1, "a"), (2, "b"), (6, "b"), (7, "a"), (10, "b"), (10, "c")]
    initial_centers = [(0, "a"), (1, "a"), (99, "unseen")]
    table = encode_table(create_local_dataframe(spark, rows, "x int, c string"))
    prototypes_df = create_local_dataframe(
        spark,
        [(i, *center) for i, center in enumerate(initial_centers)],
        "id int, x int, c string",
    )
    model = refine_centers(
        table,
        Prototypes.encode(prototypes_df, "id", table.encoding).centers(),
        max_iter=2,
    )

    vectors = plain.encode(rows, [0, 1])
    centers = plain.encode(initial_centers, [0, 1], learned_from=rows)
    for _ in range(2):
        centers[:2] = plain.cluster_means(
            vectors, plain.squared_distances(vectors, centers).argmin(axis=1)
        )
    center_rows = collect_sorted_rows(
        describe_centers(model.centers.coordinates(), table.encoding)
    )
    assert np.allclose([row[-1] for row in center_rows], centers.ravel())
    assert model.wssse == pytest.approx(
        plain.squared_distances(vectors, centers).min(axis=1).sum()
    )


def test_nodes_are_clustered_independently(spark, either_size):
    rows = [
        ("n", "1"),
        ("n", "2"),
        ("n", "100"),
        (None, "x"),
        (None, "y"),
        ("alone", "5"),
    ]
    clustered_df = cluster_per_group(
        create_local_dataframe(spark, rows, "node string, x string"), "node", ["x"], k=2
    )
    actual = {
        (row.node, row.x): (row.n_slots, row.cluster) for row in clustered_df.collect()
    }
    assert [actual[row] for row in rows[:3] + rows[5:]] == [
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 0),
    ]
    assert sorted(actual[row] for row in rows[3:5]) == [(2, 0), (2, 1)]


def test_global_centers_weight_persisted_node_centers_by_cluster_size(spark, tmp_path):
    rows = [*[("a", 0)] * 3, ("a", 100), ("b", 20), ("b", 80)]
    table = encode_table(
        create_local_dataframe(spark, rows, "node string, x int"), ["x"]
    )
    merged_df = merge_node_clusters(table, "node", str(tmp_path), k=2)
    assert collect_sorted_rows(merged_df.select("x", "global_cluster").distinct()) == [
        (0, 0),
        (20, 0),
        (80, 1),
        (100, 1),
    ]
    node_centers_df = spark.read.parquet(str(tmp_path / "node_centers")).select(
        "node", "cluster", "n_rows", "value"
    )
    assert collect_sorted_rows(node_centers_df) == [
        ("a", 0, 3, 0.0),
        ("a", 1, 1, 1.0),
        ("b", 0, 1, 0.2),
        ("b", 1, 1, 0.8),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "global_centers")),
        [(0, 0, "x", 0.05), (1, 0, "x", 0.9)],
    )


def test_node_merge_handles_high_cardinality_columns(spark, tmp_path):
    df = spark.range(110_000).selectExpr(
        "id % 3 AS node", "concat('v', id) AS code", "id % 2 AS x", "id % 2 AS y"
    )
    table = encode_table(df, ["code", "x", "y"])
    merged_df = merge_node_clusters(table, "node", str(tmp_path), k=2)
    assert table.encoding.width > 100_000
    assert collect_sorted_rows(
        merged_df.groupBy("x", "global_cluster").count().drop("x")
    ) == [(0, 55_000), (1, 55_000)]


@pytest.mark.parametrize("n_prototypes", [3, 12_000])
def test_prototypes_label_complete_rows_and_break_ties_by_lowest_id(
    spark, n_prototypes
):
    encoding = encode_table(
        create_local_dataframe(spark, [("0",), ("8",)], "x string")
    ).encoding
    prototypes = Prototypes.encode(
        spark.range(n_prototypes).selectExpr("id + 10 AS id", "2 * id AS x"),
        "id",
        encoding,
    )
    labelled_df = prototypes.label(
        create_local_dataframe(spark, [("1",), ("4",), ("n/a",)], "x string")
    )
    expected = [("1", 10, 1 / 64), ("4", 12, 0), ("n/a", None, None)]
    assert (
        collect_sorted_rows(labelled_df.select("x", "cluster", "sq_distance"))
        == expected
    )


def test_kmodes_clusters_rare_rows_and_returns_modes(spark):
    rows = [("a", " x")] * 500 + [("b", None), ("b", "")]
    result = fit_kmodes(create_local_dataframe(spark, rows, "p string, q string"), k=3)
    clusters = dict(result.rows.select("p", "cluster").distinct().collect())
    assert {row.mismatches for row in result.rows.collect()} == {0}
    expected_modes = [
        (clusters["a"], "p", "a"),
        (clusters["a"], "q", "x"),
        (clusters["b"], "p", "b"),
        (clusters["b"], "q", ""),
    ]
    assert collect_sorted_rows(result.modes) == sorted(expected_modes)


@pytest.mark.parametrize(
    ("schema", "settings", "message"),
    [
        ("x int", {"k": 1}, "at least 2"),
        ("x int", {"max_iter": 0}, "at least 1"),
        ("Cluster int", {}, "already has"),
    ],
)
def test_rejects_invalid_settings_and_column_name_collisions(
    spark, schema, settings, message
):
    with pytest.raises(ValueError, match=message):
        cluster_table(create_local_dataframe(spark, [(1,)], schema), **settings)
