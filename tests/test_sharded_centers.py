"""Tests for k-means with centers that have too many categorical levels to broadcast."""

import pytest

from tabsift.operators.clustering import sharded_centers
from tabsift.operators.clustering.kmeans import refine_centers
from tabsift.operators.clustering.prototypes import Prototypes
from tabsift.operators.encoding import encode_table
from tabsift.operators.points import NUMBERS
from tabsift.plans.cluster_job import cluster_per_group
from tabsift.session import BROADCAST_LIMIT_KEY
from tabsift.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    capture_plans,
    collect_sorted_rows,
    override_conf,
)

# Large enough to broadcast the initial centers of a few groups, but not centers with thousands of levels.
TIGHT_LIMIT = "40000"


def test_high_cardinality_groups_yield_same_clusters_without_per_iteration_row_join(
    spark, monkeypatch
):
    monkeypatch.setattr(sharded_centers, "_TASK_VALUES", 4000)
    df = spark.range(0, 6000, 1, 3).selectExpr(
        "id",
        "if(id < 3, NULL, id % 2) AS node",
        "hash(id, 1) AS x",
        "if(id % 2 = 0, concat('v', id % 5000), string(hash(id, 2))) AS code",
        "concat('c', hash(id) % 3) AS c",
        "named_struct('at', timestamp_seconds(id), 'sums', array(id / 4BD, NULL)) AS `carried.along`",
    )
    expected = collect_sorted_rows(
        cluster_per_group(df, "node", ["x", "code", "c"], max_iter=4)
    )
    small_batch_conf = override_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "150"
    )
    with override_conf(
        spark, BROADCAST_LIMIT_KEY, TIGHT_LIMIT
    ), small_batch_conf, capture_plans() as plans:
        clustered_df = cluster_per_group(df, "node", ["x", "code", "c"], max_iter=4)
    assert collect_sorted_rows(clustered_df) == expected
    assert (
        sum(
            "SortMergeJoin" in plan and f"{NUMBERS}#" in plan
            for plan in [*plans, get_physical_plan(clustered_df)]
        )
        == 1
    )


def test_sharded_centers_match_broadcast_centers_including_empty_clusters(spark):
    table = encode_table(
        spark.range(0, 3000, 1, 3).selectExpr(
            "id * id AS x", "concat('v', id % 1100) AS code"
        )
    )
    initial_centers = [(0, 0, "v0"), (1, 900, "v1"), (2, 10**9, "v2")]
    prototypes = Prototypes.encode(
        create_local_dataframe(spark, initial_centers, "id int, x bigint, code string"),
        "id",
        table.encoding,
    )
    expected = refine_centers(table, prototypes.centers(), max_iter=3, count_moves=True)
    with override_conf(spark, BROADCAST_LIMIT_KEY, TIGHT_LIMIT):
        intermediate_model = refine_centers(table, prototypes.centers(), max_iter=1)
        model = refine_centers(
            table, intermediate_model.centers, max_iter=2, count_moves=True
        )
    assert isinstance(model.centers, sharded_centers.ShardedCenters)
    assert list(model.history[1:]) == [
        pytest.approx(step) for step in expected.history[2:]
    ]
    assert_same_rows(
        model.centers.coordinates(), collect_sorted_rows(expected.centers.coordinates())
    )
    assert_same_rows(model.clusters(), collect_sorted_rows(expected.clusters()))
    actual_df, expected_df = (
        fitted.centers.assign(table.rows).select("x", "cluster")
        for fitted in (model, expected)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
