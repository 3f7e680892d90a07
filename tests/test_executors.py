"""Tests that jobs need only numpy and pyarrow on executors and can recover from executor loss."""

import subprocess
import sys

from pyspark import cloudpickle

from tabsift.functions import bitmaps, seeds, vectors
from tabsift.operators.clustering.broadcast_centers import BlockScanner
from tabsift.queries import fitting, itemsets, profiles
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all cached blocks and unregister shuffle outputs, as Spark does when it loses the executor holding them."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_task_code_unpickles_without_importing_package(tmp_path):
    payload = cloudpickle.dumps(
        [
            seeds.choose_initial_centers,
            vectors.ClusterAccumulator,
            bitmaps.count_candidates,
        ]
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tabsift' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_kmeans_fit_recovers_from_executor_loss_before_every_pass(
    spark, data_dirs, monkeypatch
):
    expected = fitting.kmeans_fit(spark, data_dirs["small"]).collect()
    original_steps = BlockScanner.steps

    def steps_after_executor_loss(scanner, pairs):
        simulate_executor_loss(spark)
        return original_steps(scanner, pairs)

    monkeypatch.setattr(BlockScanner, "steps", steps_after_executor_loss)
    assert_same_rows(fitting.kmeans_fit(spark, data_dirs["small"]), expected)


def test_checkpointed_results_survive_executor_loss(spark, data_dirs, nothing_is_small):
    result_dfs = [
        query(spark, data_dirs["small"])
        for query in (itemsets.frequent_itemsets, profiles.category_dictionary)
    ]
    expected_results = [df.collect() for df in result_dfs]
    simulate_executor_loss(spark)
    for df, expected in zip(result_dfs, expected_results):
        assert_same_rows(df, expected)
