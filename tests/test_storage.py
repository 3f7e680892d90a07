"""Tests for the shared workspace directory and versioned tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tabsift.sources.stored_tables import MergeOnReadTable
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    new_workspace_path,
    get_workspace_dir,
)
from tests.support import collect_sorted_rows, override_conf


def test_checkpoints_and_results_use_configured_checkpoint_dir(spark, tmp_path):
    with override_conf(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        with override_conf(spark, CHECKPOINT_DIR_KEY, str(tmp_path)):
            assert checkpoint(spark.range(3)).count() == 3
            assert new_workspace_path(spark, "result").startswith(f"file:{tmp_path}/")
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_non_local_master_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_workspace_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_merge_on_read_table_skips_versions_before_latest_snapshot(spark, tmp_path):
    schema = "key string, n bigint"
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        3,
    )
    assert collect_sorted_rows(table.read()) == []
    for version in (0, 1, 2, 3, 3, 4):
        table.upsert(
            create_local_dataframe(spark, [("a", 1), ("a", 1)], schema), version
        )
    (tmp_path / "version-000000000005" / "_temporary").mkdir(parents=True)
    assert collect_sorted_rows(table.read()) == [("a", 10)]
    assert collect_sorted_rows(table.read(2)) == [("a", 6)]
    assert {uri.split("/")[-2][-1] for uri in table.read().inputFiles()} == {"3", "4"}
