"""Tests for size-aware lookup joins and ranking, including under key skew."""

import math
import random

import pytest
from pyspark.sql.functions import col, count_if, desc, spark_partition_id

from tabsift.operators.lookup import SizedTable
from tabsift.operators.ranking import (
    exact_quantiles,
    max_row_per_key,
    with_row_number,
    top_n_per_group,
)
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint, estimate_size_bytes
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    override_conf,
)


@pytest.mark.parametrize(
    ("how", "unmatched"), [("inner", []), ("left", [("z", 4, None)])]
)
def test_lookup_join_is_null_safe(spark, either_size, how, unmatched):
    lookup = SizedTable.measure(
        create_local_dataframe(
            spark, [("a", 10), (None, 20), ("", 30)], "key string, found int"
        )
    )
    facts_df = create_local_dataframe(
        spark, [("a", 1)] * 900 + [(None, 2), ("", 3), ("z", 4)], "key string, n int"
    )
    joined_df = lookup.join_to(facts_df, ["key"], how)
    assert_same_rows(
        joined_df, [("a", 1, 10)] * 900 + [(None, 2, 20), ("", 3, 30), *unmatched]
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (not lookup.is_small)


def test_large_lookup_spreads_duplicate_hot_key_rows_across_partitions(
    spark, nothing_is_small
):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS id"
    )
    lookup = SizedTable.measure(spark.range(60_000).withColumn("twice", col("id") * 2))
    with override_conf(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = lookup.join_to(facts_df, ["id"])
        hot_key_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count_if(col("twice") == 0).alias("n"))
            .collect()
        )
    assert sum(row.n for row in hot_key_counts) == 30_000
    assert max(row.n for row in hot_key_counts) <= 15_000


def test_row_numbers_are_consecutive_across_range_partitions(spark, either_size):
    hot_key_levels = [f"{i:04d}" for i in range(900)]
    groups = {
        "hot": hot_key_levels,
        None: ["", "a"],
        "wide": ["Z", "a", "\uff5e", "\U0001f600"],
    }
    expected = [
        (group, level, row_number)
        for group, levels in groups.items()
        for row_number, level in enumerate(levels)
    ]
    shuffled_rows = random.Random(1).sample(
        [row[:2] for row in expected], len(expected)
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        table = SizedTable.measure(
            create_local_dataframe(spark, shuffled_rows, "g string, level string")
        )
        assert_same_rows(with_row_number(table, ["g"], ["level"], "place"), expected)


def test_exact_quantiles_with_many_ties(spark):
    rng = random.Random(2)
    groups = {
        0: [rng.random() for _ in range(1001)],
        1: [5.0] * 400 + [float(n) for n in range(200)],
        2: [3.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_dataframe(spark, rows, "g int, value double")
    expected = [
        (group, quartile, sorted(values)[math.ceil(quartile * len(values) / 4) - 1])
        for group, values in groups.items()
        for quartile in (1, 2, 3)
    ]
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert collect_sorted_rows(exact_quantiles(df, "g", 4)) == expected


@pytest.mark.parametrize(
    ("n", "early_cuts"),
    [(3, ["SPARK_PARTITION_ID", "Partial"]), (1200, ["SPARK_PARTITION_ID"])],
)
def test_top_n_applies_per_partition_limit_before_final_ranking(spark, n, early_cuts):
    top_df = top_n_per_group(
        spark.range(5000).withColumn("g", col("id") % 2),
        ["g"],
        [desc("id")],
        n,
        "place",
    )
    assert all(
        plan_fragment in get_physical_plan(top_df) for plan_fragment in early_cuts
    )
    assert collect_sorted_rows(top_df) == [
        (value, value % 2, (4999 - value) // 2 + 1)
        for value in range(5000 - 2 * n, 5000)
    ]


def test_max_row_per_key_treats_null_as_lowest(spark):
    df = create_local_dataframe(
        spark,
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, None)],
        "k int, at int, id int",
    )
    assert collect_sorted_rows(max_row_per_key(df, ["k"], ["at", "id"])) == [
        (1, 5, 2),
        (2, None, None),
    ]


def test_size_estimates_stay_bounded_across_checkpoints(spark):
    df = spark.range(3)
    for _ in range(5):
        df = checkpoint(df.join(df, "id").join(df, "id"))
        assert estimate_size_bytes(df) < 2**63
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


def test_stream_static_join_with_large_lookup_is_salted(
    spark, nothing_is_small, tmp_path
):
    spark.range(40).selectExpr("id % 2 AS key").write.parquet(str(tmp_path / "in"))
    lookup = SizedTable.measure(
        create_local_dataframe(
            spark, [(0, "even"), (1, "odd")], "key bigint, name string"
        )
    )
    joined_df = lookup.join_to(
        spark.readStream.schema("key bigint").parquet(str(tmp_path / "in")), ["key"]
    )
    writer = joined_df.withColumn("task", spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    with override_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        writer.start(
            str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    result_df = spark.read.parquet(str(tmp_path / "out")).where("name = 'even'")
    assert result_df.count() == 20 and result_df.select("task").distinct().count() > 1
