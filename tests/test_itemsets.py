"""Tests for itemset mining against a brute-force reference."""

import math
import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tabsift.operators.mining.baskets import Baskets, build_joined_baskets, list_baskets
from tabsift.operators.mining.comparisons import itemset_trend
from tabsift.operators.mining.containment import ItemsetList
from tabsift.operators.mining.frequent import (
    approx_frequent_itemsets,
    frequent_itemsets,
)
from tabsift.operators.mining.top_k import top_k_itemsets
from tabsift.plans.mine_job import mine_table
from tabsift.sources.tables import create_local_dataframe
from tests.brute_force import count_frequent_itemsets
from tests.support import capture_plans, collect_sorted_rows, collect_shuffle_stats


def generate_baskets(seed, n_baskets, n_items, max_length):
    rng = random.Random(seed)
    items = [f"i{i}" for i in range(n_items)]
    return [
        sorted(rng.sample(items, rng.randint(0, max_length))) for _ in range(n_baskets)
    ]


def create_baskets_df(spark, baskets):
    return list_baskets(
        create_local_dataframe(
            spark, [(basket,) for basket in baskets], "entries array<string>"
        ),
        "entries",
    )


def collect_itemset_counts(itemsets_df):
    return {tuple(row["items"]): row.frequency for row in itemsets_df.collect()}


@pytest.mark.parametrize("max_items", [6, None], ids=["subsets", "bitmaps"])
def test_weighted_groups_are_mined_independently(spark, max_items):
    rng = random.Random(3)
    nodes = ["a", "a", "", None]
    weights = [1, 1, 2, 77]
    rows = [
        (rng.choice(nodes), basket, rng.choice(weights))
        for basket in generate_baskets(1, 300, 9, 6)
    ]
    rows.append(("itemless", [], 4))
    baskets = Baskets(
        create_local_dataframe(
            spark, rows, "group string, items array<string>, weight bigint"
        ),
        max_items,
    )
    expected = set()
    for node in {row[0] for row in rows}:
        node_baskets = [
            basket for key, basket, weight in rows if key == node for _ in range(weight)
        ]
        counts = count_frequent_itemsets(
            node_baskets, math.ceil(0.03 * len(node_baskets))
        ) | {(): len(node_baskets)}
        expected |= {
            (node, items, count, len(node_baskets)) for items, count in counts.items()
        }
    actual = frequent_itemsets(
        baskets, 0.03, by=["group"], include_empty=True
    ).collect()
    assert len(actual) == len(expected)
    assert {
        (node, tuple(items), count, n_rows) for node, items, count, n_rows in actual
    } == expected


def test_many_groups_are_mined_without_broadcasting_candidates(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.delattr("tabsift.operators.mining.levelwise._count_by_broadcast")
    groups = {
        node: generate_baskets(node, 300 if node == 0 else 12, 9, 8)
        for node in range(40)
    }
    rows = [(node, basket, 1) for node, baskets in groups.items() for basket in baskets]
    baskets = Baskets(
        create_local_dataframe(
            spark, rows, "node int, items array<string>, weight bigint"
        ),
        None,
    )
    assert collect_sorted_rows(
        frequent_itemsets(baskets, 0.25, by=["node"]).drop("n_rows")
    ) == sorted(
        (node, list(items), count)
        for node, node_baskets in groups.items()
        for items, count in count_frequent_itemsets(
            node_baskets, len(node_baskets) // 4
        ).items()
    )


@pytest.mark.parametrize("min_count", [1, 5])
def test_many_groups_of_short_baskets_are_mined_independently(
    spark, either_size, min_count
):
    groups = {node: generate_baskets(node, 1 + node % 20, 6, 5) for node in range(150)}
    groups |= {
        None: generate_baskets(0, 400, 9, 5),
        -1: [["i1", "i2"]] * 400 + [[]],
        -2: [[]] * 9,
    }
    rows = [(node, basket, 2) for node, baskets in groups.items() for basket in baskets]
    baskets = Baskets(
        create_local_dataframe(
            spark, rows, "node int, items array<string>, weight bigint"
        ),
        5,
    )
    expected = set()
    for node, node_baskets in groups.items():
        n_rows = 2 * len(node_baskets)
        counts = count_frequent_itemsets(
            2 * node_baskets, max(math.ceil(0.05 * n_rows), min_count)
        ) | {(): n_rows}
        expected |= {(node, items, count, n_rows) for items, count in counts.items()}
    actual = frequent_itemsets(
        baskets, 0.05, ["node"], min_count, include_empty=True
    ).collect()
    assert len(actual) == len(expected)
    assert {
        (node, tuple(items), count, n_rows) for node, items, count, n_rows in actual
    } == expected


def test_infrequent_subsets_of_small_groups_are_not_shuffled(spark):
    rows = [
        (node, basket, 1)
        for node in range(200)
        for basket in generate_baskets(node, 20, 8, 5)
    ]
    baskets = Baskets(
        create_local_dataframe(
            spark, rows, "node int, items array<string>, weight bigint"
        ),
        5,
    )
    result_df = frequent_itemsets(baskets, by=["node"], min_count=5)
    assert (
        sum(shuffle.n_rows for shuffle in collect_shuffle_stats(result_df))
        <= len(rows) + result_df.count()
    )


def test_task_count_scales_with_baskets_and_skewed_group_is_split(spark, monkeypatch):
    monkeypatch.setattr("tabsift.operators.mining.frequent._ROWS_PER_TASK", 1000)
    items_expr = "array('a' || id % 7, 'b' || id % 11, 'c' || id % 13) AS items"
    df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS node", items_expr, "1L AS weight"
    )
    first_shuffle = collect_shuffle_stats(
        frequent_itemsets(Baskets(df, 3), by=["node"])
    )[-1]
    assert len(first_shuffle.task_bytes) == 30
    assert max(first_shuffle.task_bytes) < sum(first_shuffle.task_bytes) / 8


def test_joined_baskets_shuffle_fact_table_once_with_salting(spark):
    facts_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS member", "id % 2 AS kind"
    )
    members_df = spark.range(50).selectExpr("nullif(id, 7) AS member", "'all' AS plan")
    with capture_plans() as plans:
        baskets = build_joined_baskets(
            facts_df, ["kind"], members_df, "member", ["plan"]
        )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?(\w+)", plans[-1]
    )
    assert shuffle_keys == ["kind", "member", "_lookup_member"]
    assert "_salt" in plans[-1]
    assert collect_itemset_counts(frequent_itemsets(baskets, 0.9)) == {
        ("plan_all",): 2960
    }


def test_trend_scales_to_many_periods(spark):
    df = spark.range(100_010).selectExpr(
        "id AS tick", "array(if(id % 4 = 0, 'a', 'b')) AS items", "1L AS weight"
    )
    trend_df = itemset_trend(Baskets(df, 1), "tick", 0.5)
    expected = [(["b"], 0, 0, 25_003), (["b"], 1, 1, 75_007)]
    assert (
        collect_sorted_rows(trend_df.groupBy("items", "frequency", "support").count())
        == expected
    )


def test_candidates_above_broadcast_limit_use_grid_partitioning(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("tabsift.operators.mining.levelwise._CELL_BYTES", 10_000)
    baskets = generate_baskets(2, 500, 130, 5) + [[f"i{i}" for i in range(10)]] * 250
    assert collect_itemset_counts(
        frequent_itemsets(create_baskets_df(spark, baskets), 0.002)
    ) == count_frequent_itemsets(baskets, 2)


@pytest.mark.parametrize("max_items", [4, None], ids=["subsets", "bitmaps"])
def test_results_are_unchanged_when_vocabulary_is_too_large_to_inline(
    spark, monkeypatch, max_items
):
    monkeypatch.setattr("tabsift.operators.mining.baskets.MAX_VOCABULARY", 2)
    baskets = generate_baskets(7, 99, 6, 4) + [["i1", "rare"]]
    result_df = frequent_itemsets(
        Baskets(create_baskets_df(spark, baskets).rows, max_items)
    )
    assert collect_itemset_counts(result_df) == count_frequent_itemsets(baskets, 5)


def test_long_basket_does_not_cause_combinatorial_explosion(spark):
    baskets = [[f"i{i}" for i in range(2000)], *[["i1", "i2"]] * 30]
    assert collect_itemset_counts(
        frequent_itemsets(create_baskets_df(spark, baskets))
    ) == {("i1",): 31, ("i2",): 31, ("i1", "i2"): 31}


@pytest.mark.parametrize(
    ("cells", "min_support", "expected"),
    [
        (["a", "", None, " "], 0.5, []),
        (["a"] + ["b"] * 19, 0.05, [("c_a", 1), ("c_b", 19)]),
        (["a"] + ["b"] * 20, 0.05, [("c_b", 20)]),
        (["a"] * 7 + ["b"] * 93, 0.07, [("c_b", 93)]),
    ],
    ids=[
        "blank rows count",
        "threshold is inclusive",
        "threshold is a ceiling",
        "threshold is a double product",
    ],
)
def test_min_support_threshold(spark, cells, min_support, expected):
    assert (
        collect_sorted_rows(
            mine_table(
                create_local_dataframe(spark, zip(cells), "c string"),
                min_support=min_support,
            )
        )
        == expected
    )


@pytest.mark.parametrize("min_support", [0, 1.5])
def test_out_of_range_min_support_is_rejected(spark, min_support):
    with pytest.raises(ValueError, match="min_support"):
        frequent_itemsets(create_baskets_df(spark, []), min_support)


@pytest.mark.parametrize(
    "baskets",
    [
        generate_baskets(4, 400, 12, 7) + [["i1", "i2", "i3", "i4", "i5"]] * 200,
        generate_baskets(5, 900, 900, 3) + [["rare1", "rare2", "rare3"]] * 2,
        [["a", "b"], ["a"], []],
    ],
    ids=["common items", "no common items", "fewer than k"],
)
def test_top_k(spark, baskets):
    counts = count_frequent_itemsets(baskets)
    ranked = sorted(
        (-count, len(items), ";".join(items))
        for items, count in counts.items()
        if len(items) > 1
    )
    expected = [
        (rank, text.split(";"), -count)
        for rank, (count, _, text) in enumerate(ranked[:30], start=1)
    ]
    assert (
        collect_sorted_rows(top_k_itemsets(create_baskets_df(spark, baskets), 30))
        == expected
    )


def test_top_k_of_repeated_long_basket_returns_first_pairs(spark):
    basket = [f"i{i:03d}" for i in range(200)]
    expected = [
        (rank, list(pair), 50)
        for rank, pair in zip(range(1, 101), combinations(basket, 2))
    ]
    assert (
        collect_sorted_rows(top_k_itemsets(create_baskets_df(spark, [basket] * 50)))
        == expected
    )


@pytest.mark.parametrize("max_items", [4, None], ids=["by subset", "by first item"])
def test_requested_itemsets_are_counted_regardless_of_support(spark, max_items):
    baskets = generate_baskets(6, 100, 6, 4)
    requested = [
        None,
        [],
        ["i1"],
        ["i2", "i1", "i2", None],
        ["i0", "i3", "i5"],
        ["unknown"],
    ]
    itemset_list = ItemsetList(
        create_local_dataframe(
            spark, enumerate(requested), "id int, wanted array<string>"
        )
    )
    counts_df = itemset_list.with_frequencies(
        n=Baskets(create_baskets_df(spark, baskets).rows, max_items)
    )
    expected = [
        sum(set(items or []) <= {*basket, None} for basket in baskets)
        for items in requested
    ]
    assert collect_sorted_rows(counts_df.select("id", "n")) == list(enumerate(expected))


def test_approx_support_is_within_error_bound(spark):
    moduli = (2, 3, 5, 7, 11, 13, 17)
    df = spark.range(math.prod(moduli)).select(
        *[(col("id") % modulus).alias(str(modulus)) for modulus in moduli]
    )
    results = approx_frequent_itemsets(df, min_support=0.05, error=0.01).collect()
    errors = [
        row.approx_support
        - 1 / math.prod(int(item.split("_")[0]) for item in row["items"])
        for row in results
    ]
    assert 0 < max(map(abs, errors)) <= 0.01
    assert (
        sum(row.approx_support > 0.055 for row in results)
        == sum(moduli) + 2 * 3 + 2 * 5 + 2 * 7 + 3 * 5
    )
