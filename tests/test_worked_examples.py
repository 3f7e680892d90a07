"""Tests for reports and summaries on small tables with hand-computed expected values."""

import pytest
from pyspark.sql.functions import col

from tabsift.operators import column_reports
from tabsift.operators.clustering import reports
from tabsift.operators.clustering.prototypes import Prototypes
from tabsift.operators.encoding import encode_table
from tabsift.operators.mining import comparisons, containment, rules, summaries
from tabsift.operators.mining.baskets import (
    build_joined_baskets,
    list_baskets,
    bin_by_quantiles,
)
from tabsift.operators.mining.frequent import format_itemsets, frequent_itemsets
from tabsift.operators.projection import numeric_axes_per_table
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint
from tests.support import create_line_archive, assert_same_rows


@pytest.fixture(scope="module")
def people(spark):
    """Five encoded rows with x = 0, 2, 4, 8 and 10, min-max scaled to 0, 0.2, 0.4, 0.8 and 1."""
    rows = [(1, 0, " a"), (2, 2, "b"), (3, 4, "a"), (4, 8, "z"), (5, 10, "y")]
    return encode_table(
        create_local_dataframe(spark, rows, "id int, x int, kind string"), ["x"]
    )


@pytest.fixture(scope="module")
def labelled(spark, people):
    """Cluster assignments: the first three rows to prototype 10 (x = 1), the rest to 20 (x = 10), and none to 30."""
    prototypes_df = create_local_dataframe(
        spark, [(10, 1), (20, 10), (30, 50)], "id int, x int"
    )
    return checkpoint(
        Prototypes.encode(prototypes_df, "id", people.encoding).assign(people.rows)
    )


@pytest.fixture(scope="module")
def baskets(spark):
    """Five baskets: item a occurs in four, b in three (always with a), and c in two (once with a and b)."""
    rows = [
        (1, "jan", 7, 10, "abc"),
        (2, "jan", 7, 20, "ab"),
        (3, "feb", 8, 40, "ab"),
        (4, "feb", None, 80, "a"),
    ]
    basket_rows = [
        (*row[:-1], list(row[-1])) for row in [*rows, (5, "feb", 9, 160, "c")]
    ]
    df = create_local_dataframe(
        spark,
        basket_rows,
        "id int, month string, party int, amount int, entries array<string>",
    )
    return list_baskets(df, "entries", ["id", "month", "party", "amount"])


@pytest.fixture(scope="module")
def itemsets(baskets):
    """Frequent itemsets with a support count of at least two: a (4), b (3), c (2) and ab (3)."""
    return checkpoint(frequent_itemsets(baskets, 0.4))


def test_numeric_ranges_blockers_and_axes_from_csv_lines(spark):
    lines = [
        "name,low,high,mixed",
        *(f"n{n}, -{n},{n}E1,{n}" for n in range(1, 10)),
        "n,-.5,+5,n/a",
    ]
    archive = create_line_archive(spark, {"set": lines})
    profile = archive.profile()
    assert_same_rows(
        profile.numeric_ranges(),
        [("set", 1, "low", -9.0, -0.5), ("set", 2, "high", 5.0, 90.0)],
    )
    assert_same_rows(
        profile.numeric_blockers("line_id"), [("set", 3, "n/a", "mixed", 1, 10)]
    )
    axes_df = numeric_axes_per_table(
        archive.data_lines(), profile, ["dataset_path"]
    ).where("line_id = 2")
    assert_same_rows(
        axes_df.select("x_column", "y_column", "plot_x", "plot_y"),
        [("low", "high", -2.0, 20.0)],
    )


def test_column_profile_and_drift(spark):
    baseline_df = create_local_dataframe(
        spark, zip(["b", " b", "a", "a", "A", "", None, "c"]), "c string"
    )
    assert_same_rows(
        column_reports.column_profile(baseline_df, min_support=0.25),
        [("c", 2, 4, 2, "a", 2)],
    )
    drift_df = column_reports.category_drift(
        baseline_df, create_local_dataframe(spark, zip("aaad"), "c string"), ["c"]
    )
    assert_same_rows(
        drift_df.where("level IN ('a', 'c', 'd')").drop("col_name"),
        [
            ("a", 2, 3, 0.25, 0.75, "shared"),
            ("c", 1, 0, 0.125, 0.0, "absent"),
            ("d", 0, 1, 0.0, 0.25, "new"),
        ],
    )


def test_cluster_costs_profiles_and_outliers(labelled):
    expected_costs = [
        (10, 3, 0.01 + 0.01 + 0.09, 0.15),
        (20, 2, 0.04, 0.15),
        (30, 0, 0.0, 0.15),
    ]
    assert_same_rows(reports.cluster_costs(labelled, [10, 20, 30]), expected_costs)
    assert_same_rows(
        reports.cluster_profiles(labelled, ["x"], ["kind"]),
        [(10, 3, 2.0, "a"), (20, 2, 9.0, "y")],
    )
    expected_outliers = [
        (10, 1, 3, 0.09),
        (10, 2, 1, 0.01),
        (20, 1, 4, 0.04),
        (20, 2, 5, 0.0),
    ]
    assert_same_rows(reports.cluster_outliers(labelled, "id", 2), expected_outliers)


def test_silhouette(people, labelled):
    # Each score is 1 - a / b, where a is the mean squared distance to the other points in the same cluster
    # and b is the mean squared distance to the points in the other cluster.
    scores_10 = [1 - 10 / 82, 1 - 4 / 50, 1 - 10 / 26]
    scores_20 = [1 - 4 / (116 / 3), 1 - 4 / (200 / 3)]
    overall_score = sum(scores_10 + scores_20) / 5
    expected = [
        (10, 3, sum(scores_10) / 3, overall_score),
        (20, 2, sum(scores_20) / 2, overall_score),
    ]
    assert_same_rows(reports.silhouette(labelled, people.space, [10, 20, 30]), expected)


def test_plot_grid(spark):
    points = [
        (0.0, 0.9, 2),
        (0.5, 0.1, 1),
        (-0.5, 3.0, 2),
        (-1.0, 3.5, 2),
        (-0.1, 3.9, 1),
    ]
    grid_df = reports.plot_grid(
        create_local_dataframe(
            spark, points, "plot_x double, plot_y double, cluster int"
        )
    )
    assert_same_rows(grid_df, [(0.0, 0.0, 2, 2, 1, 1), (-1.0, 3.0, 3, 2, 2, 2)])


def test_fact_aggregates_and_itemsets_per_cluster(spark, labelled):
    rows = [
        (1, "eye", 5),
        (1, " eye", 7),
        (2, "eye", None),
        (4, "ear", 11),
        (None, "ear", 13),
        (99, "ear", 17),
    ]
    facts_df = create_local_dataframe(spark, rows, "id int, care string, amount int")
    expected_totals = [
        (10, "eye", 3, 2, 12),
        (20, "ear", 1, 1, 11),
        (None, "ear", 2, 1, 30),
    ]
    assert_same_rows(
        reports.aggregate_facts_by_cluster(facts_df, labelled, "id", "care", "amount"),
        expected_totals,
    )
    joined_baskets = build_joined_baskets(
        facts_df, ["care"], labelled, "id", ["kind"], ["cluster"]
    )
    assert_same_rows(
        format_itemsets(
            frequent_itemsets(joined_baskets, 0.5, ["cluster"], min_count=2)
        ),
        [
            (10, "care_eye", 3, 3),
            (10, "kind_a", 2, 3),
            (10, "care_eye;kind_a", 2, 3),
            (None, "care_ear", 2, 2),
        ],
    )


def test_cluster_migration(spark, labelled):
    after_df = create_local_dataframe(
        spark, [(1, 20), (2, 20), (4, 20), (5, None), (6, 10)], "id int, cluster bigint"
    )
    expected_transitions = [(10, 20, 2), (20, 20, 1), (20, None, 1), (None, 10, 1)]
    assert_same_rows(
        reports.cluster_migration(labelled, after_df, "id"), expected_transitions
    )


def test_quantile_binning_assigns_ties_to_same_bin(spark):
    df = create_local_dataframe(
        spark,
        enumerate(["1", "2", "2", "2", "5", "6", "7", "8", "n/a"]),
        "id int, x string",
    )
    assert_same_rows(
        bin_by_quantiles(df, ["x"]),
        enumerate(["q1", "q1", "q1", "q1", "q3", "q3", "q4", "q4", None]),
    )


def test_closed_itemsets_and_support_sweep(baskets, itemsets):
    expected_closed = [("a", 4, False), ("a;b", 3, True), ("c", 2, True)]
    assert_same_rows(
        format_itemsets(summaries.closed_itemsets(itemsets)), expected_closed
    )
    expected_sweep = [(200, 1, 7, 3, 3), (500, 3, 3, 2, 3), (700, 4, 1, 1, 0)]
    assert_same_rows(summaries.support_sweep(baskets, [200, 500, 700]), expected_sweep)


def test_association_rules_and_recommendations(baskets, itemsets):
    rules_df = rules.association_rules(itemsets, 0.75)
    assert_same_rows(
        rules_df, [(["a"], "b", 3, 0.75, 1.25), (["b"], "a", 3, 1.0, 1.25)]
    )
    recommendations_df = rules.recommend_items(baskets, rules_df).select(
        "id", "consequent", "confidence", "n_rules"
    )
    assert_same_rows(recommendations_df, [(4, "b", 0.75, 1)])


def test_contrast_and_trend(baskets):
    contrast_df = comparisons.contrast_itemsets(baskets, col("month") == "jan", 1)
    assert_same_rows(
        format_itemsets(contrast_df),
        [("a", 2, 2, 1.5), ("b", 2, 1, 3.0), ("a;b", 2, 1, 3.0)],
    )
    trend_df = comparisons.itemset_trend(baskets, "month", 0.8)
    assert_same_rows(
        format_itemsets(trend_df),
        [("a", "jan", 2, 1.0, 1.25), ("a", "feb", 2, 2 / 3, 5 / 6)],
    )


def test_outlier_scores_and_pattern_totals(spark, baskets, itemsets):
    scores_df = containment.outlier_scores(baskets, itemsets).select(
        "id", "n_itemsets", "score"
    )
    assert_same_rows(
        scores_df,
        [(1, 4, 1.0), (2, 3, 10 / 12), (3, 3, 10 / 12), (4, 1, 4 / 12), (5, 1, 2 / 12)],
    )
    patterns_df = create_local_dataframe(
        spark,
        [(1, ["a"]), (2, ["c", "b"]), (3, ["x"])],
        "pattern_id int, wanted array<string>",
    )
    totals_df = containment.aggregate_by_pattern(
        baskets, containment.ItemsetList(patterns_df), "id", "party", "amount"
    )
    assert_same_rows(totals_df, [(1, 4, 2, 150), (2, 1, 1, 10), (3, 0, 0, 0)])
