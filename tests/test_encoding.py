"""Tests for column type inference, feature slot layout, moments and plot axes."""

import pytest

from tabsift.operators.encoding import Encoding, encode_table, learn_encoding
from tabsift.operators.features import assemble_vectors, preview_encoding
from tabsift.operators.points import HOT_SLOTS, NUMBERS
from tabsift.operators.profiling import CellProfile
from tabsift.operators.projection import plot_axes, principal_axes
from tabsift.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

TIERS = [("0", "a"), *[("5", "a")] * 3, *[("5", "b")] * 3, ("10", "c")]


def test_encodes_negative_constant_and_missing_values(spark):
    rows = [
        ("-5", "7", "0", "-2", "1", "x"),
        ("-3", "7", "0", "-2", "", "x"),
        ("-1", "7", "0", "-2", "3", "x"),
    ]
    schema = "neg string, seven string, zero string, minus string, gappy string, single string"
    table = encode_table(create_local_dataframe(spark, rows, schema))
    assert [spec.name for spec in table.encoding.categorical] == ["gappy", "single"]
    assert collect_sorted_rows(table.rows.select(NUMBERS, HOT_SLOTS)) == [
        ([0, 0, 0, 0], [5, 7]),
        ([0.5, 0, 0, 0], [4, 7]),
        ([1, 0, 0, 0], [6, 7]),
    ]


def test_single_null_in_last_row_makes_column_categorical(spark):
    df = spark.range(5000).selectExpr(
        "id AS n", "if(id = 4999, NULL, id % 2) AS late", "'x' AS text"
    )
    slots_df = learn_encoding(df).slots().select("slot", "feature")
    assert collect_sorted_rows(slots_df) == list(
        enumerate(["n", "late=", "late=0", "late=1", "text=x"])
    )


def test_numeric_and_one_hot_slots_follow_column_order(spark, either_size):
    rows = [(1, 20, "gold", True, 100.0), (2, 60, " basic ", True, 900.0)]
    df = create_local_dataframe(
        spark,
        rows,
        "id int, `age.years` int, `the plan` string, active boolean, charge double",
    )
    table = encode_table(df, df.columns[1:])
    assert collect_sorted_rows(table.slot_values(["id"])) == [
        (1, 2, "the plan=gold", 1),
        (1, 3, "active=true", 1),
        (2, 0, "age.years", 1),
        (2, 1, "the plan=basic", 1),
        (2, 3, "active=true", 1),
        (2, 4, "charge", 1),
    ]
    vectors = {row.id: list(row.features) for row in assemble_vectors(table).collect()}
    assert vectors == {1: [0, 0, 1, 1, 0], 2: [1, 1, 0, 1, 1]}


def test_high_cardinality_column_uses_broadcast_join(spark):
    table = encode_table(
        create_local_dataframe(
            spark, [(f"c{i:05d}",) for i in range(3000)], "code string"
        )
    )
    assert "BroadcastHashJoin" in get_physical_plan(table.rows)
    assert collect_sorted_rows(table.rows.select("code", HOT_SLOTS)) == [
        (f"c{i:05d}", [i]) for i in range(3000)
    ]


def test_saved_encoding_does_not_clip_and_ignores_unseen_categories(spark, tmp_path):
    schema = "score string, tier string"
    learn_encoding(create_local_dataframe(spark, TIERS, schema)).save(str(tmp_path))
    Encoding.load(spark, str(tmp_path)).save(str(tmp_path))
    new_df = create_local_dataframe(
        spark, [("20", " b"), ("-5", "new"), ("junk", None)], schema
    )
    encoded_df = preview_encoding(new_df, Encoding.load(spark, str(tmp_path)), keep=[])
    assert collect_sorted_rows(encoded_df) == [
        (-0.5, "", 1),
        (2.0, "tier=b", 0),
        (None, "", 1),
    ]


def test_moments_use_population_variance(spark):
    moments_df = (
        encode_table(create_local_dataframe(spark, TIERS, "score string, tier string"))
        .moments()
        .drop("dim")
    )
    category_moments = [
        (1, "tier=a", 0.5, 0.25),
        (2, "tier=b", 0.375, 0.234375),
        (3, "tier=c", 0.125, 0.109375),
    ]
    assert_same_rows(moments_df, [(0, "score", 0.5, 0.0625), *category_moments])


def test_axes_fall_back_to_top_variance_slots_without_two_numeric_columns(spark):
    df = create_local_dataframe(spark, TIERS, "score string, tier string")
    assert [(axis.name, axis.slot) for axis in plot_axes(encode_table(df))] == [
        ("dim1", 1),
        ("dim2", 2),
    ]
    top_slots_df = CellProfile.of_table(df).top_variance_slots()
    assert collect_sorted_rows(top_slots_df) == [
        (1, 1, "tier=a", 0.25),
        (2, 2, "tier=b", 0.234375),
    ]


def test_second_axis_is_null_with_single_slot(spark):
    table = encode_table(create_local_dataframe(spark, [(2,), (4,)], "n int"))
    assert collect_sorted_rows(
        table.rows.select(*[axis.column for axis in plot_axes(table)])
    ) == [(0, None), (1, None)]
    with pytest.raises(ValueError, match="two numeric columns"):
        principal_axes(table)


def test_column_types_are_inferred_per_group(spark):
    rows = [("a", "1"), ("a", "2"), (None, "1"), (None, "1.0"), (None, " ")]
    df = create_local_dataframe(spark, rows, "node string, x string")
    profile = CellProfile.of_table(df, ["x"], by=["node"])
    assert collect_sorted_rows(profile.kinds()) == [
        ("a", 0, "x", "numeric"),
        (None, 0, "x", "categorical"),
    ]
    assert collect_sorted_rows(profile.feature_layout()) == [
        ("a", 0, "x", 1, 0, 1),
        (None, 0, "x", 3, 0, 3),
    ]


def test_encoding_prunes_columns_and_avoids_shuffle(spark, data_dirs):
    members_df = spark.read.parquet(f"{data_dirs['small']}/members.parquet")
    plan = get_physical_plan(
        encode_table(members_df, ["age", "region"]).rows.select(NUMBERS, HOT_SLOTS)
    )
    assert "ReadSchema: struct<age:string,region:string>" in plan
    assert "Exchange" not in plan
