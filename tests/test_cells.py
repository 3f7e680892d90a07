"""Tests for trimming, number parsing, scaling and item building."""

import pytest
from pyspark.sql.functions import col

from tabsift.functions.cells import (
    resolve_scalar_columns,
    parse_number,
    min_max_scale,
    trim_cell,
)
from tabsift.functions.items import columns_to_items, basket_to_items, subsets
from tabsift.sources.tables import create_local_dataframe


def evaluate(spark, expression, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_trim_strips_only_ascii_spaces_and_control_characters(spark):
    cases = {
        None: "",
        " \t\r\n": "",
        "\x00 a  b\x1f": "a  b",
        "\u00a0a\u00a0": "\u00a0a\u00a0",
        "a \u2028": "a \u2028",
        "!": "!",
        "é ": "é",
    }
    assert evaluate(spark, trim_cell(col("x")), cases) == list(cases.values())


def test_parse_number_accepts_finite_literals(spark):
    cases = {
        "1e3": 1000,
        "+.5": 0.5,
        "5.": 5,
        "007": 7,
        "1d": 1,
        "2F": 2,
        "0x1p3": 8,
        "\x00 720E-1\t": 72,
        "-9": -9,
    }
    assert evaluate(spark, parse_number(col("x")), cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    special_values = ["NaN", " nan", "Infinity", "-Infinity", "inf", "+inf", "n/a"]
    invalid_values = [
        None,
        "",
        " ",
        "1e999",
        "0x1F",
        "1_000",
        "1 200",
        "27,5",
        "-",
        ".",
        "5\u00a0",
        "\uff15",
    ]
    assert set(
        evaluate(spark, parse_number(col("x")), special_values + invalid_values)
    ) == {None}


@pytest.mark.parametrize(
    ("low", "high", "values", "expected"),
    [
        (-5.0, -1.0, [-5.0, -3.0, -1.0, 3.0, None], [0, 0.5, 1, 2, None]),
        (7.0, 7.0, [7.0, 9.0, None], [0, 0, None]),
        (-1.7e308, 1.7e308, [-1.7e308, 0.0, 1.7e308], [0, 0.5, 1]),
    ],
)
def test_min_max_scale(spark, low, high, values, expected):
    assert (
        evaluate(spark, min_max_scale(col("x"), low, high), values, "x double")
        == expected
    )


def test_columns_to_items_sorts_items_and_skips_blank_cells(spark):
    rows = [(" 1", "x", 2), (None, " ", None)]
    items = evaluate(
        spark,
        columns_to_items(["z", "a.b", " n"]),
        rows,
        "z string, `a.b` string, ` n` int",
    )
    assert items == [[" n_2", "a.b_x", "z_1"], []]


def test_columns_to_items_deduplicates_colliding_items(spark):
    rows = [("b_c", "c"), ("z", "c")]
    schema = "a string, a_b string"
    assert evaluate(spark, columns_to_items(["a", "a_b"]), rows, schema) == [
        ["a_b_c"],
        ["a_b_c", "a_z"],
    ]
    assert evaluate(spark, columns_to_items(["a", "a_b"], "="), rows[:1], schema) == [
        ["a=b_c", "a_b=c"]
    ]


def test_basket_to_items_trims_and_deduplicates(spark):
    baskets = [["b", " a", "a", None, "", "A"], [], None]
    assert evaluate(spark, basket_to_items(col("x")), baskets, "x array<string>") == [
        ["A", "a", "b"],
        [],
        [],
    ]


def test_subsets(spark):
    pair_subsets, empty_subsets = evaluate(
        spark, subsets(col("x")), [["a", "b"], []], "x array<string>"
    )
    assert pair_subsets == [[], ["a"], ["b"], ["a", "b"]]
    assert empty_subsets == [[]]


@pytest.mark.parametrize(
    ("columns", "message"),
    [(None, "nested"), (["y"], "no column 'y'"), ([], "at least one")],
)
def test_invalid_columns_are_rejected(spark, columns, message):
    with pytest.raises(ValueError, match=message):
        resolve_scalar_columns(
            create_local_dataframe(spark, [], "x array<string>"), columns
        )
