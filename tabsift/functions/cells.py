"""Column expressions that clean, parse and scale individual cell values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    date_format,
    lit,
    replace,
    split,
    substring,
    substring_index,
    to_date,
    when,
)
from pyspark.sql.types import AtomicType, NullType, NumericType

from tabsift.functions.arrays import array_without_codegen

# Characters removed by trimming: U+0000 to U+0020. This excludes the no-break space.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def column(name: str) -> Column:
    """Reference a column by its exact ``name``, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def resolve_scalar_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[str]:
    """Return the selected column names (all by default), validating that each exists and has a scalar type."""
    selected = list(df.columns if columns is None else columns)
    if not selected:
        raise ValueError("Choose at least one column")
    for name in selected:
        if name not in df.columns:
            raise ValueError(f"There is no column {name!r}")
        if not isinstance(df.schema[name].dataType, (AtomicType, NullType)):
            raise ValueError(f"Column {name!r} holds nested values, not cells")
    return selected


def to_string_array(columns: Sequence[str]) -> Column:
    """Cast the given columns to strings and combine them into an array."""
    return array(*[column(name).cast("string") for name in columns])


def trim_cell(cell: Column) -> Column:
    """Cast the cell to a string and trim it. Null becomes the empty string."""
    text = cell.cast("string")
    return when(_is_trimmed_non_empty(text), text).otherwise(
        coalesce(btrim(text, lit(TRIM_CHARS)), lit(""))
    )


def blank_to_null(cell: Column) -> Column:
    """Return the trimmed cell, or null if it is blank."""
    text = cell.cast("string")
    trimmed = btrim(text, lit(TRIM_CHARS))
    return when(_is_trimmed_non_empty(text), text).when(trimmed != "", trimmed)


def parse_number(text: Column) -> Column:
    """Parse a finite floating-point literal, ignoring surrounding whitespace. Return null for any other string.

    Accepts decimal and hexadecimal forms, with an optional sign and ``d`` or ``f`` suffix.
    """
    return _finite_or_null(_text_as_double(text))


def parse_numeric_column(df: DataFrame, name: str) -> Column:
    """Convert a column of any type to double, returning null for values that are not finite numbers."""
    return _finite_or_null(_as_double(df, name))


def is_finite_number(df: DataFrame, name: str) -> Column:
    """Return a predicate matching the rows where `parse_numeric_column` is not null."""
    return F.abs(_as_double(df, name)) < math.inf


def min_max_scale(value: Column, low: Column | float, high: Column | float) -> Column:
    """Compute ``(value - low) / (high - low)`` without clipping. A zero-width range gives 0, and null stays null."""
    # Halving is exact and prevents overflow for very wide ranges.
    half_range = lit(high / 2 - low / 2)
    return (value / 2 - low / 2) / when(half_range > 0, half_range).otherwise(
        math.inf
    ) + 0.0


def split_line(line: Column) -> Column:
    """Split a line on commas, treating quotes as literal characters and preserving empty fields."""
    return split(line, ",", -1)


def encode_line(values: Sequence[Column]) -> Column:
    """Join non-null strings with commas, percent-encoding any percent signs and commas they contain."""
    fields = [
        replace(replace(value, lit("%"), lit("%25")), lit(","), lit("%2C"))
        for value in values
    ]
    return concat_ws(",", array_without_codegen(fields))


def decode_field(line: Column, index: int) -> Column:
    """Decode the field at zero-based ``index`` of `encode_line` output. Unlike ``split``, this preserves invalid UTF-8."""
    field = substring_index(substring_index(line, ",", index + 1), ",", -1)
    return replace(replace(field, lit("%2C"), lit(",")), lit("%25"), lit("%"))


def format_year_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return date_format(to_date(timestamp), "yyyy-MM")


def _as_double(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, NumericType):
        return column(name).cast("double")
    return _text_as_double(column(name).cast("string"))


def _text_as_double(text: Column) -> Column:
    # Failed casts are slow, so pre-filter: whitespace, signs, '.' and digits sort before ':', while letters do not.
    return when((text != "") & (text < ":"), text.try_cast("double"))


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def _is_trimmed_non_empty(text: Column) -> Column:
    """Check that a string is non-empty and already trimmed. Most cells are, and checking is far cheaper than trimming."""
    return (text >= "!") & (substring(text, -1, 1) >= "!")
