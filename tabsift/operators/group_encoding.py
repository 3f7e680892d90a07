"""Prepare points for clustering many groups of a table at once, with a separate model per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tabsift.functions.arrays import array_without_codegen
from tabsift.functions.cells import (
    resolve_scalar_columns,
    column,
    parse_number,
    min_max_scale,
    trim_cell,
)
from tabsift.operators.lookup import SizedTable, find_hot_keys
from tabsift.operators.points import (
    GROUP,
    HOT_SLOTS,
    NO_SLOT,
    NUMBERS,
    WEIGHT,
    Points,
    FeatureSpace,
)
from tabsift.operators.profiling import CellProfile
from tabsift.operators.ranking import with_row_number
from tabsift.workspace import checkpoint


def split_into_groups(
    points: Points, group_cols: Sequence[str]
) -> tuple[Points, SizedTable]:
    """Assign group IDs by ``group_cols`` to points that share an encoding; also return the group ID lookup table."""
    groups = _numbered(points.rows.select(*group_cols).distinct(), group_cols)
    joined_df = groups.join_to(points.rows.drop(GROUP), group_cols)
    return Points(joined_df, replace(points.space, n_groups=groups.n_rows)), groups


def encode_per_group(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> Points:
    """Encode each group with its own column types, ranges and levels, and add its ``vector_width``.

    All groups are processed in the same few scans, and a group's rows stay distributed across partitions.
    A column can be numeric in one group and categorical in another; the unused form is 0 or ``NO_SLOT``.
    """
    col_names = resolve_scalar_columns(df, columns)
    profile = CellProfile.of_table(df, col_names, group_cols)
    dictionary_df = checkpoint(profile.category_dictionary())
    layout_df = checkpoint(
        profile.statistics.join_to(
            profile.feature_layout(dictionary_df), [*group_cols, "col_index"]
        )
    )
    specs = sort_array(
        collect_list(struct("col_index", "is_numeric", "min_value", "max_value"))
    )
    group_specs_df = layout_df.groupBy(*group_cols, "vector_width").agg(
        specs.alias("_specs")
    )
    groups = _numbered(group_specs_df, group_cols)

    # A column's slots start at the same offset in every group. Centers are sparse, so unused slots cost nothing.
    max_slots_by_col = dict(
        layout_df.groupBy("col_index").agg(F.max("n_slots")).collect()
    )
    joined_df, slot_cols, slot_ranges = df, [], []
    levels_by_col = SizedTable.measure_parts(dictionary_df, "col_index")
    for col_index, levels in sorted(levels_by_col.items()):
        level_index_col = f"_level_index_{col_index}"
        first_slot = sum(map(len, slot_ranges))
        lookup_table = replace(
            levels,
            rows=levels.rows.select(*group_cols, "level", "level_index").toDF(
                *group_cols, "_level", level_index_col
            ),
        )
        # Put the level first: a sort-merge join sorts fastest when the leading key has high cardinality.
        level = trim_cell(column(col_names[col_index]))
        join_keys = ["_level", *group_cols]
        # Sample the input for hot keys; sampling the joined DataFrame would recompute all earlier joins.
        get_hot_keys = partial(find_hot_keys, df.withColumn("_level", level), join_keys)
        joined_df = lookup_table.join_to(
            joined_df.withColumn("_level", level), join_keys, "left", get_hot_keys
        )
        slot_cols.append(coalesce(first_slot + col(level_index_col), lit(NO_SLOT)))
        slot_ranges.append(range(first_slot, first_slot + max_slots_by_col[col_index]))

    # The specs are larger than a row's own data, so join them last to keep them out of the shuffles above.
    scaled_cols = [
        _scaled_or_zero(column(name).cast("string"), col("_specs")[col_index])
        for col_index, name in enumerate(col_names)
    ]
    encoded_df = groups.join_to(
        joined_df, group_cols, hot_keys=partial(find_hot_keys, df, group_cols)
    ).select(
        *map(column, df.columns),
        "vector_width",
        array_without_codegen(scaled_cols).alias(NUMBERS),
        array(*slot_cols).cast("array<bigint>").alias(HOT_SLOTS),
        lit(1.0).alias(WEIGHT),
        GROUP,
    )
    n_levels = sum(levels.n_rows for levels in levels_by_col.values())
    return Points(
        encoded_df,
        FeatureSpace(len(col_names), tuple(slot_ranges), groups.n_rows, n_levels),
    )


def _numbered(groups_df: DataFrame, group_cols: Sequence[str]) -> SizedTable:
    sized_groups = SizedTable.measure(groups_df)
    return replace(
        sized_groups,
        rows=checkpoint(with_row_number(sized_groups, [], group_cols, GROUP)),
    )


def _scaled_or_zero(cell: Column, spec: Column) -> Column:
    return when(
        spec["is_numeric"],
        min_max_scale(parse_number(cell), spec["min_value"], spec["max_value"]),
    ).otherwise(0.0)
