"""Column-level reports for a single table: value profiles, category drift and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from tabsift.functions.cells import resolve_scalar_columns
from tabsift.operators.cleaning import unpivot_cells, unpivot_numeric_cells
from tabsift.sources.tables import create_local_dataframe
from tabsift.workspace import checkpoint


def column_profile(
    df: DataFrame, columns: Sequence[str] | None = None, min_support: float = 0.05
) -> DataFrame:
    """Return each column's blank count, distinct count, number of values meeting ``min_support``, and mode."""
    col_names = resolve_scalar_columns(df, columns)
    min_count = ceil(df.agg(F.count("*")).scalar() * min_support)
    cell, count = col("cell"), col("count")
    counts_df = unpivot_cells(df, col_names).groupBy("col_index", "cell").count()
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts_df = create_local_dataframe(
        df.sparkSession,
        [(i, "", 0) for i in range(len(col_names))],
        counts_df.schema.toDDL(),
    )
    flagged_df = counts_df.unionByName(zero_counts_df).withColumn(
        "is_frequent", count >= min_count
    )
    profile_df = flagged_df.groupBy("col_index").agg(
        F.sum(when(cell == "", count)).alias("n_blank"),
        count_if(cell != "").alias("n_distinct"),
        count_if((cell != "") & col("is_frequent")).alias("n_frequent"),
        F.min(when(cell != "", struct(-count, cell, count))).alias("top"),
    )
    return profile_df.select(
        get(lit(col_names), "col_index").alias("col_name"),
        "n_blank",
        "n_distinct",
        "n_frequent",
        col("top.cell").alias("top_value"),
        coalesce("top.count", lit(0)).alias("top_count"),
    )


def category_drift(
    baseline_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each level's count and proportion in both DataFrames, and whether it is new, absent or shared."""
    is_known = col("is_known")
    baseline_cells_df = unpivot_cells(baseline_df, columns).withColumn(
        "is_known", lit(True)
    )
    cells_df = baseline_cells_df.union(
        unpivot_cells(incoming_df, columns).withColumn("is_known", lit(False))
    )
    count_exprs = [
        count_if(is_known).alias("n_known"),
        count_if(~is_known).alias("n_arrived"),
    ]
    counts_df = checkpoint(cells_df.groupBy("col_index", "cell").agg(*count_exprs))
    # Every row has exactly one cell in the first column, so its counts sum to the row totals.
    n_baseline, n_incoming = (
        counts_df.where(col("col_index") == 0)
        .agg(F.sum("n_known"), F.sum("n_arrived"))
        .first()
    )
    status = (
        when(col("n_known") == 0, "new")
        .when(col("n_arrived") == 0, "absent")
        .otherwise("shared")
    )
    return counts_df.select(
        get(lit(list(columns)), "col_index").alias("col_name"),
        col("cell").alias("level"),
        "n_known",
        "n_arrived",
        try_divide("n_known", lit(n_baseline)).alias("known_share"),
        try_divide("n_arrived", lit(n_incoming)).alias("arrived_share"),
        status.alias("status"),
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return approximate ``percentiles`` per column, each an actual finite value within ``rank_error`` of the exact rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    sketches_df = (
        unpivot_numeric_cells(df, columns)
        .groupBy("col_index")
        .agg(
            F.count("*").alias("n_values"),
            percentile_approx("value", fractions, round(1 / rank_error)).alias(
                "values"
            ),
        )
    )
    quantiles_df = sketches_df.select(
        "*", posexplode("values").alias("place", "approx_value")
    )
    return quantiles_df.select(
        get(lit(list(columns)), "col_index").alias("col_name"),
        get(lit(list(percentiles)), "place").alias("pct"),
        "n_values",
        "approx_value",
    )
