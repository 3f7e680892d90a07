"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tabsift.operators.lookup import SizedTable


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of the edges ``(a, b)``. A component's id is one of its nodes.

    Each iteration relabels every node with the id that has the lowest hash among itself and its neighbours,
    which merges a constant fraction of the nodes regardless of graph topology. Neighbours are only
    aggregated, never collected into a list, so a high-degree node costs no more than any other.
    """
    edges = _normalize_edges(edges_df)
    labels = (
        _symmetrize_edges(edges.rows)
        .select(col("a").alias("node"))
        .distinct()
        .withColumn("component", col("node"))
    )
    iteration = 0
    while edges.n_rows:
        iteration += 1
        ranked = [
            struct(
                xxhash64(endpoint, lit(iteration)).alias("rank"),
                col(endpoint).alias("name"),
            )
            for endpoint in "ab"
        ]
        representative = F.min(least(*ranked))["name"].alias("new")
        representatives = (
            _symmetrize_edges(edges.rows)
            .groupBy(col("a").alias("old"))
            .agg(representative)
        )
        label_mapping = SizedTable.measure(representatives.where("old != new"))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges.rows, "a", label_mapping), "b", label_mapping
            )
        )
        labels = _relabel_nodes(labels, "component", label_mapping)
    return labels


def _normalize_edges(edges: DataFrame) -> SizedTable:
    ordered = edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return SizedTable.measure(ordered.distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")


def _relabel_nodes(
    df: DataFrame, col_name: str, label_mapping: SizedTable
) -> DataFrame:
    joined = label_mapping.join_to(df.withColumn("old", col(col_name)), ["old"], "left")
    return joined.withColumn(col_name, coalesce("new", "old")).drop("old", "new")
