"""Mining job: convert rows to ``column_value`` items and write their frequent itemsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    desc,
    get,
    lit,
    nullif,
    size,
    transform,
)

from tabsift.functions.items import NAME_SEPARATOR, columns_to_items, format_itemset
from tabsift.operators.clustering.kmeans import DEFAULT_K, DEFAULT_MAX_ITER
from tabsift.operators.mining.baskets import build_item_baskets, table_baskets
from tabsift.operators.mining.frequent import (
    DEFAULT_MIN_SUPPORT,
    format_itemsets,
    frequent_itemsets,
)
from tabsift.plans.cluster_job import CLUSTERS, cluster_csv
from tabsift.sources.csv_files import (
    CsvTable,
    read_csv,
    read_csv_result,
    resolve_result_path,
    write_csv,
    write_csv_per_group,
)
from tabsift.sources.line_archive import LineArchive
from tabsift.sources.paths import escape_glob
from tabsift.workspace import checkpoint

# Subdirectory of the mining job's output directory.
ITEMSETS_DIR = "itemsets"


def mine_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    min_support: float = DEFAULT_MIN_SUPPORT,
    separator: str = NAME_SEPARATOR,
) -> DataFrame:
    """Return the frequent itemsets of ``columns`` (default: all) as ``itemset`` and ``frequency``."""
    itemsets = frequent_itemsets(
        table_baskets(df, columns, separator=separator), min_support
    )
    return format_itemsets(itemsets).select("itemset", "frequency")


def mine_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    dialect: str = "plain",
) -> DataFrame:
    """Mine the CSV dataset at ``input_path`` and write ``output_dir/itemsets``, overwriting any previous output.

    Returns the written itemsets, with ``items`` as an array column. Read and write errors fail the job.
    """
    path = resolve_result_path(spark, output_dir, ITEMSETS_DIR, input_path)
    itemsets = mine_dataset(read_csv(spark, input_path, dialect), min_support)
    write_itemsets(itemsets, path)
    return itemsets


def mine_dataset(
    dataset: CsvTable,
    min_support: float = DEFAULT_MIN_SUPPORT,
    include_empty: bool = False,
) -> DataFrame:
    """Mine and checkpoint the frequent itemsets of one CSV dataset, using the column names from its header."""
    items = columns_to_items(dataset.rows.columns, names=dataset.names)
    baskets = build_item_baskets(dataset.rows, items, max_items=len(dataset.names))
    return checkpoint(
        frequent_itemsets(baskets, min_support, include_empty=include_empty)
    )


def mine_datasets(
    archive: LineArchive,
    min_support: float = DEFAULT_MIN_SUPPORT,
    include_empty: bool = False,
) -> DataFrame:
    """Mine all datasets in shared scans, using a separate header and support threshold per ``dataset_path``."""
    baskets = build_item_baskets(archive.items(), col("items"), ["dataset_path"])
    return frequent_itemsets(
        baskets, min_support, ["dataset_path"], include_empty=include_empty
    )


def mine_every_dataset(
    archive: LineArchive, output_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Run `mine_datasets` and write one CSV output per dataset under ``output_dir/itemsets``."""
    itemsets = mine_datasets(archive, min_support)
    write_itemsets_per_group(
        itemsets,
        archive.headers.rows.select("dataset_path"),
        f"{output_dir}/{ITEMSETS_DIR}",
    )
    return itemsets


def mine_clustered_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    min_support: float = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Cluster a CSV dataset, then mine the output rows, treating the cluster label as a regular item.

    An itemset that contains a cluster label describes that cluster. It gets ``cluster`` and ``cluster_share``,
    the fraction of the cluster's rows that contain the itemset. Both are null for all other itemsets.
    """
    cluster_csv(spark, input_path, output_dir, k, max_iter)
    itemsets = mine_csv(
        spark,
        escape_glob(f"{output_dir}/{CLUSTERS}"),
        output_dir,
        min_support,
        dialect="quoted",
    )
    labels = [f"cluster{NAME_SEPARATOR}{cluster}" for cluster in range(k)]
    label_position = array_position(
        transform(lit(labels), lambda label: array_contains("items", label)), True
    )
    labelled_df = itemsets.select(
        "items",
        "frequency",
        (nullif(label_position, lit(0)) - 1).cast("int").alias("cluster"),
    )
    size_by_cluster = dict(
        labelled_df.where(size("items") == 1)
        .dropna()
        .select("cluster", "frequency")
        .collect()
    )
    cluster_size = get(
        lit([size_by_cluster.get(cluster) for cluster in range(k)]).cast(
            "array<bigint>"
        ),
        "cluster",
    )
    return labelled_df.withColumn("cluster_share", col("frequency") / cluster_size)


def write_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write itemsets, commonest first, as UTF-8 CSV headed ``Itemset,Frequency``; the header alone if none."""
    write_csv(
        _to_output_schema(itemsets, []).orderBy(desc("Frequency"), "Itemset"), path
    )


def write_itemsets_per_group(
    itemsets: DataFrame, groups_df: DataFrame, path: str
) -> None:
    """Write one itemsets CSV per row of ``groups_df``, whose only column is a grouping key of ``itemsets``."""
    write_csv_per_group(_to_output_schema(itemsets, groups_df.columns), groups_df, path)


def read_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Read an itemsets CSV output as ``itemset`` and ``frequency``."""
    return read_csv_result(
        spark, path, "itemset string, frequency bigint", multi_line=True
    )


def _to_output_schema(itemsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    return itemsets.select(
        *keys,
        format_itemset("items").alias("Itemset"),
        col("frequency").alias("Frequency"),
    )
