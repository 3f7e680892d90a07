"""Access to a single table that stores the raw lines of many CSV datasets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    size,
    when,
)

from tabsift.functions.arrays import typed_literal
from tabsift.functions.cells import split_line, trim_cell
from tabsift.functions.items import cells_to_items
from tabsift.operators.lookup import SizedTable, find_hot_keys
from tabsift.operators.profiling import CellProfile
from tabsift.sources.csv_files import CsvTable, parse_lines
from tabsift.workspace import new_workspace_path

# Up to this many headers are fetched with an ID filter instead of a join, which skips most of the table.
_MAX_FILTERED_HEADERS = 1000

# monotonically_increasing_id() starts at a multiple of this value in every partition.
_ROWS_PER_PARTITION = 1 << 33


class LineArchive:
    """Raw CSV lines with the columns ``line_id``, ``dataset_path``, ``file_name`` and ``line_text``.

    A dataset's header is the line with the lowest ``line_id``. Exact duplicates of the header are dropped
    and all other lines, including blank ones, are data rows. Fields are split on every comma.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines

    @cached_property
    def headers(self) -> SizedTable:
        """One row per dataset with ``dataset_path``, ``header`` and the parsed column ``names``."""
        header_ids_df = (
            self.lines.groupBy("dataset_path")
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id")
        )
        header_ids = [
            row.line_id for row in header_ids_df.take(_MAX_FILTERED_HEADERS + 1)
        ]
        if len(header_ids) <= _MAX_FILTERED_HEADERS:
            header_lines_df = self.lines.where(col("line_id").isin(header_ids))
        else:
            header_lines_df = self.lines.join(header_ids_df, "line_id", "left_semi")
        headers_df = header_lines_df.select(
            "dataset_path", col("line_text").alias("header")
        )
        return SizedTable.measure(
            headers_df.withColumn("names", split_line(col("header")))
        )

    def header_fields(self) -> DataFrame:
        """Return one row per dataset and column with ``dataset_path``, ``col_index`` and the untrimmed ``col_name``."""
        return self.headers.rows.select(
            "dataset_path", posexplode("names").alias("col_index", "col_name")
        )

    def data_lines(self, lines: DataFrame | None = None) -> DataFrame:
        """Return the data rows of ``lines`` (default: the whole archive) with ``names`` and ``fields`` added.

        A line from a dataset that is not in the archive raises an error, to prevent silent data loss.
        """
        find_hot_datasets = partial(find_hot_keys, self.lines, ["dataset_path"])
        joined_df = self.headers.join_to(
            self.lines if lines is None else lines,
            ["dataset_path"],
            "left",
            find_hot_datasets,
        )
        header = coalesce(
            "header",
            raise_error(concat(lit("No header is known for "), "dataset_path")),
        )
        data_df = joined_df.where(col("line_text") != header).drop("header")
        return data_df.withColumn("fields", split_line(col("line_text")))

    def fields(self) -> DataFrame:
        """Return one row per data row and column with the untrimmed ``cell``, which is null if the line is too short."""
        exploded_df = self.data_lines().select(
            "line_id",
            "dataset_path",
            "fields",
            posexplode("names").alias("col_index", "col_name"),
        )
        return exploded_df.withColumn("cell", get("fields", "col_index")).drop("fields")

    def cells(self) -> DataFrame:
        """Return `fields` with every cell trimmed and nulls replaced by empty strings."""
        return self.fields().withColumn("cell", trim_cell(col("cell")))

    def padded_rows(self) -> tuple[DataFrame, list[str]]:
        """Return all data rows in wide format, with ``line_id`` and ``dataset_path``, and the cell column names.

        The widest header determines the number of cell columns; narrower datasets are padded with nulls.
        """
        (max_width,) = self.headers.rows.agg(F.max(size("names"))).first()
        columns = [f"c{i}" for i in range(max_width or 1)]
        truncated_df = self.data_lines().withColumn(
            "fields", F.slice("fields", 1, size("names"))
        )
        cells = [get("fields", i).alias(name) for i, name in enumerate(columns)]
        return truncated_df.select("line_id", "dataset_path", *cells), columns

    def profile(self) -> CellProfile:
        """Return the column profiles of all datasets."""
        return CellProfile(self.cells(), self.header_fields(), ["dataset_path"])

    def items(self) -> DataFrame:
        """Return ``line_id``, ``dataset_path`` and ``items`` (``column_value`` strings) for each data row."""
        items = cells_to_items(col("names"), col("fields"))
        return self.data_lines().select("line_id", "dataset_path", items.alias("items"))

    def only(self, datasets: Sequence[str]) -> LineArchive:
        """Return the archive filtered to ``datasets``."""
        return LineArchive(self.lines.where(col("dataset_path").isin(list(datasets))))

    def tables(self, datasets: Sequence[str]) -> dict[str, CsvTable]:
        """Return a separate table for each of ``datasets``, omitting those with no lines.

        The lines are partitioned by dataset in a single scan, so later passes read only their own partition.
        """
        spark = self.lines.sparkSession
        subset = self.only(datasets)
        headers = {
            row.dataset_path: row.header for row in subset.headers.rows.collect()
        }
        staging_dir = new_workspace_path(spark, "datasets")
        dataset_index = array_position(
            typed_literal(list(headers), "array<string>"), col("dataset_path")
        )
        subset.lines.select(
            "line_text", dataset_index.alias("number")
        ).write.partitionBy("number").parquet(staging_dir)
        partitioned_df = spark.read.schema("line_text string, number bigint").parquet(
            staging_dir
        )
        return {
            dataset: parse_lines(
                partitioned_df.where(col("number") == index).select("line_text"), header
            )
            for index, (dataset, header) in enumerate(headers.items(), start=1)
        }

    def restore(self, dataset: str, output_dir: str) -> str:
        """Write a dataset's unmodified lines as text files to the new directory ``output_dir`` and return its path.

        The existing partitioning is preserved, so a large source file is not written by a single task.
        Every file starts with the header, so the reader cannot strip a byte-order mark from a data line.
        """
        lines = self.only([dataset]).lines.select("line_id", "line_text")
        header = "".join(
            f"{row.line_text}\n" for row in lines.orderBy("line_id").take(1)
        )
        is_first_in_partition = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
        # This coalesce merges nothing, but stops Spark from assigning IDs to in-memory rows before partitioning them.
        partitioned_df = lines.coalesce(2**31 - 1)
        partitioned_df.select(
            concat_ws("", when(is_first_in_partition, lit(header)), "line_text")
        ).write.text(output_dir)
        return output_dir
