"""Validate delivered files against their dataset's header before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, min_by, size, when

from tabsift.functions.cells import split_line, trim_cell
from tabsift.sources.line_archive import LineArchive
from tabsift.sources.tables import write_parquet

# Name of the quarantine table within the audit output directory.
QUARANTINE = "quarantine"

_INVALID_LINE_TYPES = ("blank", "short", "long")


def audit_files(archive: LineArchive, output_dir: str) -> DataFrame:
    """Count each file's header, blank, short, long and good lines, and quarantine the invalid ones.

    Blank, short and long lines are written to the Parquet table ``output_dir/quarantine`` with their ``reason``.
    The report also counts lines containing quotes and flags whether each file starts with the header.
    """
    line_text = col("line_text")
    n_fields = size(split_line(line_text))
    n_expected_fields = size("names")
    line_type = (
        when(line_text == col("header"), "header")
        .when(trim_cell(line_text) == "", "blank")
        .when(n_fields == n_expected_fields, "good")
        .when(n_fields < n_expected_fields, "short")
        .otherwise("long")
    )
    classified_lines = archive.headers.join_to(
        archive.lines, ["dataset_path"]
    ).withColumn("reason", line_type)

    invalid_lines = classified_lines.where(
        col("reason").isin(*_INVALID_LINE_TYPES)
    ).drop("header", "names")
    write_parquet(invalid_lines, f"{output_dir}/{QUARANTINE}")

    return classified_lines.groupBy("dataset_path", "file_name").agg(
        *[
            count_if(col("reason") == reason).alias(f"n_{reason}")
            for reason in ("header", *_INVALID_LINE_TYPES, "good")
        ],
        count_if(line_text.contains('"')).alias("n_quoted"),
        min_by(col("reason") == "header", "line_id").alias("header_matches"),
    )
