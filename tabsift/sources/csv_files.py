"""Read CSV datasets of unknown schema as string columns, and write results as CSV."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    from_csv,
    get,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    url_encode,
    when,
)

from tabsift.functions.cells import split_line, trim_cell
from tabsift.sources.paths import (
    check_safe_to_overwrite,
    read_first_bytes,
    is_inside,
    escape_glob,
    requires_ascii_names,
)
from tabsift.workspace import checkpoint

# plain: every comma is a delimiter, and blank lines are kept as rows.
# quoted: double-quoted fields may contain commas, and blank lines are skipped.
DIALECTS = ("plain", "quoted")

# Output follows RFC 4180: quotes are doubled, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default, the parser treats U+0000 next to a quote as an escape character and drops it.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"charToEscapeQuoteEscaping": '"'}

# Spark writes null and the empty string to the same partition directory; this sentinel distinguishes them.
_EMPTY_PARTITION_VALUE = "__EMPTY__"

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvTable:
    """The data rows of a CSV dataset as untrimmed strings.

    Header names may be empty or duplicated, so the columns of ``rows`` are named by position and
    ``names`` holds the header. Fields missing from a short line are null.
    """

    names: tuple[str, ...]
    rows: DataFrame

    def named(self) -> DataFrame:
        """Return the rows with columns renamed to the header names."""
        return self.rows.toDF(*self.names)


def read_csv(spark: SparkSession, path: str, dialect: str = "plain") -> CsvTable:
    """Read a CSV file, directory or glob, using the first line of the first file by name as the header.

    Invalid UTF-8 bytes become the replacement character. A byte-order mark (BOM) is kept as part of the header.
    """
    raw_df = spark.read.text(path)
    header = _read_first_line(spark, raw_df.inputFiles())
    lines_df = (
        _drop_bom_stripped_headers(raw_df, header[1:])
        if header.startswith(_BYTE_ORDER_MARK)
        else raw_df
    )
    return parse_lines(lines_df.select(make_valid_utf8("value")), header, dialect)


def parse_lines(lines_df: DataFrame, header: str, dialect: str = "plain") -> CsvTable:
    """Parse a single-column DataFrame of lines into the header's columns, dropping lines equal to the header."""
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")
    line = col("line")
    data_df = lines_df.toDF("line").where(line != header)
    if dialect == "plain":
        names = header.split(",")
        fields_df = data_df.select(split_line(line).alias("fields"))
        cells = [get("fields", i) for i in range(len(names))]
    else:
        names = next(csv.reader([header])) or [""]
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        fields_df = data_df.where(trim_cell(line) != "").select(
            from_csv(line, schema, _CSV_READ_OPTIONS).alias("fields")
        )
        cells = [nullif(col(f"fields.c{i}"), lit("")) for i in range(len(names))]
    return CsvTable(
        tuple(names),
        fields_df.select(*[cell.alias(f"c{i}") for i, cell in enumerate(cells)]),
    )


def resolve_result_path(
    spark: SparkSession, output_dir: str, name: str, input_path: str
) -> str:
    """Return the output path for the result ``name``, raising ``ValueError`` if it would overwrite the input."""
    path = f"{output_dir}/{name}"
    if is_inside(spark, input_path, path):
        raise ValueError(f"Writing {path} would replace the input {input_path}")
    return path


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as a directory of CSV files with headers, overwriting any previous result.

    An empty DataFrame produces a header-only file.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite", header=True, emptyValue=""
    )


def write_csv_per_group(rows: DataFrame, groups_df: DataFrame, path: str) -> None:
    """Write one CSV partition per group to ``path/<key>=<value>``, overwriting all existing partitions.

    ``groups_df`` must have the partition key as its only column. Empty groups get a header-only file.
    """
    check_safe_to_overwrite(rows.sparkSession, path)
    (key,) = groups_df.columns
    partition_value = _encode_partition_value(
        col(key), requires_ascii_names(rows.sparkSession, path)
    )
    keyed_df = rows.withColumn(key, partition_value)
    writer = (
        keyed_df.hint("rebalance", key)
        .write.options(**_CSV_OPTIONS, partitionOverwriteMode="static")
        .partitionBy(key)
    )
    writer.csv(path, mode="overwrite", header=True, emptyValue="")
    empty_groups_df = groups_df.select(partition_value.alias(key)).subtract(
        keyed_df.select(key)
    )
    headers_df = empty_groups_df.select(
        key, *[lit(name).alias(name) for name in rows.columns if name != key]
    )
    headers_df.write.options(**_CSV_OPTIONS).partitionBy(key).csv(
        path, mode="append", header=False
    )


def read_csv_result(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Read the output of `write_csv`, matching columns by position. Empty cells are read as null.

    Set ``multi_line`` if cells may contain line breaks. Each file is then read by a single task.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS).schema(schema)
    return reader.csv(escape_glob(path), header=True, multiLine=multi_line)


def _read_first_line(spark: SparkSession, file_uris: Sequence[str]) -> str:
    for path in sorted(map(unquote, file_uris)):
        first_block_df = spark.read.text(escape_glob(path)).where(
            col("_metadata.file_block_start") == 0
        )
        for (line,) in first_block_df.select(make_valid_utf8("value")).take(1):
            bom_bytes = _BYTE_ORDER_MARK.encode()
            return (
                _BYTE_ORDER_MARK + line
                if read_first_bytes(spark, path, len(bom_bytes)) == bom_bytes
                else line
            )
    return ""


def _drop_bom_stripped_headers(lines_df: DataFrame, stripped_header: str) -> DataFrame:
    """Drop ``stripped_header`` only where it is a file's first line, since the reader strips the BOM only there."""
    matches_header = make_valid_utf8("value") == stripped_header
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    flagged_df = lines_df.select(
        "_metadata.file_path", position, matches_header.cast("int").alias("alike")
    )
    extra_matches_df = flagged_df.groupBy("file_path").agg(
        (F.sum("alike") - min_by("alike", "place")).cast("int").alias("n")
    )
    return lines_df.where(~matches_header).union(
        checkpoint(extra_matches_df).select(
            explode(array_repeat(lit(stripped_header), "n"))
        )
    )


def _encode_partition_value(value: Column, ascii_only: bool) -> Column:
    text = value.cast("string")
    return when(text == "", _EMPTY_PARTITION_VALUE).otherwise(
        url_encode(text) if ascii_only else text
    )
