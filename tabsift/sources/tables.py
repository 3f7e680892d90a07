"""Read ``<folder>/<name>.parquet`` input tables, read and write Parquet results, and create small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsift.sources.paths import check_safe_to_overwrite, escape_glob

# Always overwrite all partitions and write a _SUCCESS marker, regardless of the cluster's defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a directory of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 256 << 30
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of bounded size."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    # The file source requires a directory or a glob; the braces turn a single file name into a glob.
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        f"{escape_glob(folder)}/{{{name}.parquet}}"
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, overwriting any previous output at ``path``."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.options(**_WRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet files with an explicit schema. Return an empty DataFrame if no paths are given."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not start a Python worker.

    Rows shorter than the schema are padded with nulls.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
