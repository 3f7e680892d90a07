"""Streaming ingestion of raw CSV lines into cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, size, transform
from pyspark.sql.streaming import DataStreamWriter

from tabsift.functions.cells import trim_cell
from tabsift.sources.line_archive import LineArchive
from tabsift.streaming.job import StreamJob

_SCHEMA = "line_id bigint, cells array<string>, is_ragged boolean, dataset_path string"


class CsvIngest(StreamJob):
    """Appends CSV data rows to a table partitioned by dataset.

    Cells are trimmed, and each row is padded or truncated to the width of its header in ``archive``.
    Spark's file sink logs the files it commits, which makes the append exactly-once.
    """

    def __init__(self, archive: LineArchive, folder: str):
        super().__init__(archive.lines.sparkSession, folder)
        self._archive = archive
        self._table = f"{folder}/rows"

    def result(self) -> DataFrame:
        """Return the ingested rows with ``line_id``, ``dataset_path``, the ``cells`` array and the ``is_ragged`` flag."""
        stored_df = self._spark.read.schema(_SCHEMA).parquet(self._table)
        # An empty partition value is read back as null. Dataset names are never null, so restore the empty string.
        return stored_df.fillna("", "dataset_path").select(
            "line_id", "dataset_path", "cells", "is_ragged"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed_df = self._archive.data_lines(stream).select(
            "line_id",
            "dataset_path",
            transform("names", lambda _, index: trim_cell(get("fields", index))).alias(
                "cells"
            ),
            (size("fields") != size("names")).alias("is_ragged"),
        )
        return (
            parsed_df.writeStream.format("parquet")
            .partitionBy("dataset_path")
            .option("path", self._table)
        )
