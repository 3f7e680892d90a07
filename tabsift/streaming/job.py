"""Base classes for streaming jobs, covering checkpoint location, triggers and deduplication."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabsift.session import is_local, temporary_conf_defaults

# Duplicates can arrive arbitrarily late, so deduplication state is never evicted and would outgrow the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``) or with ``availableNow`` if omitted."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self._folder}/progress"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _start_lock, temporary_conf_defaults(
            stream.sparkSession, _get_rocksdb_conf(stream.sparkSession)
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""


class MicroBatchJob(StreamJob):
    """A job that writes each micro-batch as a new version of its tables, using the batch ID as the version.

    Spark replays an interrupted batch with the same rows. The replay rewrites the same version, so
    writes are idempotent and no row is lost or counted twice.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._prepare(stream).writeStream.foreachBatch(self._store)

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, version: int) -> None:
        """Write ``version`` of the job's tables from ``batch_df`` and earlier versions."""


def first_deliveries(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate the stream on ``key_columns``, regardless of how late the duplicates arrive.

    Streaming deduplication has no partial aggregation and would send every duplicate of a hot key to
    one task, so each Arrow batch is deduplicated before the shuffle.
    """
    key_names = list(key_columns)

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_names)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_names, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_names
    )


def _get_rocksdb_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark configuration for using the RocksDB state store."""
    conf = dict(_STATE_STORE_CONF)
    if is_local(spark):
        # Stateful partitions are never coalesced, and local mode gains nothing from 200 RocksDB instances.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return conf
