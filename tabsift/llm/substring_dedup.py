"""Exact substring deduplication: remove passages found in an earlier document, using sharded suffix arrays.

1. Texts are split into overlapping segments and partitioned into shards of roughly equal size. Similar
   segments are co-located, so most duplicates are resolved within a shard.
2. Anchors, roughly one per eleven bytes, identify which windows of a shard may also occur in another shard.
3. Each shard builds its suffix and LCP arrays, and marks the windows that also occur under a smaller id.
4. Unresolved windows are shuffled out of their shards as sorted runs, which are merged by binary search.

Hashes are only used for partitioning. Every match is found by comparing the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tabsift.llm.frames import (
    named,
    repartition_if_small,
    unpack_row,
    with_text_columns,
)
from tabsift.llm.kernels import anchors, batches, shards
from tabsift.operators.lookup import SizedTable, join_salted
from tabsift.session import temporary_conf_defaults
from tabsift.workspace import checkpoint

# An anchor is hot if it occurs this often in a sample of the segments. This only affects how its windows are routed.
_HOT_SAMPLE = 1 / 256
_HOT_COUNT = 32
_MAX_HOT_ANCHORS = 1 << 20
_SEGMENT_KEY = ("owner", "text_hash", "start")
# Clean up the search's shuffle files before the texts are shuffled again for span removal.
_SEARCH_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_CUT_SCHEMA = (
    "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are always evaluated against
    the original input. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal ranges, end exclusive) and
    ``kept_bytes`` (the remaining text, as binary because a span boundary may split a multi-byte character).
    ``shard_bytes`` sets the size of each task's suffix array and does not affect the result.

    Null text is treated as empty, and text is never truncated. Rows with the same id, including exact duplicates,
    are not deduplicated against each other and are all preserved. Null ids sort last. Empty input gives empty
    output, and existing columns with the output names are overwritten.
    """
    if not 0 < min_bytes <= shard_bytes:
        raise ValueError("min_bytes must lie between 1 and shard_bytes")
    owner_id = coalesce(col("doc_id").cast("bigint"), lit(shards.MAX_OWNER_ID))
    join_key = {"owner": owner_id, "text_hash": xxhash64(_text_as_binary("text"))}
    texts = repartition_if_small(docs).select(
        *named(join_key), _text_as_binary("text").alias("data")
    )
    with temporary_conf_defaults(docs.sparkSession, _SEARCH_SETTINGS):
        spans = _find_repeated_spans(
            _split_into_segments(texts, min_bytes, math.ceil(shard_bytes / 16)),
            min_bytes,
            shard_bytes,
        )
        sorted_spans = sort_array(collect_set(array("start", "end")))
        spans_by_doc = checkpoint(
            spans.groupBy(*join_key).agg(sorted_spans.alias("spans"))
        )

    joined_df = join_salted(
        docs.select(struct("*").alias("row"), *named(join_key)),
        spans_by_doc,
        list(join_key),
        "left",
    )
    text_bytes = _text_as_binary("row.text")
    removal_result = arrow_udf(_remove_spans, _CUT_SCHEMA)(
        when(isnotnull("spans"), text_bytes), "spans"
    )
    kept_bytes = when(isnull("spans"), text_bytes).otherwise(col("cut.kept_bytes"))
    output_cols = {
        "n_bytes": F.length(text_bytes).cast("bigint"),
        "n_removed": (F.length(text_bytes) - F.length(kept_bytes)).cast("bigint"),
        "removed_spans": col("cut.removed_spans"),
        "kept_bytes": kept_bytes,
    }
    return unpack_row(joined_df.withColumn("cut", removal_result), output_cols)


def _text_as_binary(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit("")).cast("binary")


def _split_into_segments(texts: DataFrame, length: int, stride: int) -> DataFrame:
    """Split texts into segments that overlap just enough for every window to be contained in exactly one."""
    last_start = F.length("data").cast("bigint") - length
    starts = sequence(lit(0), last_start, lit(stride))
    exploded_df = texts.where(last_start >= 0).withColumn("start", explode(starts))
    return exploded_df.withColumn(
        "data", substring("data", col("start").cast("int") + 1, stride + length - 1)
    )


def _find_repeated_spans(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    sharded_df, n_shards = _assign_shards(segments, length, shard_bytes)
    hot = segments.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(segments, length)
    )

    def search_shard(shard: pa.Table, shared_tags: pa.Table) -> pa.Table:
        return shards.search_shard(
            shard, shared_tags["tag"].to_numpy(), hot.value, length, n_shards
        )

    def merge_runs(run_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in run_batches
            for chunk in batches.split_by_key(batch, "bucket")
        )
        for _, bucket_chunks in groupby(chunks, lambda chunk: chunk["bucket"][0]):
            yield from shards.merge_bucket(bucket_chunks, length)

    shared_tags_df = _find_shared_tags(sharded_df, hot, length, n_shards)
    runs_df = (
        sharded_df.groupBy("shard")
        .cogroup(shared_tags_df.groupBy("shard"))
        .applyInArrow(search_shard, shards.WINDOW_RUN_SCHEMA)
    )
    return (
        runs_df.repartition("bucket")
        .sortWithinPartitions("bucket", "owner")
        .mapInArrow(merge_runs, shards.SPAN_SCHEMA)
    )


def _assign_shards(
    segments: DataFrame, length: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Assign each segment a ``shard`` by its MinHash (``family``), salting families larger than a third of a shard."""
    hashed_df = with_text_columns(
        segments,
        col("data"),
        "family bigint",
        lambda texts: [anchors.text_minhashes(texts, length)],
        slice_bytes=1 << 18,
    )
    segment_counts = hashed_df.groupBy(
        "family", *_SEGMENT_KEY, F.length("data").alias("n_bytes")
    ).count()
    family_sizes = checkpoint(
        segment_counts.groupBy("family").agg(
            F.sum("n_bytes").alias("n_bytes"), F.max("count").alias("count")
        )
    )
    total_bytes, max_copies = family_sizes.agg(F.sum("n_bytes"), F.max("count")).first()
    if (max_copies or 0) > 1:
        # Salting cannot spread exact duplicate rows across shards, and they add nothing to the search.
        hashed_df = hashed_df.distinct()
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    salt_counts = family_sizes.select(
        "family", ceil(3 * col("n_bytes") / shard_bytes).alias("n_parts")
    )
    joined_df = SizedTable.measure(salt_counts.where("n_parts > 1")).join_to(
        hashed_df, ["family"], "left"
    )
    salt = pmod(xxhash64(*_SEGMENT_KEY), coalesce("n_parts", lit(1)))
    shard_id = pmod(xxhash64("family", salt), lit(n_shards)).cast("int")
    return joined_df.select(*segments.columns, shard_id.alias("shard")), n_shards


def _find_hot_anchors(segments: DataFrame, length: int) -> np.ndarray:
    def extract_anchors(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = anchors.text_anchors(texts, length)
        return [pa.ListArray.from_arrays(offsets, hashes.view(np.int64))]

    sampled_df = with_text_columns(
        segments.sample(_HOT_SAMPLE, seed=0),
        col("data"),
        "anchors array<bigint>",
        extract_anchors,
    )
    anchor_counts = (
        sampled_df.select(explode("anchors").alias("anchor")).groupBy("anchor").count()
    )
    top_anchors = (
        anchor_counts.where(col("count") >= _HOT_COUNT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(top_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _find_shared_tags(
    sharded_df: DataFrame, hot: Broadcast, length: int, n_buckets: int
) -> DataFrame:
    """For each ``shard``, return the ``tag`` of every non-hot anchor that also occurs in another shard."""

    def emit_tags(shard: pa.Table) -> pa.Table:
        hashes = np.sort(
            anchors.text_anchors(shard["data"].combine_chunks(), length)[0]
        )
        hashes = hashes[
            batches.run_start_mask(hashes) & ~batches.isin_sorted(hashes, hot.value)
        ]
        buckets = shards.assign_buckets(hashes, n_buckets)
        tags = shards.anchor_tags(hashes)
        starts = np.flatnonzero(batches.run_start_mask(buckets))
        packed = batches.from_flat_bytes(
            tags.view(np.uint8), tags.itemsize * np.append(starts, len(tags))
        )
        return pa.table(
            {
                "bucket": buckets[starts],
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "tags": packed,
            }
        )

    def filter_shared_tags(bucket: pa.Table) -> pa.Table:
        data, offsets = batches.to_flat_bytes(bucket["tags"].combine_chunks())
        shard_ids = np.repeat(bucket["shard"].to_numpy(), np.diff(offsets) // 4)
        pairs = np.sort((data.view(np.int32).astype(np.int64) << 32) | shard_ids)
        shared_pairs = pairs[
            batches.repeated_run_indices(batches.run_start_mask(pairs >> 32))
        ]
        return pa.table(
            {
                "shard": shared_pairs.astype(np.int32),
                "tag": (shared_pairs >> 32).astype(np.int32),
            }
        )

    # Spark reuses the same shuffle for this step and for the shard search.
    tags_df = sharded_df.groupBy("shard").applyInArrow(
        emit_tags, "bucket int, shard int, tags binary"
    )
    return tags_df.groupBy("bucket").applyInArrow(
        filter_shared_tags, "shard int, tag int"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans, kept_bytes = [], []
    for text, sorted_spans in zip(texts, spans):
        merged: list[tuple[int, int]] = []
        for start, end in (
            sorted_spans.values.flatten().to_numpy().reshape(-1, 2).tolist()
            if text.is_valid
            else []
        ):
            if merged and start <= merged[-1][1]:
                start, end = merged[-1][0], max(merged.pop()[1], end)
            merged.append((start, end))
        data, offsets = text.as_py() or b"", [
            0,
            *(offset for span in merged for offset in span),
            None,
        ]
        removed_spans.append(merged)
        kept_bytes.append(
            b"".join(data[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = [pa.array(removed_spans, spans_type), pa.array(kept_bytes, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed_spans", "kept_bytes"])
