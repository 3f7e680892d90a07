"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabsift.llm.components import connected_components
from tabsift.llm.frames import (
    document_key,
    left_join_lookup,
    named,
    repartition_if_small,
    text_or_empty,
    with_text_columns,
)
from tabsift.llm.kernels.batches import rebatch_by_key
from tabsift.llm.kernels.hamming import simhash_fingerprint, find_spanning_edges
from tabsift.operators.lookup import SizedTable, shuffle_left_join
from tabsift.workspace import checkpoint

_TARGET_BUCKET_ROWS = 64


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group near duplicates and return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is a single shingle. Fingerprints are connected if their Hamming distance is at most ``max_distance``,
    and ``component_id`` is the smallest id in the connected component. The search misses no such pair.

    Text is never truncated. Null or empty text has fingerprint 0 and is matched like any other. A tied
    SimHash bit is set to 0. Duplicate rows are preserved. Rows with null ids are matched too, but
    ``component_id`` is null only if the component has no other id. Empty input gives empty output, and
    other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    joined_df = _find_group_representatives(fingerprints, max_distance).join_to(
        fingerprints, ["fingerprint"], "left"
    )
    return joined_df.select(
        "doc_id",
        "fingerprint",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, with its columns unchanged.

    The row with the smallest id is kept (nulls last), with ties broken by text hash. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    join_key = document_key()
    members_df = _find_group_representatives(fingerprints, max_distance).join_to(
        fingerprints, ["fingerprint"]
    )
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_hash") == col("first.text_hash")
    )
    keep_counts = SizedTable.measure(
        members_df.groupBy(*join_key).agg(count_if(is_first).alias("n_staying"))
    )
    joined_df = left_join_lookup(docs, join_key, keep_counts)
    deduped_df = joined_df.where("n_staying IS NULL OR n_staying = 1")
    if not keep_counts.rows.where("n_staying > 1").isEmpty():
        deduped_df = deduped_df.union(
            joined_df.where("n_staying > 1").dropDuplicates(list(join_key))
        )
    return deduped_df.select("row.*")


def link_fingerprints(
    fingerprints: SizedTable,
    max_distance: int,
    n_pivots: int = 32,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values, giving the same components as all close pairs.

    Fingerprints within ``max_distance`` bits differ in at most that many bit blocks, so they share a bucket
    under at least one mask. Buckets with more than ``slice_rows`` rows are split into slices, and each pair of
    slices forms a cell. Tasks search their cells using pivot distance tables and return only spanning edges.
    """
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in _block_masks(fingerprints.n_rows, max_distance)
        )
    )
    bucketed_df = fingerprints.rows.select(
        "fingerprint", explode(masks).alias("mask")
    ).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )
    slice_counts = bucketed_df.groupBy("bucket").agg(
        ceil(count("*") / slice_rows).alias("n_slices")
    )
    sliced_df = (
        SizedTable.measure(slice_counts.where("n_slices > 1"))
        .join_to(bucketed_df, ["bucket"], "left")
        .fillna(1, "n_slices")
    )
    slice_id = pmod(xxhash64("fingerprint"), col("n_slices"))
    other_slice_id = col("other")
    cells_df = sliced_df.withColumn(
        "other", explode(sequence(lit(0), col("n_slices") - 1))
    ).select(
        xxhash64(
            "bucket",
            least(slice_id, other_slice_id),
            greatest(slice_id, other_slice_id),
        ).alias("cell"),
        "fingerprint",
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            edges = find_spanning_edges(
                batch["cell"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                max_distance,
                n_pivots,
            )
            yield pa.record_batch(list(edges), ["a", "b"])

    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [simhash_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    keyed_df = repartition_if_small(docs).select(*named(document_key()), "text")
    return checkpoint(
        with_text_columns(
            keyed_df, text_or_empty(), "fingerprint bigint", hash_batch
        ).drop("text")
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> SizedTable:
    """Map each ``fingerprint`` in a multi-row group to the key of the group's representative document, ``first``."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_fingerprints = SizedTable.measure(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    members_df = checkpoint(
        shuffle_left_join(
            distinct_fingerprints.rows,
            components.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
        )
        .where("n_rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = SizedTable.measure(
        members_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    return SizedTable.measure(
        representatives.join_to(members_df.drop("first"), ["component"]).drop(
            "component"
        )
    )


def _block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed 64-bit masks such that any ``max_distance`` bits are all excluded by at least one mask.

    More blocks mean more masks but longer bucket keys, so the block count scales with the number of fingerprints.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31")
    n_blocks = max_distance + 1
    while n_fingerprints > _TARGET_BUCKET_ROWS * 2 ** (
        64 * (n_blocks - max_distance) / n_blocks
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        mask - (mask >> 63 << 64)
        for mask in map(sum, combinations(blocks, n_blocks - max_distance))
    ]
