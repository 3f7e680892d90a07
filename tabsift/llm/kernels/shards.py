"""The two stages of substring deduplication: searching within each shard, then merging candidates across shards.

Both operate on window runs: the byte range from ``start`` to ``end`` of the document whose id is ``owner``.
A run with null ``data`` is a confirmed duplicate to be removed. A run with ``data`` is a candidate whose
windows may also occur in another shard, and ``ranks`` gives their suffix order among the windows that
their shard sends to the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tabsift.llm.kernels.anchors import anchor_runs, ngram_hashes, window_start_mask
from tabsift.llm.kernels.batches import (
    isin_sorted,
    from_flat_bytes,
    run_start_mask,
    to_flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tabsift.llm.kernels.suffix_arrays import (
    compute_lcp,
    merge_sorted_runs,
    build_suffix_array,
    uint64_windows,
)

MAX_OWNER_ID = int(np.iinfo(np.int64).max)
SPAN_SCHEMA = "owner bigint, text_hash bigint, start bigint, end bigint"
WINDOW_RUN_SCHEMA = f"{SPAN_SCHEMA}, shard int, bucket int, data binary, ranks binary"

_SPAN_COLUMNS = ["owner", "text_hash", "start", "end"]
# Each segment is terminated by its index, so consecutive duplicates do not form one long repeat.
_SEPARATOR_BYTES = 4


def anchor_tags(anchors: np.ndarray) -> np.ndarray:
    """Return the 32-bit tag identifying each anchor within its bucket. Collisions only send extra windows to the merge."""
    return anchors.astype(np.int32)


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so ascending hashes map to ascending buckets."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)


def search_shard(
    segments: pa.Table,
    shared_tags: np.ndarray,
    hot_anchors: np.ndarray,
    length: int,
    n_buckets: int,
) -> pa.Table:
    """Return a shard's window runs: cross-shard candidates, and duplicates of a lower document id in the same shard."""
    texts = segments["data"].to_pylist()
    terminated = [
        text + index.to_bytes(_SEPARATOR_BYTES) for index, text in enumerate(texts)
    ]
    data = np.frombuffer(b"".join(terminated), np.uint8)
    offsets = lengths_to_offsets(list(map(len, terminated)))
    is_window = window_start_mask(offsets, length + _SEPARATOR_BYTES)
    ranks, is_duplicate = _rank_windows(
        data,
        is_window,
        np.repeat(segments["owner"].to_numpy(), np.diff(offsets)),
        length,
    )

    duplicates = np.flatnonzero(is_duplicate & is_window)
    confirmed, run_starts = _build_window_runs(
        segments, offsets, duplicates, np.zeros_like(duplicates), length
    )
    confirmed = confirmed.append_column(
        "bucket", pa.array(assign_buckets(mix64(run_starts), n_buckets))
    )

    starts, counts, anchors = anchor_runs(data, is_window, length)
    is_hot = isin_sorted(anchors, hot_anchors)
    is_candidate = is_hot | pc.is_in(
        anchor_tags(anchors), pa.array(shared_tags)
    ).to_numpy(zero_copy_only=False)
    windows = concat_ranges(starts[is_candidate], counts[is_candidate])
    partition_keys = np.repeat(anchors[is_candidate], counts[is_candidate])
    is_hot = np.repeat(is_hot[is_candidate], counts[is_candidate])
    # A hot anchor would skew its bucket, so partition its windows by their own hashes instead.
    partition_keys[is_hot] = mix64(ngram_hashes(data, length, windows[is_hot]))
    partition_keys = partition_keys[~is_duplicate[windows]]
    windows = windows[~is_duplicate[windows]]
    candidates, run_starts = _build_window_runs(
        segments, offsets, windows, partition_keys, length
    )
    sizes = np.diff(run_starts, append=len(windows)) + length - 1
    buckets = assign_buckets(partition_keys, n_buckets)
    bucket_ranks = _rerank_within_buckets(buckets, ranks[windows])
    for name, column in {
        "bucket": pa.array(buckets[run_starts]),
        "data": from_flat_bytes(
            data[concat_ranges(windows[run_starts], sizes)], lengths_to_offsets(sizes)
        ),
        "ranks": from_flat_bytes(
            bucket_ranks.view(np.uint8),
            bucket_ranks.itemsize * np.append(run_starts, len(windows)),
        ),
    }.items():
        candidates = candidates.append_column(name, column)
    return pa.concat_tables([candidates, confirmed], promote_options="default")


def merge_bucket(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans to remove from one bucket's window runs, which must be sorted by ``owner``.

    The windows of each shard form a sorted sequence. Only the distinct windows seen so far are kept, each
    with its lowest owner id, so a passage uses the same memory regardless of how many shards contain it.
    """
    seen = np.empty((0, length), np.uint8)
    min_owners = np.empty(0, np.int64)
    for batch in batches:
        yield batch.filter(batch["data"].is_null()).select(_SPAN_COLUMNS)
        candidates = batch.filter(batch["data"].is_valid())
        if not len(candidates):
            continue
        # Deduplicate identical runs so that only the first occurrence is merged.
        codes = candidates["data"].dictionary_encode().indices.to_numpy()
        distinct = candidates.take(np.unique(codes, return_index=True)[1])
        merged, merged_indices, counts = _merge_shards(distinct, length)

        n_seen = len(seen)
        seen, indices = merge_sorted_runs(
            np.concatenate([seen, merged]), np.arange(n_seen + len(merged)) >= n_seen
        )
        window_indices = indices[n_seen:][merged_indices]
        prev_min_owners = min_owners
        min_owners = np.full(len(seen), MAX_OWNER_ID)
        min_owners[indices[:n_seen]] = prev_min_owners
        np.minimum.at(
            min_owners, window_indices, np.repeat(distinct["owner"].to_numpy(), counts)
        )

        offsets = to_flat_bytes(candidates["data"])[1]
        window_counts = counts[codes]
        window_min_owners = min_owners[window_indices][
            concat_ranges(lengths_to_offsets(counts)[codes], window_counts)
        ]
        duplicates = concat_ranges(offsets[:-1], window_counts)[
            window_min_owners < np.repeat(candidates["owner"].to_numpy(), window_counts)
        ]
        spans, _ = _build_window_runs(
            pa.table(candidates), offsets, duplicates, np.zeros_like(duplicates), length
        )
        yield from spans.select(_SPAN_COLUMNS).to_batches()


def _rerank_within_buckets(buckets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return dense ranks within each bucket, using the smallest integer type that fits."""
    distinct, inverse = np.unique(
        (buckets.astype(np.int64) << 32) | ranks, return_inverse=True
    )
    dense_ranks = np.arange(len(distinct))
    dense_ranks -= np.maximum.accumulate(dense_ranks * run_start_mask(distinct >> 32))
    return dense_ranks.astype(
        np.min_scalar_type(dense_ranks.max(initial=0)).newbyteorder("<")
    )[inverse]


def _merge_shards(
    candidates: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct windows, each input window's index into them, and the window count per candidate."""
    (data, offsets), (rank_bytes, rank_offsets) = to_flat_bytes(
        candidates["data"]
    ), to_flat_bytes(candidates["ranks"])
    counts = np.diff(offsets) - length + 1
    widths = np.repeat(np.diff(rank_offsets) // counts, counts)
    ranks = uint64_windows(rank_bytes)[lengths_to_offsets(widths)[:-1]].view(
        np.int64
    ) & ((1 << 8 * widths) - 1)
    sort_keys = (
        np.repeat(candidates["shard"].to_numpy().astype(np.int64) << 32, counts) | ranks
    )
    distinct_keys, first_indices, inverse = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    merged, indices = merge_sorted_runs(
        sliding_window_view(data, length)[
            concat_ranges(offsets[:-1], counts)[first_indices]
        ],
        distinct_keys >> 32,
    )
    return merged, indices[inverse], counts


def _rank_windows(
    data: np.ndarray, is_window: np.ndarray, owners: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each position, its window's lowest suffix rank and whether a lower owner id has the same window."""
    suffixes = build_suffix_array(data, length)
    _, ranks, tied = suffixes
    group_starts = np.flatnonzero(compute_lcp(data, suffixes, length) < length)
    group_sizes = np.diff(group_starts, append=len(tied))
    tied_owners = np.where(is_window[tied], owners[tied], MAX_OWNER_ID)
    ranks[tied] = np.repeat(ranks[tied[group_starts]], group_sizes)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[tied] = tied_owners > np.repeat(
        np.minimum.reduceat(tied_owners, group_starts), group_sizes
    )
    return ranks, is_duplicate


def _build_window_runs(
    sources: pa.Table,
    offsets: np.ndarray,
    windows: np.ndarray,
    partition_keys: np.ndarray,
    length: int,
) -> tuple[pa.Table, np.ndarray]:
    """Return one row per run of consecutive windows sharing a partition key, and each run's start index in ``windows``."""
    rows = np.searchsorted(offsets, windows, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(windows - np.arange(len(windows)))
        | run_start_mask(partition_keys)
        | run_start_mask(rows)
    )
    run_sources = sources.select(["owner", "text_hash", "start", "shard"]).take(
        rows[run_starts]
    )
    starts = (
        run_sources["start"].to_numpy()
        + windows[run_starts]
        - offsets[rows[run_starts]]
    )
    ends = starts + np.diff(run_starts, append=len(windows)) + length - 1
    columns = [
        run_sources["owner"],
        run_sources["text_hash"],
        starts,
        ends,
        run_sources["shard"],
    ]
    return pa.table(columns, [*_SPAN_COLUMNS, "shard"]), run_starts
