"""Suffix array and longest common prefix (LCP) construction for one text shard, and merging of sorted runs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabsift.llm.kernels.batches import run_start_mask, repeated_run_indices

_LANE_LENGTH = 32
_CHUNK_LENGTH = 1 << 13


def uint64_windows(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, "<u8", padded, strides=(1,))


class SuffixArray(NamedTuple):
    """A suffix array (``order``, with the empty suffix first) and its inverse (``ranks``).

    ``alike`` lists, in sorted order, all suffixes that may share a prefix of the requested length with another suffix.
    """

    order: np.ndarray
    ranks: np.ndarray
    alike: np.ndarray


def build_suffix_array(data: np.ndarray, prefix_length: int) -> SuffixArray:
    """Sort all suffixes by at least their first ``prefix_length`` bytes (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes are first sorted by as many symbols as fit in a machine word. Each pass then
    refines only the unsorted groups, keyed by the group of the suffix ``depth`` bytes ahead, and doubles ``depth``.
    """
    n, index_bits = len(data), len(data).bit_length()
    keys, depth = _pack_leading_symbols(data, 63 - index_bits)
    keys, suffixes = _sort_by_key(keys, np.arange(n, dtype=np.int32), index_bits)
    order = np.append(n, suffixes)
    slots = np.arange(1, n + 1, dtype=np.int32)
    is_group_start = run_start_mask(keys)
    # Suffixes that are still tied form a group, whose id is its first slot in the suffix array.
    group_ids = np.zeros(n + 1, np.int32)
    candidate_slots = slots
    while True:
        group_ids[suffixes] = np.maximum.accumulate(slots * is_group_start)
        unsorted = repeated_run_indices(is_group_start)
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        is_group_start = is_group_start[unsorted]
        candidate_slots = slots if depth <= prefix_length else candidate_slots
        if depth >= prefix_length or not len(slots):
            break
        secondary_keys = group_ids[depth:].take(suffixes, mode="clip")
        for chunk in _cache_sized_slices(is_group_start):
            keys = (np.cumsum(is_group_start[chunk]) << index_bits) | secondary_keys[
                chunk
            ]
            keys, suffixes[chunk] = _sort_by_key(keys, suffixes[chunk], index_bits)
            is_group_start[chunk], order[slots[chunk]] = (
                run_start_mask(keys),
                suffixes[chunk],
            )
        depth *= 2
    group_ids[suffixes] = slots
    return SuffixArray(order, group_ids, order[candidate_slots])


def compute_lcp(
    data: np.ndarray, suffix_array: SuffixArray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each ``alike`` suffix and its predecessor, capped at ``max_lcp`` (Kasai et al., 2001).

    In text order the LCP decreases by at most one per byte, so each comparison resumes where the previous
    one ended. Suffix order is arbitrary beyond ``max_lcp``, so a capped comparison is resumed only if the
    distance to the predecessor is unchanged. Suffixes are split into vectorized lanes that advance in
    lockstep, comparing eight bytes at a time.
    """
    n = len(data)
    words = uint64_windows(data, max_lcp)
    starts = np.pad(
        np.sort(suffix_array.alike),
        (0, -len(suffix_array.alike) % _LANE_LENGTH),
        constant_values=n,
    )
    lanes = starts.reshape(-1, _LANE_LENGTH).T.astype(np.int64, order="C")
    lcp_by_start = np.zeros(n + 1, np.int32)
    match_end, distance, is_exact = lanes[0], 0, True
    for suffix, predecessor in zip(
        lanes, suffix_array.order[suffix_array.ranks[lanes] - 1]
    ):
        lcp = np.maximum(match_end - suffix, 0) * (
            is_exact | (suffix - predecessor == distance)
        )
        limit = np.minimum(n - np.maximum(suffix, predecessor), max_lcp)
        active = np.arange(len(suffix))
        while len(active := active[lcp[active] < limit[active]]):
            n_matching = _count_matching_bytes(
                words[(suffix + lcp)[active]] ^ words[(predecessor + lcp)[active]]
            )
            lcp[active] += n_matching
            active = active[n_matching == 8]
        lcp_by_start[suffix] = lcp = np.minimum(lcp, limit)
        match_end = suffix + lcp
        distance = suffix - predecessor
        is_exact = lcp < max_lcp
    return lcp_by_start[suffix_array.alike]


def merge_sorted_runs(
    keys: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of sorted, distinct byte rows. Return the sorted unique rows and each input row's index in them.

    ``run_ids`` identifies each row's run, and the rows of a run must be contiguous. Runs are merged pairwise
    by binary-searching the left run for the rows of the right run. Prefixing each row with its pair index
    lets a single search handle all pairs in a merge level.
    """
    run_ids = np.cumsum(run_start_mask(run_ids)) - 1
    width = keys.shape[1] + 4
    rows = np.pad(keys, ((0, 0), (4, 0)))
    inverse = np.arange(len(keys))
    while run_ids.any():
        rows[:, :4] = (run_ids >> 1).astype(">u4").view(np.uint8).reshape(-1, 4)
        strings = rows.view(f"S{width}").ravel()
        is_right = (run_ids & 1).astype(bool)
        left = strings[~is_right]
        right = strings[is_right]
        insert_at = np.searchsorted(left, right)
        is_new = left.take(insert_at, mode="clip") != right
        left_targets = (
            np.arange(len(left))
            + np.cumsum(np.bincount(insert_at[is_new], minlength=len(left) + 1))[:-1]
        )
        targets = np.empty(len(rows), np.int64)
        targets[~is_right] = left_targets
        targets[is_right] = np.where(
            is_new,
            insert_at + np.cumsum(is_new) - 1,
            left_targets.take(insert_at, mode="clip"),
        )
        sources = np.empty(len(left) + is_new.sum(), np.int64)
        sources[targets] = np.arange(len(rows))
        rows = rows.take(sources, axis=0)
        run_ids = run_ids[sources] >> 1
        inverse = targets[inverse]
    return rows[:, 4:], inverse


def _pack_leading_symbols(data: np.ndarray, n_bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an ``n_bits`` key. Return the keys and the number of symbols per key.

    Symbols are encoded using only the byte values that occur in ``data``.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.int32)
    pair_bits = 2 * max(1, int(codes[-1]).bit_length())
    depth = n_bits // pair_bits * 2
    symbols = np.concatenate([codes.take(data), np.zeros(depth, np.int32)])
    pairs = (symbols[:-1] << pair_bits // 2) | symbols[1:]
    keys = pairs[: len(data)].astype(np.int64)
    for offset in range(2, depth, 2):
        keys <<= pair_bits
        keys |= pairs[offset : offset + len(data)]
    return keys, depth


def _cache_sized_slices(is_group_start: np.ndarray) -> Iterator[slice]:
    """Yield roughly cache-sized slices that never split a group."""
    start = 0
    while start < len(is_group_start):
        remaining = is_group_start[start + _CHUNK_LENGTH :]
        gap = int(remaining.argmax()) if len(remaining) else 0
        end = (
            start + _CHUNK_LENGTH + gap
            if len(remaining) and remaining[gap]
            else len(is_group_start)
        )
        yield slice(start, end)
        start = end


def _sort_by_key(
    keys: np.ndarray, indices: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key.

    If a key and its index fit in one machine word, sort the packed values, which is several times faster than argsort.
    """
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], indices[order]
    keys <<= index_bits
    keys |= indices
    keys.sort()
    indices = keys & ((1 << index_bits) - 1)
    return np.right_shift(keys, index_bits, out=keys), indices


def _count_matching_bytes(xor_diff: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~xor_diff & (xor_diff - np.uint64(1))) >> 3
