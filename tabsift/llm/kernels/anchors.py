"""Minimizers (Roberts et al., 2004): a window's anchor is the minimum hash of the n-grams within it.

Identical windows have identical anchors, and adjacent windows usually share an anchor. A small set of
anchors therefore identifies the windows that may be duplicated elsewhere, with no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabsift.llm.kernels.batches import HASH_BASE, run_start_mask, to_flat_bytes, mix64
from tabsift.llm.kernels.suffix_arrays import uint64_windows

_CACHE_BLOCK = 1 << 15
_MINHASH_NGRAM_BYTES = 24


def ngram_hashes(
    data: np.ndarray, length: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the ``length`` bytes at each of ``starts``, or at every valid position by default."""
    n = max(0, len(data) - length + 1)
    words = uint64_windows(data) if starts is not None else uint64_windows(data).copy()
    hashes = np.zeros(n if starts is None else len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), max(0, length - 8)]:
        chunk = words[offset : offset + n] if starts is None else words[starts + offset]
        # The byte swap moves the well-mixed high bits to the low end before the next word is added.
        hashes.byteswap(inplace=True)
        hashes += chunk if length >= 8 else chunk & np.uint64(256**length - 1)
        hashes *= HASH_BASE
    return hashes


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a window of ``length`` bytes fits within a single segment."""
    sizes = np.diff(offsets)
    n_windows = np.maximum(sizes - length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_windows, sizes - n_windows]).ravel(),
    )


def anchor_runs(
    data: np.ndarray, is_window: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and anchor of each run of consecutive windows that share an anchor."""
    ngram_size = max(1, 3 * length // 5)
    n_grams = length - ngram_size + 1
    min_hashes = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - length + 1, _CACHE_BLOCK):
        hashes = ngram_hashes(
            data[start : start + _CACHE_BLOCK + length - 1], ngram_size
        )
        covered = 1
        while step := min(covered, n_grams - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        min_hashes[start : start + len(hashes)] = hashes
    starts = np.flatnonzero(run_start_mask(min_hashes) | run_start_mask(is_window))
    lengths = np.diff(starts, append=len(data))
    is_valid = is_window[starts]
    return starts[is_valid], lengths[is_valid], mix64(min_hashes[starts[is_valid]])


def text_anchors(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchors of all windows in ``texts`` and each text's offset into the anchor array."""
    data, offsets = to_flat_bytes(texts)
    starts, _, anchors = anchor_runs(data, window_start_mask(offsets, length), length)
    return anchors, np.searchsorted(starts, offsets)


def text_minhashes(texts: pa.Array, length: int) -> np.ndarray:
    """Return one MinHash per text; texts must have at least ``length`` bytes. Near-duplicates usually share a value."""
    data, offsets = to_flat_bytes(texts)
    ngram_size = min(length, _MINHASH_NGRAM_BYTES)
    bounds = np.column_stack([offsets[:-1], offsets[1:] - ngram_size + 1]).ravel()
    return np.minimum.reduceat(ngram_hashes(data, ngram_size), bounds[:-1])[::2].astype(
        np.int64
    )
