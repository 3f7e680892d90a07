"""Executor-side support counting, using one bitmap per item and bitwise AND plus popcount."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "group bigint, weight bigint, items array<string>, bits binary"

_WORDS_PER_CHUNK = 1 << 15


def pack_baskets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert batches of (group, items, weight) into bitmap blocks, each covering a single group.

    Weights are decomposed into powers of two so that all baskets in a block share one weight. For example,
    a basket of weight 5 is added to the blocks of weight 1 and 4.
    """
    for batch in batches:
        groups = batch.column(0).to_numpy()
        weights = batch.column(2).to_numpy()
        order = np.argsort(groups, kind="stable")
        group_ids, starts = np.unique(groups[order], return_index=True)
        for group, row_indices in zip(group_ids.tolist(), np.split(order, starts[1:])):
            for power in range(int(weights[row_indices].max()).bit_length()):
                selected_indices = row_indices[(weights[row_indices] >> power) & 1 == 1]
                items, bits = _build_bitmaps(batch.column(1).take(selected_indices))
                if items:
                    block = {
                        "group": [group],
                        "weight": [1 << power],
                        "items": [items],
                        "bits": [bits.tobytes()],
                    }
                    yield pa.RecordBatch.from_pydict(block)


def count_candidates(
    blocks: Iterable[pa.RecordBatch], candidates: pa.Table
) -> pa.Table:
    """Return the candidate itemsets that occur in ``blocks``, with their support count as ``frequency``.

    ``candidates`` must start with the columns (group, items) and be sorted by group.
    """
    groups = candidates.column(0).to_numpy()
    vocabulary, item_codes = _encode_itemsets(candidates.column(1).combine_chunks())
    counts = np.zeros(len(groups), np.int64)
    for batch in blocks:
        for group, weight, items, bits in zip(*batch.columns):
            start, end = np.searchsorted(groups, [group.as_py(), group.as_py() + 1])
            bitmaps = np.frombuffer(bits.as_py(), np.uint64).reshape(len(items), -1)
            code_to_bitmap = (
                pc.index_in(vocabulary, items.values).fill_null(-1).to_numpy()
            )
            counts[start:end] += weight.as_py() * _count_intersections(
                bitmaps, code_to_bitmap[item_codes[start:end]]
            )
    return candidates.append_column("frequency", pa.array(counts)).filter(counts > 0)


def _build_bitmaps(baskets: pa.ListArray) -> tuple[list[str], np.ndarray]:
    encoded_items = baskets.flatten().dictionary_encode()
    basket_indices = pc.list_parent_indices(baskets).to_numpy()
    n_words = -(-len(baskets) // 64)
    bits = np.zeros(len(encoded_items.dictionary) * n_words, np.uint64)
    word_indices = (
        encoded_items.indices.to_numpy().astype(np.int64) * n_words
        + basket_indices // 64
    )
    np.bitwise_or.at(
        bits, word_indices, np.uint64(1) << (basket_indices % 64).astype(np.uint64)
    )
    return encoded_items.dictionary.to_pylist(), bits


def _encode_itemsets(itemsets: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the item dictionary and one row of codes per itemset, padding short rows with their last item."""
    encoded_items = itemsets.flatten().dictionary_encode()
    sizes = itemsets.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    positions = np.minimum(
        (ends - sizes)[:, None] + np.arange(sizes.max(initial=0)), ends[:, None] - 1
    )
    return encoded_items.dictionary, encoded_items.indices.to_numpy()[positions]


def _count_intersections(bitmaps: np.ndarray, bitmap_indices: np.ndarray) -> np.ndarray:
    """Count the bits in the intersection of each row's bitmaps. Index -1 marks an item missing from the block."""
    counts = np.zeros(len(bitmap_indices), np.int64)
    valid_rows = np.flatnonzero((bitmap_indices >= 0).all(axis=1))
    chunk_size = max(1, _WORDS_PER_CHUNK // bitmaps.shape[1])
    for start in range(0, len(valid_rows), chunk_size):
        chunk = valid_rows[start : start + chunk_size]
        first, *rest = bitmap_indices[chunk].T
        intersection = bitmaps[first]
        for indices in rest:
            intersection &= bitmaps[indices]
        counts[chunk] = np.bitwise_count(intersection).sum(axis=1, dtype=np.uint32)
    return counts
