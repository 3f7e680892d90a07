"""Executor-side k-means computations on one Arrow batch of encoded rows.

Centers are stored as a sparse array of shape (groups, clusters, dims), so each group only uses memory for its
own one-hot slots. The dims are the scaled numeric features, then all one-hot slots, then the cluster totals.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_SCHEMA = "group binary, weight binary, numbers binary, keys binary, hot binary"

# The accumulator stores each cluster's per-dimension sums, followed by these three totals.
N_TOTALS = 3
SIZE, COST, MOVED = -3, -2, -1

# Distances within this factor count as ties, so floating-point summation order never affects cluster assignment.
TIE_FACTOR = 1 + 1e-12

# A key packs the slot into this many low bits and the group into the remaining bits.
SLOT_BITS = 32

# Chunks of up to this many rows fit in the CPU cache.
_CHUNK_ROWS = 10_000

# Sorting needs several times the memory of its input, so the accumulator sorts only about this many entries at a time.
_MAX_PENDING_ENTRIES = 1 << 16


class Block(NamedTuple):
    """Encoded rows in columnar layout: ``numbers`` and ``hot`` have one row per table column.

    ``hot`` indexes into ``keys``, the block's distinct (group, slot) pairs. A key of -1 means no slot is set.
    """

    group: np.ndarray
    weight: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray
    hot: np.ndarray

    def slots(self) -> np.ndarray:
        """Return the one-hot slot of each categorical column in each row, or -1 if none is set."""
        return np.where(self.keys < 0, -1, self.keys % (1 << SLOT_BITS))[self.hot]

    def pieces(self) -> Iterator[Block]:
        """Yield chunks of at most ``_CHUNK_ROWS`` rows that share this block's ``keys``."""
        for start in range(0, len(self.group), _CHUNK_ROWS):
            rows = slice(start, start + _CHUNK_ROWS)
            yield Block(
                self.group[rows],
                self.weight[rows],
                self.numbers[:, rows],
                self.keys,
                self.hot[:, rows],
            )


class SparseEntries(NamedTuple):
    """Sparse array of shape (groups, clusters, dims); ``places`` holds the flat indices in ascending order."""

    shape: tuple[int, int, int]
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(
        cls, shape: tuple[int, int, int], parts: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> SparseEntries:
        """Build a sparse array from (flat indices, values) pairs, summing values that share an index."""
        flat_indices, values = map(
            np.concatenate, zip((np.empty(0, np.int64), np.empty(0)), *parts)
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        return cls(shape, unique_indices, np.bincount(inverse, values).astype(float))

    def absorb(self, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> SparseEntries:
        """Add (flat indices, values) pairs without re-sorting this array, which is mutated and must not be reused."""
        _, flat_indices, values = self.summed(self.shape, parts)
        positions = np.searchsorted(self.places, flat_indices)
        is_new = positions == np.searchsorted(self.places, flat_indices, "right")
        self.values[positions[~is_new]] += values[~is_new]
        insert_at = positions[is_new]
        flat_indices = flat_indices[is_new]
        values = values[is_new]
        return SparseEntries(
            self.shape,
            np.insert(self.places, insert_at, flat_indices),
            np.insert(self.values, insert_at, values),
        )

    def indices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group, cluster and dim index of each entry."""
        centers, dims = np.divmod(self.places, self.shape[2])
        return *np.divmod(centers, self.shape[1]), dims

    def dense(self, dims: range) -> np.ndarray:
        """Return the given range of dims as a dense array."""
        group, cluster, dim = self.indices()
        array = np.zeros((*self.shape[:2], len(dims)))
        in_range = (dims.start <= dim) & (dim < dims.stop)
        array[group[in_range], cluster[in_range], dim[in_range] - dims.start] = (
            self.values[in_range]
        )
        return array

    def per_center(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-entry ``values`` by group and cluster, or count the entries if no values are given."""
        n_groups, k, n_dims = self.shape
        return np.bincount(self.places // n_dims, values, n_groups * k).reshape(
            n_groups, k
        )


def block_from_arrow(
    group: pa.Array,
    numbers: pa.ListArray,
    hot: pa.ListArray,
    weight: pa.Array | None = None,
) -> Block:
    """Build a block from Arrow columns. All lists within a column must have the same length."""
    n_rows = len(group)

    def to_columnar(lists: pa.ListArray) -> np.ndarray:
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return np.ascontiguousarray(
            values.reshape(n_rows, len(values) // max(n_rows, 1)).T
        )

    weights = np.ones(n_rows) if weight is None else weight.to_numpy()
    keys, key_indices = np.unique(
        (group.to_numpy() << SLOT_BITS) | to_columnar(hot), return_inverse=True
    )
    return Block(group.to_numpy(), weights, to_columnar(numbers), keys, key_indices)


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array as LZ4-compressed bytes, prefixed with the uncompressed size."""
    return array.nbytes.to_bytes(8) + pa.compress(array.tobytes(), "lz4", asbytes=True)


def from_bytes(packed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    """Deserialize the output of `to_bytes` into a flat array."""
    buffer = packed.as_buffer()
    return np.frombuffer(
        pa.decompress(buffer[8:], int.from_bytes(buffer[:8]), "lz4", asbytes=True),
        dtype,
    )


def pack_block(block: Block) -> pa.RecordBatch:
    """Serialize a block into one row of binary columns, so later passes avoid row-by-row conversion."""
    arrays = block._replace(
        group=block.group.astype(np.int32), hot=block.hot.astype(np.int32)
    )
    return pa.RecordBatch.from_pydict(
        {name: [to_bytes(array)] for name, array in arrays._asdict().items()}
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks written by `pack_block`."""
    for batch in batches:
        for row in zip(*(batch[name] for name in Block._fields)):
            group, weight, numbers, keys, hot = map(
                from_bytes, row, (np.int32, float, float, np.int64, np.int32)
            )
            columnar_shape = (-1, len(group))
            yield Block(
                group.astype(np.int64),
                weight,
                numbers.reshape(columnar_shape),
                keys,
                hot.reshape(columnar_shape),
            )


def squared_slot_norms(centers: SparseEntries, n_numeric: int) -> np.ndarray:
    """Return each center's squared norm over the one-hot slots, or infinity if the center does not exist."""
    slot_values = centers.values * (centers.indices()[2] >= n_numeric)
    return np.where(
        centers.per_center() > 0, centers.per_center(slot_values**2), np.inf
    )


class DistanceCalculator:
    """Computes squared distances from rows to their group's centers, at a cost independent of the slot count.

    Construction takes several times the memory of the centers, so tasks receive a prebuilt instance.
    """

    def __init__(self, centers: SparseEntries, n_numeric: int):
        self.shape = centers.shape
        self.n_numbers = n_numeric
        self._numbers = np.ascontiguousarray(centers.dense(range(n_numeric)).T)
        self._no_slot_set = np.ascontiguousarray(
            squared_slot_norms(centers, n_numeric).T
        )
        group, cluster, dim = centers.indices()
        is_slot = dim >= n_numeric
        keys, key_indices = np.unique(
            ((group << SLOT_BITS) + dim - n_numeric)[is_slot], return_inverse=True
        )
        # Setting a slot with center value p changes its term from p**2 to (1 - p)**2. The first key is a
        # sentinel for "no slot", and the last is a sentinel for any slot that no center has.
        self._keys = np.concatenate([[-1], keys, [np.iinfo(np.int64).max]])
        self._slot_change = np.tile(
            (self._keys >= 0).astype(float), (centers.shape[1], 1)
        )
        self._slot_change[cluster[is_slot], key_indices + 1] -= (
            2 * centers.values[is_slot]
        )

    def __call__(self, block: Block) -> np.ndarray:
        """Return squared distances as an array of shape (clusters, rows)."""
        positions = np.searchsorted(self._keys, block.keys)
        slot_deltas = self._slot_change.take(
            np.where(self._keys[positions] == block.keys, positions, -1), axis=1
        )
        return squared_distances(block, self._numbers, self._no_slot_set, slot_deltas)


def squared_distances(
    block: Block,
    numeric_centers: np.ndarray,
    slot_norms: np.ndarray,
    slot_deltas: np.ndarray,
) -> np.ndarray:
    """Return squared row-to-center distances as an array of shape (clusters, rows).

    ``numeric_centers`` (dims, clusters, groups) holds the centers' numeric coordinates, ``slot_norms``
    (clusters, groups) their squared norms over the one-hot slots, and ``slot_deltas`` (clusters, keys)
    the change in squared distance from setting each of the block's slots.
    """
    distances = slot_norms.take(block.group, axis=1)
    for key_indices in block.hot:
        distances += slot_deltas.take(key_indices, axis=1)
    np.maximum(distances, 0, out=distances)
    for values, coordinates in zip(block.numbers, numeric_centers):
        diffs = values - (
            coordinates
            if coordinates.shape[1] == 1
            else coordinates.take(block.group, axis=1)
        )
        distances += np.square(diffs, out=diffs)
    return distances


def nearest_clusters(distances: np.ndarray) -> np.ndarray:
    """Return the nearest cluster for each column of ``distances``, breaking ties by lowest cluster index."""
    return (distances <= distances.min(axis=0) * TIE_FACTOR).argmax(axis=0)


class ClusterAccumulator:
    """Accumulates the feature sums, size and cost of the rows assigned to each center."""

    def __init__(
        self,
        calculator: DistanceCalculator,
        previous_calculator: DistanceCalculator | None,
    ):
        self._distances = calculator
        self._previous = previous_calculator
        self._shape = n_groups, k, n_dims = calculator.shape
        self._dense_dims = np.array(
            [*range(calculator.n_numbers), *range(n_dims - N_TOTALS, n_dims)]
        )
        self._dense = np.zeros((len(self._dense_dims), n_groups * k))
        self._slots = SparseEntries.summed(self._shape, [])
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_pending = 0

    def add(self, block: Block) -> None:
        """Add each row of ``block`` to its nearest center's totals, breaking ties by lowest cluster index."""
        distances = self._distances(block)
        nearest, (_, k, n_dims) = nearest_clusters(distances), self._shape
        has_moved = (
            self._previous is not None
            and nearest_clusters(self._previous(block)) != nearest
        )
        center_indices = block.group * k + nearest
        for sums, values in zip(
            self._dense, [*block.numbers, 1, distances.min(axis=0), has_moved]
        ):
            np.add.at(sums, center_indices, block.weight * values)

        sums = np.bincount(
            (block.hot * np.int64(k) + nearest).ravel(),
            np.tile(block.weight, len(block.hot)),
        )
        nonzero = np.flatnonzero(sums)
        nonzero = nonzero[block.keys[nonzero // k] >= 0]
        group, slot = np.divmod(block.keys[nonzero // k], 1 << SLOT_BITS)
        self._pending.append(
            (
                (group * k + nonzero % k) * n_dims + len(block.numbers) + slot,
                sums[nonzero],
            )
        )
        self._n_pending += len(nonzero)
        if self._n_pending > _MAX_PENDING_ENTRIES:
            self._slots, self._pending, self._n_pending = (
                self._slots.absorb(self._pending),
                [],
                0,
            )

    def totals(self) -> SparseEntries:
        """Return the totals of the non-empty clusters. The accumulator must not be used afterwards."""
        non_empty = np.flatnonzero(self._dense[SIZE])
        flat_indices = non_empty * self._shape[2] + self._dense_dims[:, None]
        return self._slots.absorb(
            [*self._pending, (flat_indices.ravel(), self._dense[:, non_empty].ravel())]
        )


def means(totals: SparseEntries, centers: SparseEntries) -> SparseEntries:
    """Recompute each center as the mean of its rows. Empty clusters keep their current center."""
    n_dims = totals.shape[2]
    sizes = totals.dense(range(n_dims + SIZE, n_dims + SIZE + 1)).ravel()
    is_sum = totals.places % n_dims < n_dims - N_TOTALS
    is_empty = sizes[centers.places // n_dims] == 0
    updated = (
        totals.places[is_sum],
        (totals.values / sizes[totals.places // n_dims])[is_sum],
    )
    return SparseEntries.summed(
        totals.shape, [updated, (centers.places[is_empty], centers.values[is_empty])]
    )
