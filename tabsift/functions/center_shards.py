"""Executor-side k-means computations with cluster centers sharded by one-hot slot.

Each block of rows sends every shard its partial sums for that shard's slots. The shard aggregates the sums
into means and responds to each block with the means for the slots that block uses. No task holds a full center.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tabsift.functions import vectors
from tabsift.functions.vectors import SLOT_BITS, Block

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = f"{vectors.PACKED_SCHEMA}, n_keys bigint, carried binary"
LABELS_SCHEMA = "block bigint, labels binary"
MESSAGE_SCHEMA = "kind string, shard int, block bigint, keys binary, values binary"
_MESSAGE_TYPES = (pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary())

# Message kinds. The first four are keyed by group and slot.
SUMS = "sums"  # total weight of a block's rows that have the slot set
CENTER_SLICES = "shares"  # center coordinates owned by a shard
RESPONSE = "answer"  # the subset of those coordinates that one block uses
PREVIOUS = "earlier"  # same as RESPONSE, for the previous iteration's centers
SIZES = "sizes"  # total weight of a block's rows, keyed by group only
TOTALS = "totals"  # keyed by group and by index into the numeric feature sums followed by the metrics

# Blocks report size, cost and reassigned rows; shards report squared norm and squared shift over the slots.
N_METRICS = vectors.N_TOTALS + 2

_NO_BLOCK = -1
_N_ENCODED_COLUMNS = 4
_BLOCK_BYTES = 24 << 20


class BroadcastCenters(NamedTuple):
    """Center data that is broadcast to every task, indexed by group and cluster."""

    numbers: np.ndarray
    lengths: (
        np.ndarray
    )  # squared norms over the slots; infinite if the center does not exist


class _ShuffleMessage(NamedTuple):
    """A shuffle record holding ``values`` of shape (clusters, keys) for distinct ``keys``."""

    kind: str
    shard: int
    block: int
    keys: np.ndarray
    values: np.ndarray


def pack_blocks(
    n_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into packed blocks of about ``n_rows`` rows (fewer if rows are large), each sorted by group.

    Batches hold the input columns of `vectors.block_from_arrow`, then any passthrough columns to store in ``carried``.
    """
    batches = iter(batches)
    for first_batch in batches:
        buffered = [first_batch]
        n_buffered_rows = len(first_batch)
        n_bytes = first_batch.nbytes
        while (
            n_buffered_rows < n_rows
            and n_bytes < _BLOCK_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_buffered_rows = n_buffered_rows + len(batch)
            n_bytes = n_bytes + batch.nbytes
        yield _pack_rows(
            pa.concat_batches(buffered).sort_by(first_batch.schema.names[0])
        )


def aggregate_block(
    heads: BroadcastCenters,
    earlier: BroadcastCenters | None,
    n_shards: int,
    packed: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Assign each row of a packed block to its nearest center and emit partial sums for the shards."""
    (block,), block_id, k = (
        vectors.unpack_blocks(packed.to_batches()),
        packed["block"][0].as_py(),
        heads.lengths.shape[1],
    )
    labels, min_distances = _find_nearest_centers(
        block, heads, _read_messages(answers, RESPONSE, k)
    )
    is_reassigned = (
        earlier is not None
        and _find_nearest_centers(block, earlier, _read_messages(answers, PREVIOUS, k))[
            0
        ]
        != labels
    )

    def sum_by_cluster(
        bin_indices: np.ndarray, n_bins: int, values: np.ndarray | int
    ) -> np.ndarray:
        return np.bincount(
            labels * n_bins + bin_indices, block.weight * values, k * n_bins
        ).reshape(k, n_bins)

    groups, group_indices = np.unique(block.group, return_inverse=True)
    totals = [
        sum_by_cluster(group_indices, len(groups), values)
        for values in [*block.numbers, 1, min_distances, is_reassigned]
    ]
    sums = sum(
        sum_by_cluster(key_indices, len(block.keys), 1) for key_indices in block.hot
    )
    return _messages_to_table(
        [
            *_split_by_shard(SUMS, block_id, block.keys, sums, n_shards),
            *(
                _ShuffleMessage(SIZES, shard, block_id, groups, totals[vectors.SIZE])
                for shard in range(n_shards)
            ),
            _build_totals_message(block_id % n_shards, groups, 0, totals),
        ]
    )


def update_shard_centers(shape: tuple[int, int, int], messages: pa.Table) -> pa.Table:
    """Update one shard's center coordinates to the cluster means. Empty clusters keep their coordinates.

    ``shape`` is (groups, clusters, numeric features).
    """
    (n_groups, k, n_numeric), shard = shape, messages["shard"][0].as_py()
    keys = np.sort(
        np.concatenate(
            [
                [-1],
                *(
                    message.keys
                    for kind in (SUMS, CENTER_SLICES)
                    for message in _read_messages(messages, kind, k)
                ),
            ]
        )
    )
    keys = keys[1:][np.diff(keys) > 0]

    def sum_messages(kind: str, sorted_keys: np.ndarray) -> np.ndarray:
        values = np.zeros((k, len(sorted_keys)))
        for message in _read_messages(messages, kind, k):
            values[:, np.searchsorted(sorted_keys, message.keys)] += message.values
        return values

    center_slices = sum_messages(CENTER_SLICES, keys)
    sizes = sum_messages(SIZES, np.arange(n_groups))
    key_groups = keys >> SLOT_BITS
    squared_norms, squared_shifts = np.zeros((2, k, n_groups))
    for cluster, sums in enumerate(sum_messages(SUMS, keys)):
        size = sizes[cluster, key_groups]
        means = np.divide(sums, size, out=center_slices[cluster].copy(), where=size > 0)
        squared_norms[cluster] = _sum_by_group(means**2, key_groups, n_groups)
        squared_shifts[cluster] = _sum_by_group(
            (means - center_slices[cluster]) ** 2, key_groups, n_groups
        )
        center_slices[cluster] = means

    def generate_messages() -> Iterator[_ShuffleMessage]:
        yield _ShuffleMessage(CENTER_SLICES, shard, _NO_BLOCK, keys, center_slices)
        for request in _read_messages(messages, SUMS, k):
            yield request._replace(
                kind=RESPONSE,
                values=center_slices.take(np.searchsorted(keys, request.keys), axis=1),
            )
        yield from _read_messages(messages, TOTALS, k)
        yield _build_totals_message(
            shard,
            np.arange(n_groups),
            n_numeric + vectors.N_TOTALS,
            [squared_norms, squared_shifts],
        )

    return _messages_to_table(generate_messages())


def renumber_clusters(
    order: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the center slice and response messages with each group's clusters permuted by ``order``."""
    for batch in batches:
        for kind in (CENTER_SLICES, RESPONSE):
            yield from _messages_to_table(
                message._replace(
                    values=np.take_along_axis(
                        message.values, order[message.keys >> SLOT_BITS].T, 0
                    )
                )
                for message in _read_messages(batch, kind, order.shape[1])
            ).to_batches()


def label_block(
    heads: BroadcastCenters, packed: pa.Table, answers: pa.Table
) -> pa.Table:
    """Assign each row of a packed block to its nearest cluster and return the serialized labels as a single row."""
    (block,) = vectors.unpack_blocks(packed.to_batches())
    labels, _ = _find_nearest_centers(
        block, heads, _read_messages(answers, RESPONSE, heads.lengths.shape[1])
    )
    return pa.table(
        {
            "block": packed["block"],
            "labels": [vectors.to_bytes(labels.astype(np.int32))],
        }
    )


def unpack_labelled_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize each block's ``carried`` columns into rows and append its ``labels`` as the ``cluster`` column."""
    for batch in batches:
        for passthrough, labels in zip(batch["carried"], batch["labels"]):
            rows = pa.ipc.open_stream(passthrough.as_buffer()).read_next_batch()
            yield rows.append_column(
                "cluster", pa.array(vectors.from_bytes(labels, np.int32))
            )


def build_zero_sums(
    k: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit zero sums for the ``keys`` of each packed ``block``, so that shards respond without changing any center."""
    for batch in batches:
        for block_id, packed_keys in zip(batch["block"].to_pylist(), batch["keys"]):
            keys = vectors.from_bytes(packed_keys, np.int64)
            yield from _messages_to_table(
                _split_by_shard(
                    SUMS, block_id, keys, np.zeros((k, len(keys))), n_shards
                )
            ).to_batches()


def entries_to_center_slices(
    k: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert (group, cluster, slot, value) rows into center slice messages for the shards."""
    for batch in batches:
        group, cluster, slot, value = (values.to_numpy() for values in batch.columns)
        keys, key_indices = np.unique((group << SLOT_BITS) + slot, return_inverse=True)
        center_slices = np.zeros((k, len(keys)))
        center_slices[cluster, key_indices] = value
        yield from _messages_to_table(
            _split_by_shard(CENTER_SLICES, _NO_BLOCK, keys, center_slices, n_shards)
        ).to_batches()


def messages_to_entries(
    k: int, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode non-zero message values into (group, cluster, slot or index, value) rows with column names ``names``."""
    for batch in batches:
        for keys, packed_values in zip(batch["keys"], batch["values"]):
            values = vectors.from_bytes(packed_values, np.float64).reshape(k, -1)
            cluster, key_indices = np.nonzero(values)
            group, slot = np.divmod(
                vectors.from_bytes(keys, np.int64)[key_indices], 1 << SLOT_BITS
            )
            yield pa.record_batch(
                [group, cluster.astype(np.int32), slot, values[cluster, key_indices]],
                names,
            )


def _pack_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    block = vectors.block_from_arrow(*batch.columns[:_N_ENCODED_COLUMNS])
    passthrough = batch.select(range(_N_ENCODED_COLUMNS, batch.num_columns))
    stream = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(stream, passthrough.schema, options=options) as writer:
        writer.write_batch(passthrough)
    packed = vectors.pack_block(block).append_column(
        "n_keys", pa.array([len(block.keys)])
    )
    return packed.append_column("carried", pa.array([stream.getvalue().to_pybytes()]))


def _find_nearest_centers(
    block: Block, heads: BroadcastCenters, answers: Iterable[_ShuffleMessage]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest center and the squared distance to it."""
    distance_deltas = np.tile(
        (block.keys >= 0).astype(float), (heads.lengths.shape[1], 1)
    )
    for response in answers:
        distance_deltas[:, np.searchsorted(block.keys, response.keys)] = (
            1 - 2 * response.values
        )
    numeric_coords, squared_norms = (np.ascontiguousarray(array.T) for array in heads)
    chunk_distances = (
        vectors.squared_distances(chunk, numeric_coords, squared_norms, distance_deltas)
        for chunk in block.pieces()
    )
    labels, min_distances = zip(
        *(
            (vectors.nearest_clusters(distances), distances.min(axis=0))
            for distances in chunk_distances
        )
    )
    return np.concatenate(labels), np.concatenate(min_distances)


def _sum_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum ``values`` by ascending ``groups``. Pairwise summation keeps accumulated rounding error from breaking ties."""
    sums = np.zeros(n_groups)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    sums[groups[starts]] = np.add.reduceat(values, starts)
    return sums


def _split_by_shard(
    kind: str, block_id: int, keys: np.ndarray, values: np.ndarray, n_shards: int
) -> Iterator[_ShuffleMessage]:
    shards = np.where(keys < 0, -1, (keys + (keys >> SLOT_BITS)) % n_shards)
    order = np.argsort(shards, kind="stable")
    _, *indices_by_shard = np.split(
        order, np.searchsorted(shards[order], np.arange(n_shards))
    )
    return (
        _ShuffleMessage(kind, shard, block_id, keys[indices], values[:, indices])
        for shard, indices in enumerate(indices_by_shard)
        if len(indices)
    )


def _build_totals_message(
    shard: int, groups: np.ndarray, start_index: int, totals: list[np.ndarray]
) -> _ShuffleMessage:
    keys = (groups << SLOT_BITS) + np.arange(start_index, start_index + len(totals))[
        :, None
    ]
    return _ShuffleMessage(TOTALS, shard, _NO_BLOCK, keys.ravel(), np.hstack(totals))


def _messages_to_table(messages: Iterable[_ShuffleMessage]) -> pa.Table:
    rows = [
        (*message[:3], vectors.to_bytes(message.keys), vectors.to_bytes(message.values))
        for message in messages
    ]
    columns = [
        pa.array([row[index] for row in rows], data_type)
        for index, data_type in enumerate(_MESSAGE_TYPES)
    ]
    return pa.table(columns, names=_ShuffleMessage._fields)


def _read_messages(
    messages: pa.Table | pa.RecordBatch, kind: str, k: int
) -> Iterator[_ShuffleMessage]:
    header_columns = [messages[name].to_pylist() for name in ("kind", "shard", "block")]
    for message_kind, shard, block_id, keys, values in zip(
        *header_columns, messages["keys"], messages["values"]
    ):
        if message_kind == kind:
            unpacked = vectors.from_bytes(values, np.float64).reshape(k, -1)
            yield _ShuffleMessage(
                kind, shard, block_id, vectors.from_bytes(keys, np.int64), unpacked
            )
