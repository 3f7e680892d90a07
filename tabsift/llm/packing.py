"""Pack tokenized documents into training sequences with little padding and few document splits.

Each document is split into pieces of the full sequence length plus a remainder. The histogram of piece
lengths defines a cutting-stock problem, whose rounded solution gives the number of sequences for each
pattern of lengths. Pieces are ranked within their length, and each position is computed directly from the rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)
from tokenizers import Tokenizer

from tabsift.llm.frames import (
    limit_arrow_batch_size,
    repartition_if_small,
    text_or_empty,
)
from tabsift.llm.kernels import batches
from tabsift.llm.kernels.cutting_stock import round_patterns, solve_relaxation
from tabsift.llm.kernels.tokenizing import tokenize_texts
from tabsift.operators.ranking import with_row_number_by_range
from tabsift.sources.tables import create_local_dataframe, read_parquet
from tabsift.workspace import new_workspace_path

# A run maps pieces of one size with ranks in [first_rank, end_rank) to positions in the concatenation of all
# sequences. Pieces are placed in contiguous groups of `together`, and the groups start `stride` apart.
_RUN_SCHEMA = "size int, first_rank bigint, end_rank bigint, first_position bigint, together int, stride int"


@dataclass(frozen=True)
class Packing:
    """The assignment of document pieces to training sequences.

    ``pieces`` has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    its ``sequence_id`` and ``offset`` in that sequence (with no gaps between pieces), and its token ``ids``
    as little-endian 32-bit integers.
    """

    pieces: DataFrame
    sequence_length: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with its ``n_tokens``, piece ``offsets`` and token ``ids``.

        The ids are padded to the sequence length unless the token count is a power of two.
        """
        parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
        grouped_df = self.pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), parts
        )
        ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
        n_ids = (
            when(bit_count("n_tokens") == 1, col("n_tokens"))
            .otherwise(self.sequence_length)
            .cast("int")
        )
        padded_ids = rpad(ids, 4 * n_ids, lit(pad_id.to_bytes(4, "little")))
        return grouped_df.select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("offsets"),
            padded_ids.alias("ids"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    eos_id: int = 1,
    n_sizes: int = 512,
    max_padding: float = 0.01,
) -> Packing:
    """Tokenize each text without truncation, append ``eos_id``, and assign every token to exactly one sequence.

    For planning, lengths are rounded up into ``n_sizes`` equal-width buckets; ``n_sizes`` must divide the
    sequence length. Pieces left over after pattern rounding, or whose patterns would exceed the
    ``max_padding`` fraction, are concatenated instead and split at sequence boundaries. Sequence ids
    start at 0.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and rows with
    a null id. Pieces of the same size are assigned in ``doc_id`` order. Empty input produces no pieces, and
    other columns are ignored.
    """
    n_sizes = min(n_sizes, sequence_length)
    if sequence_length % n_sizes:
        raise ValueError("n_sizes must divide sequence_length")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_dtype = np.min_scalar_type(
        max(eos_id, *tokenizer.get_vocab().values())
    ).newbyteorder("<")
    tokenized_df = _tokenize_and_store(
        docs, tokenizer, sequence_length, eos_id, id_dtype
    )
    assignments_df = _assign_to_sequences(
        tokenized_df.drop("doc_tokens", "ids"),
        sequence_length // n_sizes,
        n_sizes,
        max_padding,
    )
    byte_offset, byte_length = (
        col(name).cast("int") * id_dtype.itemsize for name in ("skipped", "length")
    )
    pieces_df = (
        tokenized_df.drop("length")
        .join(assignments_df.hint("shuffle_hash"), "piece")
        .select(
            "doc_id",
            (col("start") + col("skipped")).alias("start"),
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            _widen_token_ids(
                substring("ids", byte_offset + 1, byte_length), id_dtype
            ).alias("ids"),
        )
    )
    return Packing(pieces_df, sequence_length)


def _tokenize_and_store(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int,
    eos_id: int,
    id_dtype: np.dtype,
) -> DataFrame:
    """Tokenize documents once and materialize the pieces as Parquet in the shared workspace.

    Each piece gets a unique id. Token ids are stored as ``id_dtype``, the narrowest type that fits the vocabulary.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    # Each worker deserializes a broadcast once, so its copy of the cache is reused across all its tasks.
    tokenizer_broadcast = spark.sparkContext.broadcast((tokenizer, {}))

    def tokenize_and_split(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        worker_tokenizer, cache = tokenizer_broadcast.value
        for batch in record_batches:
            ids, offsets = tokenize_texts(worker_tokenizer, batch["text"], cache)
            ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            doc_tokens = np.diff(offsets).astype(np.int64) + 1
            n_pieces = -(-doc_tokens // max_length)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            starts = (
                batches.concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
            id_bytes = batches.from_flat_bytes(
                ids.view(np.uint8),
                batches.lengths_to_offsets(lengths) * id_dtype.itemsize,
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                id_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )
            pa.default_memory_pool().release_unused()

    texts_df = repartition_if_small(docs).select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    pieces_df = texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
    indexed_df = pieces_df.withColumn("piece", monotonically_increasing_id())
    path = new_workspace_path(spark, "pieces")
    indexed_df.write.parquet(path, compression="zstd")
    return read_parquet(spark, indexed_df.schema, path)


def _assign_to_sequences(
    pieces_df: DataFrame, bucket_width: int, capacity: int, max_padding: float
) -> DataFrame:
    """Assign each ``piece`` to a sequence, splitting it in two if it crosses a sequence boundary.

    Each part has its token offset within the piece (``skipped``), its ``length``, ``sequence_id`` and ``offset``.
    """
    sized_df = pieces_df.withColumn(
        "size", ceil(col("length") / bucket_width).cast("int")
    )
    demand = np.zeros(capacity, np.int64)
    for size, count in sized_df.groupBy("size").count().collect():
        demand[size - 1] = count
    # There is at most one pattern per size, so the runs are small enough to broadcast for any number of pieces.
    runs_df = broadcast(
        create_local_dataframe(
            pieces_df.sparkSession, _plan_runs(demand, max_padding), _RUN_SCHEMA
        )
    )
    ranked_df = with_row_number_by_range(
        sized_df, ["size"], ["doc_id", "start", "length", "piece"], "rank"
    )
    rank_in_run = "(rank - first_rank)"
    position = expr(
        f"first_position + {rank_in_run} div together * stride + {rank_in_run} % together * size"
    )
    positioned_df = ranked_df.join(runs_df, "size").where(
        "first_rank <= rank AND rank < end_rank"
    )
    positioned_df = positioned_df.select(
        "piece", "length", position.alias("position")
    ).withColumn("room", (capacity - col("position") % capacity) * bucket_width)
    parts_df = positioned_df.selectExpr(
        "piece",
        "position",
        f"""stack(2, position div {capacity}, 0L, least(length, room), position div {capacity} + 1, room, length - room)
            AS (sequence_id, skipped, length)""",
    ).where("length > 0")
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("position")
    )
    return parts_df.withColumn("offset", cumulative_length - col("length")).drop(
        "position"
    )


def _plan_runs(demand: np.ndarray, max_padding: float) -> list[tuple[int, ...]]:
    capacity = len(demand)
    sizes = np.arange(1, len(demand) + 1)
    patterns, counts = solve_relaxation(demand)
    within_padding_limit = patterns @ sizes >= (1 - max_padding) * capacity
    patterns = patterns[within_padding_limit]
    runs = []
    ranks = np.zeros_like(demand)
    position = 0
    for pattern, count in zip(
        patterns, round_patterns(demand, patterns, counts[within_padding_limit])
    ):
        first_positions = position + batches.lengths_to_offsets(pattern * sizes)
        for index in np.flatnonzero(pattern * count):
            end_rank = ranks[index] + pattern[index] * count
            runs.append(
                (
                    sizes[index],
                    ranks[index],
                    end_rank,
                    first_positions[index],
                    pattern[index],
                    capacity,
                )
            )
        ranks = ranks + pattern * count
        position = position + capacity * count
    for index in np.flatnonzero(demand - ranks):
        runs.append(
            (sizes[index], ranks[index], demand[index], position, 1, sizes[index])
        )
        position += sizes[index] * (demand[index] - ranks[index])
    return [tuple(map(int, run)) for run in runs]


def _widen_token_ids(ids: Column, id_dtype: np.dtype) -> Column:
    @arrow_udf("binary")
    def widen(narrow_ids: pa.Array) -> pa.Array:
        data, offsets = batches.to_flat_bytes(narrow_ids)
        return batches.from_flat_bytes(
            data.view(id_dtype).astype("<u4").view(np.uint8),
            offsets // id_dtype.itemsize * 4,
        )

    return widen(ids)
