"""Quality filters that reject short and repetitive documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tabsift.llm.frames import repartition_if_small, text_or_empty, with_text_columns
from tabsift.llm.kernels import batches

# Maximum fraction of a text's word characters that may be in repeated n-grams, keyed by n-gram length.
# First occurrences are counted too, so 0.3 allows about a seventh of a text to duplicate earlier content.
NGRAM_LIMITS = {3: 0.5, 5: 0.4, 7: 0.35, 10: 0.3}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)
_REPEAT_WINDOW = 3
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = 0.2,
) -> DataFrame:
    """Add length and repetition metrics for each text, and a ``kept`` flag for rows that pass all quality rules.

    Words are delimited by ASCII whitespace, and characters are counted as code points within words.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters, and the symbols ``#*$%&|<>``.
    - ``n_dup_lines``, ``dup_line_chars``: non-blank lines that duplicate an earlier line, and their characters.
    - ``n_repeat_words``: words in 3-grams that occur more than once, including the first occurrence.
    - ``dup_<n>gram_chars``: characters in repeated n-grams, counted the same way, for each n in ``ngram_limits``.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them repeated.
    - ``kept``: not ``base_failed``, and no repeated-character fraction exceeds its limit.

    Each row is evaluated independently on its full text, without a shuffle, so duplicate rows and null ids are
    preserved and empty input produces empty output. A null or empty text has all counts 0 and is rejected as
    too short. Limits are inclusive. Existing columns with the output names are overwritten.
    """
    limits = {f"dup_{n}gram_chars": ngram_limits[n] for n in sorted(ngram_limits)}
    schema = ", ".join(f"{name} bigint" for name in [*_COUNT_COLUMNS, *limits])
    metrics_df = with_text_columns(
        repartition_if_small(docs),
        text_or_empty(),
        schema,
        partial(_compute_quality_metrics, set(ngram_limits)),
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    limits["dup_line_chars"] = line_limit
    within_limits = [
        col(name) <= limit * col("word_chars") for name, limit in limits.items()
    ]
    passes_all_rules = reduce(
        lambda acc, condition: acc & condition, within_limits, ~base_failed
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": passes_all_rules}
    )


def drop_low_quality(docs: DataFrame, **thresholds) -> DataFrame:
    """Return the rows that pass `evaluate_quality` with the given ``thresholds``, leaving their columns unchanged."""
    return (
        evaluate_quality(docs.select(struct("*").alias("row"), "text"), **thresholds)
        .where("kept")
        .select("row.*")
    )


def _compute_quality_metrics(
    ngram_lengths: set[int], texts: pa.Array
) -> list[np.ndarray]:
    # Append a newline to each text so its last word and line do not merge with the next text.
    data = np.frombuffer(b"\n".join([*texts.to_pylist(), b""]), np.uint8)
    text_offsets = batches.to_flat_bytes(texts)[1] + np.arange(len(texts) + 1)
    in_word = _IS_WORD_BYTE[data]
    starts, ends = batches.find_true_runs(in_word)
    words = batches.from_flat_bytes(
        data[in_word], batches.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_ids = words.indices.to_numpy()
    word_offsets = np.searchsorted(starts, text_offsets)
    vocab_bytes, vocab_offsets = batches.to_flat_bytes(words.dictionary)
    word_chars = batches.segment_sums((vocab_bytes & 0xC0) != 0x80, vocab_offsets)[
        word_ids
    ]

    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    line_chars = batches.segment_sums(word_chars, np.searchsorted(starts, line_offsets))
    text_line_offsets = np.searchsorted(line_offsets, text_offsets)
    line_ids = (
        batches.from_flat_bytes(data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_duplicate_line = line_chars > 0
    is_duplicate_line[
        np.unique(_hash_within_text(line_ids, text_line_offsets), return_index=True)[1]
    ] = False

    ngram_masks = dict(
        _repeated_ngram_masks(
            _hash_within_text(word_ids, word_offsets), {_REPEAT_WINDOW, *ngram_lengths}
        )
    )
    return [
        np.diff(word_offsets),
        batches.segment_sums(word_chars, word_offsets),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), text_offsets)),
        batches.segment_sums(is_duplicate_line, text_line_offsets),
        batches.segment_sums(line_chars * is_duplicate_line, text_line_offsets),
        batches.segment_sums(ngram_masks[_REPEAT_WINDOW], word_offsets),
        *(
            batches.segment_sums(word_chars * ngram_masks[n], word_offsets)
            for n in sorted(ngram_lengths)
        ),
    ]


def _hash_within_text(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each id together with its text index, so that duplicates are only detected within the same text."""
    return batches.mix64(((batches.segment_ids(offsets) + 1) << 32) | ids)


def _repeated_ngram_masks(
    word_hashes: np.ndarray, ngram_lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each n in ``ngram_lengths``, yield n and a mask of the words in n-grams that occur more than once.

    Each n-gram's polynomial hash is extended one word at a time. Only a repeated n-gram can be the prefix of
    a longer repeated one, so unique n-grams are pruned.
    """
    starts = np.arange(len(word_hashes))
    hashes = np.zeros_like(word_hashes)
    for n in range(1, max(ngram_lengths) + 1):
        n_in_bounds = np.searchsorted(starts, len(word_hashes) - n, "right")
        starts = starts[:n_in_bounds]
        hashes = hashes[:n_in_bounds] * batches.HASH_BASE + word_hashes[starts + n - 1]
        if n in ngram_lengths:
            order = np.argsort(hashes)
            repeated_indices = np.sort(
                order[
                    batches.repeated_run_indices(batches.run_start_mask(hashes[order]))
                ]
            )
            starts = starts[repeated_indices]
            hashes = hashes[repeated_indices]
            mask = np.zeros(len(word_hashes), bool)
            for offset in range(n):
                mask[starts + offset] = True
            yield n, mask
