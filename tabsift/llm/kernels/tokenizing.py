"""Batch tokenization that encodes each distinct word only once, provided this yields the same token ids."""

from __future__ import annotations

import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabsift.llm.kernels.batches import (
    from_flat_bytes,
    to_flat_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)

_ENCODE_BATCH_SIZE = 1 << 15
_MAX_CACHE_BYTES = 16 << 20
_BOUNDARY_PUNCTUATION = ".,;:!?#$%&*)"

# Byte classes. The UTF-8 lead bytes C2, E1, E2 and E3 may start a whitespace character, so they stay in _OTHER.
_OTHER, _SPACE, _LINE_FEED, _LETTER, _STOP, _WIDE = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _SPACE, _LINE_FEED
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(_BOUNDARY_PUNCTUATION.encode())] = _STOP
_BYTE_CLASSES[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _WIDE


def tokenize_texts(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts without adding special tokens. Return the concatenated ids and each text's offset into them.

    ``cache`` should start empty. It holds a bounded number of encoded words for reuse across calls.
    """
    if not _supports_word_splitting(tokenizer):
        encoded = _encode(tokenizer, texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()
    data, offsets = to_flat_bytes(texts)
    boundaries = _find_word_boundaries(data, offsets)
    words = from_flat_bytes(data, boundaries).dictionary_encode()
    encoded = _encode_with_cache(tokenizer, words.dictionary, cache).take(words.indices)
    return (
        encoded.values.to_numpy(),
        encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check for a plain byte-level tokenizer whose added tokens never cross a `_find_word_boundaries` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content[0] == "<"
            and set(token.content).isdisjoint(f" \n{_BOUNDARY_PUNCTUATION}")
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where byte-level pre-tokenization always splits, regardless of context."""
    classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    left, right = classes[:-1], classes[1:]
    is_boundary[1:-1] = (left == _LETTER) & (right == _STOP) | (left == _STOP) & (
        right == _LINE_FEED
    )
    is_boundary[:-2] |= (left == _SPACE) & (right >= _LETTER)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_with_cache(
    tokenizer: Tokenizer, words: pa.Array, cache: dict
) -> pa.ListArray:
    cached_words = cache.get("words", words[:0])
    cached_ids = cache.get("ids", _encode(tokenizer, words[:0]))
    word_indices = pc.index_in(cached_words, words)
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
        word_indices.is_valid()
    )
    misses = np.flatnonzero(cache_indices < 0)
    cache_indices[misses] = len(cached_words) + np.arange(len(misses))
    ids = pa.concat_arrays([cached_ids, _encode(tokenizer, words.take(misses))])
    if cached_words.nbytes + cached_ids.nbytes < _MAX_CACHE_BYTES:
        cache.update(
            words=pa.concat_arrays([cached_words, words.take(misses)]), ids=ids
        )
    return ids.take(cache_indices)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    lengths, ids = [], [np.empty(0, np.uint32)]
    for batch in slice_by_bytes(texts, _ENCODE_BATCH_SIZE):
        encodings = tokenizer.encode_batch_fast(
            batch.cast(pa.large_string()).to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        lengths += map(len, id_lists)
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), np.concatenate(ids))
