"""A character-level BiLSTM-CRF sequence tagger. Tag 0 means "outside any span"."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabsift.llm.kernels import crf, lstm
from tabsift.llm.kernels.batches import run_start_mask, lengths_to_offsets, segment_ids

_N_SYMBOLS = 128
# Map uppercase to lowercase, digits to 0, control characters to a space, and non-ASCII to the last symbol.
_SYMBOL_TABLE = np.array(
    [
        ord("0" if c.isdigit() else max(c.lower(), " "))
        for c in map(chr, range(_N_SYMBOLS))
    ],
    np.uint8,
)
_LETTERS = [*string.ascii_lowercase.encode(), _N_SYMBOLS - 1]
_WINDOW_BATCH_SIZE = 752


@dataclass(frozen=True)
class CharacterTagger:
    """A trained tagger that processes text in windows of ``stride`` characters, with a ``margin`` on each side."""

    weights: lstm.Weights
    stride: int = 320
    margin: int = 32

    def spans(self, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        """Return each text's runs of the same nonzero tag as (tag, start, end) spans.

        The LSTM scores overlapping windows. Each window is decoded for every pair of boundary tags,
        and the results are chained into the best path through the whole text. Only windows where
        that path contains a nonzero tag are then Viterbi-decoded character by character.
        """
        spans_by_text: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        if not any(texts):
            return spans_by_text
        windows, offsets = self.windows(texts)
        transitions = self.weights["transitions"]
        text_indices = segment_ids(offsets)
        transfers = np.concatenate(
            [
                crf.transfer_matrices(scores, transitions)
                for _, scores in self._scored(windows)
            ]
        )
        prev_tags, last_tags = crf.resolve_boundary_tags(transfers, offsets)
        # A path that stays on tag 0 scores exactly 0, so only a positive score can beat it.
        tagged_indices = np.flatnonzero(
            (prev_tags > 0) | (last_tags > 0) | (transfers[:, 0, 0] > 0)
        )
        for batch_slice, scores in self._scored(windows[tagged_indices]):
            indices = tagged_indices[batch_slice]
            for window_idx, tags in zip(
                indices,
                crf.viterbi_decode(
                    scores, transitions, prev_tags[indices], last_tags[indices]
                ).T,
            ):
                text_idx = text_indices[window_idx]
                start = int(window_idx - offsets[text_idx]) * self.stride
                _append_tag_runs(
                    spans_by_text[text_idx], tags[: len(texts[text_idx]) - start], start
                )
        return spans_by_text

    def windows(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into encoded, space-padded windows. Return the windows and each text's offset into them."""
        window_counts = [-(-len(text) // self.stride) for text in texts]
        padding = " " * self.margin
        symbols = _encode_symbols(
            padding.join(
                [
                    "",
                    *(
                        text.ljust(n * self.stride)
                        for text, n in zip(texts, window_counts)
                    ),
                    "",
                ]
            )
        )
        offsets = lengths_to_offsets(window_counts)
        starts = (
            np.arange(offsets[-1]) * self.stride + segment_ids(offsets) * self.margin
        )
        return (
            sliding_window_view(symbols, self.stride + 2 * self.margin)[starts],
            offsets,
        )

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (time, tag, window), excluding the margins."""
        return lstm.predict(self.weights, np.ascontiguousarray(windows.T), self.margin)

    def _scored(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            yield batch_slice, self.scores(windows[batch_slice])


def train_tagger(
    sample_batch: Callable[[], tuple[list[str], np.ndarray]],
    n_tags: int,
    n_steps: int,
    seed: int,
    n_hidden: int = 12,
    n_features: int = 7,
    learning_rate: float = 0.03,
) -> CharacterTagger:
    """Train a tagger by maximizing the CRF likelihood with Adam.

    ``sample_batch`` returns equal-length texts and their tags, of shape (text, time).
    """
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 1, (n_features, _N_SYMBOLS))
    # Initialize letters with similar embeddings so that rare letters behave like common ones.
    embedding[:, _LETTERS] = embedding[:, _LETTERS[:1]] + 0.2 * embedding[:, _LETTERS]
    weights = lstm.init_weights(embedding, n_hidden, n_tags, rng)
    weights["transitions"] = np.zeros((n_tags, n_tags), np.float32)
    weights["output"][:, 0] = 0
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        texts, tags = sample_batch()
        gradients = likelihood_gradients(
            weights, _encode_symbols("".join(texts)).reshape(tags.shape).T, tags.T
        )
        # Only score differences between tags matter, so fix the score of tag 0 at 0.
        gradients["output"][:, 0] = gradients["transitions"][0, 0] = 0
        # Freeze transitions for the first half of training so the LSTM learns to tag each character on its own.
        gradients["transitions"] *= step > n_steps / 2
        norm = max(
            len(texts),
            np.sqrt(sum(np.square(gradient).sum() for gradient in gradients.values())),
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / n_steps) + 0.02)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient / norm - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(gradient / norm) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return CharacterTagger(weights)


def likelihood_gradients(
    weights: lstm.Weights, symbols: np.ndarray, tags: np.ndarray
) -> lstm.Weights:
    """Return the gradient of the negative log-likelihood of ``tags`` (time, window) with respect to each weight."""
    tape: list = []
    d_scores, d_transitions = crf.nll_gradients(
        lstm.forward(weights, symbols, tape), weights["transitions"], tags
    )
    return lstm.backward(weights, symbols, tape, d_scores) | {
        "transitions": d_transitions
    }


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_TABLE[
        np.minimum(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), _N_SYMBOLS - 1
        ).astype(np.uint8)
    ]


def _append_tag_runs(
    spans: list[tuple[int, int, int]], tags: np.ndarray, offset: int
) -> None:
    """Append a window's nonzero tag runs to ``spans``, merging any span that continues from the previous window."""
    starts = np.flatnonzero(run_start_mask(tags)).tolist()
    for start, end in zip(starts, [*starts[1:], len(tags)]):
        tag = int(tags[start])
        start = start + offset
        end = end + offset
        if spans and (spans[-1][0], spans[-1][2]) == (tag, start):
            start = spans.pop()[1]
        if tag:
            spans.append((tag, start, end))
