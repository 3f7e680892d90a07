"""A linear-chain conditional random field over emission scores of shape (time, tag, window)."""

from __future__ import annotations

import numpy as np

_WARMUP_STEPS = 8
_ROUNDING_TOLERANCE = 1e-4


def nll_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of ``tags`` with respect to the scores and transitions."""
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    alpha = np.empty_like(emissions)
    beta = np.ones_like(emissions)
    scale = np.empty_like(emissions[:, :1])
    for step in range(len(scores)):
        unscaled_alpha = emissions[step] * (
            exp_transitions.T @ alpha[step - 1] if step else 1
        )
        scale[step] = unscaled_alpha.sum(axis=0)
        alpha[step] = unscaled_alpha / scale[step]
    emissions /= scale
    for step in range(len(scores) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (emissions[step] * beta[step])
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (emissions * beta)[1:].mT
    ).sum(axis=0)
    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    return alpha * beta - one_hot, expected_transitions - (
        one_hot[:-1] @ one_hot[1:].mT
    ).sum(axis=0)


def transfer_matrices(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each window's best path scores, with shape (window, previous tag, last tag).

    The best paths from different tags converge quickly (Maleki et al., PPoPP 2014). In windows
    where they have converged after the warm-up steps, only one path is extended.
    """
    warmup = scores[1:_WARMUP_STEPS]
    remaining = scores[_WARMUP_STEPS:]
    best = _advance(transitions[:, :, None] + scores[0], warmup, transitions)
    deltas = best[:, :1] - best[:1, :1]
    unconverged = np.flatnonzero(
        (np.abs(best - best[:1] - deltas) > _ROUNDING_TOLERANCE).any(axis=(0, 1))
    )
    final_scores = _advance(best[:1], remaining, transitions) + deltas
    if len(unconverged):
        final_scores[:, :, unconverged] = _advance(
            best[:, :, unconverged], remaining[:, :, unconverged], transitions
        )
    return final_scores.transpose(2, 0, 1)


def resolve_boundary_tags(
    window_transfers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous tag and last tag of every window on the best path through its full text.

    ``offsets`` delimits the windows of each text. The initial state of every text is tag 0.
    """
    starts, counts = offsets[:-1], np.diff(offsets)
    best = np.full((len(starts), window_transfers.shape[1]), -np.inf)
    best[:, 0] = 0
    backpointers = np.zeros(window_transfers.shape[:2], np.intp)
    active_texts = [
        np.flatnonzero(counts > step) for step in range(counts.max(initial=0))
    ]
    for step, texts in enumerate(active_texts):
        path_scores = best[texts, :, None] + window_transfers[starts[texts] + step]
        best[texts], backpointers[starts[texts] + step] = path_scores.max(
            axis=1
        ), path_scores.argmax(axis=1)
    current_tags = best.argmax(axis=1)
    prev_tags, last_tags = np.zeros((2, len(window_transfers)), np.intp)
    for step, texts in reversed(list(enumerate(active_texts))):
        windows = starts[texts] + step
        last_tags[windows] = current_tags[texts]
        prev_tags[windows] = current_tags[texts] = backpointers[
            windows, current_tags[texts]
        ]
    return prev_tags, last_tags


def viterbi_decode(
    scores: np.ndarray,
    transitions: np.ndarray,
    prev_tags: np.ndarray,
    last_tags: np.ndarray,
) -> np.ndarray:
    """Return the Viterbi tags, with shape (time, window), given each window's previous and last tags."""
    best = np.empty_like(scores)
    best[0] = transitions[prev_tags].T + scores[0]
    for step in range(1, len(scores)):
        best[step] = (best[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        ) + scores[step]
    tags = np.empty((len(scores), len(last_tags)), np.intp)
    tags[-1] = last_tags
    for step in range(len(scores) - 1, 0, -1):
        tags[step - 1] = (best[step - 1] + transitions[:, tags[step]]).argmax(axis=0)
    return tags


def _advance(
    best: np.ndarray, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run the Viterbi recursion from the path scores ``best``, which have shape (initial tag, tag, window)."""
    window_transitions = np.repeat(transitions[:, :, None], best.shape[2], axis=2)
    for step_scores in scores:
        best = (best[:, :, None] + window_transitions).max(axis=1)
        best += step_scores
    return best
