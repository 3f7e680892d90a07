"""A small bidirectional LSTM that computes per-character tag scores for a batch of windows.

Arrays are laid out as (time, ..., window), so each step works on contiguous memory and both
directions are computed in the same matrix product.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    embedding: np.ndarray, n_hidden: int, n_tags: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights with a positive forget gate bias, given an ``embedding`` of shape (features, symbols)."""
    n_features = len(embedding)
    gates = rng.normal(0, 0.15, (2, 4 * n_hidden, n_features + 1 + n_hidden))
    gates[:, n_hidden : 2 * n_hidden, n_features] = np.linspace(0.3, 1.5, n_hidden)
    output = rng.normal(0, 0.1, (2, n_tags, 1 + n_hidden))
    return {
        "embedding": np.float32(embedding),
        "gates": np.float32(gates),
        "output": np.float32(output),
    }


def forward(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return scores of shape (time, tag, window) for ``symbols`` of shape (time, window).

    If ``tape`` is given, the activations needed by `backward` are appended to it.
    """
    n_steps, n_windows = symbols.shape
    n_features = len(weights["embedding"])
    n_hidden = weights["gates"].shape[1] // 4
    # Each step's input is the character embedding, a constant 1 for the bias, and the previous hidden state.
    inputs = np.empty(
        (n_steps + 1, 2, n_features + 1 + n_hidden, n_windows), weights["gates"].dtype
    )
    features = np.take(weights["embedding"], symbols, axis=1).swapaxes(0, 1)
    inputs[:-1, 0, :n_features], inputs[:-1, 1, :n_features] = features, features[::-1]
    inputs[:, :, n_features] = 1
    hidden = inputs[:, :, n_features + 1 :]
    hidden[0] = 0
    cell = np.zeros_like(hidden[0])
    for step in range(n_steps):
        gates = (weights["gates"] @ inputs[step]).reshape(2, 4, n_hidden, n_windows)
        np.tanh(gates, out=gates)
        # Compute the sigmoid as a scaled and shifted tanh, which is much faster in NumPy.
        sigmoid_gates = gates[:, :3]
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        prev_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        tanh_cell = np.tanh(cell)
        np.multiply(output_gate, tanh_cell, out=hidden[step + 1])
        if tape is not None:
            tape.append((gates, prev_cell, tanh_cell))
    if tape is not None:
        tape.append(inputs)
    scores = weights["output"] @ inputs[1:, :, n_features:]
    return scores[:, 0] + scores[::-1, 1]


def predict(weights: Weights, symbols: np.ndarray, margin: int) -> np.ndarray:
    """Return the `forward` scores excluding the margins, computed in place in one cache-sized buffer.

    Each direction stops at the far margin, since later steps are not needed. ``margin`` must be at least 1.
    """
    (n_steps, n_windows), embedding = symbols.shape, weights["embedding"]
    n_features = len(embedding)
    n_tags = weights["output"].shape[1]
    n_hidden = weights["gates"].shape[1] // 4
    embedding_table = np.ascontiguousarray(embedding.T)
    scores = np.zeros((n_steps - 2 * margin, n_tags, n_windows), np.float32)
    buffer = _allocate_aligned(n_tags + 6 * n_hidden + n_features + 1, n_windows)
    product = buffer[: n_tags + 4 * n_hidden]
    inputs = buffer[n_tags + 5 * n_hidden :]
    step_scores = product[:n_tags]
    features = inputs[:n_features]
    hidden = inputs[n_features + 1 :]
    state = buffer[n_tags : n_tags + 5 * n_hidden].reshape(5, n_hidden, n_windows)
    # This row order lets one multiplication apply the input gate to the candidate and the forget gate to the cell.
    output_gate, input_gate, forget_gate, _, cell = state
    gates = state[:4]
    sigmoid_gates = state[:3]
    cell_gates = state[1:3]
    gate_operands = state[3:]
    for direction, time_slice in enumerate([slice(None), slice(None, None, -1)]):
        gate_weights = weights["gates"][direction].reshape(4, n_hidden, -1)[
            [2, 0, 1, 3]
        ]
        fused_weights = np.vstack(
            [
                np.pad(weights["output"][direction], ((0, 0), (n_features, 0))),
                *gate_weights,
            ]
        )
        # The sigmoid gates and the hidden state are stored at twice their true value.
        fused_weights[:, n_features + 1 :] /= 2
        buffer[:], inputs[n_features] = 0, 1
        for step, step_symbols in enumerate(
            symbols[time_slice][: n_steps - margin + 1]
        ):
            features[:] = embedding_table.take(step_symbols, axis=0).T
            np.matmul(fused_weights, inputs, out=product)
            if step > margin:
                scores[time_slice][step - margin - 1] += step_scores
            np.tanh(gates, out=gates)
            sigmoid_gates += 1
            cell_gates *= gate_operands
            np.add(input_gate, forget_gate, out=cell)
            cell *= 0.5
            np.tanh(cell, out=hidden)
            hidden *= output_gate
    return scores


def backward(
    weights: Weights, symbols: np.ndarray, tape: list, score_gradient: np.ndarray
) -> Weights:
    """Compute the gradients of all weights using backpropagation through time."""
    *steps, inputs = tape
    n_features = len(weights["embedding"])
    d_scores = np.stack([score_gradient, score_gradient[::-1]], axis=1)
    d_hidden = weights["output"][:, :, 1:].mT @ d_scores
    d_gates = np.empty((len(steps), *steps[0][0].shape), inputs.dtype)
    flat_d_gates = d_gates.reshape(len(steps), 2, -1, symbols.shape[1])
    recurrent_weights = weights["gates"][:, :, n_features + 1 :].mT.copy()
    d_cell = d_recurrent = 0
    for step, (gates, prev_cell, tanh_cell) in reversed(list(enumerate(steps))):
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        d_state = d_hidden[step] + d_recurrent
        d_cell = d_cell + d_state * output_gate * (1 - tanh_cell * tanh_cell)
        d_step = d_gates[step]
        d_step[:, 0], d_step[:, 1], d_step[:, 2] = (
            d_cell * candidate,
            d_cell * prev_cell,
            d_state * tanh_cell,
        )
        d_step[:, :3] *= 2 * gates[:, :3] * (1 - gates[:, :3])
        d_step[:, 3] = d_cell * input_gate * (1 - candidate * candidate)
        d_cell = d_cell * forget_gate
        d_recurrent = recurrent_weights @ flat_d_gates[step]
    d_inputs = weights["gates"][:, :, :n_features].mT.copy() @ flat_d_gates
    d_features = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    n_symbols = weights["embedding"].shape[1]
    return {
        "embedding": np.array(
            [
                np.bincount(symbols.ravel(), feature.ravel(), n_symbols)
                for feature in d_features
            ]
        ),
        "gates": (flat_d_gates @ inputs[:-1].mT).sum(axis=0),
        "output": (d_scores @ inputs[1:, :, n_features:].mT).sum(axis=0),
    }


def _allocate_aligned(n_rows: int, n_columns: int) -> np.ndarray:
    """Allocate an array aligned to a cache line for faster SIMD access."""
    padded = np.empty(n_rows * n_columns + 16, np.float32)
    return padded[-padded.ctypes.data % 64 // padded.itemsize :][
        : n_rows * n_columns
    ].reshape(n_rows, n_columns)
