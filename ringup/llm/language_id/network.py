"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a batch of windows.

Windows are arrays of shape (step, window), right-padded with ``PADDING``. Both directions are computed in
the same array operations, so hidden states have shape (direction, window, unit) and gates add a leading axis.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256
NUM_SYMBOLS = 257
UPDATE, RESET, CANDIDATE = range(3)
# Padding closes the update gate, so the backward state is still zero at the last non-padding byte.
CLOSED_GATE_LOGIT = -1e4
# Adam hyperparameters and the gradient norm clipping threshold.
MOMENTUM = 0.9
VARIANCE_DECAY = 0.99
EPSILON = 1e-8
MAX_NORM = 1.0


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    inputs: np.ndarray  # (gate, direction and symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1)


def init_network(units: int, num_labels: int, rng: np.random.Generator) -> Network:
    """Initialise a network whose hidden units have memory timescales from one to about twenty bytes."""
    inputs = rng.normal(0, 0.3, (3, 2, NUM_SYMBOLS, units))
    inputs[UPDATE] -= np.linspace(-1, 3, units)
    inputs[UPDATE, :, PADDING] = CLOSED_GATE_LOGIT
    recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
    outputs = rng.normal(0, units**-0.5, (2, num_labels, units))
    weights = (
        inputs.reshape(3, -1, units),
        recurrent,
        outputs,
        np.zeros((num_labels, 1)),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def _bidirectional_symbols(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + NUM_SYMBOLS], axis=1).astype(np.intp)


def _run(network: Network, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
    """Return the initial and per-step hidden states. If given, ``tape`` records activations for backpropagation."""
    num_steps, _, num_windows = symbols.shape
    states = np.zeros(
        (num_steps + 1, 2, num_windows, network.recurrent.shape[-1]),
        network.inputs.dtype,
    )
    for step in range(num_steps):
        state = states[step]
        hidden_proj = state @ network.recurrent
        gates = network.inputs.take(symbols[step], axis=1)
        sigmoid_gates = gates[:CANDIDATE]
        candidate = gates[CANDIDATE]
        sigmoid_gates += hidden_proj[:CANDIDATE]
        # Compute sigmoid(2x) via tanh, which is faster in NumPy.
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[RESET] * hidden_proj[CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.add(state, gates[UPDATE] * (candidate - state), out=states[step + 1])
        if tape is not None:
            tape.append((gates, hidden_proj[CANDIDATE]))
    return states


def _output_layer(network: Network, states: np.ndarray) -> np.ndarray:
    direction_logits = network.outputs @ states[1:].swapaxes(-1, -2)
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (step, label, window), with padded positions masked to zero."""
    probabilities = _output_layer(
        network, _run(network, _bidirectional_symbols(windows))
    )
    probabilities *= (windows != PADDING)[:, None]
    return probabilities


def compute_loss_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean per-byte cross-entropy loss through time. Each byte takes its window's label."""
    symbols = _bidirectional_symbols(windows)
    tape = []
    states = _run(network, symbols, tape)
    d_logits = _output_layer(network, states)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    is_byte = windows != PADDING
    d_logits *= is_byte[:, None] / is_byte.sum()

    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(-1, -2) @ network.outputs
    d_gates = np.empty((3, *d_states.shape), d_states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_next_state = 0
    for step in reversed(range(len(symbols))):
        (update, reset, candidate), candidate_proj = tape[step]
        state = states[step]
        d_state = d_states[step] + d_next_state
        d_gates[CANDIDATE, step] = d_candidate = d_state * update * (1 - candidate**2)
        d_gates[UPDATE, step] = (
            d_state * (candidate - state) * 2 * update * (1 - update)
        )
        d_gates[RESET, step] = d_candidate * candidate_proj * 2 * reset * (1 - reset)
        d_hidden_proj = d_gates[:, step].copy()
        d_hidden_proj[CANDIDATE] *= reset
        d_recurrent += state.swapaxes(-1, -2) @ d_hidden_proj
        d_next_state = d_state * (1 - update) + (
            d_hidden_proj @ network.recurrent.swapaxes(-1, -2)
        ).sum(axis=0)

    weights_per_gate = network.inputs[0].size
    units = states.shape[-1]
    flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, d_gate.ravel(), weights_per_gate)
            for d_gate in d_gates
        ]
    ).reshape(network.inputs.shape)
    return Network(
        d_inputs,
        d_recurrent,
        (d_direction_logits @ states[1:]).sum(axis=0),
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    network: Network, minibatches: Iterable[tuple[np.ndarray, np.ndarray, float]]
) -> None:
    """Train the network in place, with one Adam step per ``(windows, labels, learning_rate)`` minibatch."""
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (windows, labels, learning_rate) in enumerate(minibatches, start=1):
        gradients = compute_loss_gradient(network, windows, labels)
        clip_scale = MAX_NORM / max(
            MAX_NORM, np.sqrt(sum((grad**2).sum() for grad in gradients))
        )
        for weights, grad, mean, variance in zip(
            network, gradients, means, variances, strict=True
        ):
            mean += (1 - MOMENTUM) * (grad * clip_scale - mean)
            variance += (1 - VARIANCE_DECAY) * ((grad * clip_scale) ** 2 - variance)
            weights -= (
                learning_rate
                * mean
                / (1 - MOMENTUM**step)
                / (np.sqrt(variance / (1 - VARIANCE_DECAY**step)) + EPSILON)
            )
