"""A bidirectional GRU with attention pooling, implemented in NumPy.

The network maps a window of input vectors to one logit. Arrays have shape (step, [direction,] feature,
window), so each gate of a step is contiguous in memory across all windows.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Gate weight rows are ordered as update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    training: bool = False,
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the forward cache. Attention ignores padding, where ``attention_mask`` is false."""
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
    states = np.empty((num_steps, 2 * hidden_size, num_windows), inputs.dtype)
    gates = []
    for step in range(num_steps):
        input_proj = weights["input"] @ bidirectional_inputs[step] + weights["bias"]
        state_proj = weights["recurrent"] @ state
        gate_values = sigmoid(
            input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size]
        )
        update = gate_values[:, :hidden_size]
        reset = gate_values[:, hidden_size:]
        recurrent_term = state_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
        if training:
            gates.append((state, update, reset, recurrent_term, candidate))
        state = state + update * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state

    scores = np.where(attention_mask, weights["attention"] @ states, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, states)
    return weights["output"] @ pooled + weights["output_bias"], ForwardCache(
        bidirectional_inputs, gates, states, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = cache.attention * np.einsum(
        "fw,sfw->sw", d_pooled, cache.states - cache.pooled
    )
    d_states = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_forward, d_reverse = np.split(d_states, 2, axis=1)
    d_states = np.stack([d_forward, d_reverse[::-1]], axis=1)

    gradients = {name: np.zeros_like(values) for name, values in weights.items()} | {
        "attention": np.einsum("sw,sfw->f", d_scores, cache.states),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs, d_state = np.empty_like(cache.inputs), 0
    for step, (state, update, reset, recurrent_term, candidate) in reversed(
        list(enumerate(cache.gates))
    ):
        d_state = d_state + d_states[step]
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ cache.inputs[step].swapaxes(1, 2)
        gradients["recurrent"] += d_state_proj @ state.swapaxes(1, 2)
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_inputs[step] = weights["input"].swapaxes(1, 2) @ d_input_proj
        d_state = (
            d_state * (1 - update) + weights["recurrent"].swapaxes(1, 2) @ d_state_proj
        )
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
