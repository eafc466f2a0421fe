"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Both directions run in one batched matrix multiplication. Hidden states have shape (direction, unit, window),
so each time step takes only a few large vectorised operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(values: np.ndarray) -> np.ndarray:
    # Logistic sigmoid, computed with tanh to avoid overflow.
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights; the three row blocks are the update gate, reset gate and candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * units, input_size)),
        "state": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
        "bias": np.zeros((2, 3 * units, 1)),
        "attention": np.zeros(2 * units),
        "output": np.zeros(2 * units),
        "intercept": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _bidirectional_step(sequence: np.ndarray, step: int) -> np.ndarray:
    return sequence[[step, -1 - step]]


def _hidden_states(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return both directions' hidden states with shape (position, unit, window). Padding leaves a state unchanged."""
    seq_len, n_windows, _ = inputs.shape
    units = weights["state"].shape[2]
    state = np.zeros((2, units, n_windows), inputs.dtype)
    states = np.empty((seq_len, 2 * units, n_windows), inputs.dtype)
    for step in range(seq_len):
        input_proj = (
            weights["input"] @ _bidirectional_step(inputs, step).swapaxes(1, 2)
            + weights["bias"]
        )
        state_proj = weights["state"] @ state
        gates = init_weights(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
        update = gates[:, :units] * _bidirectional_step(mask, step)[:, None]
        reset = gates[:, units:]
        candidate = np.tanh(
            input_proj[:, 2 * units :] + reset * state_proj[:, 2 * units :]
        )
        if cache is not None:
            cache.append((state, update, reset, candidate, state_proj[:, 2 * units :]))
        state = state + update * (candidate - state)
        states[step, :units], states[-1 - step, units:] = state
    return states


def _attend(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight and logit of each position."""
    scores = np.where(mask > 0, weights["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), weights["output"] @ states


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return each window's logit. ``inputs`` is (position, window, feature); ``mask`` is 0 for padding, else 1."""
    attention, step_logits = _attend(
        weights, _hidden_states(weights, inputs, mask), mask
    )
    return (attention * step_logits).sum(axis=0) + weights["intercept"]


def gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients of the mean cross-entropy loss by backpropagation through time."""
    cache, units = [], weights["state"].shape[2]
    states = _hidden_states(weights, inputs, mask, cache)
    attention, step_logits = _attend(weights, states, mask)
    pooled = (attention * step_logits).sum(axis=0)
    d_logits = (init_weights(pooled + weights["intercept"]) - labels) / len(labels)
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - pooled)
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_scores[:, None]
    )

    d_weights = {name: np.zeros_like(values) for name, values in weights.items()}
    d_weights["intercept"] += d_logits.sum()
    d_weights["output"] += np.einsum("puw,pw->u", states, d_step_logits)
    d_weights["attention"] += np.einsum("puw,pw->u", states, d_scores)
    d_inputs, d_state = np.zeros_like(inputs), 0
    for step, (prev_state, update, reset, candidate, state_proj) in reversed(
        [*enumerate(cache)]
    ):
        d_state = d_state + np.stack(
            [d_states[step, :units], d_states[-1 - step, units:]]
        )
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_state_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_weights["input"] += d_input_proj @ _bidirectional_step(inputs, step)
        d_weights["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_weights["state"] += d_state_proj @ prev_state.swapaxes(1, 2)
        d_forward, d_backward = d_input_proj.swapaxes(1, 2) @ weights["input"]
        d_inputs[step] += d_forward
        d_inputs[-1 - step] += d_backward
        d_state = (
            d_state * (1 - update) + weights["state"].swapaxes(1, 2) @ d_state_proj
        )
    return d_weights, d_inputs


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    rate: float
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, weights: Weights, d_weights: Weights) -> None:
        self.steps += 1
        for name, gradient in d_weights.items():
            m, v = self.moments.get(name, (0, 0))
            m, v = self.moments[name] = (
                0.9 * m + 0.1 * gradient,
                0.999 * v + 0.001 * gradient**2,
            )
            denom = np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8
            weights[name] -= self.rate * m / (1 - 0.9**self.steps) / denom
