"""A bidirectional gated recurrent network (Cho et al., 2014) that labels every byte of a window.

In each direction, for hidden state h and input byte x:

    z = gate(Z[x] + h Uz)     r = gate(R[x] + h Ur)     n = tanh(N[x] + r * (h Un))
    h = z * h + (1 - z) * n

Here gate(a) = 1 / (1 + exp(-2a)). tanh(a) is computed as 2 gate(a) - 1, since np.tanh takes three
times as long as np.exp. A softmax layer maps the two hidden states at each position to class
probabilities. Windows are stored as array columns, so each time step processes the whole batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _NEW = range(3)
_SATURATION_LIMIT = 30.0
_DIRECTION_SLICES = (slice(None), slice(None, None, -1))


class ByteGru(NamedTuple):
    """Weights of a byte-level bidirectional GRU.

    ``inputs`` and ``loops`` (recurrent weights) are indexed by direction and gate, ``outputs`` by
    direction.
    """

    inputs: np.ndarray
    loops: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> ByteGru:
        """Initialise random weights. ``PADDING`` saturates the update gate to preserve the state."""
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        inputs[:, _UPDATE] += np.linspace(-0.5, 1.5, hidden_size)
        inputs[:, _UPDATE, PADDING] = _SATURATION_LIMIT
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, n_classes, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((n_classes, 1))
        return cls(*(w.astype(np.float32) for w in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes shaped (position, window) to probabilities shaped (class, position, window)."""
        return self._classify(
            [self._read(direction, windows) for direction in range(2)]
        )

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Return the mean cross-entropy per byte and its gradient (backpropagation through time)."""
        caches = [], []
        states = [
            self._read(direction, windows, caches[direction]) for direction in range(2)
        ]
        probabilities = self._classify(states)
        one_hot = np.arange(len(self.bias))[:, None, None] == labels
        weights = ((windows != PADDING) / np.sum(windows != PADDING)).astype(
            self.bias.dtype
        )
        loss = -np.sum(
            weights * np.log(np.sum(probabilities * one_hot, axis=0) + 1e-30)
        )
        d_logits = ((probabilities - one_hot) * weights).reshape(len(self.bias), -1)
        grads = ByteGru(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=1)
        for direction, order in enumerate(_DIRECTION_SLICES):
            grads.outputs[direction] = d_logits @ states[direction].reshape(
                windows.size, -1
            )
            d_states = (d_logits.T @ self.outputs[direction]).reshape(
                states[direction].shape
            )
            self._unroll(
                direction, windows[order], caches[direction], d_states[order], grads
            )
        return float(loss), grads

    def _read(
        self, direction: int, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Compute one direction's hidden states, saving activations to ``cache`` if given."""
        inputs = self.inputs[direction]
        recurrent = self.loops[direction]
        states = np.empty((*windows.shape, recurrent.shape[-1]), recurrent.dtype)
        state = np.zeros_like(states[0])
        for position in range(len(windows))[_DIRECTION_SLICES[direction]]:
            preacts = inputs.take(windows[position], axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = preacts[:_NEW], preacts[_NEW]
            gates += hidden_proj[:_NEW]
            _gate_in_place(gates)
            candidate += gates[_RESET] * hidden_proj[_NEW]
            _gate_in_place(candidate, height=2)
            candidate -= 1
            if cache is not None:
                cache.append((state, *gates, candidate, hidden_proj[_NEW]))
            state = np.subtract(state, candidate, out=states[position])
            state *= gates[_UPDATE]
            state += candidate
        return states

    def _classify(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (h.reshape(-1, h.shape[-1]).T for h in states)
        scores = self.outputs[0] @ forward + self.outputs[1] @ backward + self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(-1, *states[0].shape[:2])

    def _unroll(
        self,
        direction: int,
        windows: np.ndarray,
        cache: list,
        d_states: np.ndarray,
        grads: ByteGru,
    ) -> None:
        """Backpropagate one direction into ``grads``. Inputs must be in that direction's order."""
        hidden_size = d_states.shape[-1]
        d_preacts = np.empty((3, *d_states.shape), d_states.dtype)
        d_next = 0
        recurrent_transposed = self.loops[direction].transpose(0, 2, 1)
        for step in reversed(range(len(cache))):
            prev_state, update, reset, candidate, hidden_proj = cache[step]
            d_state = d_states[step] + d_next
            d_preact = d_preacts[:, step]
            d_candidate = d_state * (1 - update)
            d_preact[_UPDATE] = 2 * d_candidate * update * (prev_state - candidate)
            d_preact[_NEW] = d_candidate * (1 - candidate * candidate)
            d_preact[_RESET] = 2 * d_preact[_NEW] * hidden_proj * reset * (1 - reset)
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[_NEW] *= reset
            grads.loops[direction] += prev_state.T @ d_hidden_proj
            d_next = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(
                axis=0
            )
        flat_idx = (
            windows.reshape(-1, 1).astype(np.intp) * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        for gate in range(3):
            d_inputs = np.bincount(
                flat_idx, d_preacts[gate].ravel(), (PADDING + 1) * hidden_size
            )
            grads.inputs[direction, gate] = d_inputs.reshape(-1, hidden_size)


def _gate_in_place(preacts: np.ndarray, height: int = 1) -> None:
    preacts *= -2
    with np.errstate(over="ignore"):
        np.exp(preacts, out=preacts)
    preacts += 1
    np.divide(height, preacts, out=preacts)


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    lr_schedule: Iterable[float],
) -> ByteGru:
    """Train on labelled windows with Adam (Kingma and Ba, 2015), one step per learning rate."""
    network = ByteGru(*map(np.copy, network))
    first_moments, second_moments = (
        [np.zeros_like(w) for w in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(lr_schedule, batches), 1):
        _, grads = network.gradient(*batch)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            rms = np.sqrt(v / (1 - 0.99**step)) + 1e-7
            weights -= float(lr) / (1 - 0.9**step) * m / rms
    return network
