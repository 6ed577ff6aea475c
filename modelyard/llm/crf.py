"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Sequences are concatenated in one feature matrix, delimited by offsets, and processed as a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelyard.operators.lbfgs import minimize

L2_PENALTY = 1.0
MAX_ITERATIONS = 200


class ChainCrf(NamedTuple):
    """CRF parameters: feature ``weights`` for label 1 and a 2x2 ``transitions`` score matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        scores, forward, backward = self._messages(features, offsets)
        return _sigmoid(scores + forward + backward)

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ChainCrf]:
        """Return the negative log-likelihood and its gradient (expected minus observed counts)."""
        scores, forward, backward = self._messages(features, offsets)
        next_idx = np.setdiff1d(np.arange(len(labels)), offsets)
        left = (scores + forward)[next_idx - 1]
        right = (scores + backward)[next_idx]
        pairwise = self.transitions.reshape(4, 1) + [
            np.zeros(len(left)),
            right,
            left,
            left + right,
        ]
        expected = np.exp(pairwise - np.logaddexp.reduce(pairwise, axis=0)).sum(axis=1)
        observed = np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4)
        final_log_odds = np.delete(scores + forward, next_idx - 1)
        log_normalizers = np.logaddexp(
            self.transitions[0, 0], left + self.transitions[1, 0]
        )
        log_partition = log_normalizers.sum() + np.logaddexp(0, final_log_odds).sum()
        loss = log_partition - scores @ labels - observed @ self.transitions.ravel()
        errors = _sigmoid(scores + forward + backward) - labels
        return float(loss), ChainCrf(
            errors @ features, (expected - observed).reshape(2, 2)
        )

    def _messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return emission scores and forward and backward messages, as log-odds for label 1."""
        scores = features @ self.weights
        forward = _forward_pass(scores, offsets, self.transitions)
        backward = _forward_pass(
            scores[::-1], offsets[-1] - offsets[::-1], self.transitions.T
        )[::-1]
        return scores, forward, backward


def fit_crf(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> ChainCrf:
    """Fit a CRF by maximising the conditional likelihood, with an L2 penalty on all parameters."""

    def unflatten(parameters: np.ndarray) -> ChainCrf:
        return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grads = unflatten(parameters).loss(features, offsets, labels)
        penalty = L2_PENALTY / 2 * parameters @ parameters
        return loss + penalty, np.append(*grads) + L2_PENALTY * parameters

    initial = np.zeros(features.shape[1] + 4)
    return unflatten(
        minimize(objective, initial, max_iterations=MAX_ITERATIONS, tolerance=1e-5)
    )


def _forward_pass(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute forward messages, using log-odds for numerical stability on long sequences."""
    messages = np.zeros(len(scores))
    positions = offsets[:-1] + 1
    ends = offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        prev_log_odds = scores[positions - 1] + messages[positions - 1]
        incoming = np.logaddexp(
            transitions[0, :, None], prev_log_odds + transitions[1, :, None]
        )
        messages[positions] = incoming[1] - incoming[0]
        positions = positions + 1
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
