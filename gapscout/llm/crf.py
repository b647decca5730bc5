"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array and processed as a batch, one time step at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gapscout.llm.optimize import minimize, sigmoid


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF where ``features @ weights`` scores label 1 and ``transitions[a, b]`` scores ``a`` followed by ``b``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position. Sequences must be non-empty."""
        forward, backward = self._messages(features @ self.weights, lengths)
        return sigmoid(forward + backward - features @ self.weights)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        scores = features @ self.weights
        forward, backward = self._messages(scores, lengths)
        end_indices = np.cumsum(lengths) - 1
        prev_indices = np.delete(np.arange(len(scores)), end_indices)
        log_normalizers = np.logaddexp(
            self.transitions[0, 0], self.transitions[1, 0] + forward[prev_indices]
        )
        log_partition = (
            log_normalizers.sum() + np.logaddexp(0, forward[end_indices]).sum()
        )
        observed_counts = np.bincount(
            2 * labels[prev_indices] + labels[prev_indices + 1], minlength=4
        )

        left = sigmoid(forward[prev_indices])
        right = sigmoid(backward[prev_indices + 1])
        potentials = (
            np.array([1 - left, left])[:, None]
            * np.array([1 - right, right])
            * np.exp(self.transitions)[..., None]
        )
        expected_counts = (potentials / potentials.sum(axis=(0, 1))).sum(axis=2).ravel()
        weight_gradient = (sigmoid(forward + backward - scores) - labels) @ features
        loss = (
            log_partition - scores @ labels - self.transitions.ravel() @ observed_counts
        )
        return loss, np.concatenate(
            [weight_gradient, expected_counts - observed_counts]
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        penalty: float = 0.05,
    ) -> LinearChainCRF:
        """Fit to labelled sequences by maximum likelihood, with L2 regularization of strength ``penalty``."""

        def build_model(parameters: np.ndarray) -> LinearChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def regularized_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(parameters).loss(features, lengths, labels)
            return (
                loss + penalty / 2 * parameters @ parameters,
                gradient + penalty * parameters,
            )

        return build_model(minimize(regularized_loss, features.shape[1] + 4, steps=150))

    def _messages(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        backward = _forward_pass(scores[::-1], lengths[::-1], self.transitions.T)[::-1]
        return _forward_pass(scores, lengths, self.transitions), backward


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log-odds of label 1 at each position, given the sequence up to and including that position."""
    longest_first = np.argsort(-lengths)
    start_indices = (np.cumsum(lengths) - lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=1))
    )
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    log_odds = scores.copy()
    for step, num_active in enumerate(active_counts):
        indices = start_indices[:num_active] + step
        previous = log_odds[indices]
        log_odds[indices + 1] += np.logaddexp(
            trans_01, trans_11 + previous
        ) - np.logaddexp(trans_00, trans_10 + previous)
    return log_odds
