"""A generative label model for weak supervision with a latent binary label (based on Ratner et al., 2016).

Each labeling function (LF) fires or abstains. Its firing probability depends on the label and on the vote
of at most one other LF, so correlated LFs are not double-counted. These dependencies form the tree with
maximum conditional mutual information (Chow and Liu, 1968). Expectation-maximization fits both the
probabilities and the tree. It needs only the row count of each vote pattern, which Spark computes over all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gapscout.llm.optimize import sigmoid

MAX_LABELING_FUNCTIONS = 20
UNKNOWN = -1
# Prior firing rates of an LF for label 0 and label 1, with a pseudocount of one row.
_EXPECTED_RATES = np.array([0.001, 0.1])
_MAX_STEPS = 1_000
# Minimum log-likelihood gain for a dependency to be modelled.
_MIN_DEPENDENCY_GAIN = 10.0


@dataclass(frozen=True)
class LabelModel:
    """Label model where ``prior`` is P(label 1) and ``rates[label, lf, parent_vote]`` is the firing probability.

    ``parents`` holds the index of each LF's parent, or -1 for none. As diagnostics, ``accuracies`` holds the
    probability of label 1 when each LF fires, and ``correlations`` the correlations between LFs given the label.
    """

    prior: float
    rates: np.ndarray
    parents: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(
        self, vote_masks: np.ndarray, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the probability of label 1 for each bitmask of votes. Known labels override the prediction."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        rates = self.rates[
            :, np.arange(len(self.parents)), _get_parent_votes(votes, self.parents)
        ]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        probs = sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )
        return probs if labels is None else np.where(labels == UNKNOWN, probs, labels)

    @classmethod
    def fit(
        cls, vote_masks: np.ndarray, counts: np.ndarray, labels: np.ndarray, voters: int
    ) -> LabelModel:
        """Fit to the row ``counts`` of each vote bitmask and label. Any or all of the labels may be ``UNKNOWN``."""
        votes = _unpack_votes(vote_masks, voters)
        probs = np.where(labels == UNKNOWN, 1 - 0.3 ** votes.sum(axis=1), labels)
        parents = np.full(voters, -1)
        for step in range(_MAX_STEPS):
            weights = np.array([1 - probs, probs]) * counts
            if step % 10 == 1:
                parents = _fit_dependency_tree(votes, weights)
            model = cls._most_likely(votes, weights, parents)
            prev_probs = probs
            probs = model.posterior(vote_masks, labels)
            if step > 1 and np.allclose(prev_probs, probs, atol=1e-6):
                break
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, parents: np.ndarray
    ) -> LabelModel:
        parent_masks = [_get_parent_votes(votes, parents) == vote for vote in (0, 1)]
        rates = [
            (weights @ (mask * votes) + _EXPECTED_RATES[:, None]) / (weights @ mask + 1)
            for mask in parent_masks
        ]
        label_counts = weights.sum(axis=1)
        vote_counts = weights @ votes
        covariance = sum(
            (votes.T * weight) @ votes
            - np.outer(label_votes, label_votes) / max(total, 1e-9)
            for weight, label_votes, total in zip(weights, vote_counts, label_counts)
        )
        std = np.sqrt(covariance.diagonal().clip(1e-9))
        accuracies = (vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1)
        prior = (label_counts[1] + 0.1) / (label_counts.sum() + 1)
        return cls(
            prior,
            np.stack(rates, axis=2),
            parents,
            accuracies,
            covariance / np.outer(std, std),
        )


def _unpack_votes(vote_masks: np.ndarray, voters: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(voters) & 1


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _fit_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest, with edges weighted by log-likelihood gain."""
    num_lfs = votes.shape[1]
    gain = np.zeros((num_lfs, num_lfs))
    for weight in weights:
        for left in (votes, 1 - votes):
            for right in (votes, 1 - votes):
                joint_counts = (left.T * weight) @ right
                expected_counts = np.outer(weight @ left, weight @ right) / max(
                    weight.sum(), 1e-9
                )
                gain += joint_counts * np.log(
                    joint_counts.clip(1e-9) / expected_counts.clip(1e-9)
                )
    parents = np.full(num_lfs, -1)
    visited = np.arange(num_lfs) == 0
    while not visited.all():
        candidate_gains = np.where(np.outer(visited, ~visited), gain, -np.inf)
        parent, child = np.unravel_index(candidate_gains.argmax(), gain.shape)
        parents[child] = parent if gain[parent, child] >= _MIN_DEPENDENCY_GAIN else -1
        visited[child] = True
    return parents
