"""Weak supervision from labeler votes alone (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016).

Votes are 1 (positive), -1 (negative) or 0 (abstain). Each row represents ``counts`` candidates with the same pattern,
so the cost depends on the number of distinct patterns rather than the corpus size.
"""

import numpy as np

from tillhouse.llm.vectors import sigmoid

PRIOR_RELIABILITY = 0.8

_PRIOR_VOTES = 20
_MAX_ITERATIONS = 200


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def fit_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation over the latent labels.

    The class prior is uniform, so only candidates with multiple votes are informative. A labeler that never overlaps
    with another keeps its prior reliability. Estimates are floored at 0.5 (chance level).
    """
    weights = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posterior = compute_posterior(votes, reliabilities)[:, None]
        expected_correct = weights @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + _PRIOR_VOTES * PRIOR_RELIABILITY) / (
            weights @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = np.maximum(estimate, 0.5)
    return reliabilities


def compute_posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is positive, given its votes."""
    return sigmoid(votes @ log_odds(reliabilities))


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights on soft labels, with L2 regularization towards ``prior``."""
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights
