"""Weak supervision: learn from labeling function votes when there are no ground-truth labels.

Both estimators take distinct input rows with their counts, so the input size is independent of the
corpus size. A vote is 1 (positive), -1 (negative) or 0 (abstain).
"""

import numpy as np

from careloom.llm.odds import logit, sigmoid

# Prior accuracy of a labeling function, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.9, 20
RELIABILITY_RANGE = (0.55, 0.99)
MAX_STEPS, TOLERANCE = 500, 1e-6


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, using expectation-maximisation.

    Uses the Dawid-Skene (1979) model with balanced classes, which assumes independent errors. Under
    this model a single vote says nothing about accuracy, so only rows with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(MAX_STEPS):
        p_positive = sigmoid(votes @ logit(reliabilities))[:, None]
        n_correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        updated = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = updated.clip(*RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < TOLERANCE:
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft targets, with a unit L2 penalty centred on ``prior``.

    Each step uses an upper bound on the Hessian, so it cannot overshoot.
    """
    inv_hessian_bound = np.linalg.inv(
        features.T * counts @ features / 4 + np.eye(len(prior))
    )
    weights = prior
    for _ in range(MAX_STEPS):
        errors = sigmoid(features @ weights) - targets
        step = inv_hessian_bound @ (features.T @ (counts * errors) + weights - prior)
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
