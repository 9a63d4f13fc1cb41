"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A single weight vector scores each row, and ordered thresholds map the scores to grades:
``P(grade > k) = sigmoid(score - threshold[k])``.
"""

from dataclasses import dataclass

import numpy as np

from careloom.llm.odds import sigmoid

STEPS, STEP_SIZE = 600, 1.0


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model with shared weights and increasing thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and each grade ``k`` except the highest."""
        return sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit a model to zero-based grades by maximum likelihood with an L1 ``penalty`` on the weights.

    Weights are constrained to be non-negative, so other text cannot cancel out features that raise
    a grade, and the penalty keeps most at zero. Thresholds are parameterised as the first threshold
    and the log gaps, which keeps them ordered. Optimisation uses AdaGrad, which suits features with
    very different frequencies.
    """
    n_weights = features.shape[1]
    n_thresholds = max(grades.max(initial=0), 1)
    parameters = np.zeros(n_weights + n_thresholds)
    weights = parameters[:n_weights]
    threshold_params = parameters[n_weights:]
    threshold_params[0] = 1
    sum_squared_grads = np.full_like(parameters, 1e-12)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

    for _ in range(STEPS):
        scores = features.times(weights)
        cutpoints = np.array([-np.inf, *compute_thresholds(), np.inf])
        # Gradients of each row's loss with respect to the thresholds above and below its grade.
        gap_term = 1 / np.expm1(np.diff(cutpoints).clip(max=50))[grades]
        upper_grad = -sigmoid(scores - cutpoints[grades + 1]) - gap_term
        lower_grad = sigmoid(cutpoints[grades] - scores) + gap_term
        cutpoint_grad = np.bincount(
            grades + 1, upper_grad, len(cutpoints)
        ) + np.bincount(grades, lower_grad, len(cutpoints))
        threshold_param_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * [
            1,
            *np.exp(threshold_params[1:]),
        ]
        gradient = np.concatenate(
            [
                penalty - features.transposed().times(upper_grad + lower_grad),
                threshold_param_grad,
            ]
        )
        sum_squared_grads += gradient**2
        parameters -= STEP_SIZE * gradient / np.sqrt(sum_squared_grads)
        weights.clip(min=0, out=weights)
    return OrdinalModel(weights.copy(), compute_thresholds())
