"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

An example's score is ``weights . features``, and ``P(grade > k) = logistic(score - thresholds[k])``. The
thresholds are ordered and share one weight vector, so the grade probabilities are always consistent.
"""

from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3


class SparseFeatures(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a weight vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def totals(self, per_example: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per example."""
        return np.bincount(
            self.columns, self.values * per_example[self.rows], self.shape[1]
        )


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-x))`` without overflow, including for infinite inputs."""
    return (1 + np.tanh(values / 2)) / 2


def fit(
    features: SparseFeatures, grades: np.ndarray, penalty: float, steps: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to zero-based ``grades`` by maximum likelihood, with an L1 ``penalty`` on the weights.

    Weights are non-negative, so a feature can only raise the grade, and the penalty keeps most of them at zero.
    The problem is convex and is solved by accelerated projected gradient descent over the weights, the first
    threshold and the gaps between consecutive thresholds.
    """
    n_features = features.shape[1]
    n_thresholds = int(grades.max(initial=0))
    if n_thresholds == 0:
        return np.zeros(n_features), np.zeros(0)
    lower_bounds = np.concatenate(
        (np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP))
    )
    curvature = np.append(
        np.bincount(features.columns, features.values**2, n_features) + 1,
        np.full(n_thresholds, len(grades)),
    )

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, score_grad, threshold_grad = _negative_log_likelihood(
            features.scores(point[:n_features]), np.cumsum(point[n_features:]), grades
        )
        return loss + penalty * point[:n_features].sum(), score_grad, threshold_grad

    params = lookahead = np.append(np.zeros(n_features), np.ones(n_thresholds))
    step_size, momentum_steps = 1.0, 0
    for _ in range(steps):
        loss, score_grad, threshold_grad = evaluate(lookahead)
        gradient = np.append(
            features.totals(score_grad) + penalty, np.cumsum(threshold_grad[::-1])[::-1]
        )
        while True:
            update = (
                np.maximum(lookahead - step_size * gradient / curvature, lower_bounds)
                - lookahead
            )
            if (
                evaluate(lookahead + update)[0]
                <= loss
                + gradient @ update
                + curvature @ update**2 / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        velocity = lookahead + update - params
        params = lookahead + update
        momentum_steps = (
            momentum_steps + 1 if (curvature * update) @ velocity > 0 else 0
        )
        lookahead = np.maximum(
            params + momentum_steps / (momentum_steps + 3) * velocity, lower_bounds
        )
        step_size = step_size * 1.1
    return params[:n_features], np.cumsum(params[n_features:])


def _negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and thresholds.

    Each grade's probability is factored as a product for numerical stability in the tails.
    """
    edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    lower_logits = edges[grades] - scores
    upper_logits = scores - edges[grades + 1]
    gaps = np.diff(edges)[grades]
    loss = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-gaps))
    )
    prob_below = logistic(lower_logits)
    prob_above = logistic(upper_logits)
    gap_term = np.exp(-gaps) / -np.expm1(-gaps)
    edge_grad = np.bincount(grades, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(grades + 1, prob_above + gap_term, len(edges))
    return loss.sum(), prob_above - prob_below, edge_grad[1:-1]
