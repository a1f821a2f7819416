"""A linear SVM over naive Bayes features (Wang and Manning, "Baselines and Bigrams", 2012).

Each example is a set of feature indices. Features are weighted by their log-count ratio between the
two classes, and the resulting vector is L2-normalised. The hinge loss is minimised by dual
coordinate descent (Hsieh et al., 2008), and probabilities are calibrated by Platt scaling (1999).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SMOOTHING = 1.0
_TOLERANCE = 0.05
_INTERCEPT_FEATURE = 0.1


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted NBSVM model: per-feature log-count ratios and weights, plus Platt parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    def probabilities(
        self, features: np.ndarray, example_indices: np.ndarray, n_examples: int
    ) -> np.ndarray:
        """Return the positive-class probability of each example, given flattened features."""
        values = self.ratios[features].astype(np.float64)
        sums = np.bincount(example_indices, values * self.weights[features], n_examples)
        norms = np.sqrt(np.bincount(example_indices, values * values, n_examples))
        return _sigmoid(
            self.slope * sums / np.where(norms > 0, norms, 1.0) + self.shift
        )


def fit(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int, cost: float
) -> Classifier:
    """Fit a classifier to boolean labels. If a class is missing, it predicts the smoothed prior."""
    if labels.all() or not labels.any():
        zeros = np.zeros(n_features, np.float32)
        return Classifier(
            zeros, zeros, 0.0, np.log((labels.sum() + 1) / ((~labels).sum() + 1))
        )
    ratios = log_count_ratios(examples, labels, n_features)
    vectors = [_l2_normalise(ratios[features]) for features in examples]
    weights = dual_coordinate_descent(examples, vectors, labels, n_features, cost)[:-1]
    sums = np.array(
        [weights[features] @ vector for features, vector in zip(examples, vectors)]
    )
    return Classifier(
        ratios, weights.astype(np.float32), *_fit_platt_sigmoid(sums, labels)
    )


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's log-likelihood ratio of the positive to the negative class.

    Smoothing is proportional to class size, so unseen features get a log ratio of zero.
    """
    counts = np.zeros((2, n_features), np.float32)
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    class_priors = np.bincount(labels).astype(np.float32) / len(labels)
    negative, positive = counts / class_priors[:, None] + 2 * _SMOOTHING
    return np.log(positive / negative)


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    vectors: Sequence[np.ndarray],
    labels: np.ndarray,
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Return the weights that minimise ``0.5 * ||w||^2`` plus ``cost`` times the total hinge loss.

    The intercept weight is appended last. Iteration stops once no example's projected gradient
    exceeds the tolerance. Between full passes, the active set shrinks to the support vectors.
    """
    weights, intercept = np.zeros(n_features), 0.0
    duals = np.zeros(len(examples))
    hessian_diag = [
        float(vector @ vector) + _INTERCEPT_FEATURE**2 for vector in vectors
    ]
    signs = np.where(labels, 1.0, -1.0)
    rng = np.random.default_rng(0)
    all_indices = active_indices = np.arange(len(examples))
    while True:
        max_violation = 0.0
        for i in rng.permutation(active_indices):
            features, vector, sign = examples[i], vectors[i], signs[i]
            gradient = (
                sign * (weights[features] @ vector + intercept * _INTERCEPT_FEATURE) - 1
            )
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[i] = min(max(duals[i] + step, 0.0), cost)
                weights[features] += step * sign * vector
                intercept += step * sign * _INTERCEPT_FEATURE
        if max_violation > _TOLERANCE:
            active_indices = np.flatnonzero(duals)
        elif active_indices is all_indices:
            return np.append(weights, intercept)
        else:
            active_indices = all_indices


def _fit_platt_sigmoid(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of smoothed labels on the SVM scores by damped Newton steps."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([sums, np.ones(len(sums))])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    while True:
        probabilities = _sigmoid(design @ params)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - probabilities))[0]
        while loss(params + step) > loss(params):
            step /= 2
        if loss(params) - loss(params + step) < 1e-9:
            return float(params[0]), float(params[1])
        params += step


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or np.float32(1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
