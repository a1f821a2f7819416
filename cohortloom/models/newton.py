"""Newton's method for convex losses aggregated over subjects in Spark.

The driver holds only weights and derivatives, so its memory use is independent of the number of
subjects. Multiple models share each pass, and converged models are skipped in later iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

# Convergence is quadratic near the optimum, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LossEvaluation:
    """The loss, gradient (``slope``) and Hessian (``curvature``) evaluated at ``weights``."""

    weights: np.ndarray
    loss: float
    slope: np.ndarray
    curvature: np.ndarray

    def with_ridge(self, strengths: np.ndarray) -> LossEvaluation:
        """Return a copy with the L2 penalty ``sum(strengths * weights**2) / 2`` applied."""
        penalty_gradient = strengths * self.weights
        loss = self.loss + penalty_gradient @ self.weights / 2
        return LossEvaluation(
            self.weights,
            loss,
            self.slope + penalty_gradient,
            self.curvature + np.diag(strengths),
        )

    def step(self) -> np.ndarray:
        """Return the Newton step, which minimises the local quadratic approximation."""
        return -np.linalg.solve(self.curvature, self.slope)

    def is_no_worse_than(self, other: LossEvaluation) -> bool:
        """Return whether ``loss <= other.loss`` within rounding tolerance; False on overflow."""
        return self.loss <= other.loss + _LOSS_TOLERANCE * (1 + abs(other.loss))


def minimise_each(
    evaluate: Callable[[Mapping[str, np.ndarray]], Mapping[str, LossEvaluation]],
    initial_weights: Mapping[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Return the optimal weights by model name, halving any step that increases the loss."""
    best: dict[str, LossEvaluation] = {}
    steps: dict[str, np.ndarray] = {}
    weights = candidates = dict(initial_weights)
    while candidates:
        for name, evaluation in evaluate(candidates).items():
            if name not in best or evaluation.is_no_worse_than(best[name]):
                best[name], steps[name] = evaluation, evaluation.step()
            else:
                steps[name] = steps[name] / 2
        weights = {name: best[name].weights + steps[name] for name in initial_weights}
        candidates = {
            name: weights[name]
            for name in initial_weights
            if abs(steps[name]).max() > _STEP_TOLERANCE
        }
    return weights


def minimise(
    evaluate: Callable[[np.ndarray], LossEvaluation], initial_weights: np.ndarray
) -> np.ndarray:
    """Return the optimal weights for a single model."""
    return minimise_each(
        lambda candidates: {"only": evaluate(candidates["only"])},
        {"only": initial_weights},
    )["only"]
