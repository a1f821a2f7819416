"""Multivariate normal computations on a block of rows, with NaN marking missing values."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

GaussianParams = tuple[np.ndarray, np.ndarray]


class _MissingPatternGroup(NamedTuple):
    """Rows with the same number of missing values, each mapped to its missingness pattern."""

    rows: np.ndarray
    patterns: np.ndarray
    pattern_of_row: np.ndarray

    @property
    def cells(self) -> tuple[np.ndarray, np.ndarray]:
        return self.rows[:, None], self.patterns[self.pattern_of_row]


class MissingDataBlock:
    """A block of rows, grouped by missingness pattern once for reuse across models."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.missing = np.isnan(values)
        packed = np.packbits(self.missing, axis=1)
        pattern_keys = packed.view(f"V{packed.shape[1]}").ravel()
        n_missing = self.missing.sum(axis=1)
        self._groups = []
        for count in np.unique(n_missing[n_missing > 0]):
            rows = np.flatnonzero(n_missing == count)
            _, first_indices, pattern_ids = np.unique(
                pattern_keys[rows], return_index=True, return_inverse=True
            )
            patterns = np.nonzero(self.missing[rows[first_indices]])[1].reshape(
                -1, count
            )
            self._groups.append(_MissingPatternGroup(rows, patterns, pattern_ids))

    def pairwise_moments(self, weights: np.ndarray) -> np.ndarray:
        """Compute weighted moments over pairwise-complete rows.

        For each pair of variables, returns the total weight, the sum of the first variable and
        the sum of products.
        """
        observed = (~self.missing).astype(float)
        values = np.nan_to_num(self.values)
        pairs = ((observed, observed), (values, observed), (values, values))
        return np.stack([(left.T * weights) @ right for left, right in pairs])

    def expected_moments(
        self, weights: np.ndarray, model: GaussianParams
    ) -> np.ndarray:
        """Compute expected cross-product sums (E-step), with a constant 1 as the last variable."""
        width = self.values.shape[1]
        imputed = self.values.copy()
        cov_correction = np.zeros(width * width)
        for group, cond_means, cond_covs in self._conditionals(model):
            imputed[group.cells] = cond_means
            flat_indices = (
                group.patterns[:, :, None] * width + group.patterns[:, None, :]
            )
            pattern_weights = np.bincount(group.pattern_of_row, weights[group.rows])[
                :, None, None
            ]
            cov_correction += np.bincount(
                flat_indices.ravel(),
                (pattern_weights * cond_covs).ravel(),
                width * width,
            )
        imputed = np.column_stack([imputed, np.ones(len(imputed))])
        return (imputed.T * weights) @ imputed + np.pad(
            cov_correction.reshape(width, width), (0, 1)
        )

    def filled_by_draw(self, model: GaussianParams, noise: np.ndarray) -> np.ndarray:
        """Sample missing values given each row's observed ones, using standard normal ``noise``."""
        imputed = self.values.copy()
        for group, cond_means, cond_covs in self._conditionals(model):
            cholesky_factors = np.linalg.cholesky(cond_covs)[group.pattern_of_row]
            imputed[group.cells] = cond_means + np.einsum(
                "rij,rj->ri", cholesky_factors, noise[group.cells]
            )
        return imputed

    def _conditionals(
        self, model: GaussianParams
    ) -> Iterator[tuple[_MissingPatternGroup, np.ndarray, np.ndarray]]:
        """Yield each group with its conditional means (per row) and covariances (per pattern)."""
        mean, covariance = model
        precision = np.linalg.inv(covariance)
        weighted_residuals = np.where(self.missing, 0.0, self.values - mean) @ precision
        for group in self._groups:
            missing_cols = group.patterns
            pattern_ids = group.pattern_of_row
            cond_covs = np.linalg.inv(
                precision[missing_cols[:, :, None], missing_cols[:, None, :]]
            )
            shifts = np.einsum(
                "rij,rj->ri", cond_covs[pattern_ids], weighted_residuals[group.cells]
            )
            yield group, mean[missing_cols[pattern_ids]] - shifts, cond_covs
