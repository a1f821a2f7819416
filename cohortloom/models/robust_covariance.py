"""Outlier-robust mean and covariance estimation using concentration steps (C-steps).

The C-step is from Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance
Determinant Estimator" (1999). A group's *support* initially contains all its points. Each step
replaces it with the points nearest by Mahalanobis distance under its current mean and covariance,
until it stops changing. The determinant decreases with every step, which guarantees termination.

Points are rows with a unique ``key``, a low-cardinality ``group`` and a feature array ``x``. All
groups are processed in the same Spark jobs, and only counts and moments are collected to the
driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.smallest import smallest_per_group
from cohortloom.sources.literal import literal_table

log = logging.getLogger(__name__)

# A support is treated as singular if the determinant of its correlation matrix is below this.
MIN_DETERMINANT = 1e-9


@dataclass(frozen=True)
class SupportEstimate:
    """The mean and covariance of a support set, with a ``digest`` of its keys."""

    size: int
    digest: int
    has_constant: bool
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def is_flat(self) -> bool:
        """Whether the covariance is numerically singular, so Mahalanobis distance is undefined."""
        if self.has_constant:
            return True
        std_devs = np.sqrt(np.diag(self.covariance))
        return (
            not np.linalg.det(self.covariance / np.outer(std_devs, std_devs))
            >= MIN_DETERMINANT
        )

    def whitening(self, pattern: int) -> np.ndarray:
        """Return the lower triangular whitening matrix for the features in bitmask ``pattern``."""
        observed = [i for i in range(len(self.mean)) if pattern >> i & 1]
        block = np.ix_(observed, observed)
        matrix = np.zeros_like(self.covariance)
        matrix[block] = np.linalg.inv(np.linalg.cholesky(self.covariance[block]))
        return matrix


def fit_robust_covariances(
    points: DataFrame, width: int, support_fraction: float, minimum: int
) -> dict[str, SupportEstimate]:
    """Fit each group's robust mean and covariance on ``support_fraction`` of its points.

    ``points`` must be materialised and have no missing values. Distance ties are broken by key.
    A group is omitted if it has fewer than ``minimum`` points or its support is singular at any
    step.
    """
    active = {
        name: support
        for name, support in _compute_support_estimates(points, width).items()
        if support.size >= minimum
    }
    support_sizes = {
        name: math.ceil(support_fraction * support.size)
        for name, support in active.items()
    }
    converged, seen = {}, set()
    while True:
        converged |= {
            name: support
            for name, support in active.items()
            if (name, support.digest) in seen
        }
        seen |= {(name, support.digest) for name, support in active.items()}
        active = {
            name: support
            for name, support in active.items()
            if name not in converged and not support.is_flat
        }
        if not active:
            return converged
        log.debug("the cores of %s are still moving", ", ".join(active))
        distances = with_mahalanobis_distances(
            points, active, width, patterns=[2**width - 1]
        )
        active = _compute_support_estimates(
            smallest_per_group(distances, "group", "distance", "key", support_sizes),
            width,
        )


def with_mahalanobis_distances(
    points: DataFrame,
    supports: Mapping[str, SupportEstimate],
    width: int,
    patterns: Iterable[int] | None = None,
) -> DataFrame:
    """Add the squared Mahalanobis ``distance``, dropping groups without a support estimate.

    Points with nulls use only their observed features. Each missingness pattern adds a row per
    group to a broadcast table, so ``width`` must be small unless ``patterns`` is specified.
    """
    patterns = list(patterns or range(1, 2**width))
    whitening_lookup = literal_table(
        points.sparkSession,
        (
            (
                name,
                pattern,
                support.mean.tolist(),
                support.whitening(pattern).ravel().tolist(),
            )
            for name, support in supports.items()
            for pattern in patterns
        ),
        "group string, pattern int, centre array<double>, whitening array<double>",
    )

    def build_whitened_expr(row: int) -> str:
        return " + ".join(
            f"whitening[{row * width + i}] * nvl(x[{i}] - centre[{i}], 0)"
            for i in range(row + 1)
        )

    pattern = " + ".join(f"if(x[{i}] IS NULL, 0, {1 << i})" for i in range(width))
    distance = " + ".join(f"pow({build_whitened_expr(row)}, 2)" for row in range(width))
    return (
        points.withColumn("pattern", F.expr(pattern))
        .join(F.broadcast(whitening_lookup), ["group", "pattern"])
        .select(*points.columns, F.expr(distance).alias("distance"))
    )


def _compute_support_estimates(
    points: DataFrame, width: int
) -> dict[str, SupportEstimate]:
    features = [f"x[{i}]" for i in range(width)]
    upper_indices = np.triu_indices(width)
    covariance_exprs = (
        f"covar_pop({features[a]}, {features[b]})" for a, b in zip(*upper_indices)
    )
    agg_exprs = (
        "count(*)",
        "bit_xor(xxhash64(key))",
        " OR ".join(f"min({feature}) = max({feature})" for feature in features),
        f"array({', '.join(f'avg({feature})' for feature in features)})",
        f"array({', '.join(covariance_exprs)})",
    )
    supports = {}
    group_stats = points.groupBy("group").agg(*map(F.expr, agg_exprs))
    for name, *metadata, mean, covariance_entries in group_stats.collect():
        covariance = np.zeros((width, width))
        covariance[upper_indices] = covariance.T[upper_indices] = covariance_entries
        supports[name] = SupportEstimate(*metadata, np.array(mean), covariance)
    return supports
