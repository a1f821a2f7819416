"""A Gaussian mixture model of laboratory results recorded in different units.

The log10 of a result (``size``) follows one normal distribution per test (``curve``). A unit a
thousand times smaller or larger shifts the mean by three, and a few outliers belong to no unit.
All sites share a test's curve, but each has its own mixture weights (``shares``). A site with few
results therefore borrows strength from the others, and a site using two units is still detected.

Both fits use expectation-maximisation (EM) on histograms of the log values. Spark aggregates the
results into bins before any shuffle, and the full range of doubles spans under 32,000 bins, so the
array used in a fit is bounded regardless of how many results a site has. Every estimate includes
its initial value as one pseudo-observation, which keeps it defined for any input.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The log10 offset of results in each unit, relative to the usual unit.
UNIT_EXPONENTS = {"thousandth": -3, "usual": 0, "thousandfold": 3}
BINS_PER_DECADE = 50
CURVE_ITERATIONS = 40
SHARE_ITERATIONS = 10

_INITIAL_SHARES = (0.05, 0.9, 0.05)
_INITIAL_SPREAD = 0.3
_INITIAL_OUTLIER_SHARE = 0.01
# With a larger standard deviation, a single component could absorb two units.
_MAX_SPREAD = 0.75
# Outliers have the density of a uniform distribution over this many orders of magnitude.
_OUTLIER_DECADES = 12


def binned_log_magnitude(value: Column) -> Column:
    """Return the log10 of a positive value, rounded to the nearest bin."""
    return F.round(F.log10(value) * BINS_PER_DECADE) / BINS_PER_DECADE


def fit_curves(
    histogram: DataFrame, initial_centres: DataFrame, test_col: str
) -> DataFrame:
    """Fit each test's ``curve``: ``centre``, ``spread``, ``stray_share`` and overall ``shares``.

    ``histogram`` has the ``count`` of each ``size``. ``initial_centres`` has one row per test, whose
    approximate ``centre`` determines which unit is labelled as the usual one.
    """
    bins = (
        histogram.groupBy(test_col, "size")
        .agg(F.sum("count").alias("count"))
        .groupBy(test_col)
        .agg(F.sort_array(F.collect_list(F.struct("size", "count"))).alias("bands"))
    )
    initial_curve = _curve_struct(
        F.col("centre"),
        F.lit(_INITIAL_SPREAD),
        F.lit(_INITIAL_OUTLIER_SHARE),
        F.lit([*_INITIAL_SHARES]),
    )
    fitted = _iterate(_update_curve, initial_curve, CURVE_ITERATIONS)
    return bins.join(initial_centres, test_col).select(test_col, fitted.alias("curve"))


def fit_shares(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the unit ``shares`` for each group of a histogram that includes its test's ``curve``."""
    densities = F.array(*_component_densities(F.col("size"), F.col("curve"))).alias(
        "densities"
    )
    groups = histogram.groupBy(*keys, "curve").agg(
        F.sort_array(F.collect_list(F.struct("size", "count", densities))).alias(
            "bands"
        )
    )
    fitted = _iterate(_update_shares, F.col("curve.shares"), SHARE_ITERATIONS)
    return groups.select(*keys, "curve", fitted.alias("shares"))


def unit_probabilities(value: Column, curve: Column, shares: Column) -> Column:
    """Return the posterior probability of each unit in ``UNIT_EXPONENTS``, then of an outlier."""
    return F.array(
        *_posterior_probabilities(
            _component_densities(binned_log_magnitude(value), curve), shares
        )
    )


def _curve_struct(
    mean: Column, stddev: Column, outlier_share: Column, shares: Column
) -> Column:
    return F.struct(
        mean.alias("centre"),
        stddev.alias("spread"),
        outlier_share.alias("stray_share"),
        shares.alias("shares"),
    )


def _residuals(log_value: Column, curve: Column) -> list[Column]:
    return [
        log_value - exponent - curve["centre"] for exponent in UNIT_EXPONENTS.values()
    ]


def _component_densities(log_value: Column, curve: Column) -> list[Column]:
    stddev = curve["spread"]
    outlier_share = curve["stray_share"]
    peak = (1 - outlier_share) / (stddev * math.sqrt(2 * math.pi))
    gaussians = (
        peak * F.exp(-F.pow(residual / stddev, 2) / 2)
        for residual in _residuals(log_value, curve)
    )
    return [*gaussians, outlier_share / _OUTLIER_DECADES]


def _posterior_probabilities(
    densities: Sequence[Column] | Column, shares: Column
) -> list[Column]:
    unit_densities = [densities[i] * shares[i] for i in range(len(UNIT_EXPONENTS))]
    outlier_density = densities[len(UNIT_EXPONENTS)]
    return [
        density / sum(unit_densities, outlier_density)
        for density in (*unit_densities, outlier_density)
    ]


def _update_curve(curve: Column) -> Column:
    def compute_stats(hist_bin: Column) -> list[Column]:
        posteriors = _posterior_probabilities(
            _component_densities(hist_bin["size"], curve), curve["shares"]
        )
        posterior_residual_pairs = list(
            zip(posteriors, _residuals(hist_bin["size"], curve))
        )
        return [
            *posteriors,
            sum(
                posterior * residual for posterior, residual in posterior_residual_pairs
            ),
            sum(
                posterior * residual * residual
                for posterior, residual in posterior_residual_pairs
            ),
        ]

    def estimate(*totals: Column) -> Column:
        *unit_counts, n_outliers, residual_sum, sum_of_squares = totals
        n_inliers = sum(unit_counts) + 1
        mean_residual = residual_sum / n_inliers
        stddev = F.sqrt(
            (sum_of_squares + _INITIAL_SPREAD**2) / n_inliers
            - mean_residual * mean_residual
        )
        return _curve_struct(
            curve["centre"] + mean_residual,
            F.least(stddev, F.lit(_MAX_SPREAD)),
            (n_outliers + _INITIAL_OUTLIER_SHARE) / (n_inliers + n_outliers),
            _smoothed_shares(unit_counts, _INITIAL_SHARES),
        )

    return _aggregate_bins(compute_stats, len(UNIT_EXPONENTS) + 3, estimate)


def _update_shares(shares: Column) -> Column:
    return _aggregate_bins(
        lambda hist_bin: _posterior_probabilities(hist_bin["densities"], shares)[:-1],
        len(UNIT_EXPONENTS),
        lambda *unit_counts: _smoothed_shares(unit_counts, F.col("curve.shares")),
    )


def _smoothed_shares(
    unit_counts: Sequence[Column], prior: Sequence[float] | Column
) -> Column:
    return F.array(
        *((n + prior[i]) / (sum(unit_counts) + 1) for i, n in enumerate(unit_counts))
    )


def _aggregate_bins(
    compute_stats: Callable[[Column], list[Column]],
    n_stats: int,
    estimate: Callable[..., Column],
) -> Column:
    """Sum each statistic over ``bands``, weighted by count, and pass the totals to ``estimate``."""

    def accumulate(acc: Column, hist_bin: Column) -> Column:
        return F.array(
            *(
                acc[i] + hist_bin["count"] * stat
                for i, stat in enumerate(compute_stats(hist_bin))
            )
        )

    return F.aggregate(
        "bands",
        F.array_repeat(F.lit(0.0), n_stats),
        accumulate,
        lambda totals: estimate(*(totals[i] for i in range(n_stats))),
    )


def _iterate(
    update: Callable[[Column], Column], initial: Column, n_iterations: int
) -> Column:
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(n_iterations)), initial, lambda acc, _: update(acc)
    )
