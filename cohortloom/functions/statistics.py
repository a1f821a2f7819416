"""Statistics computed from counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wilson_interval(
    events: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval of a proportion, without continuity correction."""
    centre = events + z * z / 2
    margin = z * F.sqrt(events * (1 - events / trials) + z * z / 4)
    lower = F.when(events == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = F.when(events == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return lower, upper


def phi_coefficient(
    both: Column, only_a: Column, only_b: Column, neither: Column
) -> Column:
    """Return the phi coefficient of a 2x2 contingency table, or null if a marginal total is 0."""
    a, b, c, d = (count.cast("double") for count in (both, only_a, only_b, neither))
    return F.try_divide(a * d - b * c, F.sqrt((a + b) * (c + d) * (a + c) * (b + d)))
