"""Exact quantiles of a few very large groups.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task, and a window
would sort the whole group in one task. Instead, values are counted and assigned to narrow bins. The
bin totals identify which bins contain the target ranks, and only those bins are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.sources.locations import materialise

# Bins have a relative width of about 0.1%. Values from 0 to 10,000 need fewer than 10,000 bins.
_BINS_PER_LOG_UNIT = 1024


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialise a histogram of the non-null values, with the keys, ``value`` and ``count``."""
    return materialise(
        df.where(F.col("value").isNotNull()).groupBy(*keys, "value").count()
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values``, ``mean_value`` and each named quantile per group of a histogram.

    Quantile p interpolates the sorted values linearly at the zero-based position p * (n - 1).
    """
    value = F.col("value")
    bin_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    # Wrap the keys in a struct to make the join null-safe.
    binned = counts.select(
        F.struct(*keys).alias("group"), bin_id.alias("band"), "value", "count"
    )
    positions = {name: p * (F.col("n_values") - 1) for name, p in probabilities.items()}

    bin_window = Window.partitionBy("group", "band").orderBy("value")
    candidates = binned.join(
        _select_bins_at_positions(binned, positions), ["group", "band"]
    ).withColumn("n_up_to", F.col("n_before") + F.sum("count").over(bin_window))
    return (
        candidates.groupBy("group", "n_values")
        .agg(
            F.first("mean_value").alias("mean_value"),
            *(
                _interpolate(position).alias(name)
                for name, position in positions.items()
            ),
        )
        .select("group.*", "n_values", "mean_value", *positions)
    )


def _select_bins_at_positions(
    binned: DataFrame, positions: Mapping[str, Column]
) -> DataFrame:
    """Return the bins needed to interpolate the positions, with the count of preceding values."""
    window = Window.partitionBy("group")
    cumulative_count = F.sum("n_inside").over(window.orderBy("band"))
    bins = (
        binned.groupBy("group", "band")
        .agg(
            F.sum("count").alias("n_inside"),
            F.sum(F.col("value") * F.col("count")).alias("sum"),
        )
        .select(
            "group",
            "band",
            (cumulative_count - F.col("n_inside")).alias("n_before"),
            cumulative_count.alias("n_through"),
            F.sum("n_inside").over(window).alias("n_values"),
            (F.sum("sum").over(window) / F.sum("n_inside").over(window)).alias(
                "mean_value"
            ),
        )
    )
    overlap_conditions = (
        (F.col("n_before") <= F.ceil(position))
        & (F.floor(position) < F.col("n_through"))
        for position in positions.values()
    )
    return bins.where(reduce(or_, overlap_conditions))


def _interpolate(position: Column) -> Column:
    lower, upper = (
        F.min(F.when(F.col("n_up_to") > rank, F.col("value")))
        for rank in (F.floor(position), F.ceil(position))
    )
    interpolated = lower + (upper - lower) * (position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)
