"""Operators on whole-day intervals with inclusive ``first_day`` and ``last_day`` bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping and adjacent intervals.

    Intervals are first reduced to the longest per start day, so each window partition is bounded by
    the number of calendar days, even for skewed keys.
    """
    longest = intervals.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        longest.withColumn(
            "_opens", prev_max_end.isNull() | (F.col("first_day") > prev_max_end + 1)
        )
        .withColumn("_spell", F.count_if("_opens").over(window))
        .groupBy(*keys, "_spell")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .drop("_spell")
    )


def compute_daily_coverage(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count active (``n_open``) and starting (``n_started``) intervals per key and covered ``day``.

    Each interval emits +1 on its first day and -1 on the day after its last. Only the aggregated
    deltas are shuffled and expanded into days, so long intervals add no shuffle cost.
    """
    deltas = F.array(
        F.struct(F.col("first_day").alias("since"), F.lit(1).alias("step")),
        F.struct((F.col("last_day") + 1).alias("since"), F.lit(-1).alias("step")),
    )
    window = Window.partitionBy(*keys).orderBy("since")
    running_counts = (
        intervals.select(*keys, F.inline(deltas))
        .groupBy(*keys, "since")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts")
        )
        .withColumn("n_open", F.sum("change").over(window))
        .withColumn("until", F.lead("since").over(window) - 1)
    )
    n_started = F.when(F.col("day") == F.col("since"), F.col("starts")).otherwise(0)
    return (
        running_counts.where(F.col("n_open") > 0)
        .withColumn("day", F.explode(F.sequence("since", "until")))
        .select(*keys, "day", "n_open", n_started.alias("n_started"))
    )
