"""Memoisation of expensive string expressions, evaluated once per frequent key, not per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.sources.locations import materialise

MAX_MEMO_ENTRIES = 10_000
MAX_MEMO_KEY_BYTES = 256


def with_memoised_column(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Add a column like ``df.withColumn(name, value)``, where ``value`` depends only on ``keys``.

    Free-text terms are heavily skewed: a few hundred strings cover almost all rows, followed by a
    long tail of one-off strings. A lookup table of all of them is too large to broadcast, and a
    shuffle join would send each common term to a single task. So only the most frequent short keys
    are cached in a bounded broadcast table, and rows that miss the cache evaluate the expression
    directly. The input rows are never shuffled, and the result does not depend on what is cached.

    Args:
        sample_df: Representative rows used to find the frequent keys. Defaults to ``df``. A
            streaming input is not memoised without it.
    """
    key_source = df if sample_df is None else sample_df
    if key_source.isStreaming:
        return df.withColumn(name, value)
    # Every entry is broadcast, which only pays off for keys with more rows than there are cores.
    memo = (
        key_source.where(F.octet_length(F.concat_ws("", *keys)) <= MAX_MEMO_KEY_BYTES)
        .groupBy(*keys)
        .count()
        .where(F.col("count") > df.sparkSession.sparkContext.defaultParallelism)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_MEMO_ENTRIES)
        .select(
            *(F.col(key).alias(f"_memo_{key}") for key in keys),
            value.alias("_memo_value"),
            F.lit(True).alias("_memo_hit"),
        )
    )
    if df.isStreaming:
        memo = materialise(memo)
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_memo_{key}")) for key in keys]
    return (
        df.join(F.broadcast(memo), join_conditions, "left")
        .withColumn(
            name, F.when(F.col("_memo_hit"), F.col("_memo_value")).otherwise(value)
        )
        .drop(*memo.columns)
    )
