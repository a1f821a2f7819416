"""Deduplication operators that select one row per key.

These use aggregates rather than windows to handle skew: with partial aggregation before the
shuffle, even a key with a third of the table emits only one row per task. They also work on
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_first(day_col: str) -> list[Column]:
    """Return sort keys for day descending with nulls last, breaking ties by file order."""
    return [F.col(day_col).isNull(), -F.col(day_col), F.col("rec_id")]


def yes_first(answer_col: str) -> list[Column]:
    """Return sort keys for true before false, breaking ties by file order."""
    return [~F.col(answer_col), F.col("rec_id")]


def sortable_struct(order: Sequence[Column], columns: Sequence[str]) -> Column:
    """Build a struct of ``columns`` that sorts by ``order``, so its minimum is the first row."""
    sort_keys = (sort_key.alias(f"_rank{i}") for i, sort_key in enumerate(order))
    return F.struct(*sort_keys, *columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep each key's first row in ascending ``order``. Null is treated as a regular key value."""
    value_cols = [column for column in df.columns if column not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min(sortable_struct(order, value_cols)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def pivot_first_per_code(
    df: DataFrame,
    key: str,
    code: str,
    columns: Mapping[str, str],
    value: Column,
    order: Column,
) -> DataFrame:
    """Pivot in one shuffle, taking the first value per key and code in ascending ``order``.

    ``columns`` maps codes to column names. Every mapped code gets a column even if it never
    occurs, and every key gets a row even if none of its codes is mapped.
    """
    return df.groupBy(key).agg(
        *(
            F.min_by(value, F.when(F.col(code) == code_value, order)).alias(column)
            for code_value, column in columns.items()
        )
    )


def drop_duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop all rows whose key occurs more than once, even if those rows are identical."""
    value_cols = [column for column in df.columns if column != key]
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_n"), F.first(F.struct(*value_cols)).alias("_only"))
        .where(F.col("_n") == 1)
        .select(key, "_only.*")
    )
