"""Replace outliers in measurements and durations with null.

Vital signs and laboratory results are trimmed at both tails, separately for children, older subjects
and subjects of unknown age. Durations are trimmed at the upper tail only, across all subjects.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.age import plausible_age
from cohortloom.operators.quantiles import exact_quantiles, value_counts
from cohortloom.settings import Settings

MEASUREMENT_PREFIXES = ("vs_", "lab_")
DURATION_PREFIXES = ("dur_", "t_")

LOWER_QUANTILE, UPPER_QUANTILE = 0.025, 0.975
MAX_CHILD_AGE = 10
AGE_GROUPS = ("over_10", "up_to_10", "unknown")
ALL_AGES = "all"
LIMIT_KEYS = ["variable", "age_group"]

# Accuracy for percentile_approx; the relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def get_trimmable_columns(subjects: DataFrame) -> list[str]:
    """Return the names of the measurement and duration columns."""
    return [
        column
        for column in subjects.columns
        if column.startswith(MEASUREMENT_PREFIXES + DURATION_PREFIXES)
    ]


def clean_subjects(subjects: DataFrame, settings: Settings) -> DataFrame:
    """Nullify impossible values, then outliers, in an assembled subject table."""
    return nullify_outliers(
        nullify_impossible_values(subjects), settings.approximate_trim
    )


def nullify_impossible_values(subjects: DataFrame) -> DataFrame:
    """Nullify impossible ages, respiratory rates and durations so they cannot skew outlier limits."""
    age = plausible_age(F.col("age"))
    cleaned_columns = {"age": age} | {
        column: F.when(F.col(column) >= 0, F.col(column))
        for column in subjects.columns
        if column.startswith(DURATION_PREFIXES)
    }
    if "vs_resp" in subjects.columns:
        resp_lower_bound = F.when(age < MAX_CHILD_AGE, 5).otherwise(3)
        cleaned_columns["vs_resp"] = F.when(
            F.col("vs_resp") > resp_lower_bound, F.col("vs_resp")
        )
    return subjects.withColumns(cleaned_columns)


def _age_group_index() -> Column:
    """Return the index of the subject's age group in ``AGE_GROUPS``."""
    return F.coalesce((F.col("age") <= MAX_CHILD_AGE).cast("int"), F.lit(2))


def age_group() -> Column:
    """Return the age group label for the subject's ``age``."""
    return F.lit(list(AGE_GROUPS))[_age_group_index()]


def unpivot_by_age_group(subjects: DataFrame) -> DataFrame:
    """Unpivot non-null measurements and durations to ``variable``, ``age_group`` and ``value``."""
    columns = get_trimmable_columns(subjects)
    is_duration = F.col("variable").isin(
        *(c for c in columns if c.startswith(DURATION_PREFIXES))
    )
    return (
        subjects.withColumn("age_group", age_group())
        .unpivot("age_group", columns, "variable", "value")
        .where(F.col("value").isNotNull())
        .withColumn(
            "age_group", F.when(is_duration, ALL_AGES).otherwise(F.col("age_group"))
        )
    )


def _select_limits(quantiles: DataFrame, lower: Column, upper: Column) -> DataFrame:
    return quantiles.select(
        *LIMIT_KEYS,
        "n_values",
        F.when(F.col("age_group") != ALL_AGES, lower).alias("lower_limit"),
        upper.alias("upper_limit"),
    )


def compute_exact_limits(counts: DataFrame) -> DataFrame:
    """Compute exact limits per variable and age group from ``unpivot_by_age_group`` value counts."""
    probabilities = {"lower": LOWER_QUANTILE, "upper": UPPER_QUANTILE}
    return _select_limits(
        exact_quantiles(counts, LIMIT_KEYS, probabilities),
        F.col("lower"),
        F.col("upper"),
    )


def compute_approximate_limits(values: DataFrame) -> DataFrame:
    """Estimate limits in one pass over ``unpivot_by_age_group`` output, shuffling only small sketches."""
    tail_quantiles = F.percentile_approx(
        "value", [LOWER_QUANTILE, UPPER_QUANTILE], SKETCH_ACCURACY
    )
    quantiles = values.groupBy(*LIMIT_KEYS).agg(
        F.count("*").alias("n_values"), tail_quantiles.alias("tails")
    )
    return _select_limits(quantiles, F.col("tails")[0], F.col("tails")[1])


def nullify_outliers(subjects: DataFrame, approximate: bool = False) -> DataFrame:
    """Nullify values strictly outside their limits. Scans ``subjects`` twice.

    Each column has at most three pairs of limits, so they are inlined into the plan as literals.
    """
    if not get_trimmable_columns(subjects):
        return subjects
    values = unpivot_by_age_group(subjects)
    if approximate:
        limit_rows = compute_approximate_limits(values).collect()
    else:
        limit_rows = compute_exact_limits(value_counts(values, LIMIT_KEYS)).collect()
    lower_limits = {
        (row.variable, row.age_group): row.lower_limit for row in limit_rows
    }
    upper_limits = {
        (row.variable, row.age_group): row.upper_limit for row in limit_rows
    }

    def nullify_outside_limits(column: str) -> Column:
        lower_sql, upper_sql = (
            _age_group_limit_sql(column, limits)
            for limits in (lower_limits, upper_limits)
        )
        return F.expr(
            f"IF({column} < {lower_sql} OR {column} > {upper_sql}, NULL, {column})"
        )

    return (
        subjects.withColumn("_age_group_no", _age_group_index())
        .withColumns(
            {
                column: nullify_outside_limits(column)
                for column in get_trimmable_columns(subjects)
            }
        )
        .drop("_age_group_no")
    )


def _age_group_limit_sql(
    column: str, limits: Mapping[tuple[str, str], float | None]
) -> str:
    """Build a SQL expression for the column's limit in the subject's age group, or null if absent."""
    groups = (
        [ALL_AGES] * len(AGE_GROUPS)
        if column.startswith(DURATION_PREFIXES)
        else AGE_GROUPS
    )
    group_limits = (limits.get((column, group)) for group in groups)
    literals = (
        "double(NULL)" if limit is None else f"double('{limit!r}')"
        for limit in group_limits
    )
    return f"get(array({', '.join(literals)}), _age_group_no)"
