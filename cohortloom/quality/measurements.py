"""Count the measurements rejected as unparseable, implausible or outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.lab_results import (
    LAB_LIMITS,
    to_standard_unit,
    is_per_microlitre,
)
from cohortloom.domains.vital_signs import VITAL_LIMITS
from cohortloom.functions.text import is_blank, extract_study_code
from cohortloom.functions.values import Limits, get_limits, numeral
from cohortloom.operators.joins import union_all
from cohortloom.operators.quantiles import value_counts
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.outliers import (
    LIMIT_KEYS,
    compute_approximate_limits,
    nullify_impossible_values,
    compute_exact_limits,
    unpivot_by_age_group,
)
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery

# Maps each measurement table to (test code column, value column, limits per test).
MEASUREMENT_TABLES = {
    "vital_signs": ("vstestcd", "vsstresn", VITAL_LIMITS),
    "lab_results": ("lbtestcd", "lborres", LAB_LIMITS),
}


def count_rejected_values(
    df: DataFrame, source_test_code: Column, raw_value: Column, limits: Limits
) -> DataFrame:
    """Count values by validation result for each study and each test that has limits."""
    test_code = F.col("test_code")
    value = F.col("value")
    is_empty = F.col("empty")
    lower_limit, upper_limit = get_limits(test_code, limits)
    return (
        df.where(source_test_code.isin(*limits))
        .select(
            extract_study_code(F.col("usubjid")).alias("study"),
            source_test_code.alias("test_code"),
            is_blank(raw_value).alias("empty"),
            numeral(raw_value).alias("typed"),
        )
        .withColumns(
            {
                "value": to_standard_unit(F.col("typed"), test_code),
                "low": lower_limit,
                "high": upper_limit,
            }
        )
        .groupBy("study", "test_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_empty).alias("n_empty"),
            F.count_if(~is_empty & value.isNull()).alias("n_not_numeric"),
            F.count_if(value < F.col("low")).alias("n_low"),
            F.count_if(value > F.col("high")).alias("n_high"),
            F.count_if(value.between(F.col("low"), F.col("high"))).alias("n_valid"),
            F.count_if(is_per_microlitre(F.col("typed"), test_code)).alias(
                "n_rescaled"
            ),
        )
    )


def count_outliers(subjects: DataFrame) -> DataFrame:
    """Compute exact outlier limits for an assembled table and count the values outside each."""
    counts = value_counts(
        unpivot_by_age_group(nullify_impossible_values(subjects)), LIMIT_KEYS
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # The limits are safe to broadcast: there are at most three rows per variable.
    return (
        counts.join(F.broadcast(compute_exact_limits(counts)), LIMIT_KEYS)
        .groupBy(*LIMIT_KEYS, "n_values", "lower_limit", "upper_limit")
        .agg(
            sum_counts_if(F.col("value") < F.col("lower_limit")).alias("n_below"),
            sum_counts_if(F.col("value") > F.col("upper_limit")).alias("n_above"),
        )
    )


def measurement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty, non-numeric, rescaled and implausible values to detect unit and data entry errors."""
    delivery = Delivery(spark, data_dir)
    counts = union_all(
        count_rejected_values(
            delivery[table], F.col(code_column), F.col(value_column), limits
        ).withColumn("table_name", F.lit(table))
        for table, (code_column, value_column, limits) in MEASUREMENT_TABLES.items()
    )
    return counts.select(
        "study", "table_name", *counts.drop("study", "table_name").columns
    )


def trim_limits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the exact outlier limits and how many values each one nullifies."""
    cohort = Cohort.open(spark, data_dir, settings)
    return count_outliers(
        cohort.assembled(cohort.vitals, cohort.labs, cohort.respiratory_support)
    )


def approx_trim_limits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate outlier limits for all measurements, as used with ``Settings.approximate_trim``."""
    cohort = Cohort.open(spark, data_dir, settings)
    subjects = nullify_impossible_values(cohort.assembled(cohort.vitals, cohort.labs))
    return compute_approximate_limits(unpivot_by_age_group(subjects))
