"""Means and exact quartiles of measurements and lengths of stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.outcomes import is_resolved
from cohortloom.operators.quantiles import exact_quantiles, value_counts
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.outliers import MEASUREMENT_PREFIXES
from cohortloom.settings import DEFAULT_SETTINGS, Settings


def summarise_measurements_by_age(subjects: DataFrame) -> DataFrame:
    """Return the count, mean and quartiles of each measurement per ten-year age band."""
    columns = [
        column for column in subjects.columns if column.startswith(MEASUREMENT_PREFIXES)
    ]
    values = subjects.unpivot("slider_agegp10", columns, "variable", "value")
    keys = ["variable", "slider_agegp10"]
    quartiles = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    return exact_quantiles(value_counts(values, keys), keys, quartiles)


def summarise_durations_by_outcome(subjects: DataFrame) -> DataFrame:
    """Return the count, mean and quartiles of each duration per outcome and age band.

    Durations shorter than one day are excluded.
    """
    durations = {
        "hospital": F.col("dsstdy"),
        "icu": F.when(F.col("slider_icu_ever"), F.col("hoendy") - F.col("hostdy") + 1),
        "imv": F.col("dur_imv"),
        "niv": F.col("dur_niv"),
    }
    values = (
        subjects.where(is_resolved())
        .withColumns(durations)
        .unpivot(["outcome", "slider_agegp10"], list(durations), "measure", "value")
        .where(F.col("value") >= 1)
    )
    keys = ["measure", "outcome", "slider_agegp10"]
    quartiles = {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75}
    return exact_quantiles(
        value_counts(values, keys), keys, quartiles
    ).withColumnsRenamed({"n_values": "n_subjects", "mean_value": "mean_days"})


def measurement_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the cleaned admission measurements by age band, for a baseline table."""
    cohort = Cohort.open(spark, data_dir, settings)
    return summarise_measurements_by_age(
        cohort.preprocessed(cohort.vitals, cohort.labs)
    )


def stay_durations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the days in hospital, in intensive care and on ventilation."""
    cohort = Cohort.open(spark, data_dir, settings)
    return summarise_durations_by_outcome(
        cohort.preprocessed(cohort.outcomes, cohort.icu, cohort.respiratory_support)
    )
