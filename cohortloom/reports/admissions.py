"""Admission counts by demographics, country and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.domains.outcomes import DEATH, DISCHARGE, is_resolved
from cohortloom.functions.calendar import week_start
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.store import TableStore

# Order matters: the filters map to bit values 16, 8, 4, 2 and 1 of the ``rolled_up`` grouping ID.
DASHBOARD_FILTERS = (
    "slider_country",
    "slider_monthyear",
    "slider_agegp10",
    "slider_sex",
    "slider_icu_ever",
)


def count_age_sex_pyramid(subjects: DataFrame) -> DataFrame:
    """Return counts and shares by five-year age band, sex and outcome, where age and sex are known."""
    counts = (
        subjects.dropna(subset=["agegp5", "slider_sex"])
        .withColumn("outcome_group", F.when(is_resolved(), F.col("outcome")))
        .groupBy("agegp5", "slider_sex", "outcome_group")
        .agg(F.count("*").alias("n_subjects"))
    )
    # An unpartitioned window is safe here: at most 21 age bands x 2 sexes x 3 outcomes.
    total = F.sum("n_subjects").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_subjects") / total)


def compute_epidemic_curves(subjects: DataFrame) -> DataFrame:
    """Count admissions per country and week, with rolling four-week and cumulative totals."""
    country_window = Window.partitionBy("country").orderBy(F.unix_date("week_start"))
    return (
        subjects.where(F.col("date_admit").isNotNull())
        .groupBy(
            F.col("slider_country").alias("country"),
            week_start(F.col("date_admit")).alias("week_start"),
        )
        .agg(F.count("*").alias("n_admitted"))
        .withColumn(
            "n_four_weeks",
            F.sum("n_admitted").over(country_window.rangeBetween(-3 * 7, 0)),
        )
        .withColumn("n_cumulative", F.sum("n_admitted").over(country_window))
    )


def build_filter_cube(subjects: DataFrame) -> DataFrame:
    """Count subjects, deaths and discharges for every subset of the dashboard filters.

    The cube expands each input row into 32, so subjects are pre-aggregated at the finest grain.
    """
    counts = {
        "n_subjects": F.count("*"),
        "n_deaths": F.count_if(F.col("outcome") == DEATH),
        "n_discharges": F.count_if(F.col("outcome") == DISCHARGE),
    }
    return (
        subjects.groupBy(*DASHBOARD_FILTERS)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .cube(*DASHBOARD_FILTERS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .select("rolled_up", *DASHBOARD_FILTERS, *counts)
    )


def age_pyramid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count subjects by five-year age band, sex and outcome."""
    cohort = Cohort.open(spark, data_dir, settings)
    return count_age_sex_pyramid(cohort.preprocessed(cohort.outcomes))


def weekly_admissions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each country's epidemic curve by epidemiological week."""
    return compute_epidemic_curves(
        Cohort.open(spark, data_dir, settings).preprocessed(countries=True)
    )


def dashboard_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the dashboard counts for every combination of filters."""
    cohort = Cohort.open(spark, data_dir, settings)
    counts = build_filter_cube(
        cohort.preprocessed(cohort.outcomes, cohort.icu, countries=True)
    )
    return TableStore.open(spark, data_dir, store_dir).write("dashboard_counts", counts)
