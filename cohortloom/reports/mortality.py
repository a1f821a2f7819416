"""In-hospital mortality: rates, risk factors and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.domains.outcomes import DEATH, DISCHARGE, is_resolved
from cohortloom.functions.statistics import wilson_interval
from cohortloom.operators.flags import COMORBIDITY_PREFIX, Flags
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS, Settings

STRATA = ["slider_agegp10", "slider_sex"]


def compute_death_odds_ratios(subjects: DataFrame, flags: Flags) -> DataFrame:
    """Compute crude and adjusted odds ratios of death for each comorbidity.

    The adjusted ratio is the Mantel-Haenszel estimate, stratified by age and sex.
    """
    resolved = subjects.where(is_resolved()).dropna(subset=STRATA)
    exposed = F.col("n_true")
    unexposed = F.col("n_answered") - F.col("n_true")
    died = (F.col("outcome") == DEATH).cast("double")
    strata = (
        flags.of_family(COMORBIDITY_PREFIX)
        .counts(resolved, by=[*STRATA, "outcome"])
        .groupBy("variable", *STRATA)
        .agg(
            F.sum("n_answered").alias("n"),
            F.sum(exposed).alias("n_exposed"),
            F.sum(exposed * died).alias("a"),
            F.sum(exposed * (1 - died)).alias("b"),
            F.sum(unexposed * died).alias("c"),
            F.sum(unexposed * (1 - died)).alias("d"),
        )
    )
    a, b, c, d, n = map(F.col, "abcdn")
    return strata.groupBy("variable").agg(
        F.sum(n).alias("n_subjects"),
        F.sum("n_exposed").alias("n_exposed"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias(
            "crude_odds_ratio"
        ),
        F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("adjusted_odds_ratio"),
    )


def compute_fatality_by_setting(subjects: DataFrame) -> DataFrame:
    """Compute case fatality per region and income group, with expected deaths based on age alone."""
    stratum_counts = (
        subjects.where(is_resolved() & ~F.col("embargo_length"))
        .groupBy("region", "income", "slider_agegp10")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("outcome") == DEATH).alias("deaths"),
        )
    )
    age_window = Window.partitionBy("slider_agegp10")
    expected = F.col("n") * (
        F.sum("deaths").over(age_window) / F.sum("n").over(age_window)
    )
    deaths, n = F.col("n_deaths"), F.col("n_subjects")
    ci_low, ci_high = wilson_interval(deaths, n)
    return (
        stratum_counts.withColumn("expected", expected)
        .groupBy("region", "income")
        .agg(
            F.sum("n").alias("n_subjects"),
            F.sum("deaths").alias("n_deaths"),
            F.sum("expected").alias("expected_deaths"),
        )
        .select(
            "region",
            "income",
            n,
            deaths,
            (deaths / n).alias("fatality"),
            ci_low.alias("ci_low"),
            ci_high.alias("ci_high"),
            "expected_deaths",
            F.try_divide(deaths, "expected_deaths").alias("mortality_ratio"),
        )
    )


def compute_incidence_curves(subjects: DataFrame) -> DataFrame:
    """Compute the Aalen-Johansen cumulative incidence of death and discharge per age band.

    Stays that end with any other outcome are censored.
    """
    daily_counts = (
        subjects.where(F.col("slider_agegp10").isNotNull() & (F.col("dsstdy") >= 1))
        .groupBy("slider_agegp10", F.col("dsstdy").cast("bigint").alias("study_day"))
        .agg(
            F.count("*").alias("n_leaving"),
            F.count_if(F.col("outcome") == DEATH).alias("n_deaths"),
            F.count_if(F.col("outcome") == DISCHARGE).alias("n_discharges"),
        )
    )
    age_window = Window.partitionBy("slider_agegp10")
    cumulative_window = age_window.orderBy("study_day")
    at_risk = F.col("n_at_risk")
    deaths = F.col("n_deaths")
    discharges = F.col("n_discharges")
    return (
        daily_counts.withColumn(
            "n_at_risk",
            F.sum("n_leaving").over(age_window.orderBy(F.desc("study_day"))),
        )
        .withColumn(
            "still_in",
            F.product((at_risk - deaths - discharges) / at_risk).over(
                cumulative_window
            ),
        )
        .withColumn(
            "weight", F.lag("still_in", default=1.0).over(cumulative_window) / at_risk
        )
        .select(
            "slider_agegp10",
            "study_day",
            at_risk,
            deaths,
            discharges,
            "still_in",
            F.sum(deaths * F.col("weight")).over(cumulative_window).alias("cum_death"),
            F.sum(discharges * F.col("weight"))
            .over(cumulative_window)
            .alias("cum_discharge"),
        )
    )


def comorbidity_death_odds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each comorbidity's odds ratio for death, crude and adjusted for age and sex."""
    cohort = Cohort.open(spark, data_dir, settings)
    return compute_death_odds_ratios(
        cohort.preprocessed(cohort.outcomes), cohort.flags([COMORBIDITY_PREFIX])
    )


def case_fatality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare case fatality by region and income group, with confidence limits and age adjustment."""
    cohort = Cohort.open(spark, data_dir, settings)
    return compute_fatality_by_setting(
        cohort.preprocessed(cohort.outcomes, countries=True)
    )


def outcome_incidence_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the cumulative incidence of death and discharge by study day and age band."""
    cohort = Cohort.open(spark, data_dir, settings)
    return compute_incidence_curves(cohort.preprocessed(cohort.outcomes))
