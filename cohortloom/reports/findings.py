"""Prevalence and co-occurrence of symptoms and other findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.statistics import phi_coefficient
from cohortloom.operators.cooccurrence import CONTINGENCY_COLUMNS, count_flag_pairs
from cohortloom.operators.flags import SYMPTOM_PREFIX, Flags
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.sparse import profile_flags
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.locations import materialise

N_TOP_SYMPTOMS = 5
ASYMPTOMATIC_FLAG = "symptoms_asymptomatic"


def compute_prevalence_by_age(subjects: DataFrame, flags: Flags) -> DataFrame:
    """Compute each non-sparse flag's prevalence per ten-year age band, among subjects who answered."""
    subjects = materialise(
        subjects.select("usubjid", "slider_icu_ever", "slider_agegp10")
    )
    retained_flags = (
        profile_flags(subjects, flags)
        .where(~F.col("dropped"))
        .select("variable")
        .toDF("flag")
    )
    counts = flags.among(materialise(retained_flags)).counts(
        subjects, by=["slider_agegp10"]
    )
    return counts.withColumn("prevalence", F.col("n_true") / F.col("n_answered"))


def get_top_symptoms(subjects: DataFrame, flags: Flags, top_n: int) -> list[str]:
    """Return the ``top_n`` most frequent symptom flags, breaking ties by name."""
    symptoms = flags.of_family(SYMPTOM_PREFIX).where(F.col("flag") != ASYMPTOMATIC_FLAG)
    counts = symptoms.names.toDF("variable").join(
        symptoms.counts(subjects), "variable", "left"
    )
    top_rows = counts.orderBy(F.zeroifnull("n_true").desc(), "variable").take(top_n)
    return [row.variable for row in top_rows]


def count_flag_combinations(
    subjects: DataFrame, flags: Flags, flag_names: list[str]
) -> DataFrame:
    """Count subjects per exact combination of true flags, among those who answered all named flags."""
    true_flags = F.sort_array(F.collect_list(F.when(F.col("value"), F.col("flag"))))
    counts = (
        flags.values.where(F.col("flag").isin(flag_names))
        .groupBy("usubjid")
        .agg(
            F.count("*").alias("n_answered"),
            F.array_join(true_flags, ";").alias("combination"),
        )
        .where(F.col("n_answered") == len(flag_names))
        .join(subjects.select("usubjid"), "usubjid", "left_semi")
        .groupBy("combination")
        .agg(F.count("*").alias("n_subjects"))
    )
    # An unpartitioned window is safe here: at most one row per subset of the flags.
    total = F.sum("n_subjects").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_subjects") / total)


def compute_symptom_correlations(subjects: DataFrame, flags: Flags) -> DataFrame:
    """Compute the 2x2 contingency table and phi coefficient for every pair of symptoms."""
    counts = count_flag_pairs(flags.of_family(SYMPTOM_PREFIX), subjects)
    return counts.withColumn("phi", phi_coefficient(*map(F.col, CONTINGENCY_COLUMNS)))


def flag_prevalence_by_age(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the prevalence of each flag in the analysis table by ten-year age band."""
    cohort = Cohort.open(spark, data_dir, settings)
    return compute_prevalence_by_age(cohort.preprocessed(cohort.icu), cohort.flags())


def symptom_combinations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the exact combinations of the five most common admission symptoms."""
    cohort = Cohort.open(spark, data_dir, settings)
    subjects = cohort.assembled()
    flags = cohort.flags([SYMPTOM_PREFIX])
    top_symptoms = get_top_symptoms(subjects, flags, N_TOP_SYMPTOMS)
    return count_flag_combinations(subjects, flags, top_symptoms)


def symptom_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise correlations between admission symptoms, for a heat map."""
    cohort = Cohort.open(spark, data_dir, settings)
    return compute_symptom_correlations(
        cohort.assembled(), cohort.flags([SYMPTOM_PREFIX])
    )
