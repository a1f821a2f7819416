"""Report data dropped by the frequency and sparsity filters, and counts for validating the import."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains import symptoms, treatments
from cohortloom.operators.joins import union_all
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.sparse import profile_flags
from cohortloom.session import run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise

CANDIDATE_THRESHOLDS = (1, 10, 100, 1000)


def compute_threshold_losses(
    term_counts: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the terms and rows kept and dropped at each threshold, given a row ``count`` per term."""
    row_count = F.col("count")

    def build_threshold_stats(threshold: int) -> Column:
        return F.struct(
            F.lit(threshold).alias("minimum"),
            F.count_if(row_count >= threshold).alias("n_terms_kept"),
            F.count_if(row_count < threshold).alias("n_terms_lost"),
            F.zeroifnull(F.sum(F.when(row_count >= threshold, row_count))).alias(
                "n_rows_kept"
            ),
            F.zeroifnull(F.sum(F.when(row_count < threshold, row_count))).alias(
                "n_rows_lost"
            ),
        )

    stats = term_counts.where(row_count > 0).agg(
        F.array(*map(build_threshold_stats, thresholds)).alias("outcomes")
    )
    return stats.select(F.inline("outcomes"))


def frequency_gate_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how many terms become columns and how many rows are dropped at each candidate threshold."""
    delivery = Delivery(spark, data_dir)
    detail_columns = ("rec_id", "sacat", "saoccur")
    treatment_counts = (
        treatments.load_harmonised_treatments(delivery, settings)
        .groupBy("treatment")
        .agg(F.count("*").alias("n_rows"), F.count("indy").alias("n_dated_rows"))
    )
    harmonised_answers, treatment_counts = run_concurrently(
        spark,
        [
            lambda: materialise(
                symptoms.load_harmonised_answers(delivery, settings, detail_columns)
            ),
            lambda: materialise(treatment_counts).where(F.col("treatment").isNotNull()),
        ],
    )
    comorbidity_answers = symptoms.get_comorbidity_answers(harmonised_answers, settings)
    symptom_answers = symptoms.get_symptom_answers(
        harmonised_answers, delivery["encounters"], settings
    )
    term_counts = {
        "comorbid": comorbidity_answers.groupBy("flag").count(),
        "symptoms": symptom_answers.groupBy("flag").count(),
        "treat": treatment_counts.withColumnRenamed("n_rows", "count"),
        "icu_treat": treatment_counts.withColumnRenamed("n_dated_rows", "count"),
    }
    return union_all(
        compute_threshold_losses(counts).select(F.lit(family).alias("family"), "*")
        for family, counts in term_counts.items()
    )


def flag_missingness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count true, false and null values per flag, and mark the flags too sparse to keep."""
    cohort = Cohort.open(spark, data_dir, settings)
    return profile_flags(cohort.preprocessed(cohort.icu), cohort.flags())


def follow_up_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the harmonised answers by category and follow-up flags to validate the import."""
    delivery = Delivery(spark, data_dir)
    detail_columns = ("rec_id", "studyid", "sacat", "saoccur", "satpt")
    answers = materialise(
        symptoms.load_harmonised_answers(delivery, settings, detail_columns)
    )
    return (
        symptoms.with_follow_up_flags(
            answers, delivery["encounters"], settings.follow_up_study
        )
        .groupBy("sacat", "fup_comorb", "fup_hospitalised")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("usubjid").alias("n_subjects"),
        )
    )
