"""Report per-study coverage, completeness and attrition for the subject table."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.domains.lab_results import LAB_COLUMNS
from cohortloom.domains.microbiology import POSITIVE
from cohortloom.domains.outcomes import is_resolved
from cohortloom.domains.vital_signs import VITAL_COLUMNS
from cohortloom.functions.text import extract_study_code
from cohortloom.operators.joins import union_all
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.schemas import DOMAINS

KEY_VARIABLES = (
    "date_admit",
    "age",
    "sex",
    "ethnic",
    "country",
    "cov_det_id",
    "ever_icu",
    "outcome",
    *VITAL_COLUMNS,
    *LAB_COLUMNS,
)


def compute_coverage(delivery: Delivery) -> DataFrame:
    """Count subjects and rows per study and domain.

    Subjects are classified by whether they have one, multiple or no demographics rows.
    """
    tables = list(DOMAINS)
    records = union_all(
        delivery[table].select("usubjid", F.lit(index).alias("table_no"))
        for index, table in enumerate(tables)
    )
    counts_per_subject = records.groupBy("usubjid").agg(
        *(
            F.count_if(F.col("table_no") == index).alias(table)
            for index, table in enumerate(tables)
        )
    )
    other_tables = [table for table in tables if table != "demographics"]
    demographics_count = F.col("demographics")
    row_count = F.col("n")
    return (
        counts_per_subject.withColumn("study", extract_study_code(F.col("usubjid")))
        .unpivot(["study", "demographics"], other_tables, "table_name", "n")
        .groupBy("study", "table_name")
        .agg(
            F.count_if(demographics_count == 1).alias("n_enrolled"),
            F.count_if((demographics_count == 1) & (row_count > 0)).alias("n_covered"),
            F.count_if((demographics_count > 1) & (row_count > 0)).alias("n_repeated"),
            F.count_if((demographics_count == 0) & (row_count > 0)).alias("n_unknown"),
            F.sum(row_count).alias("n_rows"),
            F.sum(F.when(demographics_count != 1, row_count).otherwise(0)).alias(
                "n_rows_lost"
            ),
        )
    )


def compute_completeness(subjects: DataFrame) -> DataFrame:
    """Compare each study's non-null rate per key variable with the rest of the assembled table."""
    # Each window partition holds only one row per study.
    variable_window = Window.partitionBy("variable")
    n_other_filled, n_other_subjects = (
        F.sum(column).over(variable_window) - F.col(column)
        for column in ("n_filled", "n_subjects")
    )
    return (
        subjects.groupBy("studyid")
        .agg(
            F.count("*").alias("n_subjects"),
            *(F.count(v).alias(v) for v in KEY_VARIABLES),
        )
        .unpivot(["studyid", "n_subjects"], KEY_VARIABLES, "variable", "n_filled")
        .select(
            "studyid",
            "variable",
            "n_subjects",
            "n_filled",
            (F.col("n_filled") / F.col("n_subjects")).alias("share_filled"),
            F.try_divide(n_other_filled, n_other_subjects).alias("share_elsewhere"),
        )
    )


def compute_attrition(demographics: DataFrame, subjects: DataFrame) -> DataFrame:
    """Count, per study, registered subjects and preprocessed subjects left after each inclusion step."""
    inclusion_criteria = {
        "n_single": F.lit(True),
        "n_confirmed": (F.col("cov_det_id") == POSITIVE) | F.col("clin_diag_covid_19"),
        "n_dated": F.col("date_admit").isNotNull(),
        "n_past_embargo": ~F.col("embargo_length"),
        "n_resolved": is_resolved(),
    }
    study = extract_study_code(F.col("usubjid")).alias("study")
    cumulative_criteria = zip(
        inclusion_criteria, accumulate(inclusion_criteria.values(), and_)
    )
    remaining_counts = subjects.groupBy(study).agg(
        *(F.count_if(condition).alias(name) for name, condition in cumulative_criteria)
    )
    registered_counts = demographics.groupBy(study).agg(
        F.count_distinct("usubjid").alias("n_registered")
    )
    return registered_counts.join(remaining_counts, "study", "left").fillna(
        0, list(inclusion_criteria)
    )


def domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subject coverage per domain, and rows dropped for missing or duplicate demographics."""
    return compute_coverage(Delivery(spark, data_dir))


def study_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the completeness of the key analysis variables across studies."""
    cohort = Cohort.open(spark, data_dir, settings)
    parts = (cohort.infection, cohort.icu, cohort.outcomes, cohort.vitals, cohort.labs)
    return compute_completeness(cohort.assembled(*parts, countries=True))


def cohort_attrition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the subjects remaining after each inclusion step, for a study flow chart."""
    cohort = Cohort.open(spark, data_dir, settings)
    subjects = cohort.preprocessed(
        cohort.infection, cohort.presentation, cohort.outcomes
    )
    return compute_attrition(cohort.delivery["demographics"], subjects)
