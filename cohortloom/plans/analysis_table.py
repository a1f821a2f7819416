"""Jobs that compute the analysis table and its derived variables directly from a delivery.

They produce the same rows as the final stages of the cohort build, without writing the intermediate
stages.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators.flags import (
    FLAG_PREFIXES,
    FlagPivot,
    collapse_flags,
    select_flags,
)
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.sparse import split_flags_by_sparsity
from cohortloom.preparation.variables import (
    SLIDER_COLUMNS,
    UPPER_RESPIRATORY_SYMPTOMS,
    with_analysis_variables,
)
from cohortloom.session import in_bounded_tasks, run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore

log = logging.getLogger(__name__)


def build_analysis_table(cohort: Cohort) -> tuple[DataFrame, list[str]]:
    """Return the preprocessed subjects without sparse flags, and the names of the dropped flags.

    Flags are counted in long format, so the sparse ones need not be pivoted into columns, and the
    wide table is joined only when it is written.
    """
    spark = cohort.delivery.spark

    def load_subject_icu_status() -> DataFrame:
        subjects = cohort.assembled(cohort.icu).select("usubjid", "ever_icu")
        return materialise(subjects.withColumnsRenamed(SLIDER_COLUMNS))

    def get_retained_flags() -> tuple[FlagPivot, list[str], list[str]]:
        subjects, flags = run_concurrently(
            spark, [load_subject_icu_status, cohort.flags]
        )
        retained, sparse = split_flags_by_sparsity(subjects, flags)
        # An analysis variable depends on these flags, even if they are too sparse to retain.
        required_sparse = [
            name for name in sparse if name in UPPER_RESPIRATORY_SYMPTOMS
        ]
        return FlagPivot.of(flags.values, retained + required_sparse), retained, sparse

    clean_cohort = partial(cohort.cleaned, *cohort.all_parts, countries=True)
    cleaned, (pivot, retained, sparse) = run_concurrently(
        spark, [clean_cohort, get_retained_flags]
    )
    return (
        select_flags(
            with_analysis_variables(cleaned, cohort.settings, pivot), retained
        ),
        sparse,
    )


@released_scratch()
@in_bounded_tasks
def preprocess_subjects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the wide subject table with outliers set to null and all analysis variables derived."""
    cohort = Cohort.open(spark, data_dir, settings)
    table = cohort.preprocessed(*cohort.all_parts, flags=FLAG_PREFIXES, countries=True)
    store = TableStore.open(spark, data_dir, store_dir)
    return collapse_flags(store.write("preprocess_subjects", table))


@released_scratch()
@in_bounded_tasks
def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the final analysis table without flags that are 90% missing; return the retained flags.

    The names of the dropped columns are logged, and ``dropped_columns`` reads them back.
    """
    table, dropped = build_analysis_table(Cohort.open(spark, data_dir, settings))
    log.info("dropped %d sparse columns: %s", len(dropped), ", ".join(dropped))
    store = TableStore.open(spark, data_dir, store_dir)
    stored = store.write("drop_sparse_columns", table, dropped_columns=dropped)
    return collapse_flags(stored).select(
        "usubjid", "slider_icu_ever", "flags_true", "flags_false"
    )


def dropped_columns(store: TableStore) -> list[str]:
    """Return the names of the sparse flags dropped from the stored analysis table."""
    return store.current("drop_sparse_columns").notes["dropped_columns"]


def age_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each subject to a five-year and a ten-year age band."""
    subjects = Cohort.open(spark, data_dir, settings).preprocessed()
    return subjects.select(
        "usubjid",
        "age",
        "agegp5",
        "slider_agegp10",
        "lower_age_bound",
        "upper_age_bound",
    )


def admission_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive the month, epidemiological week and embargo flag of each admission."""
    subjects = Cohort.open(spark, data_dir, settings).preprocessed()
    return subjects.select(
        "usubjid",
        "date_admit",
        "calendar_year_admit",
        "calendar_month_admit",
        "slider_monthyear",
        "year_admit",
        "epiweek_admit",
        "year_epiweek_admit",
        "epi_year",
        "embargo_length",
    )


def bmi_nutrition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Combine recorded and calculated BMI, and classify each subject's nutritional status."""
    cohort = Cohort.open(spark, data_dir, settings)
    return cohort.preprocessed(cohort.vitals).select(
        "usubjid", "age", "vs_bmi_calc", "bmi_comb", "und_nutr"
    )
