"""Treatments: harmonised answers, and the hospital and ICU treatment tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.encounters import get_icu_admissions, get_latest_icu_answers
from cohortloom.functions.values import YES, is_answered, number_within, yes_no
from cohortloom.operators.flags import (
    ICU_TREATMENT_PREFIX,
    TREATMENT_PREFIX,
    FlagPivot,
    flag_answers,
    collapse_flags,
)
from cohortloom.operators.joins import Lookup
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore
from cohortloom.vocabulary.loading import load_vocabularies
from cohortloom.vocabulary.rules import Vocabulary
from cohortloom.vocabulary.terms import TREATMENT_TERMS

AT_ADMISSION = "AT HOSPITAL ADMISSION"

OXYGEN = "oxygen_therapy"
OXYGEN_FLAG = TREATMENT_PREFIX + OXYGEN
ICU_OXYGEN_FLAG = ICU_TREATMENT_PREFIX + OXYGEN

# Maps each ventilation type to its duration column.
VENTILATION_DURATION_COLUMNS = {
    "invasive_ventilation": "dur_imv",
    "non_invasive_ventilation": "dur_niv",
}

# Treatments that are not pivoted into their own flag column, regardless of frequency.
TREATMENTS_WITHOUT_COLUMN = (
    "extracorporeal",
    "inhaled_nitric_oxide",
    "oxygen_therapy",
    "prone_position_ventilation",
    "prone_ventilation",
    "prone_positioning",
    "respiratory_support",
    "tracheostomy",
    "covid_19_vaccination",
    "supplemental_oxygen_fio2",
)


def harmonised_treatments(
    interventions: DataFrame,
    vocabulary: Vocabulary,
    static_sample: DataFrame | None = None,
) -> DataFrame:
    """Filter to pre-specified, in-hospital yes/no answers and add the harmonised ``treatment``.

    For streaming input, ``static_sample`` provides the static rows used to find frequent terms.
    """
    answers = interventions.where(
        (F.col("inpresp") == YES)
        & is_answered(F.col("inoccur"))
        & (F.col("inevintx") != "BEFORE HOSPITAL ADMISSION")
        & ~F.col("incat").eqNullSafe("MEDICAL HISTORY")
    )
    return TREATMENT_TERMS.with_harmonised(
        answers, "treatment", vocabulary, static_sample
    ).select(
        "rec_id",
        "studyid",
        "usubjid",
        "treatment",
        yes_no(F.col("inoccur")).alias("inoccur"),
        F.col("intrt").alias("intrt_original"),
        "inmodify",
        "incat",
        "inevintx",
        "indur",
        "instdy",
        "incdstdy",
        "inendy",
        "indy",
        "inindc",
    )


def is_oxygen(settings: Settings) -> Column:
    """Check whether the harmonised treatment is any form of oxygen therapy."""
    return F.col("treatment").isin(*settings.oxygen_treatments)


def has_own_column() -> Column:
    """Check whether the harmonised treatment gets its own flag column when frequent enough."""
    return ~F.col("treatment").isin(*TREATMENTS_WITHOUT_COLUMN)


def is_on_first_day() -> Column:
    """Check whether a harmonised answer refers to admission or day 1 of the stay."""
    return (F.col("inevintx") == AT_ADMISSION) | (F.col("indy") == 1)


def build_treatment_courses(harmonised: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate to one row per subject and treatment, as input to both treatment tables.

    An oxygen answer counts towards both its own treatment and the pooled ``oxygen_therapy``.
    ``last_day_asked`` and ``last_day_given`` determine whether a treatment was given on or after
    any day, so ICU stays can be joined to these pre-aggregated rows instead of to every answer.
    """
    is_given, day = F.col("inoccur"), F.col("indy")
    treatment_keys = F.array(
        F.when(has_own_column(), F.col("treatment")),
        F.when(is_oxygen(settings), OXYGEN),
    )
    duration = F.when(
        F.col("treatment").isin(*VENTILATION_DURATION_COLUMNS),
        number_within(F.col("indur")),
    )
    rec_id_with_duration = F.when(F.col("duration").isNotNull(), F.col("rec_id"))
    return (
        harmonised.withColumn("treatment", F.explode(treatment_keys))
        .where(F.col("treatment").isNotNull())
        .withColumn("duration", duration)
        .groupBy("usubjid", "treatment")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(day).alias("n_dated_rows"),
            F.max(is_given).alias("given"),
            F.max(F.when(is_on_first_day(), is_given)).alias("given_on_first_day"),
            F.max(day).alias("last_day_asked"),
            F.max(F.when(is_given, day)).alias("last_day_given"),
            F.min_by("duration", rec_id_with_duration).alias("duration"),
        )
    )


def _min_count_unless_pooled(minimum: int) -> Column:
    return F.when(F.col("treatment") == OXYGEN, 0).otherwise(minimum)


def get_treatment_answers(courses: DataFrame, settings: Settings) -> DataFrame:
    """Return whether each subject ever received each treatment, ready for frequency filtering."""
    return flag_answers(
        courses,
        TREATMENT_PREFIX,
        term=F.col("treatment"),
        value=F.col("given"),
        minimum=_min_count_unless_pooled(settings.treatment_minimum),
        n_rows=F.col("n_rows"),
    )


def get_icu_treatment_answers(
    courses: DataFrame, icu_answers: DataFrame, settings: Settings
) -> DataFrame:
    """Return whether each treatment was given on or after the ICU admission day.

    The end of the ICU stay is not checked. Dated answers from all subjects count towards the
    frequency threshold; those with no ICU admission, or dated before it, have a null value.
    """
    dated_courses = courses.where(F.col("n_dated_rows") > 0)
    icu_start_day = F.col("hostdy")
    given_since_icu_start = F.when(F.col("last_day_given") >= icu_start_day, True).when(
        F.col("last_day_asked") >= icu_start_day, False
    )
    return flag_answers(
        Lookup(get_icu_admissions(icu_answers), ["usubjid"]).join_to(
            dated_courses, "left", spread_by="treatment"
        ),
        ICU_TREATMENT_PREFIX,
        term=F.col("treatment"),
        value=given_since_icu_start,
        minimum=_min_count_unless_pooled(settings.icu_treatment_minimum),
        n_rows=F.col("n_dated_rows"),
    )


def respiratory_support(courses: DataFrame) -> DataFrame:
    """Return the day 1 oxygen therapy flag and the ventilation durations for each subject.

    A duration is the first numeric value recorded for the treatment; its unit is ignored.
    """

    def max_for_treatment(treatment: str, column: str) -> Column:
        return F.max(F.when(F.col("treatment") == treatment, F.col(column)))

    return (
        courses.where(F.col("treatment").isin(OXYGEN, *VENTILATION_DURATION_COLUMNS))
        .groupBy("usubjid")
        .agg(
            max_for_treatment(OXYGEN, "given_on_first_day").alias("d1_oxygen_therapy"),
            *(
                max_for_treatment(treatment, "duration").alias(column)
                for treatment, column in VENTILATION_DURATION_COLUMNS.items()
            ),
        )
    )


def build_treatment_flags(courses: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per subject with respiratory support and a flag per frequent treatment."""
    pivot = FlagPivot.of_common(
        get_treatment_answers(courses, settings), standing=[OXYGEN_FLAG]
    )
    return pivot.added_to(respiratory_support(courses), "full")


def build_icu_treatment_flags(
    courses: DataFrame, icu_answers: DataFrame, settings: Settings
) -> DataFrame:
    """Pivot to one row per ICU subject with a flag column for each frequent treatment."""
    answers = get_icu_treatment_answers(courses, icu_answers, settings)
    return FlagPivot.of_common(answers, standing=[ICU_OXYGEN_FLAG]).table()


def load_harmonised_treatments(delivery: Delivery, settings: Settings) -> DataFrame:
    """Load and harmonise the treatment answers from a delivery."""
    vocabulary = load_vocabularies(delivery, settings)[TREATMENT_TERMS]
    return harmonised_treatments(delivery["interventions"], vocabulary)


def harmonise_treatments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the pre-specified in-hospital treatment answers with their terms recoded."""
    answers = load_harmonised_treatments(Delivery(spark, data_dir), settings)
    return TableStore.open(spark, data_dir, store_dir).write(
        "harmonise_treatments", answers
    )


@released_scratch()
def treatment_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the wide treatment table and return it with its flag columns collapsed."""
    answers = load_harmonised_treatments(Delivery(spark, data_dir), settings)
    table = build_treatment_flags(
        materialise(build_treatment_courses(answers, settings)), settings
    )
    return collapse_flags(
        TableStore.open(spark, data_dir, store_dir).write("treatment_table", table)
    )


@released_scratch()
def icu_treatment_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the wide ICU treatment table and return it with its flag columns collapsed."""
    delivery = Delivery(spark, data_dir)
    dated_answers = load_harmonised_treatments(delivery, settings).where(
        F.col("indy").isNotNull()
    )
    icu_answers = get_latest_icu_answers(delivery["encounters"])
    table = build_icu_treatment_flags(
        materialise(build_treatment_courses(dated_answers, settings)),
        icu_answers,
        settings,
    )
    store = TableStore.open(spark, data_dir, store_dir)
    return collapse_flags(store.write("icu_treatment_table", table))
