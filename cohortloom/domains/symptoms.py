"""Symptoms and medical history: harmonised answers, and the comorbidity and symptom tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.encounters import get_hospitalised_at_follow_up
from cohortloom.functions.values import is_answered, yes_no
from cohortloom.operators.flags import (
    COMORBIDITY_PREFIX,
    SYMPTOM_PREFIX,
    FlagPivot,
    flag_answers,
    collapse_flags,
)
from cohortloom.operators.joins import Lookup
from cohortloom.operators.selection import first_per_key, yes_first
from cohortloom.session import in_bounded_tasks
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore
from cohortloom.vocabulary.loading import load_vocabularies
from cohortloom.vocabulary.rules import Vocabulary
from cohortloom.vocabulary.terms import SYMPTOM_TERMS

# Answer categories included in the cohort.
HISTORY_CATEGORY = "MEDICAL HISTORY"
AT_ADMISSION = "SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION"
ACUTE_ILLNESS_CATEGORY = "SIGNS AND SYMPTOMS AT INITIAL ACUTE COVID-19 ILLNESS"
CLINICAL_DIAGNOSIS = "CLINICALLY-DIAGNOSED COVID-19"
CATEGORIES = (
    HISTORY_CATEGORY,
    AT_ADMISSION,
    ACUTE_ILLNESS_CATEGORY,
    CLINICAL_DIAGNOSIS,
)
# Partition harmonised answers by category, since each downstream step reads only one or two.
CATEGORY_COLUMNS = ("sacat",)

ALL_DETAIL_COLUMNS = (
    "rec_id",
    "studyid",
    "sacat",
    "samodify",
    "sapresp",
    "saoccur",
    "sady",
    "sastdy",
    "sadur",
    "satpt",
)


def recode_answers(symptom_history: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Filter to yes/no answers in the included categories and harmonise ``saterm``."""
    is_diagnosis = F.col("saterm") == CLINICAL_DIAGNOSIS
    is_included = F.col("sacat").isin(*CATEGORIES)
    answers = symptom_history.where(
        is_answered(F.col("saoccur")) & (is_included | is_diagnosis)
    ).withColumns(
        {
            "sacat": F.when(is_diagnosis, CLINICAL_DIAGNOSIS).otherwise(F.col("sacat")),
            "saoccur": yes_no(F.col("saoccur")),
        }
    )
    return SYMPTOM_TERMS.with_harmonised(answers, "saterm", vocabulary)


def harmonise_answers(
    symptom_history: DataFrame,
    vocabulary: Vocabulary,
    detail_columns: Sequence[str] = ALL_DETAIL_COLUMNS,
) -> DataFrame:
    """Deduplicate by subject and harmonised term, preferring "yes" and then the earliest record.

    The category is not part of the deduplication key, so a term recorded both as medical history
    and as a symptom is kept in only one of the two categories.
    """
    keys = ["usubjid", "saterm"]
    answers = recode_answers(symptom_history, vocabulary).select(*keys, *detail_columns)
    return first_per_key(answers, keys, yes_first("saoccur"))


def get_compact_answers(
    symptom_history: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Deduplicate like ``harmonise_answers``, with only the columns the flag tables need.

    ``sapresp`` is reduced to whether it is null, and the category is encoded as an integer. This
    makes every aggregation buffer field fixed-width, so Spark uses a hash aggregate instead of
    sorting twice.
    """
    category_index = F.array_position(F.lit(list(CATEGORIES)), F.col("sacat")).cast(
        "int"
    )
    packed_fields = 2 * category_index + F.col("sapresp").isNotNull().cast("int")
    any_yes = F.max("saoccur")
    yes_rec_id = F.when(F.col("saoccur"), F.col("rec_id"))

    def get_preferred_value(column: str) -> Column:
        return F.when(any_yes, F.min_by(column, yes_rec_id)).otherwise(
            F.min_by(column, "rec_id")
        )

    # Each preferred value adds four fields to the shuffle, so the category index and the sapresp
    # flag are bit-packed into one column.
    return (
        recode_answers(symptom_history, vocabulary)
        .withColumn("kind", packed_fields)
        .groupBy("usubjid", "saterm")
        .agg(
            any_yes.alias("saoccur"),
            F.when(any_yes, F.min(yes_rec_id))
            .otherwise(F.min("rec_id"))
            .alias("rec_id"),
            F.element_at(
                F.lit(list(CATEGORIES)), F.shiftright(get_preferred_value("kind"), 1)
            ).alias("sacat"),
            F.when(get_preferred_value("kind") % 2 == 1, "").alias("sapresp"),
            get_preferred_value("sastdy").alias("sastdy"),
        )
    )


def with_follow_up_flags(
    harmonised: DataFrame, encounters: DataFrame, follow_up_study: str
) -> DataFrame:
    """Flag the follow-up study's follow-up visits and subjects with a self-reported hospitalisation.

    A hospitalised subject with no answers gets a row containing only the ID and that flag.
    """
    is_follow_up_visit = (F.col("studyid") == follow_up_study) & (
        F.col("satpt") == "FOLLOW-UP"
    )
    visits = harmonised.withColumn(
        "fup_comorb",
        F.when(is_follow_up_visit, "fup_study").when(~is_follow_up_visit, "other"),
    )
    hospitalised = get_hospitalised_at_follow_up(encounters).withColumn(
        "fup_hospitalised", F.lit(True)
    )
    # A full outer join cannot be broadcast or salted, so union a left join with an anti join.
    flagged = Lookup(hospitalised, ["usubjid"]).join_to(
        visits, "left", spread_by="saterm"
    )
    unmatched = hospitalised.join(
        harmonised.select("usubjid").distinct(), "usubjid", "left_anti"
    )
    return flagged.unionByName(unmatched, allowMissingColumns=True)


def get_comorbidity_answers(harmonised: DataFrame, settings: Settings) -> DataFrame:
    """Return the medical history answers as flag answers, ready for frequency filtering."""
    return flag_answers(
        harmonised.where(F.col("sacat") == HISTORY_CATEGORY),
        COMORBIDITY_PREFIX,
        term=F.col("saterm"),
        value=F.col("saoccur"),
        minimum=settings.comorbidity_minimum,
    )


def _is_hospital_study(settings: Settings) -> Column:
    return ~F.col("usubjid").startswith(settings.follow_up_study)


def get_symptom_answers(
    harmonised: DataFrame, encounters: DataFrame, settings: Settings
) -> DataFrame:
    """Return the admission symptoms as flag answers, ready for frequency filtering.

    Retrospectively reported symptoms of the acute illness are included for hospitalised subjects.
    """
    symptoms = harmonised.where(
        _is_hospital_study(settings) & (F.col("saterm") != "covid-19_symptoms")
    )
    acute_symptoms = Lookup(
        get_hospitalised_at_follow_up(encounters), ["usubjid"]
    ).join_to(
        symptoms.where(F.col("sacat") == ACUTE_ILLNESS_CATEGORY),
        "left_semi",
        spread_by="saterm",
    )
    return flag_answers(
        symptoms.where(F.col("sacat") == AT_ADMISSION).unionByName(acute_symptoms),
        SYMPTOM_PREFIX,
        term=F.col("saterm"),
        value=F.col("saoccur"),
        minimum=settings.symptom_minimum,
    )


def presentation(harmonised: DataFrame, settings: Settings) -> DataFrame:
    """Return the onset day, clinical diagnosis flag and symptomatic flag for each subject."""
    occurred = F.col("saoccur")
    at_admission = F.col("sacat") == AT_ADMISSION
    is_diagnosis = F.col("sacat") == CLINICAL_DIAGNOSIS
    is_onset_record = at_admission & occurred
    is_status_record = at_admission & _is_hospital_study(settings)
    # A diagnosis not pre-specified on the form is only recorded when made, so it counts as positive.
    is_diagnosed = occurred | F.col("sapresp").isNull()
    has_symptoms = occurred != F.col("saterm").eqNullSafe("asymptomatic")
    return (
        harmonised.where(is_onset_record | is_status_record | is_diagnosis)
        .groupBy("usubjid")
        .agg(
            F.min_by("sastdy", F.when(is_onset_record, F.col("rec_id"))).alias(
                "date_onset"
            ),
            F.max(F.when(is_diagnosis, is_diagnosed)).alias("clin_diag_covid_19"),
            F.max(F.when(is_status_record, has_symptoms)).alias("symptomatic"),
        )
    )


def build_comorbidity_flags(harmonised: DataFrame, settings: Settings) -> DataFrame:
    """Pivot to one row per subject with a flag column for each frequently recorded comorbidity."""
    return FlagPivot.of_common(get_comorbidity_answers(harmonised, settings)).table()


def build_symptom_flags(
    harmonised: DataFrame, encounters: DataFrame, settings: Settings
) -> DataFrame:
    """Build one row per subject with the clinical presentation and a flag per frequent symptom."""
    pivot = FlagPivot.of_common(get_symptom_answers(harmonised, encounters, settings))
    return pivot.added_to(presentation(harmonised, settings), "full")


def load_harmonised_answers(
    delivery: Delivery,
    settings: Settings,
    detail_columns: Sequence[str] = ALL_DETAIL_COLUMNS,
) -> DataFrame:
    """Load and harmonise the symptom and medical history answers from a delivery."""
    vocabulary = load_vocabularies(delivery, settings)[SYMPTOM_TERMS]
    return harmonise_answers(delivery["symptom_history"], vocabulary, detail_columns)


def load_compact_answers(delivery: Delivery, settings: Settings) -> DataFrame:
    """Load a delivery's harmonised answers in the reduced schema of ``get_compact_answers``."""
    vocabulary = load_vocabularies(delivery, settings)[SYMPTOM_TERMS]
    return get_compact_answers(delivery["symptom_history"], vocabulary)


@in_bounded_tasks
def harmonise_symptom_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the recoded symptom and medical history answers, deduplicated by subject and term."""
    answers = load_harmonised_answers(Delivery(spark, data_dir), settings)
    store = TableStore.open(spark, data_dir, store_dir)
    return store.write("harmonise_symptom_history", answers, CATEGORY_COLUMNS)


@released_scratch()
@in_bounded_tasks
def flag_follow_up(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the harmonised answers with the follow-up visit and hospitalisation flags."""
    delivery = Delivery(spark, data_dir)
    answers = materialise(load_harmonised_answers(delivery, settings))
    flagged = with_follow_up_flags(
        answers, delivery["encounters"], settings.follow_up_study
    )
    return TableStore.open(spark, data_dir, store_dir).write("flag_follow_up", flagged)


@released_scratch()
@in_bounded_tasks
def comorbidity_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the wide comorbidity table and return it with its flag columns collapsed."""
    answers = load_compact_answers(Delivery(spark, data_dir), settings)
    history = answers.where(F.col("sacat") == HISTORY_CATEGORY).drop(
        "rec_id", "sapresp", "sastdy"
    )
    table = build_comorbidity_flags(materialise(history), settings)
    return collapse_flags(
        TableStore.open(spark, data_dir, store_dir).write("comorbidity_table", table)
    )


@released_scratch()
@in_bounded_tasks
def symptom_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the wide admission symptom table and return it with its flag columns collapsed."""
    delivery = Delivery(spark, data_dir)
    answers = load_compact_answers(delivery, settings)
    symptom_answers = materialise(
        answers.where(F.col("sacat") != HISTORY_CATEGORY), CATEGORY_COLUMNS
    )
    table = build_symptom_flags(symptom_answers, delivery["encounters"], settings)
    return collapse_flags(
        TableStore.open(spark, data_dir, store_dir).write("symptom_table", table)
    )
