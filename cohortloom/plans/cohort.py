"""Build a delivery's subject table from only the domains a job requests."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains import symptoms, treatments
from cohortloom.domains.demographics import get_enrolled_subjects, load_subjects
from cohortloom.domains.encounters import get_latest_icu_answers
from cohortloom.domains.lab_results import build_admission_labs
from cohortloom.domains.microbiology import get_infection_status
from cohortloom.domains.outcomes import get_subject_outcomes
from cohortloom.domains.pregnancy import (
    PREGNANCY_FLAG,
    get_pregnancy_answers,
    get_pregnancy_status,
)
from cohortloom.domains.vital_signs import admission_vitals
from cohortloom.operators.flags import (
    COMORBIDITY_PREFIX,
    FLAG_PREFIXES,
    ICU_TREATMENT_PREFIX,
    SYMPTOM_PREFIX,
    TREATMENT_PREFIX,
    Flags,
    FlagPivot,
)
from cohortloom.operators.joins import join_all, union_all
from cohortloom.preparation.outliers import clean_subjects, get_trimmable_columns
from cohortloom.preparation.variables import with_analysis_variables
from cohortloom.session import once, run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise

# Flags that are always included in the subject table, regardless of the data.
REQUIRED_FLAGS = (PREGNANCY_FLAG, treatments.OXYGEN_FLAG, treatments.ICU_OXYGEN_FLAG)

PartBuilder = Callable[[], DataFrame]


class Cohort:
    """Builds the subject table from parts, each a method returning one row per subject.

    A job selects the parts and flag families it needs, and they are built concurrently. For
    example, an outcomes-only report never reads the large symptom and treatment tables::

        cohort = Cohort.open(spark, data_dir)
        subjects = cohort.preprocessed(cohort.outcomes)
    """

    def __init__(self, delivery: Delivery, settings: Settings = DEFAULT_SETTINGS):
        self.delivery, self.settings = delivery, settings
        self._symptom_answers = once(self._harmonise_symptoms)
        self._treatment_courses = once(self._summarise_treatments)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Cohort:
        """Create a cohort from the delivery in ``data_dir``."""
        return cls(Delivery(spark, data_dir), settings)

    def subjects(self, countries: bool = True) -> DataFrame:
        """Return enrolled subjects' demographics, with country details or only the country code."""
        if countries:
            return load_subjects(self.delivery, self.settings)
        return get_enrolled_subjects(self.delivery["demographics"])

    def infection(self) -> DataFrame:
        """Return the laboratory-confirmed infection status."""
        return get_infection_status(self.delivery["microbiology"])

    def pregnancy(self) -> DataFrame:
        """Return the pregnancy flag, which also belongs to the comorbidity family."""
        return get_pregnancy_status(self.delivery["reproductive"])

    def vitals(self) -> DataFrame:
        """Return vital signs at admission."""
        return admission_vitals(
            self.delivery["vital_signs"], self.settings.further_vital_signs
        )

    def labs(self) -> DataFrame:
        """Return laboratory results at admission."""
        return build_admission_labs(
            self.delivery["lab_results"], self.settings.day_one_lab_studies
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of the hospital stay and when it occurred."""
        return get_subject_outcomes(self.delivery["dispositions"])

    def icu(self) -> DataFrame:
        """Return the latest ICU answer for each subject."""
        return get_latest_icu_answers(self.delivery["encounters"])

    def presentation(self) -> DataFrame:
        """Return symptom onset, clinical diagnosis and symptomatic status."""
        return symptoms.presentation(self._symptom_answers(), self.settings)

    def respiratory_support(self) -> DataFrame:
        """Return first-day oxygen therapy and ventilation durations."""
        return treatments.respiratory_support(self._treatment_courses())

    @property
    def all_parts(self) -> list[PartBuilder]:
        """All part builders except the flags, in subject table column order."""
        return [
            self.infection,
            self.presentation,
            self.respiratory_support,
            self.icu,
            self.labs,
            self.vitals,
            self.outcomes,
        ]

    def flag_answers(self, families: Collection[str] = FLAG_PREFIXES) -> DataFrame:
        """Return the families' flag answers before frequency filtering, including unenrolled subjects."""
        builders_by_family = {
            COMORBIDITY_PREFIX: self._on_comorbidities,
            SYMPTOM_PREFIX: self._on_symptoms,
            TREATMENT_PREFIX: self._on_treatments,
            ICU_TREATMENT_PREFIX: self._on_icu_treatments,
        }
        return union_all(
            run_concurrently(self.delivery.spark, map(builders_by_family.get, families))
        )

    def flags(self, families: Collection[str] = FLAG_PREFIXES) -> Flags:
        """Return the families' common flags in long format, including unenrolled subjects."""
        return Flags.of_common(
            self.flag_answers(families), _get_required_flags(families)
        )

    def assembled(self, *parts: PartBuilder, countries: bool = False) -> DataFrame:
        """Join the given parts to the enrolled subjects."""
        jobs = [partial(self.subjects, countries), *parts]
        subjects, *part_dfs = run_concurrently(self.delivery.spark, jobs)
        return join_all(subjects, part_dfs, "usubjid")

    def cleaned(self, *parts: PartBuilder, countries: bool = False) -> DataFrame:
        """Join the given parts to the enrolled subjects, nullifying impossible values and outliers.

        A column's limits depend only on its own values and on age, so the small domains are cleaned
        while the two large ones are still being recoded. Durations are cleaned separately afterwards.
        """
        recoded_parts = [
            part
            for part in parts
            if part in (self.presentation, self.respiratory_support)
        ]
        base_parts = [part for part in parts if part not in recoded_parts]

        @once
        def get_base_subjects() -> DataFrame:
            subjects = self.assembled(*base_parts, countries=countries)
            return (
                materialise(subjects) if get_trimmable_columns(subjects) else subjects
            )

        def clean_part(part: PartBuilder) -> DataFrame:
            part_df = part()
            if not get_trimmable_columns(part_df):
                return part_df
            enrolled = (
                get_base_subjects().select("usubjid", "age").join(part_df, "usubjid")
            )
            return clean_subjects(materialise(enrolled), self.settings).drop("age")

        jobs = [
            lambda: clean_subjects(get_base_subjects(), self.settings),
            *(partial(clean_part, p) for p in recoded_parts),
        ]
        subjects, *part_dfs = run_concurrently(self.delivery.spark, jobs)
        return join_all(subjects, part_dfs, "usubjid")

    def preprocessed(
        self, *parts: PartBuilder, flags: Collection[str] = (), countries: bool = False
    ) -> DataFrame:
        """Return the cleaned subjects with the given flag families and the analysis variables."""
        build_cleaned_subjects = partial(self.cleaned, *parts, countries=countries)

        def build_flag_pivot() -> FlagPivot | None:
            return (
                FlagPivot.of_common(
                    self.flag_answers(flags), _get_required_flags(flags)
                )
                if flags
                else None
            )

        subjects, flag_pivot = run_concurrently(
            self.delivery.spark, [build_cleaned_subjects, build_flag_pivot]
        )
        return with_analysis_variables(subjects, self.settings, flag_pivot)

    def _harmonise_symptoms(self) -> DataFrame:
        answers = symptoms.load_compact_answers(self.delivery, self.settings)
        return materialise(answers, symptoms.CATEGORY_COLUMNS)

    def _summarise_treatments(self) -> DataFrame:
        answers = treatments.load_harmonised_treatments(self.delivery, self.settings)
        return materialise(treatments.build_treatment_courses(answers, self.settings))

    def _on_comorbidities(self) -> DataFrame:
        pregnancy = get_pregnancy_answers(self.pregnancy())
        comorbidities = symptoms.get_comorbidity_answers(
            self._symptom_answers(), self.settings
        )
        return comorbidities.where(F.col("flag") != PREGNANCY_FLAG).unionByName(
            pregnancy
        )

    def _on_symptoms(self) -> DataFrame:
        encounters = self.delivery["encounters"]
        return symptoms.get_symptom_answers(
            self._symptom_answers(), encounters, self.settings
        )

    def _on_treatments(self) -> DataFrame:
        return treatments.get_treatment_answers(
            self._treatment_courses(), self.settings
        )

    def _on_icu_treatments(self) -> DataFrame:
        icu = self.icu()
        return treatments.get_icu_treatment_answers(
            self._treatment_courses(), icu, self.settings
        )


def _get_required_flags(families: Collection[str]) -> list[str]:
    return [name for name in REQUIRED_FLAGS if name.startswith(tuple(families))]
