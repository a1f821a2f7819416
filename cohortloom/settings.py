"""Configuration for a cohort build."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta

# The harmonised treatments that count as oxygen therapy.
OXYGEN_TREATMENTS = (
    "extracorporeal",
    "respiratory_support",
    "high_flow_nasal_cannula",
    "invasive_ventilation",
    "non_invasive_ventilation",
    "mask_oxygen_therapy",
    "nasal_oxygen_therapy",
    "oxygen_therapy",
)
# The built-in vocabulary's term for high-flow oxygen. The list above does not include it.
BUILTIN_HIGH_FLOW = "high_flow_nasal_canula_oxygen_therapy"


@dataclass(frozen=True)
class Settings:
    """All parameters, other than the input data, that determine a job's output.

    Attributes:
        pull_date: Date on which the data was extracted.
        embargo_days: Admissions within this many days of the pull are too recent for an outcome.
        comorbidity_minimum: Minimum number of responses for a comorbidity to get a column.
        symptom_minimum: Minimum number of responses for a symptom to get a column.
        treatment_minimum: Minimum number of responses for a treatment to get a column.
        icu_treatment_minimum: Minimum number of dated responses for an ICU treatment column.
        follow_up_study: Study that only sees subjects after their stay, so its symptoms are not
            admission symptoms.
        day_one_lab_studies: Studies that record admission lab tests as daily results for day 1.
        further_vital_signs: Test codes to add to the standard twelve columns, without range limits.
        carry_days: Maximum number of days to forward-fill a reading in the daily table.
        short_country_names: Display names for formal country names that are too long.
        oxygen_treatments: Treatments included in the pooled oxygen flags.
        whole_words: Match vocabulary patterns of up to three letters as whole words only.
        nutrition_at_65: Classify well-nourished subjects aged exactly 65 (otherwise unclassified).
        approximate_trim: Compute outlier bounds from sketches instead of exact quantiles.
        forgive_slips: Enable fuzzy matching of vocabulary terms, allowing a single typo.
        relink_days: Maximum number of days by which the admission of a subject with a similar id
            may precede an unregistered id's first record for that subject to be a match candidate.
        link_probability: Minimum match probability for linking two registrations to one subject.
        session_gap_minutes: Maximum inactivity gap within a data entry session.
        lateness_days: Maximum number of days a record may lag the latest one without being late.
        unit_minimum: Minimum number of results needed to infer a site's unit for a test.
        mixed_share: Minimum fraction of a site's results outside its main unit for the site to
            count as using mixed units. There must also be at least ``unit_minimum`` such results.
        release_group_size: The k-anonymity threshold: the minimum number of released subjects
            with the same location, period, age and sex.
    """

    pull_date: date = date(2023, 1, 10)
    embargo_days: int = 14
    comorbidity_minimum: int = 100
    symptom_minimum: int = 100
    treatment_minimum: int = 10
    icu_treatment_minimum: int = 10
    follow_up_study: str = "STDELVO"
    day_one_lab_studies: Sequence[str] = ("STBOMIK", "STCUDRA", "STGALPE", "STKORVA")
    further_vital_signs: Sequence[str] = ()
    carry_days: int = 2
    short_country_names: Mapping[str, str] = field(
        default_factory=lambda: {"Tavu People's Maritime Republic": "Tavu PMR"}
    )
    oxygen_treatments: Sequence[str] = OXYGEN_TREATMENTS
    whole_words: bool = False
    nutrition_at_65: bool = False
    approximate_trim: bool = False
    forgive_slips: bool = False
    relink_days: int = 30
    link_probability: float = 0.9
    session_gap_minutes: int = 30
    lateness_days: int = 14
    unit_minimum: int = 5
    mixed_share: float = 0.05
    release_group_size: int = 10

    @property
    def last_settled_date(self) -> date:
        """The latest admission date that is not under embargo."""
        return self.pull_date - timedelta(days=self.embargo_days)

    def corrected(self) -> Settings:
        """Return a copy that fixes the three known bugs in the established definitions.

        The defaults preserve these bugs so that results stay comparable with earlier analyses.
        """
        treatments = tuple(dict.fromkeys((*self.oxygen_treatments, BUILTIN_HIGH_FLOW)))
        return replace(
            self, oxygen_treatments=treatments, whole_words=True, nutrition_at_65=True
        )

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for missing keys."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        if "pull_date" in values:
            values["pull_date"] = date.fromisoformat(values["pull_date"])
        return cls(**values)

    def to_json(self) -> str:
        """Serialise to canonical JSON, so that equal settings produce identical strings."""
        return json.dumps(asdict(self), default=str, sort_keys=True)


DEFAULT_SETTINGS = Settings()
