"""Example-based tests for the most error-prone domain import rules."""

from __future__ import annotations

from dataclasses import replace

import pytest

from cohortloom.domains import symptoms, treatments
from cohortloom.domains.encounters import (
    FOLLOW_UP_QUESTION,
    INTENSIVE_CARE,
    get_latest_icu_answers,
)
from cohortloom.domains.lab_results import ADMISSION_CATEGORY, build_admission_labs
from cohortloom.domains.microbiology import ORGANISMS, get_infection_status
from cohortloom.domains.vital_signs import ADMISSION_CATEGORIES, admission_vitals
from cohortloom.settings import DEFAULT_SETTINGS
from cohortloom.sources.delivery import Delivery
from cohortloom.vocabulary.rules import Vocabulary
from tests.made_up import write_table

NO_RULES = Vocabulary([])
LOW_MINIMUMS = replace(
    DEFAULT_SETTINGS, symptom_minimum=1, treatment_minimum=2, icu_treatment_minimum=3
)


@pytest.fixture
def domain(spark, tmp_path):
    """Return a factory that builds a domain table from rows (in file order) and shared values."""

    def build(table, columns, rows, **defaults):
        records = (
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        )
        write_table(tmp_path / f"{table}.parquet", table, records)
        return Delivery(spark, tmp_path)[table]

    return build


def get_non_null_values(df):
    """Return each subject's non-null values, keyed by column name."""
    return {
        usubjid: {name: v for name, v in zip(df.columns[1:], values) if v is not None}
        for usubjid, *values in df.collect()
    }


def test_identification_takes_precedence_over_negative_tests(domain):
    test_results = [
        ("identified", "DETECTION", "NO"),
        ("identified", "IDENTIFICATION", ORGANISMS["SARSCOV2"]),
        ("unreadable", "DETECTION", "PENDING"),
        ("other germ", "IDENTIFICATION", "INFLUENZA A"),
    ]
    df = domain(
        "microbiology", "usubjid mbtstdtl mbstresc", test_results, mbtestcd="SARSCOV2"
    )
    assert get_non_null_values(get_infection_status(df)) == {
        "identified": {
            "cov_det_sarscov2": "NEGATIVE",
            "cov_id_sarscov2": "POSITIVE",
            "cov_det_id": "POSITIVE",
        },
        "unreadable": {},
    }


def test_vital_signs_are_validated_before_selecting_latest(domain):
    readings = [
        ("slip", "TEMP", "37.5", 1, None),
        ("slip", "TEMP", "375", 2, None),
        ("weaned", "OXYSAT", "99", 1, "OXYGEN THERAPY"),
        ("weaned", "OXYSAT", "93", 2, "Room Air"),
        ("odd source", "OXYSAT", "95", 1, ""),
        ("odd source", "OXYSAT", "91", 2, "HOME CONCENTRATOR"),
    ]
    columns = "usubjid vstestcd vsstresn vsdy vso2src"
    df = domain("vital_signs", columns, readings, vscat=ADMISSION_CATEGORIES[0])
    assert get_non_null_values(admission_vitals(df)) == {
        "slip": {"vs_temp": 37.5},
        "weaned": {"vs_oxysat_room_air": 93, "vs_oxysat": 93},
        "odd source": {},
    }


def test_extra_vital_sign_columns_are_opt_in(domain):
    defaults = {"usubjid": "S1", "vscat": ADMISSION_CATEGORIES[1]}
    df = domain("vital_signs", "vstestcd vsstresn", [("GCS", "1500")], **defaults)
    assert get_non_null_values(admission_vitals(df)) == {"S1": {}}
    assert get_non_null_values(admission_vitals(df, further_signs=["GCS"])) == {
        "S1": {"vs_gcs": 1500}
    }


def test_lab_results_are_validated_after_selecting_first(domain):
    results = [
        ("slip", "CRP", "9000", ADMISSION_CATEGORY),
        ("slip", "CRP", "90", ADMISSION_CATEGORY),
        ("per microlitre", "WBC", "<1", ADMISSION_CATEGORY),
        ("per microlitre", "WBC", "7500", ADMISSION_CATEGORY),
        ("STLISTD-1", "ALT", "40", "DAILY"),
        ("STOTHER-1", "ALT", "40", "DAILY"),
    ]
    df = domain("lab_results", "usubjid lbtestcd lborres lbcat", results, lbdy=1)
    assert get_non_null_values(
        build_admission_labs(df, day_one_studies=["STLISTD"])
    ) == {
        "slip": {},
        "per microlitre": {"lab_wbc": 7.5},
        "STLISTD-1": {"lab_alt": 40},
    }


def test_null_code_propagates_for_symptoms_but_not_treatments(domain):
    terms = [
        ("blank", "Straße", ""),
        ("null", "Straße", None),
        ("coded", "Straße", "Road"),
    ]
    defaults = {"sacat": symptoms.HISTORY_CATEGORY, "saoccur": "Y"}
    history_df = domain("symptom_history", "usubjid saterm samodify", terms, **defaults)
    harmonised_df = symptoms.harmonise_answers(history_df, NO_RULES).select(
        "usubjid", "saterm"
    )
    assert dict(harmonised_df.collect()) == {
        "blank": "strasse",
        "null": None,
        "coded": "road",
    }

    defaults = {"inpresp": "Y", "inoccur": "Y", "inevintx": ""}
    interventions_df = domain(
        "interventions", "usubjid intrt inmodify", terms, **defaults
    )
    harmonised_df = treatments.harmonised_treatments(interventions_df, NO_RULES).select(
        "usubjid", "treatment"
    )
    assert dict(harmonised_df.collect()) == {
        "blank": "strasse",
        "null": "strasse",
        "coded": "road",
    }


def test_admission_symptom_inclusion_rules(domain):
    answers = [
        ("also history", "cough", symptoms.AT_ADMISSION, "N"),
        ("also history", "cough", symptoms.HISTORY_CATEGORY, "Y"),
        ("recalls stay", "cough", symptoms.ACUTE_ILLNESS_CATEGORY, "Y"),
        ("stayed home", "cough", symptoms.ACUTE_ILLNESS_CATEGORY, "Y"),
        ("STDELVO-1", "cough", symptoms.AT_ADMISSION, "Y"),
        ("feels fine", "asymptomatic", symptoms.AT_ADMISSION, "Y"),
    ]
    history_df = domain(
        "symptom_history",
        "usubjid saterm sacat saoccur",
        answers,
        samodify="",
        sastdy=0,
    )
    stays = [("recalls stay", FOLLOW_UP_QUESTION, "Y")] * 2
    encounters_df = domain("encounters", "usubjid hoterm hooccur", stays)
    harmonised_df = symptoms.harmonise_answers(history_df, NO_RULES)
    assert get_non_null_values(
        symptoms.build_symptom_flags(harmonised_df, encounters_df, LOW_MINIMUMS)
    ) == {
        "recalls stay": {"symptoms_cough": True},
        "STDELVO-1": {"date_onset": 0},
        "feels fine": {
            "date_onset": 0,
            "symptomatic": False,
            "symptoms_asymptomatic": True,
        },
    }


@pytest.fixture
def courses(domain):
    def build(columns, answers):
        df = domain("interventions", columns, answers, inpresp="Y", inevintx="")
        harmonised_df = treatments.harmonised_treatments(df, NO_RULES)
        return treatments.build_treatment_courses(harmonised_df, LOW_MINIMUMS)

    return build


def test_rare_and_excluded_treatments_count_as_oxygen_therapy(courses):
    answers = [
        ("rare", "Invasive ventilation", "Y", 1, "PT12H"),
        ("excluded", "Respiratory support", "N", 1, None),
        ("excluded", "Respiratory support", "Y", 2, None),
    ]
    courses_df = courses("usubjid intrt inoccur indy indur", answers)
    assert get_non_null_values(
        treatments.build_treatment_flags(courses_df, LOW_MINIMUMS)
    ) == {
        "rare": {
            "d1_oxygen_therapy": True,
            "dur_imv": 12,
            "treat_oxygen_therapy": True,
        },
        "excluded": {"d1_oxygen_therapy": False, "treat_oxygen_therapy": True},
    }


def test_icu_treatment_window_starts_at_entry_with_no_upper_bound(domain, courses):
    answers = [
        ("stopped", "zinc", "Y", 2),
        ("stopped", "zinc", "N", 3),
        ("long after", "zinc", "Y", 40),
        ("corrected", "zinc", "Y", 3),
        ("long after", "iron", "Y", 3),
        *[("on the ward", "iron", "Y", None)] * 5,
    ]
    stays = [(subject, "Y", 3) for subject in ("stopped", "long after", "corrected")]
    stays.append(("corrected", "N", 4))
    defaults = {"hodecod": INTENSIVE_CARE, "hostdy": 3, "hoendy": 5}
    icu_df = get_latest_icu_answers(
        domain("encounters", "usubjid hooccur hody", stays, **defaults)
    )
    courses_df = courses("usubjid intrt inoccur indy", answers)
    assert get_non_null_values(
        treatments.build_icu_treatment_flags(courses_df, icu_df, LOW_MINIMUMS)
    ) == {
        "stopped": {"icu_treat_zinc": False},
        "long after": {"icu_treat_zinc": True},
    }
