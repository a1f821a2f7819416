"""Tests for reports and models on a synthetic cohort with 21,000 flags per family."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import cycle

import pytest

from cohortloom.domains.symptoms import AT_ADMISSION, HISTORY_CATEGORY
from cohortloom.jobs import JOBS
from cohortloom.operators.flags import FlagPivot
from cohortloom.settings import DEFAULT_SETTINGS
from tests.made_up import write_delivery
from tests.worked import records, symptom_records, treatment_records

N_SUBJECTS, OWN_TERMS = 3_000, 7
N_TERMS = N_SUBJECTS * OWN_TERMS + 1
SETTINGS = replace(
    DEFAULT_SETTINGS, comorbidity_minimum=1, symptom_minimum=1, treatment_minimum=1
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a delivery where each subject answers yes to seven unique terms, and half to a shared term."""
    subjects = [str(i) for i in range(N_SUBJECTS)]
    answers = [(s, f"{s}_{i}", "Y") for s in subjects for i in range(OWN_TERMS)]
    answers += [(s, "shared", "YN"[int(s) % 2]) for s in subjects]
    history = [(s, f"h{term}", answer, HISTORY_CATEGORY) for s, term, answer in answers]
    return write_delivery(
        tmp_path_factory.mktemp("many"),
        demographics=records(
            "usubjid",
            *zip(subjects),
            age=50,
            ageu="YEARS",
            sex="F",
            rfstdtc=date(2021, 1, 1),
        ),
        dispositions=records(
            "usubjid dsterm", *zip(subjects, cycle(["Died", "Alive", "Alive"]))
        ),
        symptom_history=symptom_records(
            "usubjid saterm saoccur sacat",
            *history,
            *((*row, AT_ADMISSION) for row in answers),
        ),
        interventions=treatment_records("usubjid intrt inoccur", *answers),
    )


@pytest.mark.parametrize(
    "name, summary, expected",
    [
        ("flag_missingness", "count_if(NOT dropped)", (3 * N_TERMS + 3, 4)),
        ("flag_prevalence_by_age", "sum(prevalence)", (3, 1.5)),
        ("symptom_combinations", "sum(n_subjects)", (1, 1)),
        ("symptom_pairs", "sum(n_both)", (N_SUBJECTS * 28, N_SUBJECTS * (21 + 7 / 2))),
        ("comorbidity_death_odds", "max(crude_odds_ratio)", (N_TERMS, 1)),
        ("treatment_use_by_month", "sum(share)", (N_TERMS, N_TERMS - 0.5)),
        ("death_risk_model", "avg(risk)", (N_SUBJECTS, 1 / 3)),
        ("treatment_weighted_risks", "max(crude_risk_ratio)", (1, 1)),
        ("symptom_clusters", "count(DISTINCT cluster_no)", (N_SUBJECTS, 4)),
    ],
)
def test_job_does_not_pivot_flags_to_columns(
    spark, data_dir, monkeypatch, name, summary, expected
):
    monkeypatch.delattr(FlagPivot, "of")
    result_df = JOBS[name](spark, data_dir, settings=SETTINGS)
    assert tuple(result_df.selectExpr("count(*)", summary).first()) == pytest.approx(
        expected
    )
