"""Test hazard ratios and weighted risks against reference implementations and simulated effects."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pytest

from cohortloom.models import hazards, treatment_effects
from cohortloom.models.death_risk import FEATURES
from cohortloom.models.newton import LossEvaluation, minimise
from cohortloom.settings import Settings
from cohortloom.sources.literal import literal_table
from cohortloom.sources.store import TableStore
from tests.expected import assert_same_rows
from tests.test_models import fit_reference_ridge_logistic
from tests.worked import assert_rows, records, treatment_records

FOLLOW_UP_SCHEMA = (
    "usubjid string, stratum string, day double, died boolean, x array<double>"
)


def preprocessed(expected, columns: str, condition: str = "true") -> list[tuple]:
    flags = "split(flags_true, ';'), split(flags_false, ';')"
    sql = f"SELECT {flags}, {columns} FROM preprocess_subjects WHERE {condition}"
    return expected.query(sql, "preprocess_subjects").fetchall()


def get_retained_flags(expected, prefix: str) -> list[str]:
    subjects = preprocessed(expected, "usubjid")
    non_null_counts = Counter(
        flag
        for true_flags, false_flags, _ in subjects
        for flag in true_flags + false_flags
    )
    retained_flags = (
        flag
        for flag, n in non_null_counts.items()
        if (len(subjects) - n) / len(subjects) < 0.895
    )
    return sorted(flag for flag in retained_flags if flag.startswith(prefix))


def fit_reference_cox(strata, days, died, x):
    coefficients = np.zeros(x.shape[1])
    for _ in range(40):
        gradient = coefficients.copy()
        hessian = np.eye(x.shape[1])
        for event_idx in np.flatnonzero(died):
            risk_set = (
                x[(strata == strata[event_idx]) & (days >= days[event_idx])]
                - x[event_idx]
            )
            weights = (
                np.exp(risk_set @ coefficients) / np.exp(risk_set @ coefficients).sum()
            )
            gradient += weights @ risk_set
            hessian += (
                (risk_set - weights @ risk_set).T
                * weights
                @ (risk_set - weights @ risk_set)
            )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, abs(x @ step).max() / 2)
    assert abs(gradient).max() < 1e-9
    return coefficients, np.sqrt(np.diag(np.linalg.inv(hessian)))


def check_hazard_ratios(spark, data_dir, expected):
    flag_names = get_retained_flags(expected, "comorbid_")
    rows = preprocessed(
        expected,
        "studyid, dsstdy, coalesce(outcome = 'death', false), age / 10, slider_sex = 'Male'",
        "NOT embargo_length AND age IS NOT NULL AND slider_sex IS NOT NULL AND dsstdy >= 1",
    )
    x = np.array(
        [[*row[5:], *(name in row[0] for name in flag_names)] for row in rows], float
    )
    survival_arrays = (np.array([row[i] for row in rows]) for i in (2, 3, 4))
    expected_rows = [
        (
            name,
            np.exp(coef),
            std_err,
            np.exp(coef - 1.96 * std_err),
            np.exp(coef + 1.96 * std_err),
        )
        for name, coef, std_err in zip(
            ["age", "male", *flag_names], *fit_reference_cox(*survival_arrays, x)
        )
    ]
    assert_same_rows(
        hazards.death_hazard_ratios(spark, data_dir).collect(), expected_rows
    )


def check_weighted_risks(spark, data_dir, expected, store_dir):
    subjects = preprocessed(
        expected,
        """outcome = 'death', 1, (age - 60) / 20, slider_sex = 'Male',
           len([f FOR f IN split(flags_true, ';') IF starts_with(f, 'comorbid_')]),
           (vs_oxysat - 94) / 4, (vs_resp - 22) / 6, (lab_crp - 80) / 80""",
        "NOT embargo_length AND outcome IN ('death', 'discharge')",
    )
    expected_risks, expected_balance = [], []
    for name in get_retained_flags(expected, "treat_"):
        rows = [
            (name in true_flags, *rest)
            for true_flags, false_flags, *rest in subjects
            if name in true_flags + false_flags
        ]
        if len({row[0] for row in rows}) < 2:
            continue
        matrix = np.nan_to_num(np.array(rows, float))
        treated, died, x = matrix[:, 0] == 1, matrix[:, 1], matrix[:, 2:]
        propensity = 1 / (1 + np.exp(-x @ fit_reference_ridge_logistic(x, treated)))
        unweighted, weighted = (treated, ~treated), (
            treated / propensity,
            ~treated / (1 - propensity),
        )
        crude_risks, weighted_risks = (
            [np.average(died, weights=w) for w in arm_weights]
            for arm_weights in (unweighted, weighted)
        )
        ratios = [
            pair[0] / pair[1] if pair[1] else None
            for pair in (weighted_risks, crude_risks)
        ]
        expected_risks.append(
            (name, int(treated.sum()), int((~treated).sum()), *weighted_risks, *ratios)
        )
        for feature, values in zip(FEATURES, x.T[1:]):
            pooled_std = np.sqrt((values[treated].var() + values[~treated].var()) / 2)
            means = (
                [np.average(values, weights=w) for w in arm_weights]
                for arm_weights in (unweighted, weighted)
            )
            std_diffs = [
                (
                    (treated_mean - control_mean) / pooled_std
                    if pooled_std > 1e-12
                    else None
                )
                for treated_mean, control_mean in means
            ]
            expected_balance.append((name, feature, *std_diffs))

    assert expected_risks
    risks_df = treatment_effects.treatment_weighted_risks(spark, data_dir, store_dir)
    assert_same_rows(risks_df.collect(), expected_risks)
    balance_df = TableStore.open(spark, data_dir, store_dir).read(
        treatment_effects.BALANCE
    )
    assert_rows(
        balance_df, "variable feature std_diff_before std_diff_after", *expected_balance
    )


@pytest.fixture(params=["sample", "awkward"])
def cohort(request):
    return [
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "expected")
    ]


def test_newton_step_is_halved_on_overshoot():
    def evaluate_hyperbola(weights):
        loss = np.sqrt(1 + weights @ weights)
        return LossEvaluation(weights, loss, weights / loss, np.eye(1) / loss**3)

    assert minimise(evaluate_hyperbola, np.array([5.0])) == pytest.approx(
        [0], abs=1e-12
    )


class TestHazardRatios:
    def test_matches_reference_cox_fit(self, spark, cohort):
        check_hazard_ratios(spark, *cohort)

    def test_recovers_simulated_effect_despite_confounding_by_study(
        self, spark, as_if_huge
    ):
        rng = np.random.default_rng(0)
        is_high_risk = rng.random(6000) < 1 / 3
        exposed = rng.random(6000) < np.where(is_high_risk, 0.8, 0.2)
        death_day = np.ceil(
            rng.exponential(200 / (1 + 4 * is_high_risk) / (1 + exposed))
        )
        censor_day = rng.integers(1, 200, 6000)
        x = np.column_stack([exposed, np.ones(6000)]).tolist()
        stays = zip(
            map(str, range(6000)),
            map(str, is_high_risk),
            np.minimum(death_day, censor_day),
        )
        rows = (
            (*stay, bool(died), covariates)
            for stay, died, covariates in zip(stays, death_day <= censor_day, x)
        )
        follow_up_df = literal_table(spark, rows, FOLLOW_UP_SCHEMA)
        effect, constant = hazards.estimate_hazard_ratios(
            follow_up_df, ["exposed", "constant"]
        ).collect()
        assert 1.7 < effect.ci_low < 2 < effect.ci_high < 2.3
        assert constant[1:3] == pytest.approx((1, 1))

    def test_returns_no_rows_without_deaths(self, spark):
        follow_up_df = literal_table(
            spark, [("S", "study", 3.0, False, [6.0])], FOLLOW_UP_SCHEMA
        )
        assert hazards.estimate_hazard_ratios(follow_up_df, ["age"]).collect() == []


class TestWeightedRisks:
    def test_matches_per_treatment_reference_fits(self, spark, cohort, tmp_path):
        check_weighted_risks(spark, *cohort, tmp_path)

    def test_inclusion_criteria_and_undefined_risk_ratios(self, run_job):
        settled_date = date(2021, 1, 1)
        embargoed_date = date(2023, 1, 9)
        stays = [
            ("A", settled_date, "Died"),
            ("B", settled_date, "Alive"),
            ("C", settled_date, "Alive"),
        ]
        stays += [
            ("embargoed", embargoed_date, "Died"),
            ("unresolved", settled_date, "In hospital"),
        ]
        answers = [
            (subject, "ZINC", "Y" if subject in "AB" else "N")
            for subject, _, _ in stays
        ]
        answers += [(subject, "HONEY", "Y") for subject, _, _ in stays]
        risks_df = run_job(
            "treatment_weighted_risks",
            Settings(treatment_minimum=1),
            demographics=records("usubjid rfstdtc", *(stay[:2] for stay in stays)),
            dispositions=records("usubjid dsterm", *(stay[::2] for stay in stays)),
            interventions=treatment_records("usubjid intrt inoccur", *answers),
        )
        assert_same_rows(
            risks_df.collect(), [("treat_zinc", 2, 1, 0.5, 0.0, None, None)]
        )


@pytest.mark.parametrize("job", ["death_hazard_ratios", "treatment_weighted_risks"])
def test_empty_delivery_returns_no_rows(run_job, job):
    assert run_job(job).collect() == []
