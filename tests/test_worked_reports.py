"""Hand-computed test cases for the cohort reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from cohortloom.domains.symptoms import HISTORY_CATEGORY
from cohortloom.domains.treatments import AT_ADMISSION
from cohortloom.settings import DEFAULT_SETTINGS
from tests.worked import (
    assert_rows,
    icu_records,
    records,
    symptom_records,
    treatment_records,
)

ANY_TERM_COUNTS = replace(DEFAULT_SETTINGS, comorbidity_minimum=1, symptom_minimum=1)


def make_stays(columns, *rows, **common_fields):
    """Build demographics and dispositions records with one subject per row and IDs starting at 0."""
    subjects = records(columns, *rows, ageu="YEARS", **common_fields)
    subjects_with_ids = [
        {"usubjid": str(i), **subject} for i, subject in enumerate(subjects)
    ]
    return {"demographics": subjects_with_ids, "dispositions": subjects_with_ids}


def test_age_pyramid(run_job):
    tables = make_stays(
        "age sex dsterm",
        *[
            (4.99, "F", "Died"),
            (5, "F", "Transferred"),
            (9, "F", None),
            (119, "M", "Alive"),
        ],
        *[(120, "M", "Died"), (None, "M", "Died"), (30, "U", "Died")],
    )
    assert_rows(
        run_job("age_pyramid", **tables),
        "agegp5 slider_sex outcome_group n_subjects share",
        ("[0,5)", "Female", "death", 1, 0.25),
        ("[5,10)", "Female", None, 2, 0.5),
        ("[100,120)", "Male", "discharge", 1, 0.25),
    )


def test_rolling_four_week_window_uses_calendar_weeks_starting_sunday(run_job):
    admission_dates = [date(2021, 1, day) for day in (2, 3, 9, 23, 24)]
    assert_rows(
        run_job(
            "weekly_admissions", **make_stays("rfstdtc", *zip([*admission_dates, None]))
        ),
        "country week_start n_admitted n_four_weeks n_cumulative",
        (None, date(2020, 12, 27), 1, 1, 1),
        (None, date(2021, 1, 3), 2, 3, 3),
        (None, date(2021, 1, 17), 1, 4, 4),
        (None, date(2021, 1, 24), 1, 4, 5),
    )


def test_dashboard_distinguishes_subtotals_from_null_values(run_job):
    result_df = run_job(
        "dashboard_counts",
        **make_stays("sex dsterm", ("F", "Died"), ("F", None), (None, "Alive")),
    )
    assert result_df.count() == 16 * 2 + 16
    assert_rows(
        result_df.where("rolled_up IN (29, 31)"),
        "rolled_up slider_sex n_subjects n_deaths n_discharges",
        *[(29, "Female", 2, 1, 0), (29, None, 1, 0, 1), (31, None, 3, 1, 1)],
    )


def test_symptom_combinations(run_job):
    # d, e and f tie with one "Y" each; ties break by name, so f ranks last. Subject 5 is not enrolled.
    terms = ["a", "b", "c", "d", "e", "f", "asymptomatic"]
    answer_codes = ["YYNNNNY", "YYNNNUY", "NNNNNYY", "NNYYYNY", "NNYNUNY", "YYYYYYY"]
    answers = [
        (str(i), *pair)
        for i, codes in enumerate(answer_codes)
        for pair in zip(terms, codes)
    ]
    result_df = run_job(
        "symptom_combinations",
        ANY_TERM_COUNTS,
        symptom_history=symptom_records("usubjid saterm saoccur", *answers),
        **make_stays("sex", *"FFFFF"),
    )
    assert_rows(
        result_df,
        "combination n_subjects share",
        ("symptoms_a;symptoms_b", 2, 0.5),
        ("", 1, 0.25),
        ("symptoms_c;symptoms_d;symptoms_e", 1, 0.25),
    )


def test_crude_and_adjusted_odds_ratios(run_job):
    # 2x2 contingency tables: a = 2, b = c = d = 1 for women; a = c = 1, b = 2, d = 4 for men.
    # The last three rows are excluded from the analysis.
    cells = [("Y", "Died"), ("Y", "Alive"), ("N", "Died"), ("N", "Alive")]
    cell_counts = {"F": (2, 1, 1, 1), "M": (1, 2, 1, 4)}
    rows = [
        (sex, *cell)
        for sex in cell_counts
        for cell, n in zip(cells, cell_counts[sex])
        for _ in range(n)
    ]
    rows += [("F", "U", "Died"), ("F", "Y", "Transferred"), (None, "Y", "Died")]
    answers = [(str(i), "gout", answer) for i, (_, answer, _) in enumerate(rows)]
    result_df = run_job(
        "comorbidity_death_odds",
        ANY_TERM_COUNTS,
        symptom_history=symptom_records(
            "usubjid saterm saoccur",
            *answers,
            ("0", "rarity", "Y"),
            sacat=HISTORY_CATEGORY,
        ),
        **make_stays("sex answer dsterm", *rows, age=50),
    )
    assert_rows(
        result_df,
        "variable n_subjects n_exposed crude_odds_ratio adjusted_odds_ratio",
        ("comorbid_gout", 13, 6, 2.5, (2 / 5 + 4 / 8) / (1 / 5 + 2 / 8)),
        ("comorbid_rarity", 1, 1, None, None),
    )


def test_censored_stay_is_at_risk_through_last_day(run_job):
    outcomes = [(1, "Died"), (2, "Transferred"), (2, "Alive"), (5, "Died"), (5, None)]
    tables = make_stays("dsstdy dsterm", *outcomes, (0, "Died"), (None, "Died"), age=70)
    assert_rows(
        run_job("outcome_incidence_curves", **tables),
        "study_day n_at_risk n_deaths n_discharges still_in cum_death cum_discharge",
        (1, 5, 1, 0, 0.8, 0.2, 0.0),
        (2, 4, 0, 1, 0.6, 0.2, 0.2),
        (5, 2, 1, 0, 0.3, 0.5, 0.2),
    )


def test_stay_durations(run_job):
    outcomes = [
        (1, "Died"),
        (2, "Died"),
        (4, "Died"),
        (9, "Died"),
        (0, "Died"),
        (3, "Transferred"),
    ]
    result_df = run_job(
        "stay_durations",
        encounters=icu_records(
            "usubjid hooccur hostdy hoendy",
            ("0", "Y", 3, 3),
            ("1", "Y", 3, 2),
            ("2", "N", 1, 5),
        ),
        interventions=treatment_records(
            "usubjid intrt indur", ("3", "Invasive ventilation", "P6D")
        ),
        **make_stays("dsstdy dsterm", *outcomes),
    )
    assert_rows(
        result_df,
        "measure outcome slider_agegp10 n_subjects mean_days q1_days median_days q3_days",
        ("hospital", "death", None, 4, 4.0, 1.75, 3.0, 5.25),
        ("icu", "death", None, 1, 1.0, 1.0, 1.0, 1.0),
        ("imv", "death", None, 1, 6.0, 6.0, 6.0, 6.0),
    )


def test_early_oxygen_timing(run_job):
    answers = treatment_records(
        "usubjid intrt inoccur inevintx indy",
        ("yes wins", "Oxygen therapy", "N", AT_ADMISSION, None),
        ("yes wins", "Extracorporeal", "Y", "", 1),
        ("first wins", "Mask oxygen therapy", "Y", AT_ADMISSION, 4),
        ("first wins", "Extracorporeal", "Y", "", 1),
        ("only later", "Oxygen therapy", "N", "", 1),
        ("only later", "Oxygen therapy", "Y", "", 2),
        ("neither", "Oxygen therapy", "Y", "", 0),
        ("neither", "Zinc", "Y", AT_ADMISSION, 1),
    )
    assert_rows(
        run_job("early_oxygen_timing", interventions=answers),
        "usubjid d1_oxygen_therapy treatment oxytreat_when",
        ("yes wins", True, "extracorporeal", "within_24h"),
        ("first wins", True, "mask_oxygen_therapy", "at_admi"),
        ("only later", False, "oxygen_therapy", "within_24h"),
    )


def test_previous_share_uses_previous_calendar_month(run_job):
    admission_dates = [
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2021, 1, 31),
        date(2021, 3, 1),
        None,
    ]
    answers = [*zip("01234", "YYNNY"), ("1", "N")]
    result_df = run_job(
        "treatment_use_by_month",
        replace(DEFAULT_SETTINGS, treatment_minimum=6),
        interventions=treatment_records("usubjid inoccur", *answers, intrt="zinc"),
        **make_stays("rfstdtc", *zip([*admission_dates, date(2021, 2, 1)])),
    )
    assert_rows(
        result_df,
        "variable month_start n_answered n_treated share previous_share",
        ("treat_zinc", date(2020, 12, 1), 1, 1, 1.0, None),
        ("treat_zinc", date(2021, 1, 1), 2, 1, 0.5, 1.0),
        ("treat_zinc", date(2021, 3, 1), 1, 0, 0.0, None),
    )


def test_counts_treatment_days_before_during_and_after_icu(run_job):
    treatment_days = [
        (subject, day)
        for subject in ("gap", "open", "faulty")
        for day in (*range(1, 10), 3)
    ]
    result_df = run_job(
        "treatments_within_icu_stay",
        encounters=icu_records(
            "usubjid hostdy hoendy",
            *[
                ("gap", 2, 3),
                ("gap", 3, 4),
                ("gap", 7, 7),
                ("open", 8, None),
                ("faulty", 5, 4),
            ],
        ),
        interventions=treatment_records(
            "usubjid indy", *treatment_days, ("gap", None), intrt="zinc"
        ),
    )
    assert_rows(
        result_df,
        "usubjid days_before days_during days_after",
        ("gap", 1, 4, 4),
        ("open", 7, 2, 0),
    )


def test_ventilation_episodes_span_one_day_gap_but_split_on_longer_gap_or_negative_answer(
    run_job,
):
    daily_answers = [
        (1, "Y"),
        (1, "N"),
        (2, "Y"),
        (4, "Y"),
        (5, "N"),
        (6, "Y"),
        (9, "Y"),
        (None, "Y"),
    ]
    answers = treatment_records(
        "indy inoccur", *reversed(daily_answers), intrt="Invasive ventilation"
    )
    assert_rows(
        run_job("ventilation_episodes", interventions=answers),
        "episode_no first_day last_day days_on",
        *[(1, 1, 4, 3), (2, 6, 6, 1), (3, 9, 9, 1)],
    )


def test_selects_latest_valid_vitals_on_or_before_icu_admission(run_job):
    readings = [("HR", "80", 3), ("HR", "90", 3), ("HR", "99", 4), ("SYSBP", "120", 3)]
    readings += [
        ("TEMP", "44", 1),
        ("TEMP", "44.1", 2),
        ("TEMP", "hot", 3),
        ("RESP", "20", None),
    ]
    subject_readings = [
        (subject, *reading) for subject in ("in", "out") for reading in readings
    ]
    result_df = run_job(
        "vitals_before_icu",
        encounters=icu_records("usubjid hooccur", ("in", "Y"), ("out", "N"), hostdy=3),
        vital_signs=records("usubjid vstestcd vsstresn vsdy", *subject_readings),
    )
    columns = "usubjid vstestcd reading days_before"
    assert_rows(result_df, columns, ("in", "HR", 80.0, 0), ("in", "TEMP", 44.0, 2))
