"""Hand-computed test cases for lookups, follow-up flags, vocabulary audits and quality reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from cohortloom.domains.encounters import FOLLOW_UP_QUESTION
from cohortloom.domains.symptoms import (
    ACUTE_ILLNESS_CATEGORY,
    AT_ADMISSION,
    CLINICAL_DIAGNOSIS,
    HISTORY_CATEGORY,
)
from cohortloom.settings import DEFAULT_SETTINGS
from tests.made_up import rules
from tests.worked import assert_rows, records, symptom_records, treatment_records

NAN = float("nan")


def test_country_lookup(run_job):
    result_df = run_job(
        "country_lookup",
        country_names=records(
            "alpha_3 name common_name",
            ("AAA", "Tavu People's Maritime Republic", None),
            ("BBB", "Tavu People's Maritime Republic", "Tavu"),
            ("CCC", "Ceeland", ""),
            ("DDD", "Deeland", None),
        ),
        country_indicators=records(
            "iso3c income region",
            ("AAA", "Low", "North"),
            ("BBB", "High", None),
            ("CCC", "High", "Aggregates"),
            ("ddd", "Low", "South"),
        ),
    )
    assert_rows(
        result_df,
        "alpha_3 country income region",
        ("AAA", "Tavu PMR", "Low", "North"),
        ("BBB", "Tavu", None, None),
        ("CCC", "", None, None),
        ("DDD", "Deeland", None, None),
    )


def test_upper_respiratory_flag_is_logical_or_of_known_answers(run_job):
    answers = symptom_records(
        "usubjid saterm saoccur",
        ("yes and no", "Sore throat", "N"),
        ("yes and no", "Ear pain", "Y"),
        ("one no", "Runny nose", "N"),
        ("throat", "Sore throat", "Y"),
        ("pooled", "Upper respiratory tract symptoms", "Y"),
        ("not asked", "Cough", "Y"),
        ("not asked", "Ear pain", "U"),
    )
    result_df = run_job(
        "preprocess_subjects",
        replace(DEFAULT_SETTINGS, symptom_minimum=1),
        demographics=[
            {"usubjid": subject_id}
            for subject_id in {row["usubjid"] for row in answers}
        ],
        symptom_history=answers,
    )
    assert_rows(
        result_df,
        "usubjid symptrcd_upper_respiratory_tract_symptoms",
        *[("yes and no", True), ("throat", True), ("pooled", True)],
        *[("one no", False), ("not asked", None)],
    )


def test_follow_up_flags_and_counts(run_job):
    tables = {
        "symptom_history": symptom_records(
            "usubjid saterm satpt",
            ("STDELVO-1", "a", "FOLLOW-UP"),
            ("STDELVO-1", "b", "FOLLOW-UP"),
            ("STDELVO-1", "c", None),
            ("STDELVO-1", "d", ""),
            ("STARVEL-1", "a", "FOLLOW-UP"),
            ("STARVEL-2", "a", None),
        ),
        "encounters": records(
            "usubjid hoterm hooccur",
            *[
                ("STDELVO-1", FOLLOW_UP_QUESTION, "Y"),
                ("silent", FOLLOW_UP_QUESTION, "Y"),
            ]
            * 2,
            ("STARVEL-1", FOLLOW_UP_QUESTION, "N"),
            ("STARVEL-2", "Ward stay", "Y"),
        ),
    }
    assert_rows(
        run_job("flag_follow_up", **tables),
        "usubjid saterm fup_comorb fup_hospitalised",
        ("STDELVO-1", "a", "fup_study", True),
        ("STDELVO-1", "b", "fup_study", True),
        ("STDELVO-1", "c", None, True),
        ("STDELVO-1", "d", "other", True),
        ("STARVEL-1", "a", "other", None),
        ("STARVEL-2", "a", "other", None),
        ("silent", None, None, True),
    )
    assert_rows(
        run_job("follow_up_counts", **tables),
        "sacat fup_comorb fup_hospitalised n_rows n_subjects",
        (AT_ADMISSION, "fup_study", True, 2, 1),
        (AT_ADMISSION, None, True, 1, 1),
        (AT_ADMISSION, "other", True, 1, 1),
        (AT_ADMISSION, "other", None, 2, 2),
        (None, None, True, 1, 1),
    )


class TestVocabularyAudits:
    TABLES = {
        "term_rules": rules(
            "SA",
            (1, "term", "regex", "PYREX|^FEVER", "FEVER"),
            (1, "term", "exact", "PYREXIA", "SHADOWED"),
            (1, "term", "exact", "CHILLS", "SHIVERS"),
            (2, "term", "exact", "FEVER", "FEVER"),
            (3, "term", "regex", "HIV", "AIDS"),
            (3, "category", "exact", "ITCH", "DEAD"),
        ),
        "symptom_history": symptom_records(
            "usubjid saterm",
            *[
                ("A", "pyrexia"),
                ("A", "Pyrexia"),
                ("B", "fever"),
                ("B", "living with HIV"),
            ],
            *[
                ("A", "chills"),
                ("A", "chills"),
                ("B", "chills"),
                ("C", "shivers"),
                ("C", "aids"),
            ],
            *[
                ("A", "rash"),
                ("A", "rash"),
                ("B", "rash"),
                ("A", "itch "),
                ("A", "itch"),
            ],
            *[("A", ""), ("A", None)],
        ),
    }

    def test_hit_counts(self, run_job):
        assert_rows(
            run_job("rule_hit_counts", **self.TABLES),
            "rule_id n_fired n_terms n_shadowed",
            *[
                (1, 3, 2, 0),
                (2, 0, 0, 2),
                (3, 3, 1, 0),
                (4, 3, 2, 0),
                (5, 5, 3, 0),
                (6, 0, 0, 0),
            ],
        )

    def test_reports_overwrite_only_when_label_changes(self, run_job):
        assert_rows(
            run_job("rule_overwrites", **self.TABLES),
            "earlier_rule_id later_rule_id earlier_label later_label n_rows n_subjects",
            (3, 5, "SHIVERS", "AIDS", 3, 2),
        )

    def test_whole_word_correction_changes_only_substring_matches(self, run_job):
        assert_rows(
            run_job("vocabulary_correction_impact", **self.TABLES),
            "label_before label_after n_rows n_subjects n_terms",
            ("AIDS", "SHIVERS", 4, 3, 2),
        )

    def test_unmapped_terms(self, run_job):
        assert_rows(
            run_job("unmapped_terms", **self.TABLES),
            "place start_term n_rows n_subjects",
            *[(1, "RASH", 3, 2), (2, "ITCH", 1, 1), (3, "ITCH ", 1, 1)],
        )

    def test_repeated_recoding_reaches_fixed_point_or_cycle(self, run_job):
        mappings = ["AB", "BC", "WX", "XY", "YZ", "ZX"]
        result_df = run_job(
            "settle_terms",
            term_rules=rules(
                "IN", *((1, "term", "exact", old, new) for old, new in mappings)
            ),
            interventions=treatment_records("intrt", *"acwy"),
        )
        assert_rows(
            result_df,
            "start_term settled_term rounds cycle_length",
            *[("A", "C", 2, 1), ("C", "C", 0, 1), ("W", "X", 1, 3), ("Y", "Y", 0, 3)],
        )


def test_frequency_gate_report(run_job):
    result_df = run_job(
        "frequency_gate_report",
        symptom_history=symptom_records(
            "usubjid saterm sacat",
            *[(f"S{i}", "asthma", HISTORY_CATEGORY) for i in range(10)],
            *[("S0", "gout", HISTORY_CATEGORY), ("S0", "cough", AT_ADMISSION)] * 10,
            *[
                ("STDELVO-1", "fever", AT_ADMISSION),
                ("S0", "rash", ACUTE_ILLNESS_CATEGORY),
            ],
        ),
        interventions=treatment_records(
            "intrt indy", *[("tracheostomy", 1)] * 9, ("tracheostomy", None), (None, 1)
        ),
    )
    assert result_df.count() == 16
    assert_rows(
        result_df.where("minimum = 10"),
        "family n_terms_kept n_terms_lost n_rows_kept n_rows_lost",
        *[("comorbid", 1, 1, 10, 1), ("symptoms", 0, 1, 0, 1)],
        *[("treat", 1, 0, 10, 0), ("icu_treat", 0, 1, 0, 9)],
    )


def test_repeated_subjects(run_job):
    result_df = run_job(
        "repeated_subjects",
        demographics=records(
            "rec_id usubjid age sex",
            *[(1, "same", NAN, None), (1, "same", NAN, None), (2, "same", NAN, None)],
            *[(3, "blank", 5, ""), (4, "blank", 5, None), (5, "once", 5, "F")],
        ),
        dispositions=records("usubjid dsterm", ("once", "Died"), ("once", "died")),
    )
    assert_rows(
        result_df,
        "table_name usubjid n_rows n_records n_versions recoverable",
        ("demographics", "same", 3, 2, 1, True),
        ("demographics", "blank", 2, 2, 2, False),
        ("dispositions", "once", 2, 2, 2, False),
    )


def test_conflicting_answers(run_job):
    answers = symptom_records(
        "rec_id saterm sacat saoccur",
        *[
            (1, "cough", HISTORY_CATEGORY, "N"),
            (1, "cough", HISTORY_CATEGORY, "N"),
            (2, "Cough", AT_ADMISSION, "Y"),
        ],
        *[(4, "asthma", AT_ADMISSION, "N"), (3, "asthma", HISTORY_CATEGORY, "N")],
        *[
            (5, "gout", HISTORY_CATEGORY, "Y"),
            (6, "gout", HISTORY_CATEGORY, "Y"),
            (7, "gout", AT_ADMISSION, "U"),
        ],
        *[(8, None, HISTORY_CATEGORY, "Y"), (9, None, HISTORY_CATEGORY, "N")],
    )
    assert_rows(
        run_job("conflicting_answers", symptom_history=answers),
        "saterm n_true n_false n_categories kept_sacat",
        *[("cough", 1, 1, 2, AT_ADMISSION), ("asthma", 0, 2, 2, HISTORY_CATEGORY)],
    )


def test_measurement_rejects(run_job):
    temperatures = zip([None, "", " ", "37,5", "29.9", "30", " 44. ", "44.1"])
    wbc_counts = zip(["-1", "100", "101", "100000", "100001", "<5"])
    result_df = run_job(
        "measurement_rejects",
        vital_signs=records(
            "vsstresn", *temperatures, usubjid="STARVEL-1", vstestcd="TEMP"
        ),
        lab_results=records(
            "lborres", *wbc_counts, usubjid="STARVEL-2", lbtestcd="WBC"
        ),
    )
    assert_rows(
        result_df,
        "study test_code n_rows n_empty n_not_numeric n_low n_high n_valid n_rescaled",
        ("STARVEL", "TEMP", 8, 2, 2, 1, 1, 2, 0),
        ("STARVEL", "WBC", 6, 0, 1, 1, 1, 3, 3),
    )


def test_domain_coverage(run_job):
    def make_subjects(*numbers):
        return [{"usubjid": f"STARVEL-{number}"} for number in numbers]

    result_df = run_job(
        "domain_coverage",
        demographics=make_subjects(1, 2, 3, 3),
        encounters=make_subjects(1, 1, 3, 4, 4),
        microbiology=[{"usubjid": "starvel-1"}],
    )
    assert result_df.count() == 16
    assert_rows(
        result_df.where("table_name IN ('encounters', 'microbiology')"),
        "study table_name n_enrolled n_covered n_repeated n_unknown n_rows n_rows_lost",
        ("STARVEL", "encounters", 2, 1, 1, 1, 5, 3),
        ("STARVEL", "microbiology", 2, 0, 0, 0, 0, 0),
        ("starvel", "encounters", 0, 0, 0, 0, 0, 0),
        ("starvel", "microbiology", 0, 0, 0, 1, 1, 1),
    )


def test_study_completeness(run_job):
    subjects = records(
        "usubjid studyid sex",
        ("1", "A", "F"),
        ("2", "A", "U"),
        ("3", "B", "M"),
        ("4", "C", None),
    )
    columns = "studyid n_subjects n_filled share_filled share_elsewhere"
    assert_rows(
        run_job("study_completeness", demographics=subjects).where("variable = 'sex'"),
        columns,
        *[("A", 2, 1, 0.5, 0.5), ("B", 1, 1, 1.0, 1 / 3), ("C", 1, 0, 0.0, 2 / 3)],
    )
    single_study_df = run_job("study_completeness", demographics=subjects[:1])
    assert_rows(
        single_study_df, columns, ("A", 1, 1, 1.0, None), *[("A", 1, 0, 0.0, None)] * 32
    )


def test_cohort_attrition_excludes_one_subject_per_step(run_job):
    past_embargo_date = date(2022, 12, 27)
    embargoed_date = date(2022, 12, 28)
    duplicate, negative, undated, embargoed, transferred, diagnosed, positive = (
        f"STARVEL-{i}" for i in range(7)
    )
    result_df = run_job(
        "cohort_attrition",
        demographics=records(
            "usubjid rfstdtc",
            *(
                (subject, past_embargo_date)
                for subject in (
                    duplicate,
                    duplicate,
                    negative,
                    transferred,
                    diagnosed,
                    positive,
                )
            ),
            *[(undated, None), (embargoed, embargoed_date)],
        ),
        microbiology=records(
            "usubjid mbstresc",
            *(
                (subject, "POSITIVE")
                for subject in (duplicate, undated, embargoed, transferred, positive)
            ),
            (negative, "NEGATIVE"),
            mbtstdtl="DETECTION",
            mbtestcd="SARSCOV2",
        ),
        symptom_history=symptom_records(
            "usubjid saterm", (diagnosed, CLINICAL_DIAGNOSIS)
        ),
        dispositions=records(
            "usubjid dsterm",
            *[
                (embargoed, "Died"),
                (transferred, "Transferred"),
                (diagnosed, "Died"),
                (positive, "Alive"),
            ],
        ),
    )
    columns = "n_registered n_single n_confirmed n_dated n_past_embargo n_resolved"
    assert_rows(result_df, columns, (7, 6, 5, 4, 3, 2))
