"""Tests for term recoding, the built-in vocabularies and the term sketches."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortloom.domains.treatments import treatment_table
from cohortloom.settings import DEFAULT_SETTINGS
from cohortloom.sources.literal import literal_table
from cohortloom.sources.store import TableStore
from cohortloom.vocabulary.dictionary import builtin_vocabulary_recode
from cohortloom.vocabulary.loading import builtin_vocabularies
from cohortloom.vocabulary.rules import Rule, Vocabulary
from cohortloom.vocabulary.sketches import (
    approx_frequent_texts,
    approx_subjects_per_term,
    find_frequent_texts,
    estimate_subjects_per_term,
)
from cohortloom.vocabulary.terms import SYMPTOM_TERMS, TREATMENT_TERMS
from tests.expected import DuckDbOracle, assert_same_rows
from tests.made_up import make_edge_case_tables, write_delivery, write_table


def reference_trace(vocabulary, term, category):
    def rule_matches(rule):
        text = term if rule.tested == "term" else category
        if text is None:
            return False
        return (
            text == rule.pattern
            if rule.match_kind == "exact"
            else re.search(rule.pattern, text)
        )

    matches = []
    for rules in vocabulary.passes:
        if matched_rules := [rule for rule in rules if rule_matches(rule)]:
            term = matched_rules[0].label
            matches.append([rule.rule_id for rule in matched_rules])
    return term, matches


@pytest.mark.parametrize("n_rules", [0, 1, 8, 60])
def test_random_rules_match_reference_implementation(spark, n_rules):
    rng = random.Random(n_rules)
    texts = ["", "A", "B", "AB", "BA", "A B", "ab", "A\nB", "É", "A.B", "AAB"]
    patterns = [*texts[1:], "^B", "A|É", "(AB)?B", "[BÉ]A"]
    vocabulary = Vocabulary(
        Rule(
            rule_id,
            pass_no=rng.randrange(-2, 20),
            tested=rng.choice(["term", "term", "term", "category"]),
            match_kind=rng.choice(["exact", "regex"]),
            pattern=rng.choice(patterns),
            label=rng.choice(texts),
        )
        for rule_id in rng.sample([*range(100), *range(2**40, 2**40 + 20)], n_rules)
    )
    pairs = [
        (term, category)
        for term in (*texts, None)
        for category in ("A", "BA", "", None)
    ]
    term, category = F.col("term"), F.col("category")
    result_df = literal_table(spark, pairs, "term string, category string").select(
        vocabulary.recode(term, category), vocabulary.trace(term, category)
    )
    expected = [reference_trace(vocabulary, *pair) for pair in pairs]
    assert result_df.collect() == [
        (label, (label, matches)) for label, matches in expected
    ]


def test_rule_rejects_invalid_match_kind():
    with pytest.raises(ValueError, match="exact or regex"):
        Rule(1, 1, "term", "like", "A", "B")


class TestBuiltinVocabulary:
    RENIN = "agents_acting_on_the_renin_angiotensin_system"

    @staticmethod
    def slugs(spark, field, terms, category=None, whole_words=False):
        vocabulary = builtin_vocabularies()[field]
        vocabulary = vocabulary.with_whole_words() if whole_words else vocabulary
        label = vocabulary.recode(F.col("term"), F.lit(category).cast("string"))
        terms_df = literal_table(spark, [(term,) for term in terms], "term string")
        return dict(terms_df.select("term", field.slug(label)).collect())

    def test_recodes_terms_from_every_symptom_pass(self, spark):
        expected = {
            "HEART FAILURE": "chronic_cardiac_disease",
            "DYSLIPIDEMIA/HYPERLIPIDEMIA": "chronic_metabolic_disorder",
            "SNEEZING": "upper_respiratory_tract_symptoms",
            "SOLID TUMOR WITHOUT METASTASIS": "malignant_neoplasm",
            "SMOKER - FORMER": "smoking_former",
            "SHIVERING": "aids_hiv",
            "CONJUNCTIVAL CONGESTION ": "conjunctivitis",
            "FEVER WITH COUGH": "cough",
            "LOSS OF TASTE (AGEUSIA)": "lost_altered_sense_of_taste",
            "CA": "malignant_neoplasm",
            "GMB [NOT ANTI-GBM]": "malignant_neoplasm",
            "leukaemia": "malignant_neoplasm",
            "COVID-19 SYMPTOMS": "covid-19_symptoms",
        }
        assert self.slugs(spark, SYMPTOM_TERMS, expected) == expected

    def test_recodes_terms_from_every_treatment_pass(self, spark):
        expected = {
            "VV ECMO": "extracorporeal",
            "HAEMODIALYSIS": self.RENIN,
            "RE-INTUBATION": "invasive_ventilation",
            "NASAL CPAP": "non_invasive_ventilation",
            "STATINS": "other_interventions",
            "FACE MASK": "mask_oxygen_therapy",
            "REMDESIVIR": "antiviral_agents",
            "AMOXICILLIN": "antibiotic_agents",
            "CEFTRIAXONE": "antibiotic_agents",
            "DOPAMINE": "inotropes_vasopressors",
            "INTERFERON BETA": "immunostimulants",
            "IMMUNOSTIMULANTS": "immunosuppressants",
            "CPR": "cardiopulmonary_resuscitation",
            "PARACETAMOL": self.RENIN,
        }
        assert self.slugs(spark, TREATMENT_TERMS, expected) == expected
        by_category = self.slugs(spark, TREATMENT_TERMS, [None], category="NSAIDS")
        assert by_category == {None: "non_steroidal_anti_inflammatory"}

    def test_whole_word_matching_prevents_substring_matches(self, spark):
        expected = {
            "HAEMODIALYSIS": "renal_replacement_therapies",
            "PARACETAMOL": "paracetamol",
            "PLACEBO OR ACE-INHIBITOR": self.RENIN,
        }
        assert (
            self.slugs(spark, TREATMENT_TERMS, expected, whole_words=True) == expected
        )

    def test_matches_equivalent_term_rules_table(self, spark, tmp_path):
        term_rules = [
            {"vocabulary": field.vocabulary, **vars(rule)}
            for field, vocabulary in builtin_vocabularies().items()
            for rule in vocabulary.rules
        ]
        data_dir = write_delivery(
            tmp_path, **make_edge_case_tables(seed=2) | {"term_rules": term_rules}
        )
        DuckDbOracle(data_dir).check(
            "term_dictionary", builtin_vocabulary_recode(spark, data_dir)
        )

    def test_used_by_default_and_high_flow_implies_oxygen_only_when_corrected(
        self, spark, tmp_path
    ):
        base_record = {"usubjid": "S1", "inpresp": "Y", "inoccur": "Y", "inevintx": ""}
        rows = [base_record | {"intrt": "High-flow nasal oxygen"}] * 10
        write_table(tmp_path / "interventions.parquet", "interventions", rows)
        high_flow_flag = "treat_high_flow_nasal_canula_oxygen_therapy"
        assert (
            treatment_table(spark, tmp_path, tmp_path / "store").first().flags_true
            == high_flow_flag
        )
        corrected_df = treatment_table(
            spark, tmp_path, tmp_path / "store", DEFAULT_SETTINGS.corrected()
        )
        assert (
            corrected_df.first().flags_true == f"{high_flow_flag};treat_oxygen_therapy"
        )


def assert_frequent_texts(estimates, exact_counts):
    tolerance = 0.001 * sum(exact_counts.values())
    assert {
        text for text, n in exact_counts.items() if n >= 2 * tolerance
    } <= estimates.keys()
    assert all(exact_counts[text] >= tolerance for text in estimates)
    assert all(
        abs(estimate - exact_counts[text]) <= tolerance
        for text, estimate in estimates.items()
    )


class TestSketches:
    def test_sample_cohort_frequent_texts_are_within_tolerance(
        self, spark, sample_dir, sample_expected
    ):
        actual_rows = approx_frequent_texts(spark, sample_dir).collect()
        for table, text_col in (
            ("symptom_history", "saterm"),
            ("interventions", "intrt"),
        ):
            exact_sql = f"SELECT upper({text_col}), count(*) FROM {table} WHERE {text_col} <> '' GROUP BY ALL"
            estimates = {
                row.raw_text: row.n_estimate
                for row in actual_rows
                if row.table_name == table
            }
            assert_frequent_texts(
                estimates, dict(sample_expected.query(exact_sql).fetchall())
            )

    def test_finds_frequent_texts_when_cardinality_exceeds_sketch_capacity(self, spark):
        texts = [f"one-off {i}" for i in range(120_000)] + ["fièvre", "FIÈVRE"] * 20_000
        texts += [
            f"borderline {count}" for count in range(100, 500, 10) for _ in range(count)
        ]
        texts_df = literal_table(
            spark, [(text,) for text in (*texts, "", None)], "typed string"
        )
        estimates = dict(
            find_frequent_texts(texts_df.repartition(4), "typed").collect()
        )
        assert_frequent_texts(estimates, Counter(text.upper() for text in texts))

    def test_estimates_distinct_subjects_per_term(
        self, spark, sample_dir, sample_expected, tmp_path
    ):
        exact_rows = sample_expected.query(
            """
            SELECT vocabulary, slug, studyid, count(*), count(DISTINCT usubjid)
            FROM (
                SELECT o.*, slug FROM term_occurrences o
                JOIN recoded_terms r ON (r.vocabulary, r.start_term) = (o.vocabulary, o.start_term)
                 AND r.category IS NOT DISTINCT FROM o.category
                WHERE answer = 'Y' QUALIFY count(*) OVER (PARTITION BY o.vocabulary, slug) >= 100
            )
            GROUP BY vocabulary, slug, ROLLUP (studyid)
            """,
            "recoded_terms",
        ).fetchall()
        actual_rows = approx_subjects_per_term(spark, sample_dir, tmp_path).collect()
        assert_same_rows(
            [row[:4] for row in actual_rows], [row[:4] for row in exact_rows]
        )
        expected_counts = pytest.approx(
            {row[:3]: row[4] for row in exact_rows}, rel=0.05, abs=2
        )
        assert {row[:3]: row.n_subjects for row in actual_rows} == expected_counts

        sketches_df = TableStore.open(spark, sample_dir, tmp_path).read(
            "term_subject_sketches"
        )
        merged_rows = estimate_subjects_per_term(
            sketches_df.union(sketches_df), minimum=200
        ).collect()
        assert {row[:3]: row.n_subjects for row in merged_rows} == expected_counts
