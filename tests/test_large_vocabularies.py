"""Tests for indexed vocabularies (against brute force) and typo tolerance. Rules are synthetic."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortloom.jobs import JOBS
from cohortloom.settings import DEFAULT_SETTINGS
from cohortloom.sources.literal import literal_table
from cohortloom.vocabulary import indexed, loading
from cohortloom.vocabulary.charts import recode_chart_terms
from cohortloom.vocabulary.indexed import (
    IndexedVocabulary,
    RuleIndex,
    RulePrefilter,
    extract_required_literals,
)
from cohortloom.vocabulary.loading import builtin_vocabularies
from cohortloom.vocabulary.rules import Rule, Vocabulary
from cohortloom.vocabulary.slips import add_typo_rules
from tests.made_up import rules
from tests.worked import assert_rows, symptom_records


def make_brute_force_tracer(vocabulary):
    """Return a function that traces a term by evaluating every rule."""
    patterns = (r.pattern if r.match_kind == "regex" else "" for r in vocabulary.rules)
    matchers = {pattern: re.compile(pattern).search for pattern in patterns}

    def is_match(rule, text):
        if rule.match_kind == "exact" or text is None:
            return text == rule.pattern
        return matchers[rule.pattern](text)

    def trace(term, category):
        matches = []
        for pass_rules in vocabulary.passes:
            if matched_rules := [
                r
                for r in pass_rules
                if is_match(r, term if r.tested == "term" else category)
            ]:
                term = matched_rules[0].label
                matches.append([rule.rule_id for rule in matched_rules])
        return term, matches

    return trace


def make_random_rules(rng, n_rules):
    """Return random rules spread over twelve passes, and the words used to generate them."""
    words = ["".join(rng.choices("ABCDEFGHIKLMNOPRSTUÉ", k=8)) for _ in range(n_rules)]
    templates = ["{0}", "^{0}", "{0}|{1}", "{0}.{1}", "({0}|{1})S?", "[AB]{0}( {1})?"]

    def make_rule(rule_id):
        match_kind = rng.choice(["exact", "regex"])
        template = rng.choice(templates if match_kind == "regex" else templates[:1])
        match_field = rng.choice(["term"] * 9 + ["category"])
        pattern = template.format(*rng.sample(words, 2))
        return Rule(
            rule_id,
            rng.randrange(12),
            match_field,
            match_kind,
            pattern,
            rng.choice(words),
        )

    return [make_rule(rule_id) for rule_id in range(n_rules)], words


def apply_vocabulary(spark, vocabulary, pairs):
    term, category = F.col("term"), F.col("category")
    result_columns = vocabulary.trace(term, category), vocabulary.recode(term, category)
    df = literal_table(spark, pairs, "term string, category string")
    return df.select(*result_columns, vocabulary.knows(term)).collect()


def test_twenty_thousand_rules_match_brute_force(spark):
    rng = random.Random(0)
    random_rules, words = make_random_rules(rng, 20_000)
    terms = [rng.choice(" A\n").join(rng.sample(words, 1 + i % 3)) for i in range(400)]
    pairs = [(term, rng.choice([None, "", *words[:3]])) for term in (*terms, None, "")]
    vocabulary = IndexedVocabulary(random_rules)
    trace = make_brute_force_tracer(vocabulary)
    expected = [trace(*pair) for pair in pairs]
    assert sum(len(matches) > 1 for _, matches in expected) > 50
    assert [row[:2] for row in apply_vocabulary(spark, vocabulary, pairs)] == [
        (e, e[0]) for e in expected
    ]


def test_patterns_evaluated_per_term_do_not_scale_with_rule_count(monkeypatch):
    def count_compiled_patterns(n_rules):
        random_rules, words = make_random_rules(random.Random(1), n_rules)
        index = RuleIndex(Vocabulary(random_rules).rules)
        compile_calls = []
        with monkeypatch.context() as patch:
            original_compile = re.compile
            patch.setattr(
                indexed.re,
                "compile",
                lambda *args: compile_calls.append(args) or original_compile(*args),
            )
            for word in words[:100]:
                index.label(f"SEVERE {word} SINCE BIRTH", None)
        return len(compile_calls)

    assert (
        0 < count_compiled_patterns(20_000) < 2 * count_compiled_patterns(1_000) < 400
    )


def test_indexed_rules_match_chained_rules(spark):
    rng = random.Random(2)
    texts = [
        "",
        "A",
        "B",
        "AB",
        "BA",
        "A B",
        "ab",
        "A\nB",
        "A\rB",
        "A B",
        "É",
        "A.B",
        "😷A",
    ]
    patterns = [
        *texts,
        "^B",
        "A|É",
        "(AB)?B",
        "[BÉ]A",
        "A|",
        "[.]",
        "^.A",
        "(?<![A-Z])B(?![A-Z])",
    ]
    sample_rules = [
        Rule(
            rule_id,
            rng.randrange(15),
            rng.choice(["term", "term", "category"]),
            rng.choice(["exact", "regex", "regex"]),
            pattern,
            rng.choice(texts[1:]),
        )
        for rule_id, pattern in enumerate(patterns * 2)
    ]
    pairs = [
        (term, category)
        for term in (*texts, "?", None)
        for category in ("A\rB", "", None)
    ]
    assert apply_vocabulary(
        spark, IndexedVocabulary(sample_rules), pairs
    ) == apply_vocabulary(spark, Vocabulary(sample_rules), pairs)


def test_indexed_rules_preserve_java_regex_semantics(spark):
    patterns = [
        "B$",
        r"B\Z",
        r"B\z",
        r"\bB",
        r"\p{Lu}B",
        r"\QA.B\E",
        r"A\hB",
        r"A\RB",
        r"A\vB",
    ]
    patterns += [
        "(?s)A.B",
        "(?m)^B",
        "A(?i)b",
        "(?iu)é",
        "(?<twice>B)\\k<twice>",
        "(?<=A|A )B",
    ]
    patterns += [
        "[A-Z&&[^A]]B",
        "[É[A]]B",
        "[^][A]]B",
        "A{1}{2}",
        "B?+B",
        r"[\d-B]",
        "(?<=^.)B",
    ]
    texts = [
        "",
        "B",
        "AB",
        "BB",
        "AA",
        "A B",
        "A.B",
        "A\nB",
        "A\r\nB",
        "B\r\n",
        "B\n",
        "ÉB",
        "😷B",
    ]
    # The first pass tests every pattern against every text; later ones test labels and categories.
    pass_specs = [(0, "term"), (1, "term"), (2, "category"), (3, "term")]
    sample_rules = [
        Rule(
            rule_id, pass_no, match_field, "regex", pattern, texts[rule_id % len(texts)]
        )
        for rule_id, ((pass_no, match_field), pattern) in enumerate(
            product(pass_specs, [*patterns, "A.?B"])
        )
    ]
    pairs = list(product([*texts, "?", None], ["ÉB", "B\r", None]))
    vocabularies = IndexedVocabulary(sample_rules), Vocabulary(sample_rules)
    assert apply_vocabulary(spark, vocabularies[0], pairs) == apply_vocabulary(
        spark, vocabularies[1], pairs
    )

    terms_df = literal_table(spark, zip(texts), "term string")
    recoded_twice = (
        vocabulary.recode(vocabulary.recode(F.col("term")))
        for vocabulary in vocabularies
    )
    assert all(
        actual == expected
        for actual, expected in terms_df.select(*recoded_twice).collect()
    )


def test_prefilter_selects_only_rules_with_matching_literals():
    whole_word_rules = (
        Rule(i, 1, "term", "regex", rf"\bW{i:05d}\b", "HIT") for i in range(20_000)
    )
    prefilter = RulePrefilter(dict(enumerate(whole_word_rules)))
    assert prefilter.candidates("MILD W00042", "W00043") == [(42, 0, r"\bW00042\b")]


def test_every_match_contains_a_required_literal():
    assert extract_required_literals("^FI.VRE|(PYREX|FEBRIL)I?A") == {
        "VRE",
        "PYREX",
        "FEBRIL",
    }
    assert (
        extract_required_literals("(?i)fever")
        == extract_required_literals(r"\x41B")
        == extract_required_literals("(COUGH)?")
        == {""}
    )
    rng = random.Random(3)
    tokens = [*"AABB.|()?*+^", "(?:", "(?!", "[A|]", "[^(]", "{0,2}", r"\(", r"\w"]
    texts = ["".join(rng.choices("AB|(", k=rng.randrange(6))) for _ in range(60)]
    for _ in range(5_000):
        pattern = "".join(rng.choices(tokens, k=rng.randrange(8)))
        try:
            matching_texts = list(filter(re.compile(pattern).search, texts))
        except re.error:
            continue
        assert all(
            any(literal in text for literal in extract_required_literals(pattern))
            for text in matching_texts
        ), pattern


@pytest.mark.parametrize("name", ["rule_overwrites", "unmapped_terms", "settle_terms"])
def test_jobs_with_indexed_vocabulary(
    spark, awkward_dir, awkward_expected, monkeypatch, name
):
    monkeypatch.setattr(loading, "CHAINED_RULES", 0)
    awkward_expected.check(name, JOBS[name](spark, awkward_dir))


def test_whole_word_rules_in_an_indexed_import(spark, monkeypatch, run_job):
    monkeypatch.setattr(loading, "CHAINED_RULES", 0)
    # The last term is frequent enough to be recoded once for all its rows.
    raw_terms = [
        "Shivers",
        "hiv+",
        *["Known HIV"] * (spark.sparkContext.defaultParallelism + 1),
    ]
    answers = symptom_records(
        "usubjid saterm", *((str(i), term) for i, term in enumerate(raw_terms))
    )
    term_rules = rules("SA", (1, "term", "regex", "HIV", "AIDS"))
    tables = {"symptom_history": answers, "term_rules": term_rules}
    result_df = run_job(
        "harmonise_symptom_history", DEFAULT_SETTINGS.corrected(), **tables
    )
    expected = ((str(i), "aids" if i else "shivers") for i in range(len(raw_terms)))
    assert_rows(result_df, "usubjid saterm", *expected)


def test_only_unambiguous_typos_are_corrected(run_job):
    term_rules = rules(
        "SA",
        (1, "term", "regex", "DIARRHOEA", "LOOSE STOOL"),
        (1, "term", "exact", "COUGH", "ANY COUGH"),
        (2, "term", "exact", "ABDUCTION", "OUT"),
        (2, "term", "exact", "ADDUCTION", "IN"),
    )
    raw_terms = ["Mild diarhoea", "Diarrheoa", "Cogh", "Abductoin", "Aduction"]
    answers = symptom_records("usubjid saterm", *zip("12345", raw_terms))
    typo_settings = replace(DEFAULT_SETTINGS, forgive_slips=True)
    tables = {"symptom_history": answers, "term_rules": term_rules}
    result_df = run_job("harmonise_symptom_history", typo_settings, **tables)
    expected = ["loose_stool", "loose_stool", "cogh", "out", "aduction"]
    assert_rows(result_df, "usubjid saterm", *zip("12345", expected))


@pytest.mark.parametrize("cohort", ["sample", "awkward"])
def test_recoded_chart_terms_match_brute_force(spark, request, cohort):
    rows = recode_chart_terms(spark, request.getfixturevalue(f"{cohort}_dir")).collect()
    expected_ids = request.getfixturevalue(f"{cohort}_expected").query(
        "SELECT rec_id FROM chart_terms"
    )
    assert sorted((row.rec_id,) for row in rows) == sorted(expected_ids.fetchall())

    tracers = {
        field.vocabulary: [
            make_brute_force_tracer(base_vocabulary),
            make_brute_force_tracer(add_typo_rules(base_vocabulary)),
        ]
        for field, base_vocabulary in builtin_vocabularies().items()
    }
    cases = {
        (r.vocabulary, r.term and r.term.upper(), r.category, *r[-3:]) for r in rows
    }
    for vocabulary, term, category, *labels, is_corrected in cases:
        expected = [trace(term, category)[0] for trace in tracers.get(vocabulary, ())]
        assert labels == (expected or [None, None]) and is_corrected == (
            labels[0] != labels[1]
        )
    assert any(row.is_forgiven for row in rows)
