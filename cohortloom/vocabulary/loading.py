"""Load and configure the vocabularies for a delivery."""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from cohortloom.settings import Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.vocabulary.indexed import IndexedVocabulary
from cohortloom.vocabulary.rules import Rule, Vocabulary
from cohortloom.vocabulary.slips import add_typo_rules
from cohortloom.vocabulary.terms import (
    SYMPTOM_TERMS,
    TERM_FIELDS,
    TREATMENT_TERMS,
    TermField,
)

log = logging.getLogger(__name__)

Vocabularies = Mapping[TermField, Vocabulary]

# Maximum rules to evaluate sequentially in the JVM. Larger sets are indexed, with the same results.
CHAINED_RULES = 500

_BUILTIN_FILES = {
    SYMPTOM_TERMS: "symptom_rules.csv",
    TREATMENT_TERMS: "treatment_rules.csv",
}


def load_vocabularies(delivery: Delivery, settings: Settings) -> Vocabularies:
    """Load the delivery's ``term_rules`` table, falling back to the built-in rules if absent."""
    if "term_rules" in delivery:
        return configure_vocabularies(
            read_vocabularies(delivery["term_rules"]), settings
        )
    log.warning(
        "no term_rules in %s; using the built-in vocabulary", delivery.folder.path
    )
    return configure_vocabularies(builtin_vocabularies(), settings)


def configure_vocabularies(
    vocabularies: Vocabularies, settings: Settings
) -> Vocabularies:
    """Apply the corrections enabled in the settings, and index large vocabularies."""

    def configure(vocabulary: Vocabulary) -> Vocabulary:
        if settings.whole_words:
            vocabulary = vocabulary.with_whole_words()
        if settings.forgive_slips:
            vocabulary = add_typo_rules(vocabulary)
        is_large = len(vocabulary.rules) > CHAINED_RULES
        return IndexedVocabulary(vocabulary.rules) if is_large else vocabulary

    return {field: configure(vocabulary) for field, vocabulary in vocabularies.items()}


def read_vocabularies(term_rules: DataFrame) -> Vocabularies:
    """Build vocabularies from a rule table.

    The table is safe to collect because it is maintained by hand and does not grow with the data.
    """
    rows = term_rules.collect()
    return {
        field: Vocabulary(
            Rule(
                row.rule_id,
                row.pass_no,
                row.tested,
                row.match_kind,
                row.pattern,
                row.label,
            )
            for row in rows
            if row.vocabulary == field.vocabulary
        )
        for field in TERM_FIELDS
    }


@cache
def builtin_vocabularies() -> Vocabularies:
    """Load the clinical vocabularies shipped with the library, assigning rule IDs in file order."""
    vocabularies, next_id = {}, 1
    for field, file_name in _BUILTIN_FILES.items():
        lines = (
            (files(__package__) / file_name).read_text(encoding="utf-8").splitlines()
        )
        records = csv.DictReader(line for line in lines if not line.startswith("#"))
        rules = [
            Rule(rule_id=rule_id, **{**record, "pass_no": int(record["pass_no"])})
            for rule_id, record in enumerate(records, next_id)
        ]
        vocabularies[field] = Vocabulary(rules)
        next_id += len(rules)
    return vocabularies
