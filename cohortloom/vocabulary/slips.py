"""Extend a vocabulary with generated rules that match typos of its terms."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from itertools import combinations, count

from cohortloom.vocabulary.rules import Vocabulary

# Shorter terms are within one edit of too many other words.
MIN_TYPO_TERM_LENGTH = 7


def add_typo_rules(vocabulary: Vocabulary) -> Vocabulary:
    """Return the vocabulary extended with a few dozen typo rules per literal term rule.

    A typo rule has the same label and pass as its source rule, but is evaluated after all original
    rules. A typo is skipped if it is a substring of a known term, or if it is ambiguous between
    different terms.
    """
    literal_rules = [
        rule for rule in vocabulary.rules if rule.tested == "term" and rule.is_literal
    ]
    patterns = {rule.pattern for rule in literal_rules}
    patterns_by_typo = defaultdict(set)
    for pattern in patterns:
        for typo in generate_typos(pattern):
            patterns_by_typo[typo].add(pattern)
    for known_term in patterns.union(vocabulary.labels):
        for start, end in combinations(range(len(known_term) + 1), 2):
            patterns_by_typo.pop(known_term[start:end], None)

    new_ids = count(max((rule.rule_id for rule in vocabulary.rules), default=0) + 1)
    typo_rules = [
        replace(rule, rule_id=next(new_ids), pattern=typo)
        for rule in literal_rules
        for typo in sorted(set(generate_typos(rule.pattern)))
        if len(patterns_by_typo[typo]) == 1
    ]
    return Vocabulary([*vocabulary.rules, *typo_rules])


def generate_typos(text: str) -> Iterator[str]:
    """Yield variants of the text with one letter deleted, doubled, or transposed with the next.

    Digits are never changed, since TYPE 1 is not a typo of TYPE 2.
    """
    if len(text) < MIN_TYPO_TERM_LENGTH:
        return
    for index, char in enumerate(text):
        prefix, suffix = text[:index], text[index + 1 :]
        if char.isalpha():
            yield prefix + suffix
            yield prefix + char * 2 + suffix
            if suffix[:1].isalpha():
                yield prefix + suffix[0] + char + suffix[1:]
