"""Ordered recode rules as column expressions.

A vocabulary's passes are applied to a term in order. In each pass the first matching rule *fires*
and replaces the term with its label, which becomes the input to later passes. Rules are applied as
written, even if they are overly broad, shadowed or cyclic. The curation reports detect such rules.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_METACHARACTERS = frozenset(r"\.^$|?*+()[]{}")
_SHORT_WORD = re.compile("[A-Z]{1,3}")


@dataclass(frozen=True)
class Rule:
    """Assigns ``label`` to rows whose term or category matches ``pattern``, exactly or by regex."""

    rule_id: int
    pass_no: int
    tested: str
    match_kind: str
    pattern: str
    label: str

    def __post_init__(self) -> None:
        if self.tested not in ("term", "category") or self.match_kind not in (
            "exact",
            "regex",
        ):
            raise ValueError(
                f"{self} must test term or category, by exact or regex match"
            )
        if None in (self.rule_id, self.pass_no, self.pattern, self.label):
            raise ValueError(f"{self} is incomplete")

    @property
    def is_literal(self) -> bool:
        """Whether the pattern can be matched as a literal string."""
        return self.match_kind == "exact" or _REGEX_METACHARACTERS.isdisjoint(
            self.pattern
        )

    def matches(self, term: Column, category: Column) -> Column:
        """Return the match condition. It is case- and whitespace-sensitive; nulls never match."""
        text = term if self.tested == "term" else category
        if self.match_kind == "exact":
            return text == self.pattern
        if self.is_literal:
            return text.contains(self.pattern)
        return text.rlike(self.pattern)

    def as_whole_word(self) -> Rule:
        """Return the rule with word boundaries added if its regex is 1-3 uppercase letters."""
        if self.match_kind == "regex" and _SHORT_WORD.fullmatch(self.pattern):
            return replace(self, pattern=f"(?<![A-Za-z]){self.pattern}(?![A-Za-z])")
        return self


def _build_case_when(
    cases: Iterable[tuple[Column, Column | str]], default: Column
) -> Column:
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return default if case_expr is None else case_expr.otherwise(default)


class Vocabulary:
    """Recode rules in evaluation order: by pass, then by ``rule_id``."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules, key=lambda rule: (rule.pass_no, rule.rule_id))
        self.passes = [
            list(group) for _, group in groupby(self.rules, lambda rule: rule.pass_no)
        ]

    @property
    def labels(self) -> list[str]:
        """The distinct labels that the rules can produce."""
        return sorted({rule.label for rule in self.rules})

    @property
    def known_terms(self) -> list[str]:
        """All labels, plus the terms that have an exact-match rule."""
        exact_terms = (
            r.pattern
            for r in self.rules
            if r.tested == "term" and r.match_kind == "exact"
        )
        return sorted({*self.labels, *exact_terms})

    @property
    def tests_category(self) -> bool:
        """Whether any rule matches on the category."""
        return any(rule.tested == "category" for rule in self.rules)

    def with_whole_words(self) -> Vocabulary:
        """Return a copy whose short patterns match whole words: ``HIV`` won't match ``SHIVERS``."""
        return Vocabulary(rule.as_whole_word() for rule in self.rules)

    def recode(self, term: Column, category: Column | None = None) -> Column:
        """Apply all passes to the term. Unmatched terms are returned unchanged."""
        category = _text_or_null(category)

        def apply_pass(current: Column, rules: Sequence[Rule]) -> Column:
            return _build_case_when(
                ((r.matches(current, category), r.label) for r in rules), current
            )

        return self._fold(term, apply_pass)

    def trace(self, term: Column, category: Column | None = None) -> Column:
        """Recode the term and return a struct of its ``label`` and rule ``matches``.

        ``matches`` holds an array of rule IDs for each pass that had a match. The first rule in
        each array fired and shadowed the others.
        """
        category = _text_or_null(category)

        def apply_pass(state: Column, rules: Sequence[Rule]) -> Column:
            current = state["label"]
            conditions = [(rule.matches(current, category), rule) for rule in rules]
            label = _build_case_when(
                ((cond, rule.label) for cond, rule in conditions), F.lit(None)
            )
            rule_ids = F.array(
                *(F.when(cond, rule.rule_id) for cond, rule in conditions)
            )
            matches = F.array_append(
                state["matches"], F.array_compact(rule_ids).cast("array<bigint>")
            )
            next_state = F.struct(label.alias("label"), matches.alias("matches"))
            return F.when(label.isNull(), state).otherwise(next_state)

        empty_matches = F.array().cast("array<array<bigint>>")
        return self._fold(
            F.struct(term.alias("label"), empty_matches.alias("matches")), apply_pass
        )

    def knows(self, term: Column) -> Column:
        """Return whether the term is a label or matches any term rule."""
        conditions = [
            rule.matches(term, term) for rule in self.rules if rule.tested == "term"
        ]
        cases = [(cond, F.lit(True)) for cond in (term.isin(*self.labels), *conditions)]
        return _build_case_when(cases, F.lit(False))

    def _fold(
        self, initial: Column, apply_pass: Callable[[Column, Sequence[Rule]], Column]
    ) -> Column:
        """Fold ``apply_pass`` over the passes in a single expression.

        Nesting the passes, or chaining projections that a filter is later pushed through, would
        duplicate each pass once per rule of the next one. In a fold, each rule appears only once.
        """
        if not self.passes:
            return initial

        def merge(state: Column, pass_no: Column) -> Column:
            cases = (
                (pass_no == rules[0].pass_no, apply_pass(state, rules))
                for rules in self.passes
            )
            return _build_case_when(cases, state)

        return F.aggregate(
            F.lit([rules[0].pass_no for rules in self.passes]), initial, merge
        )


def _text_or_null(text: Column | None) -> Column:
    return F.lit(None).cast("string") if text is None else text
