"""Indexed vocabularies that scale to thousands of rules at a near-constant cost per term.

Exact rules use a hash lookup. Regex rules are indexed by their *required literals*, substrings of
which every match must contain at least one. An Aho-Corasick automaton finds all of them in a single
scan of the term, and only the corresponding rules are evaluated. All passes share one index.

A *portable* pattern behaves the same in Python and Spark, so it is evaluated in Python. Other
patterns are only prefiltered by their literals, then evaluated by Spark: on each row's term and
category, and once on every label, since a term can only be recoded to a label. Indexing therefore
never changes the result.

No shuffle is needed: each task recodes the distinct terms in its own Arrow batches.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortloom.sources.literal import literal_table
from cohortloom.vocabulary.rules import Rule, Vocabulary
from cohortloom.workers import ship_package

_TEXT_CACHE_SIZE = 4096
_MATCH_FIELDS = ("term", "category")

# An escape, character class, special group opener, counted quantifier or any single character.
_REGEX_TOKEN = re.compile(
    r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\(\?<?[:=!]|\{[\d,]*\}|.", re.DOTALL
)
# Inline flags and character escapes, after which plain text may no longer match literally.
_UNSUPPORTED_SYNTAX = re.compile(r"\(\?(?!<?[:=!])|\\[^\W_bBdDsSwW]")
_PORTABLE_SYNTAX = re.compile(
    r"""(?:
        (?: \\[\W_dDsSwW]                                           # an escaped sign or shorthand,
          | \[(?!\^?\]) (?:\\\W|(?!&&|--|~~|\|\|)[^\[\]\\])+ \]     # a class of signs and ranges,
          | [^$\\\[{?*+(|^]                                         # a sign, dot or group's end,
        ) (?:[?*+]|\{\d+(?:,\d*)?\})?                               # each with at most one repeat
      | \((?:\?[:=!])?                                              # a group's or lookahead's start
      | [|^]
    )*""",
    re.VERBOSE,
)
# Equivalent of "." in Spark's Java regexes, which recognise more line terminators than Python's.
_JAVA_ANY_CHAR = "[^\n\r\x85\u2028\u2029]"


class IndexedVocabulary(Vocabulary):
    """A vocabulary that looks up rules in an index instead of evaluating all of them."""

    def recode(self, term: Column, category: Column | None = None) -> Column:
        return self._answer(RuleIndex.label, "string", term, category)

    def trace(self, term: Column, category: Column | None = None) -> Column:
        trace_ddl = "struct<label: string, matches: array<array<bigint>>>"
        return self._answer(RuleIndex.trace, trace_ddl, term, category)

    def knows(self, term: Column) -> Column:
        return self._answer(RuleIndex.knows, "boolean", term, None)

    def _answer(
        self, lookup_fn: Callable, ddl: str, term: Column, category: Column | None
    ) -> Column:
        if category is None or not self.tests_category:
            category = F.lit(None).cast("string")
        spark_matches = [self._confirmed(term, category)] if self._shortlist else []
        return _lookup_distinct(
            self._index, lookup_fn, ddl, term, category, *spark_matches
        )

    def _confirmed(self, term: Column, category: Column) -> Column:
        """Evaluate the non-portable rules in Spark and return the indices of those that match."""

        def index_if_matched(rule: Column, texts: Column) -> Column:
            return F.when(
                F.regexp_like(texts[rule["side"]], rule["pattern"]), rule["no"]
            )

        ddl = "array<struct<no: int, side: int, pattern: string>>"
        candidates = _lookup_distinct(
            self._shortlist, RulePrefilter.candidates, ddl, term, category
        )
        # Pass the texts as an argument because a Spark lambda cannot reference Python UDF output.
        texts = F.array_repeat(F.array(term, category), F.size(candidates))
        return F.array_compact(F.zip_with(candidates, texts, index_if_matched))

    @cached_property
    def _shortlist(self) -> Broadcast | None:
        rules = {
            idx: rule for idx, rule in enumerate(self.rules) if not is_portable(rule)
        }
        return _broadcast_index(RulePrefilter(rules)) if rules else None

    @cached_property
    def _index(self) -> Broadcast:
        matches_by_label = {}
        if self._shortlist:
            labels = literal_table(
                SparkSession.active(), zip(self.labels), "label string"
            )
            spark_matches = self._confirmed(F.col("label"), F.lit(None).cast("string"))
            matches_by_label = dict(labels.select("label", spark_matches).collect())
        return _broadcast_index(RuleIndex(self.rules, matches_by_label))


class RuleIndex:
    """An executor-side index that applies rules, in evaluation order, to individual terms.

    The caller supplies the indices of the matching non-portable rules: ``matches_by_label`` for
    each label, and ``spark_matches`` for the term and category being looked up.
    """

    def __init__(
        self,
        rules: Sequence[Rule],
        matches_by_label: Mapping[str, list[int]] | None = None,
    ):
        self._rules = rules
        self._on_labels = matches_by_label or {}

    def trace(
        self, term: str | None, category: str | None, spark_matches: Sequence[int] = ()
    ) -> tuple[str | None, list[list[int]]]:
        """Return the label and the matching rule IDs for each pass that had a match."""
        matches, last_pass = [], -float("inf")
        category_matches = [
            idx for idx in spark_matches if self._rules[idx].tested == "category"
        ]
        while True:
            matched_rules = (
                self._rules[idx]
                for idx in self._matching(term, category, spark_matches)
            )
            remaining = [rule for rule in matched_rules if rule.pass_no > last_pass]
            if not remaining:
                return term, matches
            term, last_pass = remaining[0].label, remaining[0].pass_no
            spark_matches = [*self._on_labels.get(term, ()), *category_matches]
            matches.append(
                [rule.rule_id for rule in remaining if rule.pass_no == last_pass]
            )

    def label(
        self, term: str | None, category: str | None, spark_matches: Sequence[int] = ()
    ) -> str | None:
        """Return the recoded term after all passes."""
        return self.trace(term, category, spark_matches)[0]

    def knows(
        self, term: str | None, category: str | None, spark_matches: Sequence[int] = ()
    ) -> bool:
        """Return whether the term is a label or any rule matches."""
        return term in self._labels or bool(
            self._matching(term, category, spark_matches)
        )

    def _matching(
        self, term: str | None, category: str | None, spark_matches: Sequence[int]
    ) -> list[int]:
        match_term, match_category = self._finders
        return sorted([*match_term(term), *match_category(category), *spark_matches])

    @cached_property
    def _labels(self) -> set[str]:
        return {rule.label for rule in self._rules}

    @cached_property
    def _finders(self) -> list[Callable[[str | None], list[int]]]:
        portable_rules = {
            idx: rule for idx, rule in enumerate(self._rules) if is_portable(rule)
        }
        return [
            _build_matcher(rules) for rules in _split_by_match_field(portable_rules)
        ]


class RulePrefilter:
    """An executor-side prefilter that selects the regex rules that could match a row."""

    def __init__(self, rules: Mapping[int, Rule]):
        self._rules = rules

    def candidates(self, *texts: str | None) -> list[tuple[int, int, str]]:
        """Return the candidate rules for a term and category as (index, field index, pattern)."""
        return [
            (idx, field_idx, self._rules[idx].pattern)
            for field_idx, text in enumerate(texts)
            if text is not None
            for idx in self._sieves[field_idx](text)
        ]

    @cached_property
    def _sieves(self) -> list[Callable[[str], set[int]]]:
        return [_build_prefilter(rules) for rules in _split_by_match_field(self._rules)]


def is_portable(rule: Rule) -> bool:
    """Return whether a rule is guaranteed to match identically in Python and Spark."""
    return rule.is_literal or _PORTABLE_SYNTAX.fullmatch(rule.pattern) is not None


def extract_required_literals(pattern: str) -> set[str]:
    """Return literals of which every match contains at least one, or ``{""}`` if none are found."""
    tokens = _REGEX_TOKEN.findall(pattern)
    has_nested_class = any(
        token.startswith("[") and "[" in token[1:] for token in tokens
    )
    return (
        {""}
        if has_nested_class or _UNSUPPORTED_SYNTAX.search(pattern)
        else _extract_group_literals(deque(tokens))
    )


def _extract_group_literals(tokens: deque[str]) -> set[str]:
    """Consume a group's tokens and return each alternative's most selective required literals."""
    literals = set()
    candidates = []
    current_literal = ""
    while True:
        token = tokens.popleft() if tokens else ")"
        nested_literals = (
            _extract_group_literals(tokens) if token.startswith("(") else None
        )
        is_required = not (tokens and tokens[0][0] in "?*+{")
        if is_required and len(token) == 1 and token not in ".^$|?*+(){":
            current_literal += token
            continue
        candidates = [*candidates, {current_literal}]
        current_literal = ""
        if is_required and token in ("(", "(?:"):
            candidates.append(nested_literals)
        if token in ("|", ")"):
            literals = literals | max(
                candidates, key=lambda texts: min(map(len, texts))
            )
            candidates = []
        if token == ")":
            return literals


def _split_by_match_field(rules: Mapping[int, Rule]) -> list[dict[int, Rule]]:
    return [
        {idx: rule for idx, rule in rules.items() if rule.tested == field}
        for field in _MATCH_FIELDS
    ]


def _build_prefilter(rules: Mapping[int, Rule]) -> Callable[[str], set[int]]:
    """Build a function that returns the indices of rules with a required literal in a string."""
    # Imported lazily because only large vocabularies need this package.
    import ahocorasick

    indices_by_literal = defaultdict(list)
    for idx, rule in rules.items():
        for literal in (
            [rule.pattern]
            if rule.is_literal
            else extract_required_literals(rule.pattern)
        ):
            indices_by_literal[literal].append(idx)
    unfiltered_indices = indices_by_literal.pop("", [])
    automaton = ahocorasick.Automaton()
    for literal, indices in indices_by_literal.items():
        automaton.add_word(literal, indices)
    automaton.make_automaton()

    def find_candidates(text: str) -> set[int]:
        hits = automaton.iter(text) if indices_by_literal else ()
        return {idx for _, indices in hits for idx in indices}.union(unfiltered_indices)

    return find_candidates


def _build_matcher(rules: Mapping[int, Rule]) -> Callable[[str | None], list[int]]:
    """Build a function that returns the indices of the portable rules that match a string."""
    exact_index = defaultdict(list)
    compiled_patterns = {}
    for idx, rule in rules.items():
        if rule.match_kind == "exact":
            exact_index[rule.pattern].append(idx)
    prefilter = _build_prefilter(
        {idx: rule for idx, rule in rules.items() if rule.match_kind == "regex"}
    )

    def matches_regex(idx: int, text: str) -> bool:
        if idx not in compiled_patterns:
            tokens = _REGEX_TOKEN.findall(rules[idx].pattern)
            compiled_patterns[idx] = re.compile(
                "".join(_JAVA_ANY_CHAR if t == "." else t for t in tokens), re.ASCII
            )
        return compiled_patterns[idx].search(text) is not None

    @lru_cache(_TEXT_CACHE_SIZE)
    def find_matches(text: str | None) -> list[int]:
        if text is None:
            return []
        return [
            *exact_index.get(text, ()),
            *(idx for idx in prefilter(text) if matches_regex(idx, text)),
        ]

    return find_matches


def _broadcast_index(index: RuleIndex | RulePrefilter) -> Broadcast:
    """Broadcast only the rules. Each worker builds the index once and reuses it across tasks."""
    spark = SparkSession.active()
    ship_package(spark)
    return spark.sparkContext.broadcast(index)


def _lookup_distinct(
    index: Broadcast,
    lookup_fn: Callable,
    ddl: str,
    term: Column,
    category: Column,
    *derived_cols: Column,
) -> Column:
    """Query the index once per distinct term and category in each Arrow batch.

    ``derived_cols`` are also passed to ``lookup_fn`` and must depend only on the term and category.
    """
    return_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def lookup_batch(*columns: pa.Array) -> pa.Array:
        terms, categories = (texts.dictionary_encode("encode") for texts in columns[:2])
        pair_keys = terms.indices.to_numpy().astype(np.int64) * len(
            categories.dictionary
        )
        pair_keys += categories.indices.to_numpy()
        _, first_indices, inverse_indices = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        distinct_rows = zip(
            *(column.take(first_indices).to_pylist() for column in columns)
        )
        return pa.array(
            [lookup_fn(index.value, *row) for row in distinct_rows], arrow_type
        ).take(inverse_indices)

    return lookup_batch(term, category, *derived_cols)
