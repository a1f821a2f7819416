"""Tests for source mixing: hand-computed targets, and positions against cumulative schedules."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from cohortloom.llm import jobs
from cohortloom.llm.mixing import mix_sources, plan_mix, assign_round_robin_schedules
from cohortloom.sources.literal import literal_table
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_row_counts,
    read_sample_rows,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def make_schedules_df(spark, *rows):
    return literal_table(spark, rows, "source string, schedule array<double>")


def make_uniform_sources(spark, **n_documents):
    """Build a DataFrame with the given number of ten-word documents per source."""
    sources = [source for source, n in n_documents.items() for _ in range(n)]
    return make_documents_df(
        spark, [(i, "w " * 10, s) for i, s in enumerate(sources)], DOCUMENTS_SCHEMA
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    # Of 1,000 words, a is allocated 625 but capped at 30; b then gets 647 but is capped at 600.
    docs = make_uniform_sources(spark, a=1, b=20, c=70, unlisted=9)
    plan = plan_mix(
        docs, make_schedules_df(spark, ("a", [5]), ("b", [0, 4]), ("c", [1, 1, 1]))
    )
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    assert sorted(totals.collect()) == [
        ("a", 10, 30.0, 30),
        ("b", 200, 600.0, 600),
        ("c", 700, 370.0, 370),
        ("unlisted", 90, 0.0, 0),
    ]


def test_every_source_follows_its_schedule_throughout_training(spark):
    knots = {"early": [4, 0, 0], "late": [0, 0, 4], "steady": [1], "middle": [0, 2, 0]}
    docs = make_uniform_sources(spark, **dict.fromkeys(knots, 100))
    schedules = make_schedules_df(spark, *knots.items())
    positions = defaultdict(list)
    for row in plan_mix(docs, schedules, budget=1.5).collect():
        positions[row.source] += row.positions
    progress = np.linspace(0, 1, 10_001)
    for source, weights in knots.items():
        weight = np.interp(progress, np.linspace(0, 1, len(weights)), weights)
        cumulative_weight = weight.cumsum() - (weight[0] + weight) / 2
        cumulative_count = np.searchsorted(sorted(positions[source]), progress)
        assert (
            abs(
                cumulative_count - 150 * cumulative_weight / cumulative_weight[-1]
            ).max()
            < 0.5001
        )

    mixed = mix_sources(docs, schedules, budget=1.5)
    timeline = sorted(
        (pos, source)
        for source, source_positions in positions.items()
        for pos in source_positions
    )
    assert mixed.columns == docs.columns
    assert [row.source for row in mixed.collect()] == [source for _, source in timeline]


def test_plan_handles_edge_cases_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["b", "a", "Z", "é", "～", "😷", "", None] + ["a"] * 4
    rows = [(i, "w " * rng.randrange(30), rng.choice(sources)) for i in range(300)]
    rows += [(*row, None) for row in EDGE_CASE_DOCUMENTS] + [
        (7000, "long " * 100_000, "b")
    ]
    docs = make_documents_df(spark, rows, DOCUMENTS_SCHEMA)
    schedules = assign_round_robin_schedules(docs, [[5], [2], [1]])
    weights = {source: schedule[0] for source, schedule in schedules.collect()}
    assert weights == {"": 5, "Z": 2, "a": 1, "b": 5, "é": 2, "～": 1, "😷": 5, None: 2}

    columns = ("doc_id", "text", "source", "size", "taken", "positions")
    plan = collect_row_counts(plan_mix(docs, schedules), *columns)
    assert plan == collect_row_counts(
        plan_mix(docs.repartition(7), schedules), *columns
    )
    assert Counter(row[:3] for row in plan.elements()) == Counter(rows)
    for _, text, _, size, sampled_words, positions in plan:
        assert (
            size == len(split_words(text))
            and sampled_words == size * len(positions) <= 3 * size
        )
        assert all(0 <= position <= 1 for position in positions) and (
            size or not positions
        )


def test_handles_empty_input_and_empty_texts(spark):
    for rows in ([], [(1, "", "a"), (2, None, None)]):
        docs = make_documents_df(spark, rows, DOCUMENTS_SCHEMA)
        assert (
            mix_sources(docs, assign_round_robin_schedules(docs, [[1]])).collect() == []
        )


def test_invalid_schedule_error_names_the_source(spark):
    with pytest.raises(PySparkException, match="source a needs exactly one schedule"):
        plan_mix(
            make_uniform_sources(spark, a=2), make_schedules_df(spark, ("a", [1, -1]))
        )


def test_job_meets_every_target_within_tolerance(spark, sample_dir):
    sizes = defaultdict(list)
    for source, text in read_sample_rows(sample_dir, "documents", "source", "text"):
        sizes[source].append(len(split_words(text)))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    low, high = 0.0, 1e12
    for _ in range(200):
        scale = (low + high) / 2
        targets = {
            s: min(3 * sum(sizes[s]), scale * weight) for s, weight in weights.items()
        }
        meets_budget = sum(targets.values()) >= sum(map(sum, sizes.values()))
        low, high = (low, scale) if meets_budget else (scale, high)

    plan = jobs.mix_to_curriculum(spark, sample_dir)
    totals = plan.groupBy("source", "source_size", "target").sum("taken").collect()
    assert len(totals) == len(sizes)
    for source, source_size, target, sampled_words in totals:
        assert source_size == sum(sizes[source]) and target == pytest.approx(
            targets[source]
        )
        assert abs(sampled_words - target) <= max(sizes[source]) / 2
