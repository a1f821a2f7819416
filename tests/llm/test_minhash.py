"""Tests for MinHash clustering against exact pairwise Jaccard similarity, and for list merging."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from cohortloom.llm import jobs, signature_join
from cohortloom.llm.inverted_lists import MatchCriteria, SetIndex
from cohortloom.llm.minhash import (
    NUM_PERMUTATIONS,
    drop_similar_documents,
    compute_match_threshold,
    cluster_near_duplicates,
    compute_signatures,
)
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_distinct_documents,
    prose,
    collect_row_counts,
    read_sample_rows,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(rows, shingle_words=4, threshold_percent=80):
    def extract_shingles(text):
        words = split_words(
            text and text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        )
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else ()
        return {tuple(words[start : start + shingle_words]) for start in starts}

    ordered = sort_distinct_documents(rows)
    shingle_sets, docs_by_shingle, roots = (
        [extract_shingles(text) for _, text in ordered],
        defaultdict(list),
        [],
    )
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other for shingle in shingles for other in docs_by_shingle[shingle]
        )
        matched_roots = {
            roots[other]
            for other, n_common in overlaps.items()
            if 100 * n_common
            >= threshold_percent * (len(shingles) + len(shingle_sets[other]) - n_common)
        }
        root = min(matched_roots, default=i)
        roots = [
            root if old_root in matched_roots else old_root for old_root in roots
        ] + [root]
        for shingle in shingles:
            docs_by_shingle[shingle].append(i)
    results = {
        row: (row[0], len(shingles), ordered[root][0], ordered[root] == row)
        for row, shingles, root in zip(ordered, shingle_sets, roots)
    }
    return Counter(results[row] for row in rows)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = prose(rng, 1)
    return " ".join(words)


def test_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(5)
    text, other = prose(rng, 300), prose(rng, 300)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (3, apply_random_edits(rng, text, 2)),
        (4, other),
    ]
    rows += EDGE_CASE_DOCUMENTS
    docs = make_documents_df(spark, rows)
    deduplicated = drop_similar_documents(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        {row for row in rows if row[0] not in (2, 3)}
    )


def test_handles_threshold_boundary_short_texts_and_transitive_matches(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [(i, " ".join(words[:length])) for i, length in enumerate([19, 23, 28, 15])]
    rows += [
        (4, "Just TWO"),
        (5, "just\ttwo "),
        (6, "two just"),
        (7, "É"),
        (8, "é"),
        (9, ""),
    ]
    clusters = cluster_near_duplicates(
        make_documents_df(spark, [*rows, (10, "")]), shingle_words=4
    )
    assert sorted(collect_row_counts(clusters, *COLUMNS)) == [
        (0, 16, 0, True),
        (1, 20, 0, False),
        (2, 25, 0, False),
        (3, 12, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((doc_id, 1, doc_id, True) for doc_id in (6, 7, 8)),
        *((doc_id, 0, doc_id, True) for doc_id in (9, 10)),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_matches_brute_force_on_multi_cell_groups_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "SETS_PER_CELL", 12)
    rng = random.Random(0)
    original, boilerplate, long_text = (prose(rng, n) for n in (100, 70, 150_000))
    texts = [original] * 40 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(200)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    prefixed_texts = [
        f"{boilerplate} {prose(rng, rng.randint(3, 40))}" for _ in range(100)
    ]
    texts += prefixed_texts + [
        apply_random_edits(rng, text, 1) for text in prefixed_texts[:50]
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 3_000),
        apply_random_edits(rng, long_text, 6_000),
    ]
    rows = [
        *enumerate(rng.sample(texts, len(texts))),
        (None, original),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = brute_force(rows)
    assert 100 < sum(row[-1] for row in expected) < 300
    assert (
        collect_row_counts(
            cluster_near_duplicates(make_documents_df(spark, rows), 4), *COLUMNS
        )
        == expected
    )


def test_shared_template_does_not_inflate_probe_count(spark, monkeypatch):
    monkeypatch.setattr(signature_join, "SETS_PER_CELL", 20)
    probe_counts = []
    original_fn = signature_join._visits

    def record_probe_count(sets):
        probe_counts.append((probes := original_fn(sets)).count())
        return probes

    monkeypatch.setattr(signature_join, "_visits", record_probe_count)
    rng = random.Random(1)
    template = prose(rng, 140)
    pages = [f"{template} {prose(rng, 60)}" for _ in range(300)]
    rows = list(
        enumerate(pages + [apply_random_edits(rng, page, 1) for page in pages[:5]])
    )
    assert collect_row_counts(
        cluster_near_duplicates(make_documents_df(spark, rows), 4), *COLUMNS
    ) == brute_force(rows)
    assert probe_counts[0] < 60


def test_signature_collisions_follow_binomial_distribution():
    rng = np.random.default_rng(0)
    unions = [
        rng.integers(-(2**63), 2**63, size) for size in (10, 500) for _ in range(2_000)
    ]
    a = compute_signatures([union[len(union) // 10 :] for union in unions])
    b = compute_signatures([union[: -len(union) // 10] for union in unions])
    collisions = (a == b).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * NUM_PERMUTATIONS, abs=0.3)
    assert collisions.var() == pytest.approx(0.8 * 0.2 * NUM_PERMUTATIONS, rel=0.1)
    assert (
        compute_match_threshold(0.8) == 73 < collisions.min()
        and compute_match_threshold(1) == NUM_PERMUTATIONS
    )


@pytest.mark.parametrize("threshold", [1, 30, 40, 64])
def test_prefix_and_skip_merge_matches_brute_force(threshold):
    rng = np.random.default_rng(1)
    tokens = (rng.random((300, 64)) < rng.random(64)) * 256 + np.arange(64)
    index = SetIndex(list(tokens), [], MatchCriteria(threshold, Fraction(1)))
    candidate_mask = rng.random(300) < 0.9
    for probe in tokens[:50]:
        expected = np.flatnonzero(
            ((tokens == probe).sum(axis=1) >= threshold) & candidate_mask
        )
        assert index.colliding(probe, candidate_mask).tolist() == expected.tolist()


def test_near_duplicates_produce_one_edge_each():
    common = np.random.default_rng(2).integers(0, 2**63, 50)
    sets = [np.sort(np.append(common, -i)) for i in range(1, 501)]
    index = SetIndex(
        list(compute_signatures(sets)), sets, MatchCriteria(73, Fraction(4, 5))
    )
    assert list(index.spanning_links()) == [(0, i) for i in range(1, 500)]


def test_handles_empty_input_and_rejects_too_low_similarity(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cannot find"):
        cluster_near_duplicates(make_documents_df(spark, []), similarity=0.05)


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert (
        collect_row_counts(jobs.group_similar_documents(spark, sample_dir), *COLUMNS)
        == expected
    )
