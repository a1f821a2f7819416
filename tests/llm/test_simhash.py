"""Tests for SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cohortloom.llm import hamming, jobs
from cohortloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from cohortloom.sources.literal import literal_table
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_distinct_documents,
    prose,
    collect_row_counts,
    read_sample_rows,
    to_signed_int64,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_components(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(values, max_distance=4):
    pairs = combinations(set(values), 2)
    return find_components(
        values, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def find_canonical_documents(rows):
    """Map each distinct document to its fingerprint and the first document in its group."""
    fingerprints = {row: fingerprint(row[1]) for row in sort_distinct_documents(rows)}
    groups = group_by_hamming_distance(fingerprints.values())
    canonical_by_group = {}
    return {
        row: (fp, canonical_by_group.setdefault(groups[fp], row))
        for row, fp in fingerprints.items()
    }


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(0, 1 << 20), (3, 1 << 20), (4, 20_000)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, max_distance, bucket_size
):
    monkeypatch.setattr(hamming, "VARIANTS_PER_BUCKET", bucket_size)
    rng = random.Random(max_distance)

    def flip_bits(value, distance, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, distance))

    values = {0, 2**64 - 1, *(flip_bits(2**63, rng.randrange(8)) for _ in range(300))}
    for bits in (range(64), range(8), range(4, 12), range(56, 64)):
        for distance in [*range(1, 7)] * 5:
            centre = rng.getrandbits(64)
            values |= {centre, flip_bits(centre, distance, bits)}
    fingerprints_df = literal_table(
        spark, [(to_signed_int64(value),) for value in values], "fingerprint bigint"
    )
    signed_edges = hamming.find_connecting_links(
        fingerprints_df, max_distance
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert find_components(values, edges) == group_by_hamming_distance(
        values, max_distance
    )


@pytest.mark.usefixtures("as_if_huge")
def test_removes_exact_and_near_duplicates_with_edge_cases(spark):
    rng = random.Random(1)
    words = prose(rng, 400).split()
    rows = [(i, " ".join([*words[: 9 * i], "new", *words[9 * i :]])) for i in range(40)]
    rows += [
        (100 + i, "The SAME\ttext,\n" if i % 2 else "the same text,") for i in range(40)
    ]
    rows += [(200 + size, prose(rng, size)) for size in (1, 3, 4, 5, 7, 70_000)]
    rows += [(300, "É"), (301, "é"), *EDGE_CASE_DOCUMENTS]
    expected = find_canonical_documents(rows)
    docs_df = make_documents_df(spark, rows)

    actual = collect_row_counts(
        find_near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert actual == Counter(
        (row[0], to_signed_int64(expected[row][0]), expected[row][1][0]) for row in rows
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        {canonical for _, canonical in expected.values()}
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    expected = find_canonical_documents(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sorted(jobs.group_near_duplicates(spark, sample_dir).collect()) == [
        (row[0], f"{fp:016x}", canonical[0])
        for row, (fp, canonical) in expected.items()
    ]
