"""Tests for the Merkle manifest against a pure-Python reference tree. Tampering is simulated."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortloom.llm import jobs, manifest
from cohortloom.llm.manifest import FIELDS, Manifest
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_row_counts,
    read_sample_rows,
)
from tests.made_up import force_large_data_paths

DDL = "doc_id bigint, source string, lang string, n_chars bigint, text string"
COLUMNS = (
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "siblings",
    "sides",
    "folded_root",
    "verified",
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(level):
    """Return the Merkle root and each leaf's proof path of (left, right) siblings per level."""
    paths, positions = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, pos in zip(paths, positions):
            start = pos - pos % 2
            path.append((level[start:pos], level[pos + 1 : start + 2]))
        level = [digest(*level[start : start + 2]) for start in range(0, len(level), 2)]
        positions = [pos // 2 for pos in positions]
    return level[0], paths


def brute_force(manifest_rows, rows_to_verify):
    by_lang = defaultdict(list)
    for row in sorted(
        manifest_rows, key=lambda row: (row[0] is None, row[0] or 0, leaf_of(row))
    ):
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [build_merkle_tree([*map(leaf_of, by_lang[lang])]) for lang in langs]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees])
    proofs = {}
    for lang, (subroot, paths), upper_path in zip(langs, trees, upper_paths):
        for row, path in zip(by_lang[lang], paths):
            for key in (row, row[0]):
                proofs.setdefault(key, (leaf_of(row), subroot, path + upper_path))
    for row in rows_to_verify:
        if not (proof := proofs.get(row) or proofs.get(row[0])):
            yield row[0], None, None, root, None, None, None, False
            continue
        (leaf, subroot, path), computed_root = proof, leaf_of(row)
        for left, right in path:
            computed_root = digest(*left, computed_root, *right)
        siblings = tuple(sibling for left, right in path for sibling in left + right)
        sides = "".join("L" if left else "R" if right else "-" for left, right in path)
        yield row[
            0
        ], leaf, subroot, root, siblings, sides, computed_root, computed_root == root


def corpus(**sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [(7 * i % 1009, "web", lang, i, f"text {i}") for i, lang in enumerate(langs)]


def assert_proofs(spark, folder, manifest_rows, rows_to_verify, **write_options):
    Manifest.write(
        make_documents_df(spark, manifest_rows, DDL), folder, **write_options
    )
    verified = Manifest.open(spark, folder).verify(
        make_documents_df(spark, rows_to_verify, DDL)
    )
    assert collect_row_counts(verified, *COLUMNS) == Counter(
        brute_force(manifest_rows, rows_to_verify)
    )


def test_three_leaf_tree_matches_hand_computed_proofs(spark, tmp_path):
    rows = [
        (1, "é", "en", 2, "hi"),
        (2, None, "en", None, ""),
        (10, "s", "en", 0, None),
    ]
    a = digest("1:12:é2:en1:22:hi")
    b = digest("1:2-2:en-0:")
    c = digest("2:101:s2:en1:0-")
    root = digest(digest(a, b), digest(c))
    saved_manifest = Manifest.write(make_documents_df(spark, rows, DDL), tmp_path)
    actual = saved_manifest.verify(make_documents_df(spark, rows[1:], DDL))
    assert saved_manifest.root == root and sorted(
        collect_row_counts(actual, *COLUMNS)
    ) == [
        (2, b, root, root, (a, digest(c)), "LR", root, True),
        (10, c, root, root, (digest(a, b),), "-L", root, True),
    ]
    assert saved_manifest.absent(make_documents_df(spark, rows[1:], DDL)).collect() == [
        (1, a)
    ]


@pytest.mark.parametrize("levels_per_step, is_huge", [(1, False), (3, True)])
def test_handles_edge_cases_and_detects_tampering(
    spark, tmp_path, monkeypatch, levels_per_step, is_huge
):
    if is_huge:
        force_large_data_paths(monkeypatch)
        monkeypatch.setattr(manifest, "LEAVES_PER_SLICE", 5)
    rows = corpus(**{"en": 17, "de": 8, "": 2, "Z": 9, "é": 1, "😷": 3, "￮": 1, "x": 1})
    rows += [(doc_id, None, None, None, text) for doc_id, text in EDGE_CASE_DOCUMENTS]
    rows += [(5_000, "long", "en", 1, "word " * 400_000)]
    tampered = [
        (*row[:4], "changed") if i % 4 == 0 else row for i, row in enumerate(rows)
    ]
    unknown_row = (-77, "web", "en", 1, "never recorded")
    assert_proofs(
        spark, tmp_path, rows, [*tampered, unknown_row], levels_per_step=levels_per_step
    )


def test_single_document_leaf_is_root(spark, tmp_path):
    (row,) = corpus(en=1)
    assert_proofs(spark, tmp_path, [row], [row, (*row[:4], "changed")])


def test_internal_nodes_are_hashes_of_their_children(spark, tmp_path):
    docs = make_documents_df(spark, corpus(en=21, de=4, fr=1), DDL)
    nodes = (
        Manifest.write(docs, tmp_path, levels_per_step=2)
        .nodes.orderBy("first_leaf")
        .collect()
    )
    children = defaultdict(list)
    for node in nodes:
        children[node.parent and tuple(node.parent)].append(node.digest.hex())
    internal_digests = {
        (node.tile, node.slot): node.digest.hex() for node in nodes if not node.is_leaf
    }
    assert len(children.pop(None)) == 1
    assert {
        parent: digest(*digests) for parent, digests in children.items()
    } == internal_digests


def test_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    empty_df = make_documents_df(spark, [], DDL)
    empty_manifest = Manifest.write(empty_df, tmp_path)
    assert (
        empty_manifest.root is None and empty_manifest.verify(empty_df).collect() == []
    )
    with pytest.raises(FileExistsError):
        Manifest.write(empty_df, tmp_path)


def test_job_verifies_sample_data_and_flags_modified_row(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents", *FIELDS)
    folder = str(tmp_path / "manifest")
    actual = jobs.verify_documents(spark, sample_dir, folder)
    assert collect_row_counts(actual, *COLUMNS) == Counter(brute_force(rows, rows))
    assert spark.conf.get("spark.sql.cteRecursionRowLimit", None) is None

    tampered_source = F.when(F.col("doc_id") == rows[3][0], "elsewhere").otherwise(
        F.col("source")
    )
    tampered = jobs.read_table(spark, sample_dir, "documents").withColumn(
        "source", tampered_source
    )
    tampered.write.parquet(str(tmp_path / "documents.parquet"))
    unverified = jobs.verify_documents(spark, tmp_path, folder).where("NOT verified")
    assert unverified.select("doc_id").collect() == [(rows[3][0],)]
