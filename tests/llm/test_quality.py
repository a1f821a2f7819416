"""Tests for the quality classifier: convergence, held-out accuracy and edge cases.

All high- and low-quality texts are synthetic.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortloom.llm import jobs, nbsvm
from cohortloom.llm.quality import drop_low_quality, train_classifier, with_quality
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    collect_row_counts,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def junk(chance, n_words):
    return prose(chance, n_words).upper().replace(" ", "!!! ")


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 2))
    labels = points[:, 0] + rng.normal(size=80) > 0.3
    design_matrix = (
        np.column_stack([points, np.full(80, 0.1)]) * np.where(labels, 1, -1)[:, None]
    )

    def compute_loss(weights):
        return (weights**2).sum(axis=-1) / 2 + (1 - weights @ design_matrix.T).clip(
            0
        ).sum(axis=-1)

    fitted_weights = nbsvm.dual_coordinate_descent(
        [np.arange(2)] * 80, points, labels, 2, cost=1.0
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1)
    assert compute_loss(fitted_weights) <= 1.005 * compute_loss(grid).min()


def test_log_count_ratios_match_manual_calculation():
    examples = [np.array(features) for features in ([0, 1], [0], [1, 2], [2])]
    ratios = nbsvm.log_count_ratios(examples, np.array([True, True, False, False]), 4)
    assert ratios == pytest.approx([np.log(3), 0, -np.log(3), 0])


def test_handles_unseen_texts_edge_cases_and_invalid_labels(spark):
    rng = random.Random(1)
    train_rows = [(i, (prose if i % 4 else junk)(rng, 30 + i)) for i in range(80)]
    labels = [(i, int(i % 4 > 0)) for i in range(80)] * 2
    labels += [(0, 1), (1, None), (None, 0), (9001, 1), (9004, 7), (123_456, 0)]
    classifier = train_classifier(
        make_documents_df(spark, train_rows + EDGE_CASE_DOCUMENTS),
        make_documents_df(spark, labels, LABELS_SCHEMA),
    )
    rows = [(1, prose(rng, 50)), (2, junk(rng, 50)), (3, prose(rng, 200_000))]
    rows += [(4, f"{prose(rng, 100)} {junk(rng, 5_000)}"), *EDGE_CASE_DOCUMENTS]
    docs_df = make_documents_df(spark, rows).withColumn("score", F.lit("mine"))

    scored = collect_row_counts(
        with_quality(docs_df, classifier), "doc_id", "text", "score", "predicted"
    )
    assert Counter(row[:2] for row in scored.elements()) == Counter(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in scored
    )
    scores = {doc_id: score for doc_id, _, score, _ in scored}
    assert min(scores[1], scores[3]) > 0.5 and max(scores[2], scores[4]) < 0.3
    assert scores[9001] == scores[9002]
    filtered = collect_row_counts(
        drop_low_quality(docs_df, classifier), "doc_id", "text", "score"
    )
    assert filtered == Counter(
        (*row[:2], "mine") for row in scored.elements() if row[3]
    )


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(nbsvm, "fit", lambda examples, *_: len(examples))
    docs_df = make_documents_df(
        spark, [(i, f"{i:010d}") for i in range(50)] + [(50, "long " * 1_000)]
    )
    labels_df = make_documents_df(spark, [(i, i % 2) for i in range(51)], LABELS_SCHEMA)
    assert train_classifier(docs_df, labels_df, max_examples=7) == 7
    assert train_classifier(docs_df, labels_df, max_example_bytes=205) == 20


def test_scores_are_constant_when_a_class_is_missing(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (3, None)])
    for labels, expected_score in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        classifier = train_classifier(
            docs_df, make_documents_df(spark, labels, LABELS_SCHEMA)
        )
        scores = [row.score for row in with_quality(docs_df, classifier).collect()]
        assert scores == pytest.approx([expected_score] * 3)
    assert drop_low_quality(docs_df.limit(0), classifier).collect() == []


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    scored = jobs.score_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    held_out_ids = {row.doc_id for row in scored if row.held_out}
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    make_documents_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(jobs.score_quality(spark, str(tmp_path)).collect()) == sorted(scored)


def test_scores_match_reference_implementation(spark):
    def mix64(value):
        value %= 2**64
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            value = (value ^ value >> shift) * factor % 2**64
        return value ^ value >> 31

    def hash_word(word):
        value = len(word) * GOLDEN_RATIO_64 % 2**64
        for start in range(0, len(word), 8):
            value = mix64(value ^ int.from_bytes(word[start : start + 8], "little"))
        return value if len(word) <= 32 else xxh64_intdigest(word)

    def hash_shape(word, previous_word):
        chars = word[:1] + word[-2:][:1] + word[-1:]
        for pattern, shape in (
            (rb"[a-z\x80-\xff]", b"a"),
            (b"[A-Z]", b"A"),
            (b"[0-9]", b"0"),
        ):
            chars = re.sub(pattern, shape, chars)
        return mix64(int.from_bytes(bytes([word == previous_word]) + chars, "big"))

    def hash_ngram(hashes):
        if len(hashes) == 1:
            return hashes[0]
        half = 1 << (len(hashes) - 1).bit_length() - 1
        return mix64(
            hash_ngram(hashes[:half]) * GOLDEN_RATIO_64 + hash_ngram(hashes[-half:])
        )

    def extract_features(text):
        words = (text or "").encode().split()
        feature_groups = (
            ([*map(hash_word, words)], 2),
            ([*map(hash_shape, words, [None, *words])], 6),
        )
        return {
            hash_ngram(hashes[start : start + n]) >> 44
            for hashes, max_n in feature_groups
            for n in range(1, max_n + 1)
            for start in range(len(hashes) - n + 1)
        }

    rng = random.Random(5)
    rows = [(i, (prose if i % 3 else junk)(rng, 12)) for i in range(30)]
    labels_df = make_documents_df(
        spark, [(i, int(i % 3 > 0)) for i, _ in rows], LABELS_SCHEMA
    )
    model = train_classifier(make_documents_df(spark, rows), labels_df)
    pos_counts = Counter(
        feature for i, text in rows if i % 3 for feature in extract_features(text)
    )
    neg_counts = Counter(
        feature for i, text in rows if not i % 3 for feature in extract_features(text)
    )

    def reference_score(text):
        ratios = {
            f: math.log((pos_counts[f] * 3 / 2 + 2) / (neg_counts[f] * 3 + 2))
            for f in extract_features(text)
        }
        total = sum(
            ratio * float(model.weights[feature]) for feature, ratio in ratios.items()
        )
        margin = total / (math.hypot(*ratios.values()) or 1)
        return 1 / (1 + math.exp(-model.slope * margin - model.shift))

    unseen_rows = [
        (100, f"{prose(rng, 9)} so so {junk(rng, 4)} {'x' * 40} 42"),
        *EDGE_CASE_DOCUMENTS,
    ]
    for row in with_quality(
        make_documents_df(spark, rows + unseen_rows), model
    ).collect():
        assert row.score == pytest.approx(reference_score(row.text), abs=1e-5)
