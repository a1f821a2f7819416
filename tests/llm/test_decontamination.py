"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cohortloom.llm import jobs
from cohortloom.llm.decontamination import (
    drop_contaminated,
    remove_contaminated_spans,
    with_contamination,
)
from tests.expected import assert_matches
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    collect_row_counts,
    run_specification,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def normalise_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, normalise_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = normalise_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hits), tuple(sorted(hits)), tuple(
            sorted(matched_ids)
        ), bool(hits)


@pytest.mark.parametrize("broadcast_hashes", [1_000, 10], ids=["whole", "in parts"])
def test_matches_brute_force_for_long_short_and_edge_case_items(
    spark, request, broadcast_hashes
):
    if broadcast_hashes == 10:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    question = prose(rng, 30)
    words = question.split()
    items = [
        (1, question),
        (10, " ".join(words[:12])),
        (2, "Two Words"),
        (2, "É k"),
        (3, None),
    ]
    items += [(4, "?!"), (None, "nameless item here"), (5, "la " * 15), (5, "la " * 15)]
    rows = [
        (offset, f"{prose(rng, offset)} {question}")
        for offset in (0, 240, 247, 255, 256, 100_000)
    ]
    rows += [
        (20, ", ".join(words[2:12]).title()),
        (21, " ".join(words[2:11])),
        (22, "la-" * 600),
    ]
    rows += [
        (23, "TWO_words"),
        (24, "two wordsmiths"),
        (25, "é k"),
        (26, "É K"),
        (27, "É K"),
    ]
    rows += [
        (28, "a nameless item here"),
        (28, "a nameless item here"),
        (29, "nameless item"),
    ]
    rows += EDGE_CASE_DOCUMENTS
    result_df = with_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        broadcast_hashes=broadcast_hashes,
    )
    columns = ("doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated")
    assert collect_row_counts(result_df, *columns) == Counter(brute_force(rows, items))


def test_matches_brute_force_for_variable_length_items_with_shared_prefixes(spark):
    rng = random.Random(2)

    def generate_text(n_words):
        return " ".join(rng.choices("abc", k=n_words))

    items = [(i, generate_text(i % 12 + 1)) for i in range(30)]
    rows = [(i, generate_text(i % 14)) for i in range(60)] + [
        (60, generate_text(3_000)),
        (61, "d " * 20),
    ]
    result_df = with_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    columns = ("doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated")
    assert collect_row_counts(result_df, *columns) == Counter(brute_force(rows, items))


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "« Keep this: THE secret, answer! And this."),
        (2, "--the secret answer"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (3, None), (4, "the secret"), (4, "the secret")]
    )
    benchmark_df = make_documents_df(spark, [(1, "is the secret answer")], ITEMS_SCHEMA)
    trimmed_df = remove_contaminated_spans(docs_df, benchmark_df, window=3)
    assert sorted(collect_row_counts(trimmed_df, "doc_id", "text")) == [
        (1, "« Keep this: And this."),
        (2, "--"),
        (3, None),
        (4, "the secret"),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df, window=3)
    assert clean_df.columns == docs_df.columns and collect_row_counts(
        clean_df, "doc_id"
    ) == {(3,): 1, (4,): 2}


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_documents_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert collect_row_counts(
        with_contamination(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == {(2, 0): 1}
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_job_matches_sql_specification_without_python_udfs(spark, sample_dir, capsys):
    result_df = jobs.find_contamination(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert_matches(result_df, run_specification("find_contamination", sample_dir))
