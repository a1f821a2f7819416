"""End-to-end tests from raw documents to token files, on a synthetic corpus with known defects."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from cohortloom.llm import jobs
from cohortloom.operators.ordering import storage_position
from cohortloom.sources.locations import materialise, get_shared_folder
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    collect_row_counts,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
CLEAN = range(100)
JUNK = range(100, 130)
COPIES = range(130, 150)
LEAKS = range(150, 155)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    question = prose(rng, 15)
    texts = {doc_id: prose(rng, 60) for doc_id in CLEAN}
    texts |= {doc_id: prose(rng, 60).upper().replace(" ", "### ") for doc_id in JUNK}
    texts |= {
        doc_id: texts[doc_id % 3].replace(" ", "\n", doc_id % 2) for doc_id in COPIES
    }
    texts |= {doc_id: f"{prose(rng, 60)} {question}" for doc_id in LEAKS}
    rows = [(doc_id, text, "abcc"[doc_id % 4]) for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(0, 130, 2)]
    tables = {
        "documents": make_documents_df(
            spark,
            rows + [(*row, None) for row in EDGE_CASE_DOCUMENTS],
            DOCUMENTS_SCHEMA,
        ),
        "labels": make_documents_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": make_documents_df(
            spark, [(1, question)], "item_id bigint, text string"
        ),
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.usefixtures("nothing_is_small")
def test_every_stage_produces_expected_output(spark, corpus_dir, tmp_path, caplog):
    tables = [jobs.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(materialise(stage(spark, tables[-1], corpus_dir)))
    raw, *filtered, mixed, tokens = tables
    assert all(table.dtypes == raw.dtypes for table in [*filtered, mixed])

    retained_ids = [
        {doc_id for (doc_id,) in collect_row_counts(table, "doc_id")} & set(range(200))
        for table in filtered
    ]
    assert retained_ids == [{*CLEAN, *COPIES, *LEAKS}, {*CLEAN, *LEAKS}, {*CLEAN}]

    ordered_rows = mixed.orderBy(storage_position(mixed)).collect()
    source_counts = Counter(row.source for row in ordered_rows)
    assert [source_counts[source] for source in "abc"] == pytest.approx(
        [62.5, 25, 12.5], abs=1
    )
    token_index = sorted(tokens.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in token_index] == [row.doc_id for row in ordered_rows]

    scratch = get_shared_folder(spark) / "scratch"
    n_folders = len(scratch.names())
    with caplog.at_level("INFO", "cohortloom.llm.pipeline"):
        pipeline_output = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert Counter(pipeline_output.collect()) == Counter(token_index) and list(
        tmp_path.glob("*.tokens")
    )
    assert len(scratch.names()) == n_folders + 1
    stage_counts = zip(corpus_pipeline.STAGES, (table.count() for table in tables[1:]))
    assert caplog.messages == [
        f"{name} leaves {n_rows} rows" for (name, _), n_rows in stage_counts
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert (
        stage(
            spark, make_documents_df(spark, [], DOCUMENTS_SCHEMA), corpus_dir
        ).collect()
        == []
    )


@pytest.fixture(scope="module")
def bare_dir(spark, tmp_path_factory):
    """Create a corpus directory with empty labels and benchmark tables."""
    folder = tmp_path_factory.mktemp("bare")
    schemas = {
        "labels": "doc_id bigint, quality int",
        "benchmark": "item_id bigint, text string",
    }
    for name, schema in schemas.items():
        make_documents_df(spark, [], schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    make_documents_df(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        str(folder / "documents.parquet")
    )
    return str(folder)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_very_long_text_and_empty_reference_tables(
    spark, bare_dir, name, stage
):
    rng = random.Random(1)
    rows = [(1, prose(rng, 200_000), "a"), (2, prose(rng, 9), "a")]
    result = stage(
        spark, materialise(make_documents_df(spark, rows, DOCUMENTS_SCHEMA)), bare_dir
    )
    if "text" in result.columns:
        assert collect_row_counts(result, "doc_id", "text", "source") == Counter(rows)
    else:
        n_tokens = dict(result.select("doc_id", "n_tokens").collect())
        assert n_tokens[1] > 200_000 and n_tokens[2] > 9
