"""Tests for running operators from the CLI and recovering from task failures."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext

from cohortloom.llm import batches, jobs, token_files, warc
from cohortloom.llm.__main__ import main
from tests.llm.made_up import make_documents_df, prose


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, prose(rng, i % 5 * 10)) for i in range(60)]
    docs_df = make_documents_df(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "'http://example.org/' AS url", "text AS html"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    return str(tmp_path)


def test_cli_writes_archives_and_job_output(spark, corpus_dir, tmp_path):
    archive_dir = str(tmp_path / "archives")
    output_dir = str(tmp_path / "listing")
    main(["archive_pages", corpus_dir, "--folder", archive_dir, "--output", output_dir])
    assert spark.read.parquet(output_dir).count() == 60
    assert (
        warc.read_archives(spark, archive_dir).where("record_type = 'revisit'").count()
        == 11
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "job, module", [(jobs.archive_pages, warc), (jobs.encode_tokens, token_files)]
)
def test_writes_are_idempotent_under_task_retries(
    spark, corpus_dir, monkeypatch, job, module
):
    """Fail every first attempt: mid-write in even partitions, after publishing in odd ones."""

    def map_batches_with_failures(df, func, schema):
        def inject_failure(items, parity):
            yield from items
            context = TaskContext.get()
            if context.attemptNumber() == 0 and context.partitionId() % 2 == parity:
                raise InterruptedError("the executor is gone")

        return batches.map_batches(
            df,
            lambda batch_iter: inject_failure(func(inject_failure(batch_iter, 0)), 1),
            schema,
        )

    expected = sorted(job(spark, corpus_dir).collect())
    monkeypatch.setattr(module, "map_batches", map_batches_with_failures)
    assert sorted(job(spark, corpus_dir).collect()) == expected and len(expected) == 60
