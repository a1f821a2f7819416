"""Tests for prefiltering invalid records before any shuffle."""

from __future__ import annotations

import pytest

from cohortloom.operators import sieve
from cohortloom.quality import validation
from cohortloom.sources.literal import literal_table
from tests.expected import assert_same_rows


@pytest.mark.parametrize("n_words", [1, sieve.SIEVE_WORDS])
def test_bitmap_filter_flags_every_duplicate_key(spark, monkeypatch, n_words):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", n_words)
    dup_counts = {
        -(2**63): 2,
        -1: 2,
        63: 2,
        64: 3,
        130: 4,
        200: 2,
        201: 65,
        2**63 - 1: 3,
        None: 2,
    }
    counts = dict.fromkeys(range(-99, 300), 1) | dup_counts
    df = literal_table(
        spark, [(key,) for key, n in counts.items() for _ in range(n)], "no bigint"
    )
    bitmap = sieve.BitmapFilter.of_repeated(
        df.repartition(3), sieve.integer_bit_position("no")
    )
    flagged = dict(
        bitmap.marked(df, "caught").where("caught").groupBy("no").count().collect()
    )
    assert dup_counts.items() <= flagged.items() <= counts.items()


def test_valid_records_are_filtered_out_before_quarantine_join(run_job, monkeypatch):
    join_input_counts = {}
    original_quarantined = validation.quarantined

    def spy(df, table, findings):
        join_input_counts[table] = df.count()
        return original_quarantined(df, table, findings)

    monkeypatch.setattr(validation, "quarantined", spy)
    rows = [
        {"rec_id": rec_id, "usubjid": "S1", "rpstresc": "Y"}
        for rec_id in (*range(1000), 7)
    ]
    rows[20]["rpstresc"], rows[30]["usubjid"] = "maybe", "S2"
    findings_df = run_job(
        "validate_extracts", demographics=[{"usubjid": "S1"}], reproductive=rows
    )
    expected = [(7, "sent_twice"), (20, "bad_answer"), (30, "unknown_subject")]
    assert_same_rows(findings_df.select("rec_id", "problem").collect(), expected)
    assert join_input_counts["reproductive"] == 4
