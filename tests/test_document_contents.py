"""Tests for summarising the contents of subject documents."""

from __future__ import annotations


def test_records_are_counted_without_being_copied(run_job, capsys):
    summary_df = run_job("subject_documents", reproductive=[{"usubjid": "S1"}] * 3)
    summary_df.explain()
    assert "ArrayType(VariantType" not in capsys.readouterr().out
    assert summary_df.select(
        "n_documents", "n_reproductive", "n_encounters"
    ).collect() == [(1, 3, 0)]
