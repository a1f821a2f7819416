"""Tests for the quarantine tables and data quality reports produced for sites."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortloom.quality.profile import profile_extracts
from cohortloom.quality.validation import validate_extracts
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.store import TableStore
from tests.expected import assert_same_rows
from tests.made_up import write_delivery


@pytest.mark.parametrize("huge", [False, True])
def test_quarantines_each_invalid_record_once_with_all_columns(
    spark, awkward_dir, awkward_expected, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    original_fingerprint = Delivery(spark, awkward_dir).fingerprint()
    findings = validate_extracts(spark, awkward_dir, tmp_path).collect()
    store = TableStore.open(spark, awkward_dir, tmp_path)

    problems = defaultdict(set)
    for finding in findings:
        problems[finding.table_name, finding.rec_id].add(finding.problem)
    for table in DOMAINS:
        quarantined = store.read(f"quarantine/{table}").collect()
        records = awkward_expected.query(f"SELECT DISTINCT * FROM {table}").fetchall()
        invalid_records = [
            record for record in records if (table, record[0]) in problems
        ]
        assert_same_rows([row[:-1] for row in quarantined], invalid_records)
        assert all(
            set(row.problems) == problems[table, row.rec_id] for row in quarantined
        )

    counts = Counter((finding.table_name, finding.problem) for finding in findings)
    assert {
        row[:2]: row.n_records for row in store.read("problem_counts").collect()
    } == counts
    assert Delivery(spark, awkward_dir).fingerprint() == original_fingerprint


def test_profile_distinguishes_blank_from_null_and_counts_nan_once(spark, tmp_path):
    values = [("é😷", float("nan")), ("é😷", float("nan")), ("", 1.0), (None, None)]
    rows = [{"usubjid": "S1", "ethnic": ethnic, "age": age} for ethnic, age in values]
    profile_rows = profile_extracts(
        spark, write_delivery(tmp_path, demographics=rows)
    ).collect()
    profile = {row[:2]: row[2:] for row in profile_rows}
    assert len(profile) == sum(map(len, DOMAINS.values()))
    assert profile["demographics", "ethnic"] == (4, 1, 1, 2, 4)
    assert profile["demographics", "age"] == (4, 1, 0, 2, 0)
    assert profile["demographics", "entered_at"] == (4, 0, 0, 1, 0)
    assert profile["encounters", "hody"] == (0, 0, 0, 0, 0)
