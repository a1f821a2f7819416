"""Tests that records are ingested exactly once and unchanged, without a state update per record."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from cohortloom.session import configured
from cohortloom.sources.delivery import Delivery
from cohortloom.streaming.intake import RecordIntake
from tests.test_streaming import run_batch
from tests.worked import records


@pytest.fixture
def job(spark, tmp_path):
    return RecordIntake(
        Delivery(spark, tmp_path / "inbox"), tmp_path / "job", state_partitions=2
    )


def test_consecutive_record_ids_share_state_key(job):
    rows = records("rec_id", *zip(range(3_000)), usubjid="S1")
    assert run_batch(job, "symptom_history", rows) == 1
    assert run_batch(job, "symptom_history", rows[::7]) == 0
    assert job.landed.read().count() == 3_000


def test_ingests_edge_case_ids_and_values_exactly_once_and_unchanged(spark, job):
    rng = random.Random(0)
    rec_ids = [None, -(2**63), 2**63 - 1, 2**53, 2**53 + 1, *range(-40, 40)]
    rec_ids += [rng.randrange(-(2**63), 2**63) for _ in range(40)]
    # Synthetic values chosen to stress serialization.
    texts = [None, "", "null", ' "a",\\\n\0', "fièvre 咳 🤒"]
    days = [None, float("nan"), float("-inf"), -0.0, 0.1 + 0.2, 5e-324]
    timestamps = [
        None,
        datetime(1600, 1, 1),
        datetime(2021, 3, 28, 2, 10, 0, 1),
        datetime.max,
    ]
    rows = records(
        "rec_id saterm sady entered_at",
        *((rec_id, *map(rng.choice, (texts, days, timestamps))) for rec_id in rec_ids),
        usubjid="S1",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        run_batch(job, "symptom_history", rows[::2] * 2)
        run_batch(job, "symptom_history", rng.sample(rows * 2, 2 * len(rows)))

    expected = set(map(repr, job.inbox["symptom_history"].collect()))
    assert sorted(map(repr, job.landed.read().collect())) == sorted(expected)
    assert len(expected) == len(rec_ids)
