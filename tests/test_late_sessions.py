"""Tests that session repair cost scales with late aggregates, not their underlying records."""

from __future__ import annotations

from datetime import datetime, timedelta

from cohortloom.sources.delivery import Delivery
from cohortloom.streaming.sessions import EntrySessions
from tests.test_streaming import run_batch
from tests.worked import records


def test_late_form_triggers_single_lookup(spark, tmp_path, monkeypatch):
    lookup_counts = []
    original_next_to = EntrySessions._next_to

    def spy(job, late_df, batch_id):
        lookup_counts.append(late_df.count())
        return original_next_to(job, late_df, batch_id)

    def process_batch(*entries):
        rows = records("rec_id entered_at", *entries, usubjid="STARVEL-001-A")
        return run_batch(job, "symptom_history", rows)

    monkeypatch.setattr(EntrySessions, "_next_to", spy)
    job = EntrySessions(
        Delivery(spark, tmp_path / "inbox"), tmp_path / "job", state_partitions=2
    )
    start = datetime(2021, 1, 1, 9)
    process_batch((1, start), (2, start + timedelta(days=30)))
    n_keys = process_batch(
        *(
            (rec_id, start + timedelta(minutes=30, seconds=rec_id - 3))
            for rec_id in range(3, 503)
        )
    )

    assert lookup_counts == [1] and n_keys == 1
    assert sorted(job.result().collect()) == [
        ("STARVEL-001", "2021-01-01 09:00:00", "2021-01-01 09:38:19", 501, 1),
        ("STARVEL-001", "2021-01-31 09:00:00", "2021-01-31 09:00:00", 1, 1),
    ]
