"""Tests for space-efficient loading and profiling of extracts."""

from __future__ import annotations

from datetime import datetime, timedelta

from cohortloom.quality.profile import profile_extracts
from cohortloom.sources import extracts
from cohortloom.sources.delivery import Delivery
from tests.expected import assert_same_rows
from tests.made_up import write_delivery


def test_compressed_and_uncompressed_extracts_load_same_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(extracts, "ROWS_PER_COMPRESSED_FILE", 500)
    source_df = Delivery(spark, awkward_dir)["symptom_history"]
    folders = [str(tmp_path / name) for name in ("packed", "plain")]
    for folder, compress in zip(folders, (True, False)):
        extracts.write_extract(source_df, folder, compress=compress)
    assert (
        len(list((tmp_path / "packed").glob("*.csv.gz"))) >= source_df.count() / 500 > 1
    )
    gzip_df, plain_df = (
        extracts.read_extract(spark, "symptom_history", path) for path in folders
    )
    assert_same_rows(gzip_df.collect(), plain_df.collect())


def test_counts_adjacent_integers_and_timestamps_as_distinct(spark, tmp_path):
    rec_ids = [*range(-70, 70), -(2**63), 2**63 - 1]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=500_000 * i)
        for i in range(-71, 71)
    ]
    rows = [
        {"usubjid": "S1", "rec_id": rec_id, "entered_at": ts}
        for rec_id, ts in zip(rec_ids, timestamps)
    ]
    actual = profile_extracts(
        spark, write_delivery(tmp_path, reproductive=rows * 2)
    ).collect()
    profile = {row[:2]: row[2:] for row in actual}
    for column in ("rec_id", "entered_at"):
        assert profile["reproductive", column] == (284, 0, 0, 142, 0)
