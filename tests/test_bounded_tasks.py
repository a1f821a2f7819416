"""Jobs that sort or hash long tables cap the input split size, regardless of session config."""

from __future__ import annotations

import pytest

from cohortloom import session
from cohortloom.jobs import JOBS
from cohortloom.plans.build import build_cohort
from cohortloom.sources.delivery import Delivery

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

BOUNDED_JOBS = [
    JOBS["merge_new_pull"],
    JOBS["assemble_bucketed_subjects"],
    build_cohort,
    JOBS["release_cohort"],
    JOBS["assemble_subjects"],
    JOBS["preprocess_subjects"],
    JOBS["drop_sparse_columns"],
    JOBS["flag_follow_up"],
    JOBS["harmonise_symptom_history"],
    JOBS["comorbidity_table"],
    JOBS["symptom_table"],
]


class DeliveryOpened(Exception):
    """Raised to abort a job when it opens its delivery, carrying the active Spark config values."""


@pytest.mark.parametrize("job", BOUNDED_JOBS)
def test_job_applies_task_limits_and_restores_config(spark, tmp_path, monkeypatch, job):
    def abort_job(*_):
        raise DeliveryOpened(
            spark.conf.get(MAX_PARTITION_BYTES_KEY), spark.conf.get(MAX_WRITERS_KEY)
        )

    monkeypatch.setattr(Delivery, "__init__", abort_job)
    with session.configured(spark, {MAX_PARTITION_BYTES_KEY: "1g"}):
        with pytest.raises(DeliveryOpened) as exc_info:
            job(spark, str(tmp_path))
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(MAX_WRITERS_KEY, None),
        ) == ("1g", None)
    assert exc_info.value.args == (
        str(session.SPLIT_BYTES),
        str(session.OPEN_PARTITIONS),
    )


def test_bounded_tasks_preserves_smaller_split_size(spark):
    with session.configured(
        spark, {MAX_PARTITION_BYTES_KEY: "1m", MAX_WRITERS_KEY: "0"}
    ), session.bounded_tasks(spark):
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(MAX_WRITERS_KEY),
        ) == ("1m", "0")
