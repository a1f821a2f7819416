"""Tests for Spark session configuration and concurrent job execution."""

from __future__ import annotations

from threading import Barrier

import pytest

from cohortloom.session import once, create_session, run_concurrently


def test_create_session_preserves_cluster_config(spark):
    key = "spark.sql.files.maxPartitionBytes"
    assert spark.conf.get(key) == "64m"
    spark.conf.set(key, "1g")
    try:
        assert create_session().conf.get(key) == "1g"
    finally:
        spark.conf.set(key, "64m")


def test_jobs_run_concurrently_with_isolated_local_properties(spark):
    both_started = Barrier(2, timeout=30)

    def job(name):
        spark.sparkContext.setLocalProperty("job.name", name)
        both_started.wait()
        return spark.sparkContext.getLocalProperty("job.name")

    assert run_concurrently(spark, [lambda: job("a"), lambda: job("b")]) == ["a", "b"]


def test_shared_job_runs_once_even_on_failure(spark):
    attempts = []

    def failing_job():
        attempts.append("tried")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(spark, [once(failing_job)] * 5)
    assert attempts == ["tried"]
