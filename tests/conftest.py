"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cohortloom.jobs import JOBS
from cohortloom.session import create_session
from tests.expected import DuckDbOracle
from tests.made_up import make_edge_case_tables, force_large_data_paths, write_delivery


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries failed tasks, as a cluster would."""
    session = create_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample delivery of about 2,000 subjects."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.01", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_expected(sample_dir) -> DuckDbOracle:
    return DuckDbOracle(sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case delivery with many nulls, duplicates, ties and adversarial strings."""
    return write_delivery(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def awkward_expected(awkward_dir) -> DuckDbOracle:
    return DuckDbOracle(awkward_dir)


@pytest.fixture
def run_job(spark, tmp_path_factory):
    """Return a helper that runs a named job on a delivery where only the given tables have rows."""

    def run(name, settings=None, **tables):
        data_dir = write_delivery(tmp_path_factory.mktemp(name), **tables)
        return JOBS[name](
            spark, data_dir, **({"settings": settings} if settings else {})
        )

    return run


@pytest.fixture
def as_if_huge(monkeypatch):
    force_large_data_paths(monkeypatch)


@pytest.fixture
def nothing_is_small(spark):
    """Disable the automatic broadcast joins and partition coalescing that small test data triggers."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)
