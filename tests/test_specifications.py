"""Tests that every job with an SQL specification returns exactly the same rows as its query."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortloom.jobs import JOBS
from cohortloom.specifications import Specifications
from tests.expected import DuckDbOracle
from tests.made_up import force_large_data_paths, write_delivery

JOBS_WITH_SPECS = [name for name in JOBS if name in Specifications()]
EMPTY_INPUT_SENSITIVE_JOBS = [
    "drop_sparse_columns",
    "flag_missingness",
    "frequency_gate_report",
    "symptom_combinations",
    "symptom_pairs",
    "settle_terms",
    "synonym_groups",
]


def run_selected_jobs(request, data_dir):
    """Run jobs for the class's selected tests, four at a time as small inputs leave cores idle."""
    spark = request.getfixturevalue("spark")
    store_root = request.getfixturevalue("tmp_path_factory").mktemp("stores")

    def run(name):
        has_store = "store_dir" in inspect.signature(JOBS[name]).parameters
        result = JOBS[name](
            spark, data_dir, *([store_root / name] if has_store else [])
        )
        return spark.createDataFrame(result.toArrow(), result.schema)

    job_names = [
        item.callspec.id for item in request.session.items if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in job_names}


@pytest.fixture(scope="class")
def on_sample(request, sample_dir):
    return run_selected_jobs(request, sample_dir)


@pytest.fixture(scope="class")
def on_awkward(request, awkward_dir):
    with pytest.MonkeyPatch.context() as monkeypatch:
        force_large_data_paths(monkeypatch)
        return run_selected_jobs(request, awkward_dir)


@pytest.fixture(scope="class")
def empty_dir(tmp_path_factory):
    return write_delivery(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def on_empty(request, empty_dir):
    return run_selected_jobs(request, empty_dir)


class TestSampleCohort:
    @pytest.mark.parametrize("name", JOBS_WITH_SPECS)
    def test_job_matches_spec(self, name, on_sample, sample_expected):
        sample_expected.check(name, on_sample[name].result())


class TestAwkwardRowsWithSaltedJoins:
    @pytest.mark.parametrize("name", JOBS_WITH_SPECS)
    def test_job_matches_spec(self, name, on_awkward, awkward_expected):
        assert awkward_expected.table(
            name
        ).fetchall(), "the made-up rows do not exercise this job"
        awkward_expected.check(name, on_awkward[name].result())


class TestEmptyDelivery:
    @pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
    def test_job_matches_spec(self, name, on_empty, empty_dir):
        DuckDbOracle(empty_dir).check(name, on_empty[name].result())
