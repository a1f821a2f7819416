"""Tests for the staged build's stored outputs and resume behaviour."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext

from cohortloom.operators.flags import Flags, get_flag_names, collapse_flags
from cohortloom.operators.joins import DuplicateKeyError
from cohortloom.plans.analysis_table import dropped_columns
from cohortloom.plans.build import CohortBuild, build_cohort
from cohortloom.preparation.sparse import drop_sparse_flags
from cohortloom.reports.findings import compute_prevalence_by_age
from cohortloom.settings import DEFAULT_SETTINGS
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.store import TableStore
from tests.made_up import write_delivery, write_table

FIRST_RUN = ["import_demographics", "import_vital_signs", "harmonise_symptom_history"]


def get_file_mtimes(store, stages):
    stage_dirs = (Path(store.folder.path) / stage for stage in stages)
    return {
        file: file.stat().st_mtime_ns
        for stage_dir in stage_dirs
        for file in stage_dir.rglob("*")
    }


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    return TableStore.open(spark, awkward_dir, tmp_path_factory.mktemp("build"))


@pytest.fixture(scope="module")
def files_at_stop(spark, awkward_dir, store):
    """Complete three stages, partially write a fourth, and return the completed files' mtimes."""
    CohortBuild(Delivery(spark, awkward_dir), store).run(FIRST_RUN)
    spark.range(5).write.parquet(
        (store.folder / "comorbidity_table" / "00000001-stopped").path
    )
    return get_file_mtimes(store, FIRST_RUN)


@pytest.fixture(scope="module")
def report(spark, awkward_dir, store, files_at_stop):
    """Run the interrupted build to completion and return its report rows by stage."""
    return {
        row.stage: row
        for row in build_cohort(spark, awkward_dir, store.folder.path).collect()
    }


def test_restart_builds_only_incomplete_stages(report, store, files_at_stop):
    assert len(report) == 17
    for stage, row in report.items():
        assert row.built_in_run == (1 if stage in FIRST_RUN else 2)
    assert get_file_mtimes(store, FIRST_RUN) == files_at_stop


def test_flags_are_stored_as_boolean_columns(report, store, awkward_expected):
    profile = awkward_expected.query(
        "FROM flag_missingness ORDER BY variable", "flag_missingness"
    )
    dropped = {variable: is_dropped for variable, *_, is_dropped in profile.fetchall()}
    assembled_df = store.read("assemble_subjects")
    assert get_flag_names(assembled_df) == list(dropped)
    assert {dict(assembled_df.dtypes)[name] for name in dropped} == {"boolean"}
    assert any(dropped.values())
    assert dropped_columns(store) == [name for name in dropped if dropped[name]]
    retained_columns = [
        name
        for name in store.read("preprocess_subjects").columns
        if not dropped.get(name)
    ]
    assert store.read("drop_sparse_columns").columns == retained_columns


def test_analysis_table_has_no_remaining_sparse_flags(report, store):
    assert drop_sparse_flags(store.read("drop_sparse_columns"))[1] == []


def test_reports_run_on_the_stored_analysis_table(report, store, awkward_expected):
    stored_df = store.read("drop_sparse_columns")
    prevalence_df = compute_prevalence_by_age(stored_df, Flags.of_table(stored_df))
    awkward_expected.check("flag_prevalence_by_age", prevalence_df)


def test_task_retries_do_not_affect_output(
    spark, awkward_dir, awkward_expected, tmp_path
):
    failures_dir = tmp_path / "deaths"
    failures_dir.mkdir()

    def fail_on_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0:
            (failures_dir / str(context.taskAttemptId())).touch()
            raise InterruptedError("the executor is gone")

    flaky_delivery = Delivery(spark, awkward_dir).restrict(
        lambda df: df.mapInArrow(fail_on_first_attempt, df.schema)
    )
    build = CohortBuild(
        flaky_delivery, TableStore.open(spark, awkward_dir, tmp_path / "store")
    )
    awkward_expected.check(
        "assemble_subjects", collapse_flags(build.table("assemble_subjects"))
    )
    awkward_expected.check("harmonise_treatments", build.table("harmonise_treatments"))
    assert len(list(failures_dir.iterdir())) >= len(DOMAINS)


def test_changed_inputs_or_settings_trigger_rebuild(spark, tmp_path):
    def build_and_get_run_no(settings):
        store = TableStore.open(spark, tmp_path, tmp_path / "store")
        CohortBuild(Delivery(spark, tmp_path), store, settings).table(
            "import_pregnancy"
        )
        return store.current("import_pregnancy").notes["run_no"]

    write_delivery(tmp_path)
    assert [
        build_and_get_run_no(DEFAULT_SETTINGS),
        build_and_get_run_no(DEFAULT_SETTINGS),
    ] == [1, 1]
    write_table(tmp_path / "reproductive.parquet", "reproductive", [{"usubjid": "S1"}])
    assert [
        build_and_get_run_no(DEFAULT_SETTINGS),
        build_and_get_run_no(replace(DEFAULT_SETTINGS, embargo_days=7)),
    ] == [2, 3]


def test_duplicate_subject_key_fails_assembly(spark, tmp_path):
    data_dir = write_delivery(
        tmp_path, dispositions=[{"usubjid": "S1", "dsterm": "Died"}]
    )
    delivery = Delivery(spark, data_dir)
    store = TableStore.open(spark, data_dir, tmp_path / "store")
    outcomes_df = CohortBuild(delivery, store).table("import_outcomes")
    metadata = store.current("import_outcomes").notes
    store.publish(
        "import_outcomes", outcomes_df.union(outcomes_df).write.parquet, **metadata
    )
    with pytest.raises(DuplicateKeyError, match="import_outcomes holds usubjid 'S1'"):
        CohortBuild(delivery, store).table("assemble_subjects")
    assert store.latest("assemble_subjects") is None
