"""Tests that bucketed stages match unbucketed results and join without a shuffle."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortloom.operators.flags import collapse_flags
from cohortloom.operators.joins import DuplicateKeyError, join_copartitioned
from cohortloom.plans.build import BUCKETED_STAGES, CohortBuild, build_cohort
from cohortloom.sources.buckets import BucketSpec
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

N_BUCKETS = 3
UNBUCKETED_FINAL_STAGES = ["import_vital_signs", "import_outcomes"]


def get_query_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "simple")


def reset_catalog(spark):
    """Drop the cohortloom catalog tables to simulate a new session."""
    for table in spark.sql("SHOW TABLES LIKE 'cohortloom_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    return TableStore.open(
        spark, awkward_dir, tmp_path_factory.mktemp("bucketed") / "it's here"
    )


@pytest.fixture(scope="module")
def written_plans(spark, awkward_dir, store):
    """Resume an unbucketed build with bucketing and return each bucketed write's query plan."""
    CohortBuild(Delivery(spark, awkward_dir), store).run(UNBUCKETED_FINAL_STAGES)
    plans, original_save = {}, BucketSpec.save

    def spy(bucket_spec, df, path):
        plans[Path(path).parent.name] = get_query_plan(bucket_spec.dealt(df))
        original_save(bucket_spec, df, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(BucketSpec, "save", spy)
        build_cohort(spark, awkward_dir, store.folder.path, n_buckets=N_BUCKETS)
    return plans


def test_assembly_and_downstream_stages_have_no_shuffle_or_sort(written_plans):
    assert written_plans.keys() == BUCKETED_STAGES
    assert written_plans["assemble_subjects"].count("SortMergeJoin") == 10
    for stage in ("assemble_subjects", "preprocess_subjects", "drop_sparse_columns"):
        assert not re.search(r"Exchange|Sort \[", written_plans[stage])


@pytest.mark.usefixtures("written_plans")
def test_new_session_reads_expected_rows(spark, store, awkward_expected):
    reset_catalog(spark)
    stages = (
        "import_outcomes",
        "comorbidity_table",
        "assemble_subjects",
        "drop_sparse_columns",
    )
    for stage in stages:
        columns = awkward_expected.table(stage).columns
        stored_df = store.read(stage)
        awkward_expected.check(stage, collapse_flags(stored_df).select(*columns))
        assert len(stored_df.inputFiles()) == N_BUCKETS


@pytest.mark.usefixtures("written_plans")
def test_completed_stages_are_copied_to_buckets_and_long_tables_stay_unbucketed(store):
    for stage in UNBUCKETED_FINAL_STAGES:
        version = store.current(stage)
        assert version.notes["run_no"] == 1 and version.buckets == BucketSpec(
            "usubjid", N_BUCKETS
        )
    assert store.current("harmonise_treatments").buckets is None


@pytest.mark.usefixtures("written_plans", "nothing_is_small")
def test_sql_join_on_stored_stages_avoids_shuffle(spark, store, awkward_expected):
    reset_catalog(spark)
    views = store.create_views()
    query = """SELECT usubjid, vs_hr, outcome
               FROM import_vital_signs JOIN import_outcomes USING (usubjid)"""
    joined_df = spark.sql(query)
    assert all(map(spark.catalog.dropTempView, views)) and len(views) == 17
    assert "SortMergeJoin" in get_query_plan(
        joined_df
    ) and "Exchange" not in get_query_plan(joined_df)
    expected = awkward_expected.query(query, *UNBUCKETED_FINAL_STAGES)
    assert sorted(joined_df.collect()) == sorted(expected.fetchall())


def test_join_reports_duplicate_key_and_accepts_empty_table(spark, tmp_path):
    store = TableStore.open(spark, "unused", tmp_path)
    bucket_spec = BucketSpec("id", 2)
    base_df = store.write_bucketed("base", spark.range(3), bucket_spec)
    empty_df = store.write_bucketed(
        "empty", spark.range(0).withColumn("x", F.lit(1)), bucket_spec
    )
    duplicate_df = store.write_bucketed(
        "twice", spark.range(2).select(F.lit(7).alias("id")), bucket_spec
    )
    joined_df = join_copartitioned({"base": base_df, "empty": empty_df}, "id")
    assert sorted(joined_df.collect()) == [(0, None), (1, None), (2, None)]
    with pytest.raises(DuplicateKeyError, match="twice holds id '7' 2 times"):
        join_copartitioned({"base": base_df, "twice": duplicate_df}, "id")
