"""Tests for the query plan properties that let jobs scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cohortloom.domains.symptoms import load_harmonised_answers
from cohortloom.domains.treatments import load_harmonised_treatments
from cohortloom.operators.flags import FlagPivot, get_flag_names
from cohortloom.operators.joins import Lookup
from cohortloom.plans.analysis_table import drop_sparse_columns
from cohortloom.plans.build import assemble_subjects
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS
from cohortloom.sources.locations import get_shared_folder
from cohortloom.sources.store import TableStore
from cohortloom.vocabulary.loading import load_vocabularies
from cohortloom.vocabulary.terms import SYMPTOM_TERMS
from cohortloom.vocabulary.unknown_terms import find_unknown_terms

pytestmark = pytest.mark.usefixtures("nothing_is_small")


@pytest.fixture
def cohort(spark, awkward_dir):
    return Cohort.open(spark, awkward_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]


@pytest.mark.parametrize(
    "part", ["infection", "pregnancy", "vitals", "labs", "outcomes", "icu"]
)
def test_domain_uses_partial_aggregation_and_single_shuffle(cohort, plan_of, part):
    plan = plan_of(getattr(cohort, part)())
    assert extract_shuffle_keys(plan) == [["usubjid"]]
    assert "partial_" in plan and "Window" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(cohort, plan_of):
    scan = plan_of(cohort.vitals()).partition("PushedFilters")[2]
    assert "In(vscat" in scan and "vsstresu" not in scan


def test_assembly_adds_no_shuffle(cohort, plan_of):
    plan = plan_of(
        cohort.assembled(cohort.infection, cohort.vitals, cohort.labs, cohort.outcomes)
    )
    assert extract_shuffle_keys(plan).count(["usubjid"]) == 5


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every table written during the test."""
    plans, write = {}, TableStore.write

    def spy(store, table, df, *args, **kwargs):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans[table] = explain(df._jdf.queryExecution(), "formatted")
        return write(store, table, df, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", spy)
    return plans


def test_stored_stages_are_validated_and_joined_in_one_shuffle(
    spark, awkward_dir, written_plans
):
    scratch = get_shared_folder(spark) / "scratch"
    initial_entries = scratch.names()
    assemble_subjects(spark, awkward_dir)
    plan = written_plans["assemble_subjects"]
    (shuffle_input,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "usubjid",
        *(f"_part{i}" for i in range(11)),
    ]
    assert len(re.findall(r"\) Sort\n", plan)) == 1 and "raise_error" in plan
    assert len(re.findall(r"_flags\d+, transform\(array\(", plan)) == 5
    assert not re.search(
        r"(struct\(|, )(comorbid|symptoms|treat|icu_treat)_\w*, ", plan
    )
    assert scratch.names() == initial_entries


def test_only_retained_flags_are_pivoted_and_joined(
    spark, awkward_dir, tmp_path, monkeypatch
):
    pivots, join = [], FlagPivot.joined_to
    monkeypatch.setattr(
        FlagPivot, "joined_to", lambda *args: pivots.append(args[0]) or join(*args)
    )
    drop_sparse_columns(spark, awkward_dir, tmp_path)
    stored = TableStore.open(spark, awkward_dir, tmp_path).current(
        "drop_sparse_columns"
    )
    assert [pivot.names for pivot in pivots] == [get_flag_names(stored.rows())]
    assert stored.notes["dropped_columns"]


def test_recoding_shuffles_term_counts_but_not_rows(cohort, plan_of):
    treatments_plan = plan_of(
        load_harmonised_treatments(cohort.delivery, DEFAULT_SETTINGS)
    )
    assert extract_shuffle_keys(treatments_plan) == [["_start_term", "incat"]]
    symptoms_plan = plan_of(load_harmonised_answers(cohort.delivery, DEFAULT_SETTINGS))
    assert extract_shuffle_keys(symptoms_plan) == [
        ["usubjid", "saterm"],
        ["_start_term", "sacat"],
    ]
    assert "Python" not in treatments_plan + symptoms_plan


def test_unknown_terms_regex_runs_after_aggregation(cohort, plan_of):
    occurrences = SYMPTOM_TERMS.occurrences(cohort.delivery["symptom_history"])
    vocabulary = load_vocabularies(cohort.delivery, DEFAULT_SETTINGS)[SYMPTOM_TERMS]
    after, _, before = plan_of(find_unknown_terms(occurrences, vocabulary)).partition(
        "Exchange"
    )
    assert "RLIKE" in after and "RLIKE" not in before


@pytest.mark.usefixtures("as_if_huge")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", F.greatest(F.col("id"), F.lit(3000))
    )
    lookup = Lookup(spark.range(9000).withColumnRenamed("id", "key"), ["key"])
    joined_df = lookup.join_to(skewed_df, "inner", spread_by="id")
    row_counts = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 9000 and max(row_counts) < 1.25 * 9000 / 8
