"""Tests for k-anonymous releases and round-tripping tables through subject documents."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortloom.operators.flags import get_flag_names, collapse_flags
from cohortloom.sharing import documents
from cohortloom.sharing.release import (
    QUASI_IDENTIFIERS,
    SmallGroupError,
    generalise_subjects,
    publish,
    release_cohort,
)
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.literal import literal_table
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.store import TableStore
from tests.expected import assert_same_rows
from tests.made_up import HOT_SUBJECT_ID
from tests.worked import assert_rows


def test_subjects_are_generalised_only_until_group_size_is_met(spark):
    attributes_by_ids = {
        "ab": ("North", "Aland", "01-2021", 2021, "[40,45)", "40-49", None),
        "c": ("North", "Aland", "02-2021", 2021, "[40,45)", "40-49", None),
        "d": ("North", "Aland", "01-2021", 2021, "[45,50)", "40-49", None),
        "e": ("North", "Beland", "01-2021", 2021, "[40,45)", "40-49", None),
        "f": ("North", None, "01-2021", 2021, "[40,45)", "40-49", None),
        "g": ("North", "Aland", "01-2020", 2020, "[40,45)", "40-49", None),
        "h": ("South", "Celand", "01-2021", 2021, "[40,45)", "40-49", None),
        "i": ("North", "Aland", "01-2021", 2021, "[40,45)", "40-49", "Male"),
    }
    subjects_df = literal_table(
        spark,
        (
            (usubjid, *row, "death", True)
            for ids, row in attributes_by_ids.items()
            for usubjid in ids
        ),
        "usubjid string, region string, slider_country string, slider_monthyear string,"
        " calendar_year_admit int, agegp5 string, slider_agegp10 string, slider_sex string,"
        " outcome string, slider_icu_ever boolean",
    )
    expected_by_ids = {
        "ab": (0, "North", "Aland", "01-2021", "[40,45)", 2),
        "cd": (1, "North", "Aland", "2021", "40-49", 2),
        "ef": (2, "North", None, "2021", "40-49", 2),
        "gh": (3, None, None, None, "40-49", 2),
        "i": (None,) * 6,
    }
    expected = (
        (usubjid, *row) for ids, row in expected_by_ids.items() for usubjid in ids
    )
    columns = "usubjid coarsening region country period age_band group_size"
    assert_rows(generalise_subjects(subjects_df, group_size=2), columns, *expected)


def test_release_is_k_anonymous_and_stores_id_mapping_separately(
    spark, awkward_dir, tmp_path
):
    release_store, key_store = (
        TableStore.open(spark, awkward_dir, tmp_path / name) for name in "ab"
    )
    result = release_cohort(
        spark, awkward_dir, release_store.folder.path, key_dir=key_store.folder.path
    )
    release_df = release_store.read("release")
    ids_df = key_store.read("release_ids")
    assert list(release_store.tables()) == ["release", "release_report"]
    assert "usubjid" not in release_df.columns
    assert {dict(release_df.dtypes)[name] for name in get_flag_names(release_df)} == {
        "boolean"
    }

    linked = (
        collapse_flags(release_df)
        .join(ids_df, "release_id")
        .select(*result.columns)
        .collect()
    )
    assert_same_rows(linked, result.where("coarsening IS NOT NULL").collect())
    groups = Counter(
        (row.group_size, row.coarsening, *(row[c] for c in QUASI_IDENTIFIERS))
        for row in linked
    )
    assert all(group[0] == size >= 10 for group, size in groups.items())

    n_remaining = result.count()
    level_counts = Counter(row.coarsening for row in linked)
    for level, report_row in enumerate(
        sorted(release_store.read("release_report").collect())
    ):
        n_remaining -= level_counts[level]
        assert report_row == (level, level_counts[level], n_remaining)


def test_publish_rejects_groups_below_minimum_size(spark, tmp_path):
    store = TableStore.open(spark, "unused", tmp_path)
    null_columns = dict.fromkeys(QUASI_IDENTIFIERS, F.lit(None).cast("string"))
    df = (
        spark.range(19)
        .select((F.col("id") % 2).alias("coarsening"))
        .withColumns(null_columns)
    )
    with pytest.raises(SmallGroupError, match="1 groups have fewer than 10"):
        publish(df, store, group_size=10)
    assert store.latest("release") is None


@pytest.mark.usefixtures("as_if_huge")
def test_documents_round_trip_every_table(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "RECORDS_PER_DOCUMENT", 200)
    documents.subject_documents(spark, awkward_dir, tmp_path)
    documents_df = TableStore.open(spark, awkward_dir, tmp_path).read(
        "subject_documents"
    )
    assert dict(documents_df.dtypes)["document"] == "variant"
    for table in DOMAINS:
        restored_df = documents.extract_table(documents_df, table)
        original_df = Delivery(spark, awkward_dir)[table]
        assert restored_df.dtypes == original_df.dtypes
        assert_same_rows(restored_df.collect(), original_df.collect())

    hot_subject_df = documents_df.where(F.col("usubjid") == HOT_SUBJECT_ID).select(
        F.to_json("document")
    )
    parts = [json.loads(text) for (text,) in hot_subject_df.collect()]
    assert len(parts) > 50 and max(sum(map(len, part.values())) for part in parts) < 270
    rec_ids = [record["rec_id"] for record in parts[0]["vital_signs"]]
    assert rec_ids == sorted(rec_ids)
