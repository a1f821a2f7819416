"""Tests that an incremental merge matches a full import, is idempotent and is safe to interrupt."""

from __future__ import annotations

from dataclasses import replace

import pytest

from cohortloom.operators.flags import get_flag_names, collapse_flags
from cohortloom.plans.merge import (
    PREVIOUS_PULL_DATE,
    SUBJECTS_TABLE,
    merge_new_pull,
    merge_pull,
    update_subjects,
)
from cohortloom.settings import DEFAULT_SETTINGS
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.store import TableStore
from tests.expected import DuckDbOracle, assert_same_rows
from tests.made_up import make_edge_case_tables, write_delivery
from tests.worked import symptom_records


def subjects_by_id(oracle):
    table = oracle.table("assemble_subjects")
    return {row[0]: dict(zip(table.columns, row)) for row in table.fetchall()}


def assert_merge_equals_full_import(spark, data_dir, store_dir):
    changes_df = merge_new_pull(spark, data_dir, store_dir)

    full_oracle = DuckDbOracle(data_dir)
    old_oracle = DuckDbOracle(data_dir, entered_before=PREVIOUS_PULL_DATE)
    stored_df = TableStore.open(spark, data_dir, store_dir).read(SUBJECTS_TABLE)
    full_oracle.check("assemble_subjects", collapse_flags(stored_df))
    before = subjects_by_id(old_oracle)
    after = subjects_by_id(full_oracle)
    change_kinds = (
        {
            s: "unchanged" if before[s] == after[s] else "updated"
            for s in before.keys() & after
        }
        | dict.fromkeys(after.keys() - before, "inserted")
        | dict.fromkeys(before.keys() - after, "deleted")
    )
    assert len(set(change_kinds.values())) == 4
    value_columns = changes_df.columns[2:]
    expected = [
        (s, kind, *map(after.get(s, {}).get, value_columns))
        for s, kind in change_kinds.items()
    ]
    assert_same_rows(changes_df.collect(), expected)


def test_merge_matches_full_import_on_sample(spark, sample_dir, tmp_path):
    assert_merge_equals_full_import(spark, sample_dir, tmp_path)


@pytest.mark.usefixtures("as_if_huge")
def test_merge_matches_full_import_on_edge_cases(spark, tmp_path):
    def is_delivered(row):
        """Exclude new records for subjects whose number contains a 1, so their rows are carried over."""
        return row["entered_at"] < PREVIOUS_PULL_DATE or "1" not in row["usubjid"][11:]

    tables = make_edge_case_tables(seed=3)
    tables |= {table: filter(is_delivered, tables[table]) for table in DOMAINS}
    assert_merge_equals_full_import(
        spark, write_delivery(tmp_path, **tables), tmp_path / "store"
    )


class InterruptingStore(TableStore):
    def publish(self, table, save, **metadata):
        def save_and_interrupt(path):
            save(path)
            raise InterruptedError

        return super().publish(
            table, save_and_interrupt if table == SUBJECTS_TABLE else save, **metadata
        )


def test_successive_merges_are_atomic_and_idempotent(spark, tmp_path):
    def make_demographics(*subject_ids):
        return [{"usubjid": usubjid} for usubjid in subject_ids]

    def treatment(usubjid, drug):
        return {
            "usubjid": usubjid,
            "intrt": drug,
            "inpresp": "Y",
            "inoccur": "Y",
            "inevintx": "",
        }

    # All records share one entry time, so those added in the second pull simulate late-arriving data.
    first_dir = write_delivery(
        tmp_path / "first",
        demographics=make_demographics("quiet", "repeated", "same"),
        interventions=[
            treatment("quiet", "zinc"),
            treatment("quiet", "iron"),
            treatment("unlisted", "iron"),
        ],
    )
    second_dir = write_delivery(
        tmp_path / "second",
        demographics=make_demographics("quiet", "repeated", "same", "repeated", "new"),
        interventions=[
            treatment("quiet", "zinc"),
            treatment("quiet", "iron"),
            treatment("new", "zinc"),
        ],
    )
    settings = replace(DEFAULT_SETTINGS, treatment_minimum=2)
    store = TableStore.open(spark, first_dir, tmp_path / "store")
    original = merge_pull(Delivery(spark, first_dir), store, settings)
    assert get_flag_names(original.rows(), "treat_") == [
        "treat_iron",
        "treat_oxygen_therapy",
    ]

    with pytest.raises(InterruptedError):
        merge_pull(
            Delivery(spark, second_dir), InterruptingStore(store.folder), settings
        )
    assert store.current(SUBJECTS_TABLE).name == original.name

    changes_df = update_subjects(spark, second_dir, store.folder.path, settings)
    assert sorted(
        changes_df.select("usubjid", "change_kind", "flags_true").collect()
    ) == [
        ("new", "inserted", "treat_zinc"),
        ("quiet", "updated", "treat_zinc"),
        ("repeated", "deleted", None),
        ("same", "unchanged", ""),
    ]
    merged = store.current(SUBJECTS_TABLE)
    assert get_flag_names(merged.rows(), "treat_") == [
        "treat_oxygen_therapy",
        "treat_zinc",
    ]
    assert merge_pull(Delivery(spark, second_dir), store, settings).name == merged.name


@pytest.mark.parametrize(
    "table, correction",
    [("dispositions", {"dsterm": "Died"}), ("symptom_history", {"samodify": None})],
)
def test_corrected_record_updates_its_subject(spark, tmp_path, table, correction):
    subjects = [{"usubjid": f"S{i}"} for i in range(101)]
    tables = {
        "demographics": subjects,
        "dispositions": [subject | {"dsterm": "Alive"} for subject in subjects],
        "symptom_history": symptom_records(
            "usubjid", *map(dict.values, subjects), saterm="cough"
        ),
    }
    store_dir = tmp_path / "store"
    update_subjects(spark, write_delivery(tmp_path / "first", **tables), store_dir)
    tables[table][0] |= correction
    second_dir = write_delivery(tmp_path / "second", **tables)

    changes_df = update_subjects(spark, second_dir, store_dir)
    modified_df = changes_df.where("change_kind <> 'unchanged'").select(
        "usubjid", "change_kind"
    )
    assert modified_df.collect() == [("S0", "updated")]
    DuckDbOracle(second_dir).check("assemble_subjects", changes_df.drop("change_kind"))
