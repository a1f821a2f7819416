"""Record linkage tests using worked examples, brute force and injected variants. All data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from cohortloom.cli import main
from cohortloom.linkage.orphans import RELINKED_TABLES, relink_subject_ids
from cohortloom.linkage.registrations import link_registrations
from cohortloom.linkage.variants import find_variant_pairs
from cohortloom.linkage.weights import LinkModel
from cohortloom.plans.cohort import Cohort
from cohortloom.sources.literal import literal_table
from cohortloom.sources.store import TableStore
from tests.expected import DuckDbOracle
from tests.made_up import write_delivery
from tests.worked import assert_rows, records


def generate_single_edits(text, alphabet):
    splits = [(text[:n], text[n:]) for n in range(len(text) + 1)]
    return {
        a + char + rest
        for a, b in splits
        for char in ("", *alphabet)
        for rest in (b, b[1:])
    }


def generate_transpositions(text):
    return {
        text[:n] + text[n + 1] + text[n] + text[n + 2 :] for n in range(len(text) - 1)
    }


@pytest.mark.parametrize("swaps", [False, True])
def test_variant_pairs_are_exactly_the_ids_within_one_edit(spark, capsys, swaps):
    alphabet = "0é😷"
    ids = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    entered_df, known_df = (
        literal_table(spark, zip(values), "id string") for values in (ids[::2], ids)
    )
    expected = {
        (a, b): 2 for a in ids[::2] for b in generate_transpositions(a) if swaps
    }
    expected |= {
        (a, b): int(a != b)
        for a in ids[::2]
        for b in generate_single_edits(a, alphabet)
        if len(b) < 5
    }
    pairs_df = find_variant_pairs(entered_df, known_df, swaps)
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, edits) for pair, edits in expected.items()
    )
    pairs_df.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin [key" in plan
        and "NestedLoop" not in plan
        and "Cartesian" not in plan
    )


def test_relinks_orphan_ids_in_worked_example(spark, tmp_path):
    entered_at = datetime(2021, 3, 31, 23, 59)
    admissions = [
        ("A-10", 1),
        ("B-10", 0),
        ("B-10", 31),
        ("B-20", 0),
        ("B-300", 30),
        ("C-10", 32),
    ]
    demographics = records(
        "usubjid rfstdtc",
        *((usubjid, date(2021, 2, 28) + timedelta(day)) for usubjid, day in admissions),
        ("D-77", None),
        ("d-77", None),
    )
    raw_ids = ["A-10", "a-10 ", "a-10 ", "B-30", "A-1", "C-11", "D-77 ", "D-78"]
    microbiology = records(
        "rec_id usubjid", *zip([1, 2, 2, 3, 4, 5, 6, 7], raw_ids), entered_at=entered_at
    )
    labs = records("rec_id usubjid", (2, "a-10 "), entered_at=entered_at + timedelta(9))
    tables = {
        "demographics": demographics,
        "microbiology": microbiology,
        "lab_results": labs,
    }
    data_dir = write_delivery(tmp_path, **tables)

    result_df = relink_subject_ids(spark, data_dir, tmp_path / "store")
    assert_rows(
        result_df,
        "usubjid n_records n_candidates edits best_id status",
        ("a-10 ", 2, 2, 0, "A-10", "linked"),
        ("B-30", 1, 2, 1, None, "review"),
        ("A-1", 1, 1, 1, "A-10", "review"),
        ("C-11", 1, 0, None, None, "unknown"),
        ("D-77 ", 1, 2, 0, None, "review"),
        ("D-78", 1, 0, None, None, "unknown"),
    )
    DuckDbOracle(data_dir).check("relink_subject_ids", result_df)
    store = TableStore.open(spark, data_dir, tmp_path / "store")
    relinked_ids = ["A-10" if usubjid == "a-10 " else usubjid for usubjid in raw_ids]
    assert_rows(
        store.read("relinked/microbiology"),
        "usubjid original_usubjid",
        *zip(relinked_ids, raw_ids),
    )
    assert {f"relinked/{table}" for table in RELINKED_TABLES} <= set(store.tables())
    assert_rows(
        store.read("relink_candidates"),
        "usubjid candidate_id",
        *product(["B-30"], ["B-10", "B-300"]),
        ("A-1", "A-10"),
        *product(["D-77 "], ["D-77", "d-77"]),
    )


def test_assembling_relinked_delivery_recovers_orphan_records(spark, tmp_path):
    answers = records("usubjid", ("a-10 ",), ("A-2",), rptestcd="PREGIND", rpstresc="Y")
    registrations = records("usubjid", ("A-10",), ("A-20",), rfstdtc=date(2021, 1, 1))
    pull_dir = write_delivery(
        tmp_path / "pull", demographics=registrations, reproductive=answers
    )
    main(["relink", pull_dir, str(tmp_path / "mended")])
    for folder, expected in (("pull", None), ("mended", True)):
        cohort = Cohort.open(spark, tmp_path / folder)
        subjects_df = cohort.assembled(cohort.pregnancy)
        assert_rows(
            subjects_df,
            "usubjid comorbid_pregnancy",
            ("A-10", expected),
            ("A-20", None),
        )


def test_link_model_recovers_true_probabilities(spark):
    rng = np.random.default_rng(0)
    m = np.array([0.7, 0.95, 0.8, 0.99])
    u = np.array([0.02, 0.1, 0.3, 0.5])
    is_match = rng.random(40_000) < 0.15
    levels = (rng.random((40_000, 4)) > np.where(is_match[:, None], m, u)).astype(int)
    rows = np.where(rng.random(levels.shape) < 0.1, None, levels).tolist()
    pairs_df = literal_table(spark, rows, "a int, b int, c int, d int")
    model = LinkModel.fit(
        pairs_df, dict.fromkeys("abcd", {"equal": 0.9, "different": 0.1})
    )
    assert model.share == pytest.approx(0.15, abs=0.01)
    assert [model.m[field][0] for field in "abcd"] == pytest.approx(m, abs=0.02)
    assert [model.u[field][0] for field in "abcd"] == pytest.approx(u, abs=0.02)
    probs = pairs_df.select(model.probability(model.weight())).toArrow()[0].to_numpy()
    assert is_match[probs > 0.9].mean() == pytest.approx(
        probs[probs > 0.9].mean(), abs=0.01
    )


def test_links_injected_variants_among_consecutive_ids(spark, tmp_path):
    rng = random.Random(0)
    subjects = {
        f"STARVEL-00{i % 3}-{i:05d}": {
            "rfstdtc": date(2020, 3, 1) + timedelta(rng.randrange(700)),
            "age": rng.choice([None, *range(20, 90)]),
            "ageu": "YEARS",
            "sex": rng.choice("MMFFU"),
            "ethnic": rng.choice(
                ["", "Lowlander", "Lowlander", "Highlander", "Islander"]
            ),
            "country": f"XA{i % 3}",
        }
        for i in range(3_000)
    }
    true_ids = {usubjid: usubjid for usubjid in subjects}
    for usubjid in rng.choices(list(subjects), k=200):
        prefix, number = usubjid[:-5], usubjid[-5:]
        typos = [
            generate_single_edits(number, "0123456789"),
            generate_transpositions(number),
            {f"{number} "},
        ]
        variant = rng.choice([prefix, prefix.lower()]) + rng.choice(
            sorted(rng.choice(typos))
        )
        details = dict(subjects[usubjid])
        details["rfstdtc"] += timedelta(rng.choice([0] * 8 + [1, -2]))
        details[rng.choice(["age", "ethnic", "ethnic", *["nothing"] * 7])] = None
        if variant not in subjects:
            subjects[variant], true_ids[variant] = details, usubjid
    demographics = [
        details | {"usubjid": usubjid} for usubjid, details in subjects.items()
    ]
    data_dir = write_delivery(tmp_path, demographics=demographics)

    persons = link_registrations(spark, data_dir, tmp_path / "store").collect()
    person_ids = {row.usubjid: row.person_id for row in persons}
    is_linked = [person_ids[a] == person_ids[b] for a, b in true_ids.items() if a != b]
    is_correct = [true_ids[a] == true_ids[b] for a, b in person_ids.items() if a != b]
    assert (
        len(is_linked) > 150
        and np.mean(is_linked) >= 0.9
        and np.mean(is_correct) >= 0.97
    )
    assert 3 < np.mean([row.n_compared for row in persons]) < 30
    pairs_df = TableStore.open(spark, data_dir, tmp_path / "store").read(
        "registration_pairs"
    )
    DuckDbOracle(data_dir).check(
        "registration_pairs", pairs_df.drop("weight", "probability")
    )


def test_sample_has_no_linked_registrations(
    spark, sample_dir, sample_expected, tmp_path
):
    persons = link_registrations(spark, sample_dir, tmp_path).collect()
    ids = sample_expected.query(
        "SELECT DISTINCT usubjid, usubjid FROM demographics"
    ).fetchall()
    assert Counter(row[:2] for row in persons) == Counter(ids)
    assert sum(row.n_compared for row in persons) > 100


@pytest.mark.usefixtures("as_if_huge")
def test_registration_pairs_match_oracle_on_edge_cases(
    spark, awkward_dir, awkward_expected, tmp_path
):
    link_registrations(spark, awkward_dir, tmp_path)
    pairs_df = TableStore.open(spark, awkward_dir, tmp_path).read("registration_pairs")
    awkward_expected.check("registration_pairs", pairs_df.drop("weight", "probability"))


def test_empty_input_returns_no_rows(run_job):
    assert run_job("link_registrations").collect() == []
