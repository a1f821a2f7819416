"""Tests for units, durations and joint outliers using worked examples, NumPy and synthetic errors."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortloom.functions.durations import parse_duration_interval
from cohortloom.operators import smallest
from cohortloom.quality.joint_outliers import (
    OUTLIER_THRESHOLDS,
    VITAL_SIGN_COLUMNS,
    score_joint_outliers,
    joint_vital_outliers,
)
from cohortloom.quality.units import site_unit_factors
from cohortloom.sources.literal import literal_table
from cohortloom.sources.store import TableStore
from tests.expected import assert_same_rows
from tests.made_up import write_delivery
from tests.worked import assert_rows, records


def test_infers_site_units_without_fixed_threshold(spark, tmp_path):
    raw_values = {
        "STARVEL-001": ["4", "6", "8", "9", "150", "0", "-3", "<5", "1e999"],
        "STARVEL-002": ["5", "7"],
        "STARVEL-003": ["90", "5000", "7000", "8e3", "9000", " 12000 "],
        "STARVEL-004": [".004", ".006", ".007", ".008", "7"],
        "starvel-004": ["9"],
    }
    rows = [
        (f"{site}-{i}", value)
        for site in raw_values
        for i, value in enumerate(raw_values[site])
    ]
    labs = records("usubjid lborres", *rows, lbtestcd="WBC")
    data_dir = write_delivery(
        tmp_path, lab_results=labs + [labs[0] | {"rec_id": 1}] * 9
    )
    assert_rows(
        site_unit_factors(spark, data_dir, tmp_path / "store"),
        "site n_values site_median usual_median unit_factor n_disagree",
        ("STARVEL-001", 5, 8.0, 8.0, 1.0, 1),
        ("STARVEL-002", 2, 6.0, 8.0, None, None),
        ("STARVEL-003", 6, 7500.0, 8.0, 1000.0, 1),
        ("STARVEL-004", 5, 0.007, 8.0, 0.001, 5),
        ("starvel-004", 1, 9.0, 8.0, None, None),
    )
    stored_df = TableStore.open(spark, data_dir, tmp_path / "store").read(
        "converted_lab_results"
    )
    converted = stored_df.select("value", "converted").collect()
    assert len(converted) == 19 and {
        (150, 150),
        (90, 0.09),
        (0.004, 4),
        (5, None),
    } < set(converted)


def test_parses_recorded_durations(run_job):
    cases = [
        ("PT12H", 0.5, 12.0, True),
        (" p3d ", 3.0, 3.0, False),
        ("P1W2DT6H90M43.2S", 9.313, 1269043.2, True),
        ("ca. 4 d.", 4.0, None, True),
        ("CA.2WEEKS", 14.0, 0.2, True),
        ("36 Hours", 1.5, 36.0, True),
        ("0.5", 0.5, 0.5, False),
        ("0 h", 0.0, 0.0, False),
        *(
            (text, None, 1.0, True)
            for text in ("-1", "P1M", "P1DT", "P1H", "1.", "1 m", "1\n")
        ),
        *((text, None, None, False) for text in ("P", "PT", " ", "ongoing", "1.2.3")),
    ]
    stays = records("hodur", *(case[:1] for case in cases), ("",), (None,), usubjid="S")
    result_df = run_job(
        "recorded_durations", encounters=[*stays, stays[0] | {"rec_id": 1}]
    )
    assert_rows(result_df, "raw_text length_days digits_only misread", *cases)


def test_parses_durations_as_intervals(spark):
    df = literal_table(
        spark, zip(["P1DT0.5S", "2 w", "9" * 400, "soon", None]), "text string"
    )
    actual = [
        row[0] for row in df.select(parse_duration_interval(F.col("text"))).collect()
    ]
    assert actual == [
        timedelta(days=1, seconds=0.5),
        timedelta(weeks=2),
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("sorted_by_one_task", [5, 1_000])
def test_selects_n_smallest_rows_per_group(spark, monkeypatch, sorted_by_one_task):
    monkeypatch.setattr(smallest, "SORTED_BY_ONE_TASK", sorted_by_one_task)
    rng = random.Random(0)
    values = [-2.0, 0.0, *[3.0] * 5, 3.0001, 1e9]
    rows = sorted((rng.choice("abcde"), rng.choice(values), i) for i in range(400))
    limits = {"a": 40, "b": 0, "c": 999, "d": 25, "absent": 3}
    df = literal_table(spark, rng.sample(rows, 400), "g string, v double, tie int")
    actual = smallest.smallest_per_group(df, "g", "v", "tie", limits).collect()
    expected_groups = [
        [row for row in rows if row[0] == group][:n] for group, n in limits.items()
    ]
    assert sorted(actual) == sum(expected_groups, [])


def score_with_numpy(rows):
    """Yield a reference outlier score per subject from rows of ID, age and six vital signs."""
    groups = defaultdict(dict)
    for usubjid, age, *vitals in sorted(rows):
        age_group = (
            "unknown"
            if age is None or age > 120
            else "over_10" if age > 10 else "up_to_10"
        )
        if vitals.count(None) <= 4:
            groups[age_group][usubjid] = np.array(vitals, float)

    def squared_mahalanobis(x, support):
        observed = ~np.isnan(x)
        centered = (x - support.mean(axis=0))[observed]
        return centered @ np.linalg.solve(np.cov(support[:, observed].T), centered)

    def find_mcd_support(complete):
        indices = list(range(len(complete)))
        prev_indices = None
        while indices != prev_indices:
            support = complete[indices]
            if (
                not np.ptp(support, axis=0).all()
                or np.linalg.det(np.corrcoef(support.T)) < 1e-9
            ):
                return None
            nearest = np.argsort(
                [squared_mahalanobis(x, support) for x in complete], kind="stable"
            )
            indices, prev_indices = (
                sorted(nearest[: math.ceil(0.75 * len(complete))]),
                indices,
            )
        return support

    for age_group, subjects in groups.items():
        complete = np.array([x for x in subjects.values() if not np.isnan(x).any()])
        support = find_mcd_support(complete) if len(complete) >= 30 else None
        median = (
            None
            if support is None
            else np.median([squared_mahalanobis(x, support) for x in complete])
        )
        for usubjid, x in subjects.items():
            n_vitals = int((~np.isnan(x)).sum())
            score = median and float(5.348 * squared_mahalanobis(x, support) / median)
            yield usubjid, age_group, n_vitals, score, score and score > OUTLIER_THRESHOLDS[
                n_vitals
            ]


def test_flags_injected_joint_outliers_and_skips_degenerate_or_small_groups(spark):
    rng = np.random.default_rng(0)
    vitals = rng.normal([37, 85, 20, 95, 130, 0], [0.7, 12, 4, 2, 18, 4], (400, 6))
    vitals[:, 5] += 0.6 * vitals[:, 4]
    # The blood pressures are plausible individually but not jointly, with enough outliers to cause masking.
    vitals[:50, 4:] = rng.normal([105, 95], 2, (50, 2))
    vitals[50:80] = vitals[50]
    rows = [(f"S{i:03d}", 60.0, *x) for i, x in enumerate(vitals.round(1).tolist())]
    rows += [
        ("pair", 60.0, *[None] * 4, 105.0, 95.0),
        ("single", 60.0, *[None] * 5, 95.0),
    ]
    rows += [(f"child{i}", 10.0, *row[2:]) for i, row in enumerate(rows[100:129])]
    rows += [
        (f"flat{i}", 121.0, 37.0 + (i < 2), *row[3:])
        for i, row in enumerate(rows[100:160])
    ]
    ddl = ", ".join(
        [
            "usubjid string",
            *(f"{column} double" for column in ("age", *VITAL_SIGN_COLUMNS)),
        ]
    )

    actual = score_joint_outliers(literal_table(spark, rows, ddl)).collect()
    assert_same_rows(actual, score_with_numpy(rows))
    flagged = {row.usubjid for row in actual if row.is_outlier}
    assert {"pair", *(row[0] for row in rows[:50])} <= flagged and len(flagged) < 55
    assert {row.age_group for row in actual if row.score is None} == {
        "up_to_10",
        "unknown",
    }


def test_joint_outliers_match_numpy_on_sample(spark, sample_dir, sample_expected):
    tables = ("import_demographics", "import_vital_signs")
    query = f"SELECT usubjid, age, {', '.join(VITAL_SIGN_COLUMNS)} FROM {' JOIN '.join(tables)} USING (usubjid)"
    expected = score_with_numpy(sample_expected.query(query, *tables).fetchall())
    assert_same_rows(joint_vital_outliers(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("name", ["joint_vital_outliers", "site_unit_factors"])
def test_empty_input_returns_no_rows(run_job, name):
    assert run_job(name).collect() == []
