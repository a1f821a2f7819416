"""Boundary tests for removing outliers and dropping sparse columns."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cohortloom.preparation.outliers import nullify_impossible_values, nullify_outliers
from cohortloom.preparation.sparse import drop_sparse_flags
from cohortloom.quality.measurements import approx_trim_limits
from cohortloom.sources.literal import literal_table


def test_impossible_values_depend_on_age(spark):
    cases = {
        (9.9, 5.0, -1.0): (9.9, None, None),
        (10.0, 5.0, 0.0): (10.0, 5.0, 0.0),
        (120.0, 3.0, 2.0): (120.0, None, 2.0),
        (121.0, 4.0, None): (None, 4.0, None),
    }
    subjects_df = literal_table(
        spark, cases, "age double, vs_resp double, dur_imv double"
    )
    assert nullify_impossible_values(subjects_df).collect() == list(cases.values())


@pytest.mark.parametrize("approximate", [False, True])
def test_trims_measurements_by_age_group_and_durations_at_upper_tail_only(
    spark, approximate
):
    offsets = {10.0: 0, 10.5: 1000, None: 2000}
    rows = [
        (age, start + n, start + n)
        for age, start in offsets.items()
        for n in range(201)
    ]
    subjects_df = literal_table(
        spark, rows, "age double, lab_crp double, dur_niv double"
    )
    trimmed = nullify_outliers(subjects_df, approximate).collect()
    assert len(trimmed) == len(rows)
    for age, start in offsets.items():
        crp_values = {row.lab_crp for row in trimmed if row.age == age}
        assert crp_values == {None, *range(start + 5, start + 196)}
    durations = {row.dur_niv for row in trimmed} - {None}
    assert min(durations) == 0 and max(durations) == (2185 if approximate else 2184)


def test_approximate_limits_are_within_rank_error_bound(
    spark, sample_dir, sample_expected
):
    values = defaultdict(list)
    for _, variable, value, age_group in sample_expected.table(
        "untrimmed_values"
    ).fetchall():
        if age_group != "all":
            values[variable, age_group].append(value)
    limits = {row[:2]: row for row in approx_trim_limits(spark, sample_dir).collect()}
    assert limits.keys() == values.keys()
    for key, row in limits.items():
        group, n = np.array(values[key]), len(values[key])
        assert row.n_values == n
        for p, limit in ((0.025, row.lower_limit), (0.975, row.upper_limit)):
            assert (group < limit).sum() <= (p + 0.001) * n + 1
            assert (group <= limit).sum() >= (p - 0.001) * n - 1


@pytest.mark.parametrize(
    ("n_in_icu", "sparse"),
    [(10, ["icu_treat_elsewhere", "treat_21"]), (0, ["treat_21"])],
)
def test_drops_sparse_flags(spark, n_in_icu, sparse):
    non_null_ids = {
        "treat_21": range(21),
        "treat_22": range(22),
        "icu_treat_2": range(2),
        "icu_treat_elsewhere": range(9, 200),
        "symptomatic": range(0),
    }
    rows = [
        (
            i,
            i < n_in_icu,
            *(False if i in ids else None for ids in non_null_ids.values()),
        )
        for i in range(200)
    ]
    ddl = ", ".join(
        f"{column} boolean" for column in ("slider_icu_ever", *non_null_ids)
    )
    result_df, dropped = drop_sparse_flags(
        literal_table(spark, rows, f"usubjid int, {ddl}")
    )
    assert dropped == sparse
    assert set(result_df.columns) == {
        "usubjid",
        "slider_icu_ever",
        *non_null_ids,
    } - set(sparse)
