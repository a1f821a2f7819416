"""Tests for mixed-unit detection on synthetic lab results with known units."""

from __future__ import annotations

import random

import pytest

from cohortloom.quality.mixed_units import site_unit_mixtures
from cohortloom.sources.store import TableStore
from tests.made_up import write_delivery
from tests.worked import assert_rows, records

LARGE, CHANGED, SLIPPED, TINY, JUNK = (f"STARVEL-{i}" for i in range(900, 905))
# Scale factor (recorded value / true value) of each result, by site.
FACTORS = {
    **{f"STARVEL-{i:03}": [1.0] * 40 for i in range(20)},
    LARGE: [1000.0] * 3000,
    CHANGED: [1.0] * 140 + [1000.0] * 60,
    SLIPPED: [1.0] * 198 + [0.001] * 2,
    TINY: [1000.0] * 2,
    JUNK: [1.0] * 20,
}
OUTLIER_VALUES = ("1e-300", "9e9", "1e308")


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return the report rows keyed by site and the classified results keyed by subject."""
    rng = random.Random(0)
    rows = [
        (f"{site}-{i}", repr(factor * 7 * 10 ** rng.gauss(0, 0.2)))
        for site, factors in FACTORS.items()
        for i, factor in enumerate(factors)
    ]
    rows += [(f"{JUNK}-{value}", value) for value in OUTLIER_VALUES]
    labs = records("usubjid lborres", *rows, lbtestcd="UREAN")
    folder = tmp_path_factory.mktemp("units")
    data_dir = write_delivery(folder, lab_results=labs + [labs[0] | {"rec_id": 1}] * 9)
    sites = site_unit_mixtures(spark, data_dir, folder / "store").collect()
    classified = (
        TableStore.open(spark, data_dir, folder / "store")
        .read("lab_result_units")
        .collect()
    )
    assert len(classified) == len(rows)
    return {row.site: row for row in sites}, {row.usubjid: row for row in classified}


def test_dominant_site_does_not_determine_reference_unit(planted):
    sites, _ = planted
    assert sites[LARGE].typical_value == pytest.approx(7, rel=0.03)
    assert (sites[LARGE].main_factor, sites["STARVEL-000"].main_factor) == (1000, 1)
    assert sites[LARGE].n_disagree == 3000 - sites[LARGE].n_stray


def test_distinguishes_unit_change_from_isolated_entry_errors(planted):
    sites, _ = planted
    assert [site for site, row in sites.items() if row.is_mixed] == [CHANGED]
    assert sites[CHANGED].share_thousandfold == pytest.approx(0.3, abs=0.01)
    assert (sites[CHANGED].n_other_unit, sites[SLIPPED].n_other_unit) == (60, 2)


def test_infers_unit_factor_per_result(planted):
    _, classified = planted
    for site, factors in FACTORS.items():
        for i, factor in enumerate(factors):
            result = classified[f"{site}-{i}"]
            assert (result.unit_factor, result.converted) == (
                factor,
                result.value / factor,
            )


def test_outliers_are_not_converted(planted):
    sites, classified = planted
    assert (sites[JUNK].n_stray, sites[JUNK].n_other_unit) == (3, 0)
    for result in (classified[f"{JUNK}-{value}"] for value in OUTLIER_VALUES):
        assert (
            result.unit_factor is result.converted is None and result.probability > 0.99
        )


def test_small_site_is_not_classified(planted):
    sites, _ = planted
    assert (
        sites[TINY].main_factor
        is sites[TINY].n_other_unit
        is sites[TINY].is_mixed
        is None
    )


def test_handles_constant_single_and_invalid_results(run_job):
    rows = [("WBC", "5")] * 6 + [
        ("CRP", "1e-320"),
        ("ALT", "0"),
        ("ALT", None),
        (None, "3"),
    ]
    labs = records("lbtestcd lborres", *rows, usubjid="")
    result_df = run_job("site_unit_mixtures", lab_results=labs)
    columns = "lbtestcd n_values main_factor n_stray is_mixed"
    assert_rows(
        result_df, columns, ("WBC", 6, 1.0, 0, False), ("CRP", 1, None, 0, None)
    )


def test_empty_input_returns_no_rows(run_job):
    assert run_job("site_unit_mixtures").collect() == []
