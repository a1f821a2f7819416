"""Edge-case tests for column expressions."""

from __future__ import annotations

import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortloom.domains.outcomes import outcome_of
from cohortloom.functions.age import age_band_columns, age_in_years
from cohortloom.functions.calendar import admission_calendar_columns
from cohortloom.functions.nutrition import body_mass_index, nutrition_class
from cohortloom.functions.statistics import phi_coefficient, wilson_interval
from cohortloom.functions.text import ascii_fold
from cohortloom.functions.values import map_values, number_within, numeral, yes_no
from cohortloom.settings import DEFAULT_SETTINGS
from cohortloom.sources.literal import literal_array, literal_table
from cohortloom.vocabulary.terms import SYMPTOM_TERMS, TREATMENT_TERMS


@pytest.fixture
def check(spark):
    """Return a helper asserting that a function maps each input (scalar or tuple) as expected."""

    def assert_cases(column_fn, dtypes, cases):
        inputs = [args if isinstance(args, tuple) else (args,) for args in cases]
        df = literal_table(
            spark, inputs, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
        )
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def as_struct(columns):
    return F.struct(*columns.values())


def test_yes_no_requires_exact_match(check):
    check(
        yes_no,
        ["string"],
        {"Y": True, "N": False, "y": None, "N ": None, "": None, None: None},
    )


def test_unknown_codes_map_to_null(check):
    check(
        lambda code: map_values(code, {"M": 1}),
        ["string"],
        {"M": 1, "m": None, None: None},
    )
    check(lambda code: map_values(code, {}), ["string"], {"M": None})


def test_numeral_parses_only_valid_numbers(check):
    valid_cases = {" 37.2 ": 37.2, "7.": 7.0, ".5": 0.5, "+1.2e+02": 120.0, "-3": -3.0}
    invalid_inputs = [
        "<5",
        "37,5",
        "99F",
        "1d",
        "NaN",
        "Inf",
        "0x1A",
        ".",
        "",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    check(numeral, ["string"], valid_cases | dict.fromkeys(invalid_inputs))


def test_number_within_ignores_units_and_signs(check):
    cases = {
        "P3D": 3.0,
        "PT12H": 12.0,
        "P1DT2H": 12.0,
        "-2": 2.0,
        "ca. 4 d.": None,
        "none": None,
    }
    check(number_within, ["string"], cases)


def test_ascii_fold_matches_unicode_nfd_decomposition(check):
    blocks = (range(start, start + 4096) for start in range(0, 0x30000, 4096))
    texts = [
        "".join(chr(c) for c in block if not 0xD800 <= c <= 0xDFFF) for block in blocks
    ]
    folded = (
        "".join(filter(str.isascii, unicodedata.normalize("NFD", text)))
        for text in texts
    )
    check(ascii_fold, ["string"], dict(zip(texts, folded)))


def test_symptom_and_treatment_slugs_differ_only_on_unspaced_hyphens(check):
    shared_cases = {
        "A / B": "a_b",
        "A /B": "a__b",
        "A - B": "a_b",
        "X (y) Z": "x_z",
        "a (b (c))": "a)",
        "Fièvre, sørt.": "fievre,_srt.",
        " (all aside)": "",
        None: None,
    }
    check(SYMPTOM_TERMS.slug, ["string"], shared_cases | {"COVID-19 X": "covid-19_x"})
    check(TREATMENT_TERMS.slug, ["string"], shared_cases | {"COVID-19 X": "covid_19_x"})


def test_age_units(check):
    cases = {(30.0, "YEARS"): 30.0, (18.0, "MONTHS"): 1.5, (730.5, "DAYS"): 2.0}
    invalid_inputs = [
        (-1.0, "YEARS"),
        (float("nan"), "YEARS"),
        (3.0, "WEEKS"),
        (3.0, None),
    ]
    check(age_in_years, ["double", "string"], cases | dict.fromkeys(invalid_inputs))


def test_age_bands_include_lower_bound(check):
    cases = {
        0.0: ("[0,5)", "0-9", 0, 9),
        9.999999999999998: ("[5,10)", "0-9", 0, 9),
        10.0: ("[10,15)", "10-19", 10, 19),
        90.0: ("[90,95)", "90+", 90, 119),
        100.0: ("[100,120)", "90+", 90, 119),
        119.9: ("[100,120)", "90+", 90, 119),
    }
    out_of_range = dict.fromkeys([-0.5, 120.0, 1e300, None], (None,) * 4)
    check(
        lambda age: as_struct(age_band_columns(age)), ["double"], cases | out_of_range
    )


def test_calendar_columns_at_year_and_embargo_boundaries(check):
    cases = {
        date(2019, 12, 28): (2019, 12, "12-2019", 2019, 52, "2019-52", 2019, False),
        date(2019, 12, 29): (2019, 12, "12-2019", 2020, 1, "2020-1", 2020, False),
        date(2020, 12, 31): (2020, 12, "12-2020", 2020, 53, "2020-53", 2020, False),
        date(2021, 1, 1): (2021, 1, "01-2021", 2021, 53, "2021-53", 2020, False),
        date(2021, 1, 3): (2021, 1, "01-2021", 2021, 1, "2021-1", 2021, False),
        date(2022, 1, 1): (2022, 1, "01-2022", 2022, 52, "2022-52", 2021, False),
        date(2022, 12, 27): (2022, 12, "12-2022", 2022, 52, "2022-52", 2022, False),
        date(2022, 12, 28): (2022, 12, "12-2022", 2022, 52, "2022-52", 2022, True),
        date(2023, 1, 1): (2023, 1, "01-2023", 2023, 1, "2023-1", 2023, True),
        None: (None,) * 8,
    }
    embargo_cutoff = DEFAULT_SETTINGS.last_settled_date
    check(
        lambda day: as_struct(admission_calendar_columns(day, embargo_cutoff)),
        ["date"],
        cases,
    )


def test_body_mass_index(check):
    cases = {(80.0, 200.0): 20.0, (80.0, 0.0): None, (None, 170.0): None}
    check(body_mass_index, ["double", "double"], cases)


def test_nutrition_class_thresholds_and_gap_at_age_65(check):
    under = "under nutrition"
    normal = "normal nutrition"
    cases = {
        (18.45, 30.0): under,
        (18.5, 64.0): normal,
        (20.45, 64.5): under,
        (20.5, 64.5): normal,
        (20.45, 65.0): under,
        (20.5, 65.0): None,
        (20.5, 66.0): normal,
        (15.0, None): None,
        (None, 30.0): None,
    }
    check(nutrition_class, ["double", "double"], cases)
    at_65_cases = cases | {(20.5, 65.0): normal}
    check(
        lambda bmi, age: nutrition_class(bmi, age, at_65=True),
        ["double", "double"],
        at_65_cases,
    )


def test_outcome_term_precedence(check):
    cases = {
        "Transferred to another unit": "ongoing care",
        "Transferred to another site": "transferred",
        "Death while hospitalised": "ongoing care",
        "Discharged, then death": "death",
        "Palliative discharge": "discharge",
        "PALLIATIVE": "transferred",
        "Not recorded": "unknown outcome",
        "Died ": "died ",
        "": None,
        None: None,
    }
    check(outcome_of, ["string"], cases)


def test_wilson_interval(check):
    def get_rounded_interval(events, trials):
        return F.struct(
            *(F.round(bound, 4) for bound in wilson_interval(events, trials))
        )

    cases = {
        (81, 263): (0.2553, 0.3662),
        (0, 20): (0.0, 0.1611),
        (20, 20): (0.8389, 1.0),
    }
    check(get_rounded_interval, ["bigint", "bigint"], cases)


def test_phi_does_not_overflow(check):
    large_count = 2**40
    cases = {
        (large_count, 0, 0, large_count): 1.0,
        (0, large_count, large_count, 0): -1.0,
        (1, 2, 0, 0): None,
    }
    check(phi_coefficient, ["bigint"] * 4, cases)


@pytest.mark.parametrize("text", ["", "it's", "a\\b\n", "${spark.master}", "%_é山😷"])
def test_literal_array_preserves_special_characters(spark, text):
    assert spark.range(1).select(literal_array([text], "string")).first()[0] == [text]
