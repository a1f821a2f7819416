"""Age conversion to years and age bands for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.functions.values import map_values

UNITS_PER_YEAR = {"YEARS": 1.0, "MONTHS": 12.0, "DAYS": 365.25}
MAX_AGE = 120


def age_in_years(age: Column, unit: Column) -> Column:
    """Convert an age to years, returning null for an unknown unit, a negative age or NaN."""
    return F.when((age >= 0) & ~F.isnan(age), age / map_values(unit, UNITS_PER_YEAR))


def plausible_age(age: Column) -> Column:
    """Return the age, or null if it exceeds ``MAX_AGE``."""
    return F.when(age <= MAX_AGE, age)


def _get_band_bounds(width: int, open_from: int) -> list[tuple[int, int]]:
    """Return the half-open ``[lower, upper)`` band bounds for each step of ``width`` years."""
    return [
        (lower, lower + width) if lower < open_from else (open_from, MAX_AGE)
        for lower in range(0, MAX_AGE, width)
    ]


def age_band_columns(age: Column) -> dict[str, Column]:
    """Return the five-year band (e.g. ``[5,10)``) and the ten-year band (e.g. ``0-9``) with its bounds."""

    def lookup_by_age(band_values: list) -> Column:
        return F.get(
            F.lit(band_values),
            F.floor(age / (MAX_AGE // len(band_values))).try_cast("int"),
        )

    def format_label(lower: int, upper: int) -> str:
        return f"{lower}+" if upper == MAX_AGE else f"{lower}-{upper - 1}"

    five_year_bands = _get_band_bounds(5, open_from=100)
    ten_year_bands = _get_band_bounds(10, open_from=90)
    return {
        "agegp5": lookup_by_age(
            [f"[{lower},{upper})" for lower, upper in five_year_bands]
        ),
        "slider_agegp10": lookup_by_age(
            [format_label(*band) for band in ten_year_bands]
        ),
        "lower_age_bound": lookup_by_age([lower for lower, _ in ten_year_bands]),
        "upper_age_bound": lookup_by_age([upper - 1 for _, upper in ten_year_bands]),
    }
