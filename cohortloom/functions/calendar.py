"""Calendar month and epidemiological week columns.

An epidemiological week runs from Sunday to Saturday and belongs to the year of its Wednesday.
Spark's ``weekofyear`` returns ISO weeks, which start on Monday, so it cannot be used here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates in 2019 that fall in epidemiological week 1 of 2020, the cohort's first year.
_EPI_2020_DECEMBER_RANGE = (date(2019, 12, 29), date(2019, 12, 31))


def week_start(date_col: Column) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(date_col, F.dayofweek(date_col) - 1)


def _week_wednesday(date_col: Column) -> Column:
    return F.date_add(week_start(date_col), 3)


def epi_year(date_col: Column) -> Column:
    """Return the year that a date's epidemiological week belongs to."""
    return F.year(_week_wednesday(date_col))


def epi_week(date_col: Column) -> Column:
    """Return the 1-based epidemiological week number of a date."""
    return F.ceil(F.dayofyear(_week_wednesday(date_col)) / 7).cast("int")


def reporting_year(date_col: Column) -> Column:
    """Return the calendar year, assigning all of the cohort's first week to 2020.

    Later year boundaries are not adjusted, so 2021-01-01 is reported as week 53 of 2021. Sort and
    group weeks by ``epi_year`` instead.
    """
    return F.when(date_col.between(*_EPI_2020_DECEMBER_RANGE), 2020).otherwise(
        F.year(date_col)
    )


def admission_calendar_columns(
    admission_date: Column, last_settled_date: date
) -> dict[str, Column]:
    """Return the month, week and embargo flag columns for an admission date."""
    year = F.year(admission_date)
    month = F.month(admission_date)
    week_year = reporting_year(admission_date)
    week = epi_week(admission_date)
    return {
        "calendar_year_admit": year,
        "calendar_month_admit": month,
        "slider_monthyear": F.concat(
            F.lpad(month.cast("string"), 2, "0"), F.lit("-"), year
        ),
        "year_admit": week_year,
        "epiweek_admit": week,
        "year_epiweek_admit": F.concat(week_year, F.lit("-"), week),
        "epi_year": epi_year(admission_date),
        "embargo_length": admission_date > last_settled_date,
    }
