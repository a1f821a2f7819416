"""Derive the analysis variables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.age import age_band_columns
from cohortloom.functions.calendar import admission_calendar_columns
from cohortloom.functions.nutrition import body_mass_index, nutrition_class
from cohortloom.operators.flags import FlagPivot, flag_value
from cohortloom.preparation.outliers import MAX_CHILD_AGE
from cohortloom.settings import Settings

# The dashboard exposes every column with the "slider_" prefix as a filter.
SLIDER_COLUMNS = {
    "ever_icu": "slider_icu_ever",
    "country": "slider_country",
    "sex": "slider_sex",
    "symptomatic": "slider_symptomatic",
}

UPPER_RESPIRATORY_SYMPTOMS = (
    "symptoms_upper_respiratory_tract_symptoms",
    "symptoms_sore_throat",
    "symptoms_runny_nose",
    "symptoms_ear_pain",
)


def with_analysis_variables(
    subjects: DataFrame, settings: Settings, flag_pivot: FlagPivot | None = None
) -> DataFrame:
    """Add the analysis variables to a cleaned subject table and rename the dashboard filter columns.

    The demographic columns are required; other domains are optional. Cleaning must run first so
    that BMI is calculated from cleaned weights and heights. Flags that are not yet columns can be
    passed in ``flag_pivot`` and are unpacked into columns as the last step.
    """
    if flag_pivot:
        return flag_pivot.unpacked(
            _with_derived_columns(
                flag_pivot.joined_to(subjects), settings, flag_pivot.value_of
            )
        )
    return _with_derived_columns(subjects, settings, partial(flag_value, subjects))


def _with_derived_columns(
    subjects: DataFrame, settings: Settings, get_flag: Callable[[str], Column]
) -> DataFrame:
    upper_respiratory_flags = map(get_flag, UPPER_RESPIRATORY_SYMPTOMS)
    derived = subjects.withColumns(
        {
            "symptrcd_upper_respiratory_tract_symptoms": F.greatest(
                *upper_respiratory_flags
            ),
            **age_band_columns(F.col("age")),
            "age_outlier": (F.col("age") > MAX_CHILD_AGE).cast("int"),
            **admission_calendar_columns(
                F.col("date_admit"), settings.last_settled_date
            ),
        }
    )
    if "vs_bmi" in subjects.columns:
        derived = with_nutrition(derived, settings)
    return derived.withColumnsRenamed(SLIDER_COLUMNS)


def with_nutrition(subjects: DataFrame, settings: Settings) -> DataFrame:
    """Add calculated BMI, combined BMI (recorded, falling back to calculated) and nutrition class."""
    nutrition = nutrition_class(
        F.col("bmi_comb"), F.col("age"), settings.nutrition_at_65
    )
    return (
        subjects.withColumn(
            "vs_bmi_calc", body_mass_index(F.col("vs_weight"), F.col("vs_height"))
        )
        .withColumn("bmi_comb", F.coalesce("vs_bmi", "vs_bmi_calc"))
        .withColumn("und_nutr", nutrition)
    )
