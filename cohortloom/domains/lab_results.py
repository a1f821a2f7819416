"""Laboratory results: each subject's first admission result for ten lab tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.text import extract_study_code
from cohortloom.functions.values import is_numeric, get_limits
from cohortloom.operators.selection import pivot_first_per_code
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

ADMISSION_CATEGORY = "LABORATORY RESULTS ON ADMISSION"

# Plausible (min, max) range for each test, inclusive.
LAB_LIMITS = {
    "ALT": (0, 2000),
    "APTT": (0, 2000),
    "AST": (0, 2000),
    "BILI": (0, 2000),
    "CRP": (0, 500),
    "LYM": (0, 100),
    "NEUT": (0, 100),
    "PT": (0, 105),
    "UREAN": (0, 100),
    "WBC": (0, 100),
}
CELL_COUNT_TESTS = ("LYM", "NEUT", "WBC")

_COLUMN_BY_TEST_CODE = {code: f"lab_{code.lower()}" for code in LAB_LIMITS}
LAB_COLUMNS = tuple(_COLUMN_BY_TEST_CODE.values())


def is_per_microlitre(value: Column, test_code: Column) -> Column:
    """Check whether a result is a cell count too large to be in the standard unit (10^9/L)."""
    return test_code.isin(*CELL_COUNT_TESTS) & (value > 100)


def to_standard_unit(value: Column, test_code: Column) -> Column:
    """The result, with a cell count per microlitre converted to billions per litre."""
    return F.when(is_per_microlitre(value, test_code), value / 1000).otherwise(value)


def filter_plausible_results(lab_results: DataFrame) -> DataFrame:
    """Keep in-range results of the supported tests, adding ``reading`` in the standard unit."""
    test_code = F.col("lbtestcd")
    return (
        lab_results.where(test_code.isin(*LAB_LIMITS) & is_numeric(F.col("lborres")))
        .withColumn(
            "reading", to_standard_unit(F.col("lborres").try_cast("double"), test_code)
        )
        .where(F.col("reading").between(*get_limits(test_code, LAB_LIMITS)))
    )


def build_admission_labs(
    lab_results: DataFrame, day_one_studies: Sequence[str]
) -> DataFrame:
    """Pivot to one row per subject with the first numeric admission result of each test.

    The range check runs after the first result is selected, so an implausible first result
    becomes null instead of falling back to a later one.
    """
    is_admission = (F.col("lbcat") == ADMISSION_CATEGORY) | (
        (F.col("lbdy") == 1)
        & extract_study_code(F.col("usubjid")).isin(*day_one_studies)
    )
    is_eligible = (
        is_admission
        & F.col("lbtestcd").isin(*LAB_LIMITS)
        & is_numeric(F.col("lborres"))
    )
    first_results = pivot_first_per_code(
        lab_results.where(is_eligible).withColumn(
            "result", F.col("lborres").try_cast("double")
        ),
        key="usubjid",
        code="lbtestcd",
        columns=_COLUMN_BY_TEST_CODE,
        value=F.col("result"),
        order=F.col("rec_id"),
    )
    return first_results.withColumns(
        {
            column: _clean_lab_value(code)
            for code, column in _COLUMN_BY_TEST_CODE.items()
        }
    )


def _clean_lab_value(test_code: str) -> Column:
    value = to_standard_unit(F.col(_COLUMN_BY_TEST_CODE[test_code]), F.lit(test_code))
    return F.when(value.between(*LAB_LIMITS[test_code]), value)


def import_lab_results(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one wide row of unit-converted, range-checked admission lab results per subject."""
    labs = build_admission_labs(
        Delivery(spark, data_dir)["lab_results"], settings.day_one_lab_studies
    )
    return TableStore.open(spark, data_dir, store_dir).write("import_lab_results", labs)
