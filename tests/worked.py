"""Helpers for building small synthetic inputs and asserting hand-computed results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortloom.domains.encounters import INTENSIVE_CARE
from cohortloom.domains.symptoms import AT_ADMISSION
from tests.expected import assert_same_rows


def records(columns: str, *rows: Sequence, **common_fields) -> list[dict]:
    """Build records in file order from space-separated column names, row values and common fields."""
    return [
        common_fields | dict(zip(columns.split(), row, strict=True)) for row in rows
    ]


def symptom_records(columns: str, *rows: Sequence, **common_fields) -> list[dict]:
    """Build symptom records, defaulting to an uncoded symptom present at admission."""
    defaults = {"usubjid": "S", "sacat": AT_ADMISSION, "samodify": "", "saoccur": "Y"}
    return records(columns, *rows, **defaults | common_fields)


def treatment_records(columns: str, *rows: Sequence, **common_fields) -> list[dict]:
    """Build treatment records, defaulting to a pre-specified treatment given during the stay."""
    defaults = {"usubjid": "S", "inpresp": "Y", "inevintx": "", "inoccur": "Y"}
    return records(columns, *rows, **defaults | common_fields)


def icu_records(columns: str, *rows: Sequence, **common_fields) -> list[dict]:
    """Build encounter records, defaulting to an ICU stay."""
    return records(
        columns, *rows, **{"hodecod": INTENSIVE_CARE, "hooccur": "Y"} | common_fields
    )


def assert_rows(df: DataFrame, columns: str, *expected_rows: Sequence) -> None:
    """Assert that the selected columns contain exactly the expected rows, in any order."""
    assert_same_rows(df.select(*columns.split()).collect(), expected_rows)
