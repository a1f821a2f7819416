"""Parse raw yes/no answers and numeric values entered by the sites."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

YES, NO = "Y", "N"

# A plain Spark cast would also accept NaN, Inf, 99F and 0x1p3 as numbers.
_NUMERIC_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

Limits = Mapping[str, tuple[float, float]]


def map_values(code: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a code in a small literal mapping, returning null for unmapped codes."""
    if not mapping:
        return F.lit(None)
    literals = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*literals), code)


def is_answered(answer: Column) -> Column:
    """Return whether the answer is exactly ``Y`` or ``N``."""
    return answer.isin(YES, NO)


def yes_no(answer: Column) -> Column:
    """Convert ``Y`` to true, ``N`` to false and anything else to null."""
    return F.when(answer == YES, True).when(answer == NO, False)


def is_numeric(text: Column) -> Column:
    """Return whether the text is a decimal or scientific number, ignoring surrounding spaces."""
    return text.rlike(_NUMERIC_PATTERN)


def numeral(text: Column) -> Column:
    """Parse numeric text as a double, returning null for other text such as ``<5`` or ``37,5``."""
    return F.when(is_numeric(text), text.try_cast("double"))


def number_within(text: Column) -> Column:
    """Parse a number after stripping everything but digits and dots, so ``P3D`` gives 3."""
    return numeral(F.regexp_replace(text, "[^0-9.]", ""))


def get_limits(test_code: Column, limits: Limits) -> tuple[Column, Column]:
    """Return a test's lower and upper plausibility limits, defaulting to infinite bounds."""
    lower = map_values(
        test_code, {test: float(low) for test, (low, _) in limits.items()}
    )
    upper = map_values(
        test_code, {test: float(high) for test, (_, high) in limits.items()}
    )
    return F.coalesce(lower, F.lit(-math.inf)), F.coalesce(upper, F.lit(math.inf))
