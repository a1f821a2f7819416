"""Parse ISO 8601 and free-text durations, such as ``P1DT12H``, ``36 hours`` or ``ca. 1.5 d.``.

Parsing ignores case and surrounding spaces, and a number without a unit means days. Months and
years have no fixed length, so ``P1M`` is invalid, as are negative numbers and any extra words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.functions.values import map_values

SECONDS_PER_DAY = 86_400

# Units are listed in ISO 8601 duration order.
_SECONDS_PER_UNIT = {
    "w": 7 * SECONDS_PER_DAY,
    "d": SECONDS_PER_DAY,
    "h": 3_600,
    "m": 60,
    "s": 1,
}

_NUMBER_PATTERN = r"([0-9]++(?:\.[0-9]++)?+)"
_WEEKS, _DAYS, *_TIME = (f"(?:{_NUMBER_PATTERN}{unit})?" for unit in _SECONDS_PER_UNIT)
_ISO_PATTERN = rf"\Ap(?!\z){_WEEKS}{_DAYS}(?:t(?!\z){''.join(_TIME)})?\z"
_FREE_TEXT_PATTERN = (
    rf"\A(?:ca\.)? *{_NUMBER_PATTERN} *(?:(?=(.))(?:[hdw]|hours?|days?|weeks?)\.?)?\z"
)

# Spark's day-time interval type overflows slightly above this value.
_MAX_INTERVAL_DAYS = 100_000_000


def parse_duration_seconds(text: Column) -> Column:
    """Parse a duration into seconds, returning null for invalid text."""
    normalised = F.lower(F.trim(text))

    def extract_number(pattern: str, group: int) -> Column:
        return F.coalesce(
            F.regexp_extract(normalised, pattern, group).try_cast("double"), F.lit(0.0)
        )

    iso_seconds = sum(
        extract_number(_ISO_PATTERN, group) * seconds
        for group, seconds in enumerate(_SECONDS_PER_UNIT.values(), 1)
    )
    unit_seconds = map_values(
        F.regexp_extract(normalised, _FREE_TEXT_PATTERN, 2),
        _SECONDS_PER_UNIT | {"": SECONDS_PER_DAY},
    )
    return F.when(normalised.rlike(_ISO_PATTERN), iso_seconds).when(
        normalised.rlike(_FREE_TEXT_PATTERN),
        extract_number(_FREE_TEXT_PATTERN, 1) * unit_seconds,
    )


def parse_duration_days(text: Column) -> Column:
    """Parse a duration into days, returning null for invalid text."""
    return parse_duration_seconds(text) / SECONDS_PER_DAY


def parse_duration_interval(text: Column) -> Column:
    """Parse a duration into a day-time interval, returning null if invalid or out of range."""
    seconds = parse_duration_seconds(text)
    valid_seconds = F.when(seconds <= _MAX_INTERVAL_DAYS * SECONDS_PER_DAY, seconds)
    return valid_seconds.cast("decimal(19, 6)").cast("interval day to second")
