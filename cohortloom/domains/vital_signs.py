"""Vital signs: each subject's latest plausible readings at admission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.values import is_numeric, get_limits
from cohortloom.operators.selection import (
    pivot_first_per_code,
    latest_first,
    sortable_struct,
)
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

ADMISSION_CATEGORIES = (
    "SIGNS AND SYMPTOMS AT HOSPITAL ADMISSION",
    "SIGNS AND SYMPTOMS AT ADMISSION",
)

# Plausible (min, max) range for each vital sign, inclusive.
VITAL_LIMITS = {
    "BMI": (0, 100),
    "DIABP": (0, 300),
    "HEIGHT": (0, 250),
    "HR": (0, 250),
    "MAP": (0, 250),
    "MUARMCIR": (0, 100),
    "OXYSAT": (1, 100),
    "PULSE": (0, 250),
    "RESP": (0, 60),
    "SYSBP": (0, 250),
    "TEMP": (30, 44),
    "WEIGHT": (0, 300),
}

# Maps each oxygen saturation column to its oxygen source (vso2src) values.
OXYGEN_SOURCES = {
    "vs_oxysat_oxygen_therapy": ("OXYGEN THERAPY",),
    "vs_oxysat_room_air": ("ROOM AIR",),
    "vs_oxysat_unknown": ("", "UNKNOWN"),
}

_COLUMN_BY_TEST_CODE = {
    code: f"vs_{code.lower()}" for code in VITAL_LIMITS if code != "OXYSAT"
}
VITAL_COLUMNS = (*_COLUMN_BY_TEST_CODE.values(), *OXYGEN_SOURCES, "vs_oxysat")


def filter_plausible_readings(vital_signs: DataFrame) -> DataFrame:
    """Keep rows with a numeric value within the test's limits, adding the value as ``reading``."""
    return (
        vital_signs.where(is_numeric(F.col("vsstresn")))
        .withColumn("reading", F.col("vsstresn").try_cast("double"))
        .where(F.col("reading").between(*get_limits(F.col("vstestcd"), VITAL_LIMITS)))
    )


def get_admission_readings(vital_signs: DataFrame) -> DataFrame:
    """Return the plausible readings recorded on admission forms."""
    return filter_plausible_readings(
        vital_signs.where(F.col("vscat").isin(*ADMISSION_CATEGORIES))
    )


def admission_vitals(
    vital_signs: DataFrame, further_signs: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per subject with the latest plausible admission reading of each vital sign.

    Oxygen saturation is hard to interpret without the oxygen source, so it is also split into one
    column per source. It is set to null if the source is null or unrecognised.
    """
    column_by_code = _COLUMN_BY_TEST_CODE | {
        code: f"vs_{code.lower()}" for code in further_signs
    }
    latest_readings = pivot_first_per_code(
        get_admission_readings(vital_signs),
        key="usubjid",
        code="vstestcd",
        columns={**column_by_code, "OXYSAT": "oxysat"},
        value=F.struct("reading", "vso2src"),
        order=sortable_struct(latest_first("vsdy"), []),
    )
    oxysat_columns = [
        F.when(F.upper("oxysat.vso2src").isin(*sources), F.col("oxysat.reading")).alias(
            column
        )
        for column, sources in OXYGEN_SOURCES.items()
    ]
    return latest_readings.select(
        "usubjid",
        *(
            F.col(f"{column}.reading").alias(column)
            for column in column_by_code.values()
        ),
        *oxysat_columns,
    ).withColumn("vs_oxysat", F.coalesce(*OXYGEN_SOURCES))


def import_vital_signs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one wide row of admission vital signs per subject."""
    readings = Delivery(spark, data_dir)["vital_signs"]
    vitals = admission_vitals(readings, settings.further_vital_signs)
    return TableStore.open(spark, data_dir, store_dir).write(
        "import_vital_signs", vitals
    )
