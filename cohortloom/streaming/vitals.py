"""Streaming job that incrementally updates admission vital signs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.domains.vital_signs import VITAL_LIMITS, get_admission_readings
from cohortloom.operators.selection import first_per_key, latest_first
from cohortloom.streaming.job import StreamJob
from cohortloom.streaming.tables import KeyedTable


class AdmissionVitals(StreamJob):
    """Track the latest plausible admission reading for each subject and vital sign.

    The state holds one reading per subject and vital sign. A new reading replaces it only if it is
    for a later day, or for the same day with a lower record ID.
    """

    @cached_property
    def readings(self) -> KeyedTable:
        """The latest readings, keyed by subject and vital sign."""
        return KeyedTable(
            self.folder / "readings",
            "usubjid string, vstestcd string, reading double, rec_id bigint, vsdy double,"
            " vso2src string",
            keys=["usubjid", "vstestcd"],
        )

    def changes(self) -> DataFrame:
        known_vitals = self.arrivals("vital_signs").where(
            F.col("vstestcd").isin(*VITAL_LIMITS)
        )
        valid_readings = get_admission_readings(known_vitals).select(
            *self.readings.columns
        )
        return first_per_key(valid_readings, self.readings.keys, latest_first("vsdy"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.readings.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.readings.read()
