"""Streaming jobs that incrementally update treatment flags."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortloom.domains.encounters import get_icu_answers
from cohortloom.domains.treatments import (
    ICU_OXYGEN_FLAG,
    harmonised_treatments,
    has_own_column,
    is_oxygen,
)
from cohortloom.operators.selection import latest_first, sortable_struct
from cohortloom.streaming.job import StreamJob
from cohortloom.streaming.tables import KeyedTable
from cohortloom.vocabulary.loading import load_vocabularies
from cohortloom.vocabulary.terms import TREATMENT_TERMS

SUBJECT_TREATMENT_KEYS = ["usubjid", "treatment"]

_FLAG_SCHEMA = "usubjid string, treatment string, treated boolean"
_THRESHOLD_SALT = -1


def _read_harmonised_treatments(job: StreamJob) -> DataFrame:
    vocabulary = load_vocabularies(job.inbox, job.settings)[TREATMENT_TERMS]
    sample_df = job.inbox.preview("interventions", job.files_per_batch)
    return harmonised_treatments(job.arrivals("interventions"), vocabulary, sample_df)


class TreatmentFlags(StreamJob):
    """Track whether each subject received each common treatment.

    A treatment's records are buffered in state until their count reaches the minimum, then emitted
    together. A micro-batch therefore only looks up state for its own treatments and scans no table.
    Keys are salted because one treatment can make up a third of the stream. At most the minimum
    number of its rows per Arrow batch go through its state, enough to prove that it is common.
    """

    output_mode = "append"

    @cached_property
    def flags(self) -> KeyedTable:
        """Flags for treatments that reached the minimum. True is never overwritten by false."""
        return KeyedTable(
            self.folder / "flags",
            _FLAG_SCHEMA,
            SUBJECT_TREATMENT_KEYS,
            precedence=["treated"],
        )

    def changes(self) -> DataFrame:
        minimum = self.settings.treatment_minimum
        return (
            _read_harmonised_treatments(self)
            .where(has_own_column())
            .select(*SUBJECT_TREATMENT_KEYS, F.col("inoccur").alias("treated"))
            .mapInArrow(
                partial(_assign_salts, minimum=minimum), f"{_FLAG_SCHEMA}, lane bigint"
            )
            .groupBy("treatment", "lane")
            .applyInPandasWithState(
                partial(_buffer_until_threshold, minimum=minimum),
                _FLAG_SCHEMA,
                "is_common boolean, usubjid array<string>, treated array<boolean>",
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.flags.upsert(
            batch_id,
            batch.groupBy(*SUBJECT_TREATMENT_KEYS).agg(
                F.max("treated").alias("treated")
            ),
        )

    def result(self) -> DataFrame:
        return self.flags.read()


def _assign_salts(
    blocks: Iterator[pa.RecordBatch], minimum: int
) -> Iterator[pa.RecordBatch]:
    """Add the salt column ``lane`` to spread skewed treatments across groups.

    In each Arrow batch, a treatment's first ``minimum`` rows get ``_THRESHOLD_SALT`` and count
    towards the threshold. The rest are salted with the task's partition ID.
    """
    for record_batch in blocks:
        treatments = record_batch["treatment"].dictionary_encode().indices.to_pandas()
        is_threshold_row = treatments.groupby(treatments).cumcount() < minimum
        salts = np.where(
            is_threshold_row, _THRESHOLD_SALT, TaskContext.get().partitionId()
        )
        yield record_batch.append_column("lane", pa.array(salts, pa.int64()))


def _buffer_until_threshold(
    key: tuple[str, int],
    answers: Iterator[pd.DataFrame],
    state: GroupState,
    minimum: int,
) -> Iterator[pd.DataFrame]:
    treatment, salt = key
    is_common, subject_ids, flags = (
        state.get if state.exists else (salt != _THRESHOLD_SALT, [], [])
    )
    for pdf in answers:
        if is_common:
            yield pdf.drop(columns="lane")
            continue
        subject_ids = [*subject_ids, *pdf["usubjid"].tolist()]
        flags = [*flags, *pdf["treated"].tolist()]
        if len(subject_ids) >= minimum:
            yield pd.DataFrame(
                {"usubjid": subject_ids, "treatment": treatment, "treated": flags}
            )
            is_common, subject_ids, flags = True, [], []
        state.update((is_common, subject_ids, flags))


class IcuOxygen(StreamJob):
    """Track whether each ICU subject received oxygen on or after the day of ICU admission.

    To avoid a stream-stream join, the two streams are unioned and aggregated into a small state per
    subject: the latest ICU record, the last day with an oxygen record and the days oxygen was given.
    The flag is derived from that state, regardless of arrival order or changes to the admission day.
    """

    @cached_property
    def flags(self) -> KeyedTable:
        """Flags for subjects with an oxygen record on or after the day of ICU admission."""
        ddl = f"usubjid string, {ICU_OXYGEN_FLAG} boolean, first_day bigint"
        return KeyedTable(self.folder / "flags", ddl, ["usubjid"])

    def changes(self) -> DataFrame:
        icu_stays = get_icu_answers(self.arrivals("encounters")).select(
            "usubjid",
            sortable_struct(latest_first("hody"), ["ever_icu", "hostdy"]).alias(
                "answer"
            ),
        )
        oxygen = (
            _read_harmonised_treatments(self)
            .dropna(subset="indy")
            .where(is_oxygen(self.settings))
        )
        return (
            icu_stays.unionByName(
                oxygen.select("usubjid", "indy", "inoccur"), allowMissingColumns=True
            )
            .groupBy("usubjid")
            .agg(
                F.min("answer").alias("stay"),
                F.max("answer.ever_icu").alias("any_stay"),
                F.max("indy").alias("last_day_asked"),
                F.collect_set(F.when(F.col("inoccur"), F.col("indy"))).alias(
                    "days_given"
                ),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        icu_start_day = F.when(F.col("stay.ever_icu"), F.col("stay.hostdy"))
        first_day = F.array_min(
            F.filter("days_given", lambda day: day >= icu_start_day)
        ).cast("bigint")
        is_eligible = F.coalesce(F.col("last_day_asked") >= icu_start_day, F.lit(False))
        # Subjects who never reported an ICU stay have no row to delete.
        flags = batch.where("any_stay").withColumns(
            {"first_day": first_day, ICU_OXYGEN_FLAG: first_day.isNotNull()}
        )
        self.flags.upsert(batch_id, flags, delete=~is_eligible)

    def result(self) -> DataFrame:
        return self.flags.read()
