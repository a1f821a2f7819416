"""Weekly admission counts, updated incrementally as subjects register."""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.calendar import week_start
from cohortloom.streaming.job import StreamJob
from cohortloom.streaming.tables import SnapshotTable


class WeeklyAdmissions(StreamJob):
    """Count admissions per study and week. A second registration permanently excludes a subject.

    The state is a per-subject aggregate: the first registration, the registration count, and the
    sum of their batch IDs. This is enough to determine whether a subject was counted before the
    current batch, without looking up other subjects or scanning history.
    """

    @cached_property
    def weekly_counts(self) -> SnapshotTable:
        """Admission counts for weeks with at least one counted subject."""
        ddl = "studyid string, week_start date, n_admitted bigint"
        return SnapshotTable(self.folder / "weekly_counts", ddl)

    def changes(self) -> DataFrame:
        week = week_start(F.col("rfstdtc")).alias("week_start")
        return (
            self.arrivals("demographics")
            .withColumn("batch", _batch_id())
            .groupBy("usubjid")
            .agg(
                F.min(F.struct("batch", "studyid", week)).alias("first"),
                F.count("*").alias("n_rows"),
                F.sum("batch").alias("batch_sum"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_batch = F.col("first.batch")
        n_duplicates = F.col("n_rows") - 1
        all_duplicates_in_batch = (
            F.col("batch_sum") - first_batch == n_duplicates * batch_id
        )
        was_counted = (first_batch < batch_id) & all_duplicates_in_batch
        delta = (
            F.when(n_duplicates == 0, 1)
            .when(was_counted, -1)
            .cast("bigint")
            .alias("n_admitted")
        )
        deltas_df = batch_df.select("first.studyid", "first.week_start", delta)
        valid_deltas_df = deltas_df.dropna(subset=["week_start", "n_admitted"])
        self.weekly_counts.add(batch_id, valid_deltas_df, ["studyid", "week_start"])

    def result(self) -> DataFrame:
        return self.weekly_counts.read()


def _batch_id() -> Column:
    """Return the micro-batch ID via a UDF, as Spark exposes it to tasks but not to expressions."""

    @F.arrow_udf("bigint")
    def repeat_batch_id(values: pa.Array) -> pa.Array:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pa.repeat(batch_id, len(values))

    return repeat_batch_id("rec_id")
