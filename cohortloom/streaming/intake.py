"""Exactly-once ingestion of symptom records, with daily data entry counts per study."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortloom.functions.text import is_blank
from cohortloom.functions.values import yes_no
from cohortloom.sources.schemas import ddl
from cohortloom.streaming.job import StreamJob
from cohortloom.streaming.tables import BatchLog, SnapshotTable

ENTRY_DAY_KEYS = ["studyid", "entry_date"]

# These determine each record ID's state key, so they must not change when resuming a checkpoint.
_RANGE_BITS = 14
_N_SHARDS = 1 << 14


class RecordIntake(StreamJob):
    """Ingest each symptom record exactly once, no matter how late a duplicate arrives.

    The state holds all record IDs seen so far, so earlier batches are never reread.
    """

    output_mode = "append"

    @cached_property
    def landed(self) -> BatchLog:
        """All records ingested so far, deduplicated."""
        return BatchLog(self.folder / "landed", ddl("symptom_history"))

    @cached_property
    def daily_counts(self) -> SnapshotTable:
        """Total, uncoded and unanswered record counts per study and entry date."""
        return SnapshotTable(
            self.folder / "daily_counts",
            "studyid string, entry_date date, n_records bigint, n_uncoded bigint,"
            " n_unanswered bigint",
        )

    def changes(self) -> DataFrame:
        records_df = self.arrivals("symptom_history")
        payload_types = _get_payload_types(records_df)
        # One JSON string compresses far better in a shuffle than a dozen padded fields.
        payload_json = F.to_json(
            F.array(*(F.col(column).cast("string") for column in payload_types))
        )
        deduplicated_df = deduplicate_stream(
            records_df.select("rec_id", payload_json.alias("text"))
        )
        fields = F.from_json("text", "array<string>", {"mode": "FAILFAST"})
        values = (
            F.col("fields")[i].cast(dtype)
            for i, dtype in enumerate(payload_types.values())
        )
        return (
            deduplicated_df.withColumn("fields", fields)
            .select("rec_id", *values)
            .toDF("rec_id", *payload_types)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        landed_df = self.landed.write(batch_id, batch_df)
        self.daily_counts.add(batch_id, _count_daily_entries(landed_df), ENTRY_DAY_KEYS)

    def result(self) -> DataFrame:
        return self.daily_counts.read()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``rec_id``, emitting each record in the batch where it first arrives.

    Ranges of record IDs are hashed to *shards*, and the state holds the IDs seen per shard.
    Records entered together therefore stay colocated and compress well in both the shuffle and
    the output files. Each batch does one state lookup per shard it touches, so the shard count
    bounds the number of lookups regardless of how the IDs are distributed.
    """
    rec_id = F.col("rec_id")
    shard = F.pmod(F.xxhash64(F.shiftright(rec_id, _RANGE_BITS)), _N_SHARDS)
    # pandas conflates NaN with null, loses precision on bigints with nulls and rejects out-of-range
    # timestamps, so pass values as string bytes and route null IDs to a dedicated shard.
    payload_types = _get_payload_types(df)
    encoded_df = _deduplicate_before_shuffle(df).select(
        F.when(rec_id.isNull(), -1).otherwise(shard).alias("_shard"),
        F.coalesce(rec_id, F.lit(0)).alias("rec_id"),
        *(
            F.col(column).cast("string").cast("binary").alias(column)
            for column in payload_types
        ),
    )
    deduplicated_df = encoded_df.groupBy("_shard").applyInPandasWithState(
        _emit_unseen_records,
        encoded_df.schema,
        "gaps binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    values = {
        column: F.col(column).cast("string").cast(dtype)
        for column, dtype in payload_types.items()
    }
    values["rec_id"] = F.when(F.col("_shard") >= 0, rec_id)
    return deduplicated_df.select(
        *(values[column].alias(column) for column in df.columns)
    )


def _get_payload_types(df: DataFrame) -> dict[str, str]:
    return {column: dtype for column, dtype in df.dtypes if column != "rec_id"}


def _deduplicate_before_shuffle(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    A heavily duplicated record would otherwise cause skew and overload a single task.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(rec_ids: pa.Array) -> pa.Array:
        codes = rec_ids.dictionary_encode("encode").indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)

    return df.where(is_first_occurrence.asNondeterministic()("rec_id"))


def _emit_unseen_records(
    _shard: tuple[int], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a shard's new records. Seen IDs are stored sorted, delta-encoded and compressed."""
    seen_ids = np.frombuffer(
        zlib.decompress(state.get[0]) if state.exists else b"", "<i8"
    ).cumsum()
    n_seen_before = len(seen_ids)
    for pdf in arrivals:
        rec_ids, first_indices = np.unique(pdf["rec_id"].to_numpy(), return_index=True)
        insert_positions = seen_ids.searchsorted(rec_ids)
        is_new = insert_positions == seen_ids.searchsorted(rec_ids, "right")
        seen_ids = np.insert(seen_ids, insert_positions[is_new], rec_ids[is_new])
        yield pdf.take(first_indices[is_new])
    if len(seen_ids) > n_seen_before:
        state.update(
            (zlib.compress(np.diff(seen_ids, prepend=0).astype("<i8").tobytes(), 1),)
        )


def _count_daily_entries(df: DataFrame) -> DataFrame:
    return df.groupBy(
        "studyid", F.col("entered_at").cast("date").alias("entry_date")
    ).agg(
        F.count("*").alias("n_records"),
        F.count_if(is_blank(F.col("samodify"))).alias("n_uncoded"),
        F.count_if(yes_no(F.col("saoccur")).isNull()).alias("n_unanswered"),
    )
