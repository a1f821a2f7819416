"""Parquet tables partitioned by micro-batch: an append-only log, snapshots and keyed upserts.

A micro-batch reads a table as it was ``before`` its own batch ID, so it produces the same result
when it is replayed after a restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import Location

_MAX_BATCH_ID = 2**62


class BatchLog:
    """An append-only table in which each micro-batch writes the partition ``batch=<id>``."""

    def __init__(self, folder: Location, ddl: str):
        self.folder = folder
        self.ddl = ddl
        self.columns = StructType.fromDDL(ddl).names

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch idempotently and return the rows stored in its partition.

        Like Spark's checkpoints, a partition is committed by a rename once it is fully written.
        """
        partition = self.folder / f"batch={batch_id}"
        if partition.exists():
            # Spark only commits streaming state when the batch's rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
            df.select(*self.columns).write.parquet(staging_dir.path)
            staging_dir.rename(partition)
        return partition.read_parquet(StructType.fromDDL(self.ddl))

    def read(self, before: int = _MAX_BATCH_ID) -> DataFrame:
        """Return the rows of all batches with an ID less than ``before``."""
        return self.with_batches(before).drop("batch")

    def with_batches(self, before: int = _MAX_BATCH_ID) -> DataFrame:
        """Return all rows written prior to batch ``before``, including the ``batch`` column."""
        spark = self.folder.spark
        ddl = f"{self.ddl}, batch bigint"
        if not self.folder.exists():
            return literal_table(spark, [], ddl)
        return (
            spark.read.schema(ddl)
            .parquet(self.folder.path)
            .where(F.col("batch") < before)
        )


class SnapshotTable(BatchLog):
    """A small table for which each micro-batch writes a full snapshot."""

    def read(self, before: int = _MAX_BATCH_ID) -> DataFrame:
        """Return the latest snapshot with a batch ID less than ``before``."""
        if (last_batch_id := self.last_batch(before)) < 0:
            return literal_table(self.folder.spark, [], self.ddl)
        return (self.folder / f"batch={last_batch_id}").read_parquet(
            StructType.fromDDL(self.ddl)
        )

    def last_batch(self, before: int = _MAX_BATCH_ID) -> int:
        """Return the latest committed batch ID less than ``before``, or -1 if there is none."""
        name_parts = (name.partition("=") for name in self.folder.names())
        batch_ids = (int(value) for column, _, value in name_parts if column == "batch")
        return max(
            (batch_id for batch_id in batch_ids if batch_id < before), default=-1
        )

    def add(self, batch_id: int, deltas: DataFrame, keys: Sequence[str]) -> None:
        """Add deltas to the running counts, dropping rows whose counts are all 0."""
        count_cols = [column for column in self.columns if column not in keys]
        totals = (
            self.read(before=batch_id)
            .unionByName(deltas)
            .groupBy(*keys)
            .agg(*(F.sum(column).alias(column) for column in count_cols))
        )
        self.write(
            batch_id,
            totals.where(F.exists(F.array(*count_cols), lambda total: total != 0)),
        )


class KeyedTable:
    """A large merge-on-read table with one row per key. Each batch writes only its changes.

    Reads keep the latest change per key, or the highest-ranked by ``precedence`` if provided.
    """

    def __init__(
        self,
        folder: Location,
        ddl: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        self.changes = BatchLog(folder, f"{ddl}, is_deleted boolean")
        self.keys, self.columns = list(keys), self.changes.columns[:-1]
        self._order = [*precedence, "batch"]

    def upsert(
        self, batch_id: int, df: DataFrame, delete: Column | bool = False
    ) -> None:
        """Upsert rows, or delete their keys where ``delete`` is true. Expects one row per key."""
        self.changes.write(batch_id, df.withColumn("is_deleted", F.lit(delete)))

    def read(self, before: int = _MAX_BATCH_ID) -> DataFrame:
        """Return the current row for each key, excluding deleted keys.

        A batch changes a key at most once, so partial aggregation before the shuffle gains little.
        It would also make each scan task sort its whole input, which is many times its file size.
        """
        values = F.struct(
            *(column for column in self.changes.columns if column not in self.keys)
        )
        return (
            self.changes.with_batches(before)
            .repartition(*self.keys)
            .groupBy(*self.keys)
            .agg(F.max_by(values, F.struct(*self._order)).alias("_current"))
            .where(~F.col("_current.is_deleted"))
            .select(*self.keys, "_current.*")
            .select(*self.columns)
        )
