"""Base class for streaming jobs that handles starting, stopping and resuming queries."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortloom.session import configured
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.csv_files import escape_glob_path
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.locations import Location, released_scratch
from cohortloom.sources.schemas import ddl
from cohortloom.streaming.tables import BatchLog
from cohortloom.workers import ship_package

# Without a watermark the state grows with the cohort, so keep it in RocksDB instead of on the heap.
# Explicit session settings take precedence.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state partition has its own write buffers, and an executor may host many partitions.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

ROWS_PER_STATE_TASK = 500_000


def estimate_state_partitions(spark: SparkSession, rows_per_batch: int) -> int:
    """Return the state partition count for a batch size, rounded up to a multiple of the cores.

    Each task sorts its entire partition of a batch, and Spark never splits a state partition.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows_per_batch / (cores * ROWS_PER_STATE_TASK)))


class StreamJob(ABC):
    """Incrementally update tables in ``folder`` as files arrive in a delivery's table folders.

    The Spark checkpoint is stored in the same folder, which must be on shared storage. A job
    started on a previously used folder resumes from that checkpoint.

    CSV headers vary between files, but a stream has a fixed schema. A separate landing query
    therefore converts each CSV table's new files to Parquet for the job to read.

    Args:
        files_per_batch: Maximum number of files per table in each micro-batch.
        state_partitions: Number of state partitions; defaults to the session's shuffle
            partitions. It cannot be changed after the first run, so allow for growth:
            call ``estimate_state_partitions`` with the largest expected batch size.
    """

    output_mode = "update"

    def __init__(
        self,
        inbox: Delivery,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        files_per_batch: int = 1000,
        state_partitions: int | None = None,
    ):
        self.inbox, self.settings = inbox, settings
        self.files_per_batch = files_per_batch
        self.state_partitions = state_partitions
        self.folder = Location(inbox.spark, str(folder))
        self._landings: dict[str, BatchLog] = {}

    @abstractmethod
    def changes(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. The last batch may be replayed on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def arrivals(self, table: str) -> DataFrame:
        """Read an input table as a stream."""
        if not self.inbox.is_csv(table):
            return self.inbox.stream(table, self.files_per_batch)
        landing_log = self._landings[table] = BatchLog(
            self.folder / "from_csv" / table, ddl(table)
        )
        if not landing_log.folder.exists():
            landing_log.folder.claim_folder()
        reader = self.inbox.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.load(
            landing_log.folder.path,
            "parquet",
            landing_log.ddl,
            recursiveFileLookup=True,
        )

    def run(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process new files every ``trigger_interval`` (e.g. ``"5 minutes"``), or once if omitted.

        Blocks until the main query terminates, then returns it. If the main query or any landing
        query fails or is stopped, all of them stop.
        """
        spark = self.inbox.spark
        changes_df = self.changes()
        ship_package(spark)
        conf = {
            key: spark.conf.get(key, None) or value for key, value in STATE_CONF.items()
        }
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        queries = []

        def start_query(
            df: DataFrame, mode: str, checkpoint_name: str, batch_fn: Callable
        ) -> None:
            writer = (
                df.writeStream.outputMode(mode)
                .trigger(**trigger)
                .foreachBatch(batch_fn)
            )
            # A query copies the session configuration when it starts.
            with configured(spark, conf):
                queries.append(
                    writer.start(
                        checkpointLocation=(self.folder / checkpoint_name).path
                    )
                )
            exit_stack.callback(queries[-1].stop)
            if not trigger_interval:
                queries[-1].awaitTermination()

        with ExitStack() as exit_stack:
            for table in self._landings:
                files_df = self.inbox.arriving_files(table, self.files_per_batch)
                start_query(
                    files_df,
                    "append",
                    f"checkpoint_of_{table}",
                    partial(self._land, table),
                )
            start_query(changes_df, self.output_mode, "checkpoint", self.apply)
            while not any(query.awaitTermination(1) for query in queries):
                pass
        return queries[-1]

    def catch_up(self) -> DataFrame:
        """Process all currently available files, stop, and return the result."""
        self.run()
        return self.result()

    @released_scratch()
    def _land(self, table: str, files_df: DataFrame, batch_id: int) -> None:
        if paths := [escape_glob_path(file.path) for file in files_df.collect()]:
            self._landings[table].write(
                batch_id, read_extract(self.inbox.spark, table, *paths)
            )
