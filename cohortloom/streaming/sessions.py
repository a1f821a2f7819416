"""Per-site data entry sessions, closed by a watermark and recomputed when late records arrive.

Spark's built-in session windows drop data behind the watermark and never reopen a session, so this
job tracks its own watermark: the maximum entry time across all previous batches, minus the allowed
lateness.

Time is divided into *slots* as wide as the session gap, so a site's records in one slot always
belong to the same session. Records are first reduced to partial aggregates (``tallies``) per site,
slot and subject, and sessionisation runs over the slots. The size of a site's window partition is
therefore bounded by its time range, regardless of record volume.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.functions.text import extract_site_code
from cohortloom.operators.joins import Lookup
from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.streaming.intake import deduplicate_stream
from cohortloom.streaming.job import StreamJob
from cohortloom.streaming.tables import BatchLog, KeyedTable, SnapshotTable

# Times are microseconds since a timezone-naive epoch, so time zone settings cannot shift them.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_SECOND = 1_000_000

_SESSION_KEYS = ["site", "first", "last"]
_SLOT_KEYS = ["site", "slot"]
_SUBJECT_COUNTS_SCHEMA = (
    "site string, usubjid string, first bigint, last bigint, n_records bigint"
)


class EntrySessions(StreamJob):
    """Sessionise symptom record entry per site, counting each session's records and subjects.

    A session is closed and evicted from the running state once only a late record could change it.
    Late records are logged separately, and adjacent closed sessions are recomputed with them.
    """

    output_mode = "append"

    @cached_property
    def closed(self) -> KeyedTable:
        """Sessions closed by the watermark."""
        ddl = "site string, first bigint, last bigint, n_records bigint, n_subjects bigint"
        return KeyedTable(self.folder / "closed", ddl, ["site", "first"])

    @cached_property
    def running(self) -> SnapshotTable:
        """Open sessions, with one row per session and subject."""
        return SnapshotTable(self.folder / "running", _SUBJECT_COUNTS_SCHEMA)

    @cached_property
    def tallies(self) -> BatchLog:
        """Partial aggregates of all records, reread only to recompute closed sessions."""
        return BatchLog(self.folder / "tallies", _SUBJECT_COUNTS_SCHEMA)

    @cached_property
    def late_records(self) -> BatchLog:
        """Records that were behind the watermark when they first arrived."""
        ddl = "rec_id bigint, usubjid string, entered_at timestamp_ntz"
        return BatchLog(self.folder / "late_records", ddl)

    @cached_property
    def batches(self) -> SnapshotTable:
        """Per-batch counts of new and late records, and the max entry time so far (``newest``)."""
        return SnapshotTable(
            self.folder / "batches", "n_records bigint, n_late bigint, newest bigint"
        )

    def changes(self) -> DataFrame:
        return deduplicate_stream(
            self.arrivals("symptom_history").select(*self.late_records.columns)
        )

    @released_scratch()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialise(batch_df).withColumn(
            "time", _to_epoch_micros(F.col("entered_at"))
        )
        (prev_max_time,) = (
            self.batches.read(before=batch_id).agg(F.max("newest")).first()
        )
        is_late = F.col("time") < self._watermark(prev_max_time)
        max_time_expr = F.greatest(F.max("time"), F.lit(prev_max_time).cast("bigint"))
        batch_stats = records_df.agg(
            F.count("*"), F.count_if(is_late), max_time_expr
        ).first()
        _, n_late, max_time = batch_stats

        batch_aggs_df = self.tallies.write(batch_id, self._tallied(records_df))
        partial_aggs_df = self.running.read(before=batch_id).union(batch_aggs_df)
        reopened_df = partial_aggs_df.select(*_SESSION_KEYS).limit(0)
        if n_late:
            self.late_records.write(batch_id, records_df.where(is_late))
            late_aggs_df = batch_aggs_df.where(
                F.col("first") < self._watermark(prev_max_time)
            )
            reopened_df = materialise(self._next_to(late_aggs_df, batch_id))
            partial_aggs_df = partial_aggs_df.union(
                self._recalled(reopened_df, batch_id)
            )

        subject_counts_df = materialise(self._by_session(partial_aggs_df))
        is_closed = F.col("last") + self._gap < self._watermark(max_time)
        self.running.write(batch_id, subject_counts_df.where(~is_closed))
        # Delete the stored row of any reopened session that now starts earlier or remains open.
        changes_df = _aggregate_sessions(subject_counts_df.where(is_closed)).join(
            reopened_df.select(*self.closed.keys), self.closed.keys, "full"
        )
        self.closed.upsert(batch_id, changes_df, delete=F.col("last").isNull())
        self.batches.write(
            batch_id,
            literal_table(batch_df.sparkSession, [batch_stats], self.batches.ddl),
        )

    def result(self) -> DataFrame:
        # The batch stats row is written last, so all tables are read as of one completed batch.
        n_completed = self.batches.last_batch() + 1
        sessions_df = self.closed.read(n_completed).union(
            _aggregate_sessions(self.running.read(n_completed))
        )
        bounds = (
            _format_timestamp(F.col(bound)).alias(f"{bound}_entry")
            for bound in ("first", "last")
        )
        return sessions_df.select("site", *bounds, "n_records", "n_subjects")

    @property
    def _gap(self) -> int:
        return self.settings.session_gap_minutes * 60 * _MICROS_PER_SECOND

    def _watermark(self, max_time: int | None) -> Column:
        return (
            F.lit(max_time).cast("bigint")
            - self.settings.lateness_days * 86_400 * _MICROS_PER_SECOND
        )

    def _slot(self, time_col: str) -> Column:
        width = max(self._gap, 1)
        return F.expr(f"(`{time_col}` - pmod(`{time_col}`, {width})) DIV {width}")

    def _tallied(self, records_df: DataFrame) -> DataFrame:
        return records_df.groupBy("usubjid", self._slot("time")).agg(
            extract_site_code(F.col("usubjid")).alias("site"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("n_records"),
        )

    def _with_slots(self, sessions_df: DataFrame, margin: int) -> DataFrame:
        slots = F.sequence(self._slot("first") - margin, self._slot("last") + margin)
        return sessions_df.select(*_SESSION_KEYS, F.explode(slots).alias("slot"))

    def _next_to(self, late_aggs_df: DataFrame, batch_id: int) -> DataFrame:
        """Find closed sessions that overlap or are adjacent to a slot with late records."""
        late_slots_df = late_aggs_df.select("site", self._slot("first").alias("slot"))
        session_slots_df = self._with_slots(self.closed.read(before=batch_id), margin=1)
        return (
            session_slots_df.join(late_slots_df.distinct(), _SLOT_KEYS)
            .select(*_SESSION_KEYS)
            .distinct()
        )

    def _recalled(self, reopened_df: DataFrame, batch_id: int) -> DataFrame:
        """Load partial aggregates for reopened sessions, skipping files that predate them all."""
        min_time, max_time = reopened_df.agg(F.min("first"), F.max("last")).first()
        stored_df = self.tallies.read(before=batch_id).where(
            F.col("first").between(min_time, max_time)
        )
        slot_lookup = Lookup(
            self._with_slots(reopened_df, margin=0).select(*_SLOT_KEYS), _SLOT_KEYS
        )
        slotted_df = stored_df.withColumn("slot", self._slot("first"))
        return slot_lookup.join_to(slotted_df, "left_semi", spread_by="usubjid").select(
            *stored_df.columns
        )

    def _by_session(self, partial_aggs_df: DataFrame) -> DataFrame:
        """Sum record counts per session and subject, including the session's start and end time."""
        slotted_df = partial_aggs_df.withColumn("slot", self._slot("first"))
        site_window = Window.partitionBy("site").orderBy("slot")
        session_window = Window.partitionBy("site", "no")
        prev_end = F.max("last").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_bounds_df = (
            slotted_df.groupBy(*_SLOT_KEYS)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn("is_after_pause", F.col("first") - prev_end > self._gap)
            .withColumn("no", F.count_if("is_after_pause").over(site_window))
            .withColumn("first", F.min("first").over(session_window))
            .withColumn("last", F.max("last").over(session_window))
        )
        session_lookup = Lookup(
            materialise(session_bounds_df.select("slot", *_SESSION_KEYS)), _SLOT_KEYS
        )
        return (
            session_lookup.join_to(
                slotted_df.drop("first", "last"), "inner", spread_by="usubjid"
            )
            .groupBy(*_SESSION_KEYS, "usubjid")
            .agg(F.sum("n_records").alias("n_records"))
        )


def _aggregate_sessions(subject_counts_df: DataFrame) -> DataFrame:
    return subject_counts_df.groupBy(*_SESSION_KEYS).agg(
        F.sum("n_records").alias("n_records"), F.count("*").alias("n_subjects")
    )


def _to_epoch_micros(timestamp: Column) -> Column:
    return (
        (timestamp - F.expr(_EPOCH)).cast("decimal(20, 6)") * _MICROS_PER_SECOND
    ).cast("bigint")


def _format_timestamp(micros: Column) -> Column:
    """Format epoch microseconds with second precision, e.g. ``2021-03-04 17:05:09``."""
    seconds = (
        (micros - F.pmod(micros, _MICROS_PER_SECOND)).cast("decimal(20)")
        / _MICROS_PER_SECOND
    ).cast("bigint")
    return (F.expr(_EPOCH) + seconds.cast("interval second")).cast("string")
