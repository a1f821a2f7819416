"""Tests that streaming results match batch results regardless of micro-batching and restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from cohortloom.session import configured
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.extracts import write_extract
from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import Location
from cohortloom.streaming.admissions import WeeklyAdmissions
from cohortloom.streaming.intake import RecordIntake
from cohortloom.streaming.sessions import EntrySessions
from cohortloom.streaming.tables import BatchLog, KeyedTable, SnapshotTable
from cohortloom.streaming.treatments import IcuOxygen, TreatmentFlags
from cohortloom.streaming.vitals import AdmissionVitals
from tests.expected import DuckDbOracle, assert_matches
from tests.made_up import (
    EDGE_CASE_RULES,
    make_edge_case_tables,
    write_delivery,
    write_table,
)
from tests.worked import records, treatment_records

# Job class -> (streamed tables, SQL for the expected result, specifications that SQL depends on).
CASES = {
    AdmissionVitals: (
        ["vital_signs"],
        """SELECT usubjid, vstestcd, reading, rec_id, vsdy, vso2src
           FROM latest_admission_readings WHERE high IS NOT NULL""",
        ["latest_admission_readings"],
    ),
    TreatmentFlags: (
        ["interventions"],
        """SELECT usubjid, flag[7:] AS treatment, value AS treated
           FROM treatment_flags WHERE flag <> 'treat_oxygen_therapy'""",
        ["treatment_flags"],
    ),
    WeeklyAdmissions: (
        ["demographics"],
        """SELECT studyid, date_admit - dayofweek(date_admit)::INTEGER AS week_start,
                  count(*) AS n_admitted
           FROM import_demographics WHERE date_admit IS NOT NULL GROUP BY ALL""",
        ["import_demographics"],
    ),
    IcuOxygen: (
        ["interventions", "encounters"],
        """SELECT usubjid, bool_or(inoccur) AS icu_treat_oxygen_therapy,
                  (min(indy) FILTER (inoccur))::BIGINT AS first_day
           FROM classified_treatments JOIN import_icu_stays USING (usubjid)
           WHERE is_oxygen AND ever_icu AND hostdy <= indy GROUP BY usubjid""",
        ["classified_treatments", "import_icu_stays"],
    ),
    RecordIntake: (
        ["symptom_history"],
        """SELECT studyid, entered_at::DATE AS entry_date, count(*) AS n_records,
                  count(*) FILTER (coalesce(samodify, '') = '') AS n_uncoded,
                  count(*) FILTER (coalesce(saoccur, '') NOT IN ('Y', 'N')) AS n_unanswered
           FROM (SELECT DISTINCT * FROM symptom_history) GROUP BY ALL""",
        [],
    ),
    EntrySessions: (["symptom_history"], "FROM entry_sessions", ["entry_sessions"]),
}


def make_crashing_job(job_type, crash_batch_id):
    """Return a job subclass that crashes after writing a batch but before Spark commits it."""

    class CrashingJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            if batch_id == crash_batch_id:
                raise InterruptedError("killed")

    return CrashingJob


@pytest.mark.parametrize("job_type", CASES)
def test_recovers_from_crash_with_out_of_order_input(
    job_type, spark, awkward_expected, tmp_path
):
    source_tables, expected_sql, specs = CASES[job_type]
    inbox = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    rng = random.Random(0)
    shuffled = {
        t: rng.sample(rows, len(rows))
        for t, rows in make_edge_case_tables(seed=1).items()
    }
    write_table(inbox / "term_rules.parquet", "term_rules", EDGE_CASE_RULES)

    def write_input(name, row_slice):
        for table in source_tables:
            write_table(
                inbox / f"{table}.parquet" / f"{name}.parquet",
                table,
                shuffled[table][row_slice],
            )

    write_input("few", slice(60))
    write_input("more", slice(60, 250))
    with pytest.raises(StreamingQueryException, match="killed"):
        make_crashing_job(job_type, 1)(
            Delivery(spark, inbox), job_dir, files_per_batch=1
        ).catch_up()
    write_input("rest", slice(250, None))
    write_input("empty", slice(0))
    job = job_type(Delivery(spark, inbox), job_dir, files_per_batch=1)
    job.catch_up()

    assert_matches(job.result(), awkward_expected.query(expected_sql, *specs))
    if job_type is RecordIntake:
        expected_records = awkward_expected.query(
            "SELECT DISTINCT * FROM symptom_history"
        )
        assert_matches(job.landed.read(), expected_records)


def test_newer_icu_stay_updates_or_retracts_oxygen_flag(spark, tmp_path):
    inbox = tmp_path / "inbox"
    for table in ("interventions", "encounters"):
        (inbox / f"{table}.parquet").mkdir(parents=True)

    def ingest(name, table, *rows):
        write_table(inbox / f"{table}.parquet" / f"{name}.parquet", table, rows)
        return IcuOxygen(Delivery(spark, inbox), tmp_path / "job").catch_up().collect()

    oxygen = {
        "usubjid": "S1",
        "intrt": "Oxygen therapy",
        "inpresp": "Y",
        "inevintx": "",
    }
    stay = {"usubjid": "S1", "hodecod": "INTENSIVE CARE UNIT", "hooccur": "Y"}
    oxygen_rows = (
        oxygen | {"indy": 3, "inoccur": "Y"},
        oxygen | {"indy": 6, "inoccur": "N"},
    )
    assert ingest("days", "interventions", *oxygen_rows) == []
    assert ingest("early", "encounters", stay | {"hody": 1, "hostdy": 2}) == [
        ("S1", True, 3)
    ]
    assert ingest("later", "encounters", stay | {"hody": 2, "hostdy": 4}) == [
        ("S1", False, None)
    ]
    assert ingest("never", "encounters", stay | {"hody": 3, "hooccur": "N"}) == []


def test_inbox_supports_single_files_and_csv(
    spark, awkward_dir, awkward_expected, tmp_path
):
    _, expected_sql, specs = CASES[AdmissionVitals]
    write_extract(
        Delivery(spark, awkward_dir)["vital_signs"], str(tmp_path / "vital_signs.csv")
    )
    for name, inbox in (("single", awkward_dir), ("csv", tmp_path)):
        result = AdmissionVitals(Delivery(spark, inbox), tmp_path / name).catch_up()
        assert_matches(result, awkward_expected.query(expected_sql, *specs))


def test_csv_inbox_can_start_empty(spark, tmp_path):
    folder = tmp_path / "inbox" / "demographics.csv"
    folder.mkdir(parents=True)
    job = WeeklyAdmissions(Delivery(spark, folder.parent), tmp_path / "job")
    assert job.catch_up().collect() == []
    headers = "USUBJID,STUDYID,RFSTDTC,REC_ID,AGE,AGEU,SEX,ETHNIC,COUNTRY,ENTERED_AT"
    (folder / "first.csv").write_text(f"{headers}\nS1,A,2021-06-01,1,,,,,,\n")
    assert job.catch_up().collect() == [("A", date(2021, 5, 30), 1)]


def test_invalid_csv_file_fails_running_stream(spark, tmp_path):
    folder = tmp_path / "inbox" / "demographics.csv"
    folder.mkdir(parents=True)
    headers = "USUBJID,STUDYID,RFSTDTC,REC_ID,AGE,AGEU,SEX,ETHNIC,COUNTRY,ENTERED_AT"
    (folder / "first [1].csv").write_text(f"{headers}\r\nS1,A,2021-06-01,1,,,,,,\r\n")
    job = WeeklyAdmissions(
        Delivery(spark, folder.parent), tmp_path / "job", state_partitions=1
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, "1 second")
        deadline = time.monotonic() + 120
        while (
            not future.done() and time.monotonic() < deadline and job.result().isEmpty()
        ):
            time.sleep(0.2)
        (folder / ".draft").write_text("USUBJID\nS2\n")
        (folder / ".draft").rename(folder / "second.csv")
        with pytest.raises(
            StreamingQueryException, match="second.csv lacks column rec_id"
        ):
            future.result()
    assert (
        job.result().collect() == [("A", date(2021, 5, 30), 1)]
        and not spark.streams.active
    )


def run_batch(job, table, rows):
    """Write a new input file, run the job and return the number of state rows updated."""
    folder = Path(job.inbox.folder.path) / f"{table}.parquet"
    write_table(folder / f"{len(list(folder.glob('*')))}.parquet", table, rows)
    return job.run().recentProgress[0].stateOperators[0].numRowsUpdated


@pytest.fixture
def scanned(monkeypatch):
    """Capture the names of stored tables whose batch history is scanned during the test."""
    table_names, scan = set(), BatchLog.with_batches

    def spy(log, *args):
        table_names.add(Path(log.folder.path).name)
        return scan(log, *args)

    monkeypatch.setattr(BatchLog, "with_batches", spy)
    return table_names


def test_duplicate_registration_updates_only_affected_subject(spark, tmp_path, scanned):
    job = WeeklyAdmissions(Delivery(spark, tmp_path / "inbox"), tmp_path / "job")
    subjects = records(
        "usubjid", *zip(map(str, range(300))), studyid="A", rfstdtc=date(2021, 6, 1)
    )
    assert run_batch(job, "demographics", subjects) == 300
    for _ in range(2):
        assert run_batch(job, "demographics", subjects[:1]) == 1
        assert job.result().collect() == [("A", date(2021, 5, 30), 299)]
    assert not scanned


def test_emitted_answers_are_evicted_from_state_without_table_scans(
    spark, tmp_path, scanned
):
    def ingest(*answers):
        return run_batch(
            job, "interventions", treatment_records("usubjid intrt inoccur", *answers)
        )

    def count_buffered():
        state_df = spark.read.format("statestore").load(
            str(tmp_path / "job" / "checkpoint")
        )
        return dict(
            state_df.select(
                "key.treatment", F.size("value.groupState.usubjid")
            ).collect()
        )

    write_table(tmp_path / "inbox" / "term_rules.parquet", "term_rules", [])
    job = TreatmentFlags(Delivery(spark, tmp_path / "inbox"), tmp_path / "job")
    rare_treatments = [("S1", f"rarity{i}", "Y") for i in range(100)]
    ingest(*rare_treatments, *[("S1", "zinc", "Y")] * 9)
    assert count_buffered()["zinc"] == 9
    assert [ingest(("S2", "zinc", "N")), ingest(("S1", "zinc", "N"))] == [1, 0]
    assert (
        count_buffered()["zinc"] == 0
        and sum(count_buffered().values()) == 100
        and not scanned
    )
    assert sorted(job.result().collect()) == [
        ("S1", "zinc", True),
        ("S2", "zinc", False),
    ]


class TestEntrySessions:
    # This timestamp falls in a DST gap in the Spark session time zone; results must not change.
    START = datetime(2021, 3, 28, 2, 10)

    @pytest.fixture
    def job(self, spark, tmp_path):
        with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
            inbox = Delivery(spark, tmp_path / "inbox")
            yield EntrySessions(
                inbox, tmp_path / "job", files_per_batch=1, state_partitions=2
            )

    def entries(self, *rows):
        events = (
            (rec_id, subject, self.START + timedelta(minutes=offset))
            for rec_id, subject, offset in rows
        )
        return records("rec_id usubjid entered_at", *events)

    def test_sessions_close_and_merge_late_records(self, job, scanned):
        a = "STARVEL-001-A"
        b = "STARVEL-001-B"
        other = "STARVEL-002-C"
        fortnight = 14 * 1440
        first_batch = self.entries(
            (1, a, 0), (2, b, 30), (3, a, 90), (4, a, 200), (5, other, 0)
        )
        run_batch(
            job,
            "symptom_history",
            first_batch + self.entries((6, other, fortnight + 230)),
        )
        assert not scanned
        assert job.closed.read().count() == 3
        assert sorted(row.usubjid for row in job.running.read().collect()) == [a, other]

        gap_record = (7, b, 60)
        at_watermark = (8, b, 230)
        late_record = (9, other, -0.001)
        next_batch = self.entries(
            gap_record, at_watermark, late_record, (10, other, 3 * fortnight)
        )
        run_batch(job, "symptom_history", first_batch[:2] + next_batch)
        assert sorted(job.result().collect()) == [
            ("STARVEL-001", "2021-03-28 02:10:00", "2021-03-28 03:40:00", 4, 2),
            ("STARVEL-001", "2021-03-28 05:30:00", "2021-03-28 06:00:00", 2, 2),
            ("STARVEL-002", "2021-03-28 02:09:59", "2021-03-28 02:10:00", 2, 1),
            ("STARVEL-002", "2021-04-11 06:00:00", "2021-04-11 06:00:00", 1, 1),
            ("STARVEL-002", "2021-05-09 02:10:00", "2021-05-09 02:10:00", 1, 1),
        ]
        assert job.running.read().count() == 1
        assert sorted(row.rec_id for row in job.late_records.read().collect()) == [7, 9]
        batch_metrics = job.batches.with_batches().select(
            "batch", "n_records", "n_late"
        )
        assert sorted(batch_metrics.collect()) == [(0, 6, 0), (1, 4, 2)]

    @pytest.mark.usefixtures("as_if_huge")
    def test_dense_sessions_merge_across_watermark(self, job, tmp_path):
        rng = random.Random(0)
        subjects = [f"STARVEL-00{site}-{i}" for site in (1, 1, 1, 2) for i in range(9)]
        continuous_events = [
            (rng.choice(subjects[:9]), offset) for offset in range(0, 30_000, 25)
        ]
        random_events = [
            (rng.choice(subjects), rng.uniform(-9_000, 40_000)) for _ in range(900)
        ]
        rows = [
            (rec_id, *event)
            for rec_id, event in enumerate(continuous_events + random_events)
        ]
        entries = self.entries(
            *rng.sample(rows + rows[::9], len(rows) + len(rows[::9]))
        )
        for i in range(3):
            file = tmp_path / "inbox" / "symptom_history.parquet" / f"{i}.parquet"
            write_table(file, "symptom_history", entries[i::3])
        oracle = DuckDbOracle(
            write_delivery(tmp_path / "whole", symptom_history=entries)
        )
        oracle.check("entry_sessions", job.catch_up())


def test_batch_log_writes_are_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(Location(spark, str(tmp_path / "log")), "id bigint")
    assert log.read().collect() == []
    log.write(0, spark.range(0, 1))
    with pytest.raises(PySparkException, match="killed"):
        log.write(1, spark.range(90, 99).where("id < 98 OR raise_error('killed')"))
    assert log.read().collect() == [(0,)]
    log.write(1, spark.range(1, 2))
    log.write(1, spark.range(1, 2))
    assert sorted(spark.read.parquet(str(tmp_path / "log")).collect()) == [
        (0, 0),
        (1, 1),
    ]


def test_snapshot_table_accumulates_counts_and_drops_zero_totals(spark, tmp_path):
    counts = SnapshotTable(Location(spark, str(tmp_path)), "k string, n bigint")
    for batch_id, delta in ((0, 2), (1, 3), (1, 3), (2, -5)):
        counts.add(batch_id, literal_table(spark, [(None, delta)], counts.ddl), ["k"])
    assert (
        counts.read(before=2).collect() == [(None, 5)] and counts.read().collect() == []
    )


def test_keyed_table_upserts_and_deletes_match_dict_model(spark, tmp_path):
    table = KeyedTable(Location(spark, str(tmp_path)), "k string, v int", ["k"])
    rng, model = random.Random(0), {}
    for batch_id in range(7):
        changes = {
            k: rng.choice([None, batch_id]) for k in rng.sample([*"abcde", None], 3)
        }
        changes_df = literal_table(spark, changes.items(), "k string, v int")
        for _ in range(rng.choice([1, 2])):
            table.upsert(batch_id, changes_df, delete=F.col("v").isNull())
        assert dict(table.read(before=batch_id).collect()) == model
        model = {k: v for k, v in (model | changes).items() if v is not None}
    assert dict(table.read().collect()) == model
