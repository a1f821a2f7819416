"""Validate a delivery before import and quarantine invalid records for the sites to review."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.values import NO, YES, is_numeric
from cohortloom.operators.joins import Lookup, union_all
from cohortloom.operators.ordering import storage_position
from cohortloom.operators.sieve import BitmapFilter, integer_bit_position
from cohortloom.session import run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise
from cohortloom.sources.schemas import DOMAINS
from cohortloom.sources.store import TableStore

RECORD_PROBLEMS = ("bad_answer", "not_numeric", "ends_before_start", "after_pull")
PROBLEMS = ("sent_twice", "unknown_subject", *RECORD_PROBLEMS)


def _build_record_checks(settings: Settings) -> dict[str, dict[str, Column]]:
    """Return the row-level checks for each table, keyed by problem name."""

    def check_answer(column: str) -> dict[str, Column]:
        return {"bad_answer": ~F.col(column).isin(YES, NO, "U", "")}

    def check_numeric(column: str) -> dict[str, Column]:
        return {"not_numeric": (F.col(column) != "") & ~is_numeric(F.col(column))}

    def check_interval(start: str, end: str) -> dict[str, Column]:
        return {"ends_before_start": F.col(end) < F.col(start)}

    return {
        "demographics": {"after_pull": F.col("rfstdtc") > settings.pull_date},
        "reproductive": check_answer("rpstresc"),
        "vital_signs": check_numeric("vsstresn"),
        "lab_results": check_numeric("lborres"),
        "encounters": check_answer("hooccur") | check_interval("hostdy", "hoendy"),
        "symptom_history": check_answer("saoccur"),
        "interventions": check_answer("inoccur") | check_interval("instdy", "inendy"),
    }


def find_unknown_subjects(delivery: Delivery) -> DataFrame:
    """Return each ``usubjid`` with records but no demographics row, flagged ``unknown_subject``.

    Loading each table also validates its schema.
    """

    def select_subject_ids(table: str) -> DataFrame:
        return delivery[table].select(
            "usubjid", F.lit(table != "demographics").alias("elsewhere")
        )

    return (
        union_all(
            run_concurrently(
                delivery.spark,
                (partial(select_subject_ids, table) for table in DOMAINS),
            )
        )
        .groupBy("usubjid")
        .agg(F.every("elsewhere").alias("unknown_subject"))
        .where("unknown_subject")
    )


def prefilter_invalid_rows(
    delivery: Delivery, unknown_subjects: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Return each table's invalid rows in full, including duplicates and a few false positives.

    Filtering happens map-side, so the other rows are never shuffled.
    """
    checks = _build_record_checks(settings)
    unknown_filter = BitmapFilter.of(unknown_subjects, F.xxhash64("usubjid"))

    def prefilter_table(table: str) -> DataFrame:
        rows = delivery[table]
        duplicate_filter = BitmapFilter.of_repeated(
            rows, integer_bit_position("rec_id")
        )
        flagged_rows = unknown_filter.marked(
            duplicate_filter.marked(rows, "_repeated"), "_unknown"
        )
        is_candidate = F.greatest(
            "_repeated", "_unknown", *checks.get(table, {}).values()
        )
        return materialise(flagged_rows.where(is_candidate).select(*rows.columns))

    return dict(
        zip(
            DOMAINS,
            run_concurrently(
                delivery.spark, (partial(prefilter_table, t) for t in DOMAINS)
            ),
        )
    )


def find_invalid_records(
    tables: Mapping[str, DataFrame], unknown_subjects: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per invalid record: ``table_name``, ``rec_id``, ``usubjid`` and ``problems``.

    Only IDs and check results are shuffled.
    """
    checks = _build_record_checks(settings)

    def apply_checks(table: str) -> DataFrame:
        table_checks = checks.get(table, {})
        return tables[table].select(
            F.lit(table).alias("table_name"),
            "rec_id",
            "usubjid",
            *(
                table_checks.get(problem, F.lit(False)).alias(problem)
                for problem in RECORD_PROBLEMS
            ),
            # Duplicate records differ only in their position in the source files.
            F.xxhash64(storage_position(tables[table])).alias("position"),
        )

    rows = union_all(map(apply_checks, DOMAINS))
    problems = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in PROBLEMS))
    )
    return (
        Lookup(unknown_subjects, ["usubjid"])
        .join_to(rows, "left", spread_by="position")
        .groupBy("table_name", "rec_id", "usubjid", *RECORD_PROBLEMS, "unknown_subject")
        .agg((F.count("*") > 1).alias("sent_twice"))
        .where(F.greatest(*PROBLEMS))
        .select("table_name", "rec_id", "usubjid", problems.alias("problems"))
    )


def quarantined(rows: DataFrame, table: str, faults: DataFrame) -> DataFrame:
    """Return a table's invalid records, deduplicated, with all columns and their problems."""
    problems = faults.where(F.col("table_name") == table).select("rec_id", "problems")
    if Lookup(problems, ["rec_id"]).fits_broadcast:
        return rows.join(F.broadcast(problems), "rec_id").distinct()
    # Deduplicating first drops duplicates before the shuffle, and the join reuses its partitioning.
    return rows.dropDuplicates(["rec_id"]).join(problems.hint("merge"), "rec_id")


def validate_extracts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per record and validation problem, without modifying the delivery.

    Writes invalid records to ``quarantine/<table>`` in the store, and record counts per table and
    problem to ``problem_counts``.
    """
    delivery = Delivery(spark, data_dir)
    store = TableStore.open(spark, data_dir, store_dir)
    unknown_subjects = materialise(find_unknown_subjects(delivery))
    candidates = prefilter_invalid_rows(delivery, unknown_subjects, settings)
    faults = materialise(find_invalid_records(candidates, unknown_subjects, settings))
    violations = faults.select(
        "table_name", "rec_id", F.explode("problems").alias("problem"), "usubjid"
    )
    counts = violations.groupBy("table_name", "problem").agg(
        F.count("*").alias("n_records")
    )

    def write_quarantine(table: str) -> DataFrame:
        return store.write(
            f"quarantine/{table}", quarantined(candidates[table], table, faults)
        )

    quarantine_writes = (partial(write_quarantine, table) for table in DOMAINS)
    run_concurrently(
        spark, [*quarantine_writes, partial(store.write, "problem_counts", counts)]
    )
    return violations
