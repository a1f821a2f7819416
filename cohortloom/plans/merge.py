"""Incrementally update the stored subject table from successive data pulls.

Each pull is a full snapshot of all records to date. A subject's row is derived almost entirely from
that subject's own records, so only subjects whose records changed since the last pull are
reimported. The exception is the set of flag columns, which depends on counts across all subjects.
Two auxiliary tables are stored alongside the subject table:

* a digest of each subject's records, used to detect new, late-arriving, corrected and deleted
  records;
* all flag answers before frequency filtering, so a term that newly reaches its minimum count can be
  backfilled for the other subjects without recoding their records.

The subject table is written last and references the matching versions of both auxiliary tables, so
a merge that fails at any point leaves the previous state intact.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.flags import (
    FlagPivot,
    get_common_flags,
    get_flag_names,
    collapse_flags,
    select_flags,
)
from cohortloom.operators.joins import KeyFilter, union_all
from cohortloom.plans.cohort import REQUIRED_FLAGS, Cohort
from cohortloom.session import in_bounded_tasks, run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.schemas import DOMAINS, LOOKUPS
from cohortloom.sources.store import TableStore, Version

SUBJECTS_TABLE = "merged_subjects"
ANSWERS_TABLE = "merged_flag_answers"
DIGESTS_TABLE = "merged_record_digests"

PREVIOUS_PULL_DATE = datetime(2022, 7, 1)
REPORTED_COLUMNS = ("cov_det_id", "ever_icu", "vs_oxysat", "lab_crp", "outcome")


class _MergeBase(NamedTuple):
    """The stored tables to merge into, and a key filter for the subjects to replace."""

    subjects: DataFrame
    answers: DataFrame
    touched: KeyFilter


def compute_record_digests(delivery: Delivery) -> DataFrame:
    """Compute one digest per subject over all declared columns of their records."""

    def hash_records(table: str) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = (f"{column}, {column} IS NULL" for column in DOMAINS[table])
        hash_sql = f"xxhash64('{table}', {', '.join(hash_inputs)}) AS record"
        return delivery[table].selectExpr("usubjid", hash_sql)

    record_hashes = union_all(map(hash_records, DOMAINS))
    # Duplicates cancel out under XOR. The sum detects them, using only 20 bits to avoid overflow.
    digest = F.xxhash64(
        F.count("*"), F.bit_xor("record"), F.sum(F.pmod("record", 1 << 20))
    )
    return record_hashes.groupBy("usubjid").agg(digest.alias("digest"))


def merge_pull(
    pull: Delivery, store: TableStore, settings: Settings = DEFAULT_SETTINGS
) -> Version:
    """Update the stored subject table to match a full import of ``pull`` and return its version.

    An unchanged pull is a no-op. The first pull triggers a full import, as does any change to the
    rules, countries or settings, since those can affect every row.
    """
    current_version = store.latest(SUBJECTS_TABLE)
    if current_version is None or current_version.notes[
        "basis"
    ] != _compute_config_fingerprint(pull, settings):
        return import_pull(pull, store, settings)

    digests = materialise(compute_record_digests(pull))
    changed_keys = _find_changed_subjects(
        store.version(DIGESTS_TABLE, current_version.notes["digests"]).rows(), digests
    )
    if changed_keys.is_empty():
        return current_version

    answers_version = store.version(ANSWERS_TABLE, current_version.notes["answers"])
    merge_base = _MergeBase(
        current_version.rows(), answers_version.rows(), changed_keys
    )
    return _import_cohort(
        Cohort(pull.restrict(changed_keys.inside), settings), digests, store, merge_base
    )


def import_pull(
    pull: Delivery, store: TableStore, settings: Settings = DEFAULT_SETTINGS
) -> Version:
    """Replace the stored subject table with a full import, as the base for later merges."""
    return _import_cohort(
        Cohort(pull, settings), compute_record_digests(pull), store, earlier=None
    )


def _import_cohort(
    cohort: Cohort, digests: DataFrame, store: TableStore, earlier: _MergeBase | None
) -> Version:
    """Import the cohort's subjects and write them with any unchanged subjects from ``earlier``."""

    def write_answers() -> Version:
        answers = cohort.flag_answers()
        if earlier:
            answers = answers.unionByName(earlier.touched.outside(earlier.answers))
        return store.write_version(ANSWERS_TABLE, answers)

    answers_version, assembled_subjects, digests_version, config_fingerprint = (
        run_concurrently(
            cohort.delivery.spark,
            [
                write_answers,
                lambda: materialise(
                    cohort.assembled(*cohort.all_parts, countries=True)
                ),
                lambda: store.write_version(DIGESTS_TABLE, digests),
                lambda: _compute_config_fingerprint(cohort.delivery, cohort.settings),
            ],
        )
    )
    flag_names = get_common_flags(answers_version.rows(), REQUIRED_FLAGS)
    if earlier:
        imported_subjects = _align_flags(
            assembled_subjects,
            earlier.touched.inside(answers_version.rows()),
            flag_names,
        )
        unchanged_subjects = _align_flags(
            earlier.touched.outside(earlier.subjects),
            answers_version.rows(),
            flag_names,
        )
        subjects = imported_subjects.union(unchanged_subjects)
    else:
        subjects = _align_flags(assembled_subjects, answers_version.rows(), flag_names)
    return store.write_version(
        SUBJECTS_TABLE,
        subjects,
        basis=config_fingerprint,
        answers=answers_version.name,
        digests=digests_version.name,
    )


def _compute_config_fingerprint(pull: Delivery, settings: Settings) -> str:
    """Fingerprint the inputs that affect every row: the settings and lookup table contents."""
    lookup_hashes = union_all(
        pull[table].select(F.xxhash64(F.to_json(F.struct("*"))).alias("row"))
        for table in LOOKUPS
        if table in pull
    )
    return f"{lookup_hashes.agg(F.bit_xor('row')).first()[0]} {settings.to_json()}"


def _find_changed_subjects(before: DataFrame, after: DataFrame) -> KeyFilter:
    """Return a key filter for subjects whose digest changed. False positives are safe to reimport."""
    joined_digests = before.withColumnRenamed("digest", "earlier").join(
        after, "usubjid", "full"
    )
    changed_subjects = joined_digests.where(
        ~F.col("earlier").eqNullSafe(F.col("digest"))
    )
    return KeyFilter(changed_subjects, "usubjid")


def _align_flags(
    subjects: DataFrame, answers: DataFrame, flag_names: list[str]
) -> DataFrame:
    """Keep exactly the given flag columns, backfilling missing ones from ``answers``."""
    missing_flags = sorted(set(flag_names).difference(get_flag_names(subjects)))
    if missing_flags:
        subjects = FlagPivot.of(answers, missing_flags).added_to(subjects)
    return select_flags(subjects, flag_names)


def diff_subjects(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``change_kind`` and the new row, with flags collapsed, for each subject in either table."""

    def pack_into_struct(subjects: DataFrame, alias: str) -> DataFrame:
        collapsed = collapse_flags(subjects)
        return collapsed.select(
            "usubjid", F.struct(*collapsed.drop("usubjid").columns).alias(alias)
        )

    change_kind = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "deleted")
        .when(F.col("before").eqNullSafe(F.col("after")), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_into_struct(before, "before")
        .join(pack_into_struct(after, "after"), "usubjid", "full")
        .select("usubjid", change_kind.alias("change_kind"), "after.*")
    )


@released_scratch()
@in_bounded_tasks
def update_subjects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge a pull into the stored subject table and return every subject with its change kind."""
    store = TableStore.open(spark, data_dir, store_dir)
    previous_version = store.latest(SUBJECTS_TABLE)
    merged_subjects = merge_pull(Delivery(spark, data_dir), store, settings).rows()
    return diff_subjects(
        (
            previous_version.rows()
            if previous_version
            else merged_subjects.where(F.lit(False))
        ),
        merged_subjects,
    )


@released_scratch()
@in_bounded_tasks
def merge_new_pull(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    previous_pull: datetime = PREVIOUS_PULL_DATE,
) -> DataFrame:
    """Store the subject table as of ``previous_pull``, merge the full pull and report the changes."""
    pull = Delivery(spark, data_dir)
    store = TableStore.open(spark, data_dir, store_dir)
    cutoff = F.lit(previous_pull.isoformat()).cast("timestamp_ntz")
    baseline_pull = pull.restrict(lambda df: df.where(F.col("entered_at") < cutoff))
    import_pull(baseline_pull, store, settings)
    return update_subjects(spark, data_dir, store_dir, settings).select(
        "usubjid", "change_kind", *REPORTED_COLUMNS, "flags_true", "flags_false"
    )
