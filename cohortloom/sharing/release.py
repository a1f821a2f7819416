"""Build a k-anonymous release of the analysis table.

Every released subject shares five quasi-identifiers (region, country, period, age band and sex)
with at least k - 1 others. Subjects are released at the finest generalisation level that satisfies
this: first by month and five-year age band, then at progressively coarser levels. Subjects that
remain after the last level are suppressed.

Outcomes and flags are not generalised, so someone who knows many of a subject's findings may still
re-identify the row, and all subjects in a group may have the same outcome.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.functions.quoting import quoted
from cohortloom.operators.flags import get_flag_names, collapse_flags
from cohortloom.operators.joins import Lookup
from cohortloom.plans.analysis_table import build_analysis_table
from cohortloom.plans.cohort import Cohort
from cohortloom.session import in_bounded_tasks
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.locations import (
    materialise,
    materialise_with_cleanup,
    released_scratch,
)
from cohortloom.sources.store import TableStore

log = logging.getLogger(__name__)

QUASI_IDENTIFIERS = ("region", "country", "period", "age_band", "sex")

# Per level, the analysis table column for each quasi-identifier, or None if it is suppressed.
GENERALISATION_LEVELS = (
    ("region", "slider_country", "slider_monthyear", "agegp5", "slider_sex"),
    ("region", "slider_country", "calendar_year_admit", "slider_agegp10", "slider_sex"),
    ("region", None, "calendar_year_admit", "slider_agegp10", "slider_sex"),
    (None, None, None, "slider_agegp10", "slider_sex"),
)
SENSITIVE_COLUMNS = ("outcome", "slider_icu_ever")

_GROUP_KEYS = ("coarsening", *QUASI_IDENTIFIERS)
_GENERALISATION_COLUMNS = sorted(
    {column for columns in GENERALISATION_LEVELS for column in columns if column}
)


class SmallGroupError(ValueError):
    """Raised when a release contains a group below the minimum size."""


def generalise_subjects(subjects: DataFrame, group_size: int) -> DataFrame:
    """Assign each subject the finest generalisation level that satisfies ``group_size``.

    Returns ``usubjid``, the level (``coarsening``), quasi-identifiers, ``group_size``, sensitive
    columns and flags. The level, quasi-identifiers and group size are null for suppressed subjects.
    A null quasi-identifier is grouped like any other value. Groups are computed from subject counts
    per combination of generalisation columns, whose cardinality is bounded by the countries and
    the date range. ``subjects`` is scanned twice.
    """
    group_key = F.struct(*_GENERALISATION_COLUMNS).alias("_kind")
    groups = subjects.groupBy(group_key).count().withColumn("_shown", F.lit(None))
    for level, columns in enumerate(GENERALISATION_LEVELS):
        quasi_ids = [
            _quasi_identifier(column).alias(name)
            for name, column in zip(QUASI_IDENTIFIERS, columns)
        ]
        n_unassigned = F.when(F.col("_shown").isNull(), F.col("count"))
        size = F.sum(n_unassigned).over(Window.partitionBy(*quasi_ids))
        generalised = F.struct(
            F.lit(level).alias("coarsening"), *quasi_ids, size.alias("group_size")
        )
        groups = groups.withColumn(
            "_shown", F.coalesce("_shown", F.when(size >= group_size, generalised))
        )

    passthrough_columns = [*SENSITIVE_COLUMNS, *map(quoted, get_flag_names(subjects))]
    keyed_subjects = subjects.select("usubjid", group_key, *passthrough_columns)
    joined = Lookup(materialise(groups), ["_kind"]).join_to(
        keyed_subjects, "inner", spread_by="usubjid"
    )
    return joined.select("usubjid", "_shown.*", *passthrough_columns)


def publish(
    release: DataFrame, store: TableStore, group_size: int, **metadata: str
) -> None:
    """Write the ``release`` table, committing it only if all written groups meet ``group_size``."""

    def write_and_validate(path: str) -> None:
        release.write.parquet(path)
        groups = release.sparkSession.read.parquet(path).groupBy(*_GROUP_KEYS).count()
        if n_small := groups.where(F.col("count") < group_size).count():
            raise SmallGroupError(
                f"{n_small} groups have fewer than {group_size} subjects"
            )

    store.publish(
        "release", write_and_validate, schema=release.schema.jsonValue(), **metadata
    )


def release_report(subjects: DataFrame) -> DataFrame:
    """Count the subjects released at each generalisation level and those remaining after it."""
    subject_level = F.col("coarsening")
    level_counts = (
        F.struct(
            F.lit(level).alias("coarsening"),
            F.count_if(subject_level == level).alias("n_released"),
            F.count_if(subject_level.isNull() | (subject_level > level)).alias(
                "n_withheld"
            ),
        )
        for level in range(len(GENERALISATION_LEVELS))
    )
    return subjects.agg(F.array(*level_counts).alias("steps")).select(F.inline("steps"))


def _quasi_identifier(column: str | None) -> Column:
    return (F.col("_kind")[column] if column else F.lit(None)).cast("string")


@released_scratch()
@in_bounded_tasks
def release_cohort(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    key_dir: str | None = None,
) -> DataFrame:
    """Publish a k-anonymous table and return the values released for each subject.

    Only the ``release`` table should be shared; ``release_report`` holds its subject counts.
    Released rows get random ids and are sorted by them. Tables that allow re-identification are
    written to the store at ``key_dir``, or by default under ``private`` in the same store.
    """
    store = TableStore.open(spark, data_dir, store_dir)
    private_store = TableStore.open(
        spark, data_dir, key_dir or (store.folder / "private").path
    )

    def generalise_and_assign_ids() -> DataFrame:
        table, _ = build_analysis_table(Cohort.open(spark, data_dir, settings))
        columns = [
            "usubjid",
            *_GENERALISATION_COLUMNS,
            *SENSITIVE_COLUMNS,
            *map(quoted, get_flag_names(table)),
        ]
        eligible = materialise(table.where(~F.col("embargo_length")).select(*columns))
        return generalise_subjects(eligible, settings.release_group_size).withColumn(
            "release_id", F.uuid()
        )

    subjects = materialise_with_cleanup(spark, generalise_and_assign_ids)
    is_released = F.col("coarsening").isNotNull()
    released = subjects.where(is_released)
    ids_version = private_store.write_version(
        "release_ids", released.select("release_id", "usubjid")
    )
    # Sort by the random id, since the original row order could re-identify subjects.
    deidentified = released.drop("usubjid").orderBy("release_id")
    publish(
        deidentified, store, settings.release_group_size, ids_version=ids_version.name
    )
    for row in store.write("release_report", release_report(subjects)).collect():
        log.info("coarsening %d releases %d subjects and leaves %d withheld", *row)

    suppressed = subjects.where(~is_released).select("usubjid")
    result = collapse_flags(released.drop("release_id")).unionByName(
        suppressed, allowMissingColumns=True
    )
    return private_store.write("release_cohort", result)
