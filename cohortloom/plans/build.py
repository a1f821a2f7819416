"""The resumable cohort build, which stores every stage from the extracts to the analysis table."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains import symptoms, treatments
from cohortloom.domains.pregnancy import PREGNANCY_FLAG
from cohortloom.operators.flags import move_flags_last, collapse_flags, join_wide
from cohortloom.operators.joins import repeated_keys_named, union_all
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.outliers import clean_subjects
from cohortloom.preparation.sparse import drop_sparse_flags
from cohortloom.preparation.variables import with_analysis_variables
from cohortloom.session import configured, in_bounded_tasks, once, run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.buckets import BUCKET_CONF, BucketSpec
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore, Version

log = logging.getLogger(__name__)

# The one-row-per-subject stages, in the order of their columns in the assembled table.
SUBJECT_TABLES = (
    "import_demographics",
    "import_microbiology",
    "comorbidity_table",
    "import_pregnancy",
    "symptom_table",
    "treatment_table",
    "import_icu_stays",
    "icu_treatment_table",
    "import_lab_results",
    "import_vital_signs",
    "import_outcomes",
)

# Long-format stages are never bucketed because of skew: one subject may have a third of the rows.
BUCKETED_STAGES = {
    *SUBJECT_TABLES,
    "assemble_subjects",
    "preprocess_subjects",
    "drop_sparse_columns",
}
SUBJECTS_PER_BUCKET = 1_000_000

PARTITION_COLUMNS = {"harmonise_symptom_history": symptoms.CATEGORY_COLUMNS}

StageBuilder = Callable[[], DataFrame]


class CohortBuild:
    """A single run of the cohort build.

    Requesting a stage builds its dependencies first, concurrently where they are independent. Each
    stage is stored with metadata identifying its input files and settings. With ``resume``, a
    stage that a previous run completed from the same files and settings is reused.

    With ``n_buckets``, the stages with one row per subject are stored bucketed and sorted by
    subject. The assembly, and any later join of stored stages, then needs no shuffle. A completed
    stage with a different layout is rebucketed rather than rebuilt.
    """

    def __init__(
        self,
        delivery: Delivery,
        store: TableStore,
        settings: Settings = DEFAULT_SETTINGS,
        *,
        resume: bool = True,
        n_buckets: int | None = None,
    ):
        self.delivery = delivery
        self.store = store
        self.settings = settings
        self.resume = resume
        self.buckets = None if n_buckets is None else BucketSpec("usubjid", n_buckets)
        self._stages = {
            stage: once(partial(self._resume_or_build, stage, builder))
            for stage, builder in self._recipes().items()
        }
        self._courses = once(self._treatment_courses)
        self._source = once(lambda: f"{delivery.fingerprint()} {settings.to_json()}")
        self._notes: dict[str, dict[str, Any]] = {}
        self._earlier = self._stored_versions()
        self.run_no = 1 + max(
            (v.notes.get("run_no", 0) for v in self._earlier.values()), default=0
        )

    @property
    def stages(self) -> list[str]:
        """The names of all stages, in dependency order."""
        return list(self._stages)

    def table(self, stage: str) -> DataFrame:
        """Return the stored table of a stage, building it if necessary."""
        return self._stages[stage]()

    def run(self, stages: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Bring the given stages (all by default) up to date and return their stored tables."""
        stages = list(self.stages if stages is None else stages)
        tables = run_concurrently(
            self.delivery.spark, (self._stages[stage] for stage in stages)
        )
        return dict(zip(stages, tables))

    def report(self) -> DataFrame:
        """Return the run number, row count and distinct subject count of each stored stage."""
        versions = self._stored_versions()
        subject_ids = union_all(
            version.rows().select(F.lit(stage).alias("stage"), "usubjid")
            for stage, version in versions.items()
        )
        counts = subject_ids.groupBy("stage").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("usubjid").alias("n_subjects"),
        )
        runs = literal_table(
            self.delivery.spark,
            (
                (stage, version.notes.get("run_no"))
                for stage, version in versions.items()
            ),
            "stage string, built_in_run int",
        )
        return runs.join(counts, "stage", "left").fillna(0, ["n_rows", "n_subjects"])

    def _stored_versions(self) -> dict[str, Version]:
        latest = {stage: self.store.latest(stage) for stage in self.stages}
        return {stage: version for stage, version in latest.items() if version}

    def _resume_or_build(self, stage: str, builder: StageBuilder) -> DataFrame:
        previous = self._earlier.get(stage)
        buckets = self.buckets if stage in BUCKETED_STAGES else None
        if self.resume and previous and previous.notes.get("source") == self._source():
            log.info("%s: finished in run %s", stage, previous.notes["run_no"])
            if buckets in (None, previous.buckets):
                return previous.rows()
            return self.store.rebucket(stage, buckets)
        df = builder()
        metadata = {
            "run_no": self.run_no,
            "source": self._source(),
            **self._notes.get(stage, {}),
        }
        with repeated_keys_named():
            if buckets:
                stored = self.store.write_bucketed(stage, df, buckets, **metadata)
            else:
                stored = self.store.write(
                    stage, df, PARTITION_COLUMNS.get(stage, ()), **metadata
                )
        log.info("%s: built in run %s", stage, self.run_no)
        return stored

    def _recipes(self) -> dict[str, StageBuilder]:
        inputs = (self.delivery, self.settings)
        cohort = Cohort(*inputs)
        return {
            "import_demographics": cohort.subjects,
            "import_microbiology": cohort.infection,
            "import_pregnancy": cohort.pregnancy,
            "import_vital_signs": cohort.vitals,
            "import_lab_results": cohort.labs,
            "import_outcomes": cohort.outcomes,
            "import_icu_stays": cohort.icu,
            "harmonise_symptom_history": lambda: symptoms.load_harmonised_answers(
                *inputs
            ),
            "flag_follow_up": self._follow_up,
            "comorbidity_table": self._comorbidities,
            "symptom_table": self._symptoms,
            "harmonise_treatments": lambda: treatments.load_harmonised_treatments(
                *inputs
            ),
            "treatment_table": self._treatments,
            "icu_treatment_table": self._icu_treatments,
            "assemble_subjects": self._assemble,
            "preprocess_subjects": self._preprocess,
            "drop_sparse_columns": self._drop_sparse,
        }

    def _follow_up(self) -> DataFrame:
        answers = self.table("harmonise_symptom_history")
        encounters = self.delivery["encounters"]
        return symptoms.with_follow_up_flags(
            answers, encounters, self.settings.follow_up_study
        )

    def _comorbidities(self) -> DataFrame:
        return symptoms.build_comorbidity_flags(
            self.table("harmonise_symptom_history"), self.settings
        )

    def _symptoms(self) -> DataFrame:
        answers = self.table("harmonise_symptom_history")
        encounters = self.delivery["encounters"]
        return symptoms.build_symptom_flags(answers, encounters, self.settings)

    def _treatment_courses(self) -> DataFrame:
        answers = self.table("harmonise_treatments")
        return materialise(treatments.build_treatment_courses(answers, self.settings))

    def _treatments(self) -> DataFrame:
        return treatments.build_treatment_flags(self._courses(), self.settings)

    def _icu_treatments(self) -> DataFrame:
        icu = self.table("import_icu_stays")
        return treatments.build_icu_treatment_flags(self._courses(), icu, self.settings)

    def _assemble(self) -> DataFrame:
        tables = self.run(SUBJECT_TABLES)
        # The pregnancy flag comes from its own domain, even when it is also a common history term.
        tables["comorbidity_table"] = tables["comorbidity_table"].drop(PREGNANCY_FLAG)
        return join_wide(tables, bucketed=self.buckets is not None)

    def _preprocess(self) -> DataFrame:
        cleaned = clean_subjects(self.table("assemble_subjects"), self.settings)
        return move_flags_last(with_analysis_variables(cleaned, self.settings))

    def _drop_sparse(self) -> DataFrame:
        table, dropped = drop_sparse_flags(self.table("preprocess_subjects"))
        self._notes["drop_sparse_columns"] = {"dropped_columns": dropped}
        return table


def choose_bucket_count(delivery: Delivery) -> int:
    """Return the smallest multiple of the core count that satisfies ``SUBJECTS_PER_BUCKET``.

    Each bucket is one task, so having one more bucket than cores would double a stage's runtime.
    """
    cores = delivery.spark.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil(delivery["demographics"].count() / SUBJECTS_PER_BUCKET / cores)
    )


@released_scratch()
@in_bounded_tasks
def build_cohort(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    n_buckets: int | None = None,
) -> DataFrame:
    """Build every missing or stale stage up to the analysis table, and report on all stages."""
    store = TableStore.open(spark, data_dir, store_dir)
    build = CohortBuild(Delivery(spark, data_dir), store, settings, n_buckets=n_buckets)
    with configured(spark, BUCKET_CONF if n_buckets else {}):
        build.run()
    return build.report()


@released_scratch()
@in_bounded_tasks
def assemble_subjects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Re-import all domains, write the wide subject table and return it with flags collapsed."""
    store = TableStore.open(spark, data_dir, store_dir)
    build = CohortBuild(Delivery(spark, data_dir), store, settings, resume=False)
    return collapse_flags(build.table("assemble_subjects"))


@released_scratch()
@in_bounded_tasks
def assemble_bucketed_subjects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    n_buckets: int | None = None,
) -> DataFrame:
    """Import all domains into tables bucketed by subject, and join them without a shuffle."""
    delivery = Delivery(spark, data_dir)
    store = TableStore.open(spark, data_dir, store_dir)
    n_buckets = n_buckets or choose_bucket_count(delivery)
    build = CohortBuild(delivery, store, settings, resume=False, n_buckets=n_buckets)
    with configured(spark, BUCKET_CONF):
        return collapse_flags(build.table("assemble_subjects"))
