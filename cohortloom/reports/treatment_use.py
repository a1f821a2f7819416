"""Treatment reports: use by admission month, first-day oxygen and ventilation episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.domains.treatments import (
    AT_ADMISSION,
    VENTILATION_DURATION_COLUMNS,
    is_on_first_day,
    is_oxygen,
    load_harmonised_treatments,
)
from cohortloom.operators.flags import ICU_TREATMENT_PREFIX, TREATMENT_PREFIX, Flags
from cohortloom.operators.selection import first_per_key, yes_first
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery

# Maximum number of consecutive unrecorded days allowed within a ventilation episode.
MAX_GAP_DAYS = 1


def compute_monthly_use(subjects: DataFrame, flags: Flags) -> DataFrame:
    """Compute the share treated per treatment flag and admission month, and the prior month's share."""
    month_window = Window.partitionBy("variable").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    subjects_with_month = subjects.where(F.col("date_admit").isNotNull()).withColumn(
        "month_start", F.trunc("date_admit", "month")
    )
    return (
        flags.of_family(TREATMENT_PREFIX, ICU_TREATMENT_PREFIX)
        .counts(subjects_with_month, by=["month_start"])
        .withColumnRenamed("n_true", "n_treated")
        .withColumn("share", F.col("n_treated") / F.col("n_answered"))
        .withColumn(
            "previous_share", F.when(is_consecutive, F.lag("share").over(month_window))
        )
    )


def get_first_day_oxygen(treatments: DataFrame, settings: Settings) -> DataFrame:
    """Return one first-day oxygen answer per subject, preferring yes over no, then the earliest."""
    timing = F.when(F.col("inevintx") == AT_ADMISSION, "at_admi").otherwise(
        "within_24h"
    )
    answers = treatments.where(is_on_first_day() & is_oxygen(settings)).select(
        "usubjid",
        "rec_id",
        F.col("inoccur").alias("d1_oxygen_therapy"),
        "treatment",
        timing.alias("oxytreat_when"),
    )
    return first_per_key(answers, ["usubjid"], yes_first("d1_oxygen_therapy")).drop(
        "rec_id"
    )


def build_ventilation_episodes(treatments: DataFrame) -> DataFrame:
    """Group ventilation days into episodes per subject and ventilation type.

    A day recorded as off ventilation ends an episode; a single unrecorded day does not. Answers are
    aggregated by day first, so the size of each window partition is bounded by the date range.
    """
    keys = ["usubjid", "treatment"]
    daily_status = (
        treatments.where(
            F.col("indy").isNotNull()
            & F.col("treatment").isin(*VENTILATION_DURATION_COLUMNS)
        )
        .groupBy(*keys, F.col("indy").cast("bigint").alias("day"))
        .agg(F.max("inoccur").alias("is_on"))
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    gap_days = F.col("day") - F.lag("day").over(day_window) - 1
    continues_episode = F.lag("is_on", default=False).over(day_window) & (
        gap_days <= MAX_GAP_DAYS
    )
    return (
        daily_status.withColumn("begins", F.col("is_on") & ~continues_episode)
        .withColumn("episode_no", F.count_if("begins").over(day_window).cast("int"))
        .where("is_on")
        .groupBy(*keys, "episode_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days_on"),
        )
    )


def treatment_use_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the use of each treatment, on wards and in intensive care, by month of admission."""
    cohort = Cohort.open(spark, data_dir, settings)
    return compute_monthly_use(
        cohort.assembled(), cohort.flags([TREATMENT_PREFIX, ICU_TREATMENT_PREFIX])
    )


def early_oxygen_timing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the type of first-day oxygen and whether it was recorded at admission or within 24 hours."""
    treatments = load_harmonised_treatments(Delivery(spark, data_dir), settings)
    return get_first_day_oxygen(treatments, settings)


def ventilation_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build ventilation episodes from dated answers, as reported durations are often missing."""
    return build_ventilation_episodes(
        load_harmonised_treatments(Delivery(spark, data_dir), settings)
    )
