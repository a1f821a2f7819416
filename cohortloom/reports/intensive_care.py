"""ICU reports: daily occupancy, treatment timing relative to stays, and vital signs before entry."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.encounters import get_icu_admissions, get_reported_icu_stays
from cohortloom.domains.treatments import load_harmonised_treatments
from cohortloom.domains.vital_signs import filter_plausible_readings
from cohortloom.operators.intervals import compute_daily_coverage, merge_intervals
from cohortloom.operators.joins import Lookup
from cohortloom.plans.cohort import Cohort
from cohortloom.session import run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise

WARNING_SIGNS = ("HR", "OXYSAT", "RESP", "TEMP")


def compute_daily_census(
    stays: DataFrame, subjects: DataFrame, pull_date: date
) -> DataFrame:
    """Count ICU occupancy and new ICU admissions per country and date.

    A stay with no end day counts for its first day only. Stays are clipped to the range from
    admission to the pull date, and each subject's stays are merged to avoid double counting.
    """
    admission_day = F.unix_date("date_admit")
    pull_day = F.unix_date(F.lit(pull_date))
    longest_stays = stays.groupBy("usubjid", "hostdy").agg(
        F.max(F.coalesce("hoendy", "hostdy")).alias("hoendy")
    )
    merged_stays = merge_intervals(
        longest_stays.toDF("usubjid", "first_day", "last_day"), ["usubjid"]
    )
    calendar_intervals = (
        merged_stays.join(subjects.where(F.col("date_admit").isNotNull()), "usubjid")
        .select(
            "country",
            (admission_day + F.greatest("first_day", F.lit(1)) - 1).alias("first_day"),
            F.least(admission_day + F.col("last_day") - 1, pull_day).alias("last_day"),
        )
        .where(F.col("first_day") <= F.col("last_day"))
        .withColumns(
            {column: F.col(column).cast("int") for column in ("first_day", "last_day")}
        )
    )
    return compute_daily_coverage(calendar_intervals, ["country"]).select(
        "country",
        F.date_from_unix_date("day").alias("census_date"),
        F.col("n_open").alias("n_in_icu"),
        F.col("n_started").alias("n_entered"),
    )


def split_treatment_days_by_stay(treatments: DataFrame, stays: DataFrame) -> DataFrame:
    """Count treatment days before, during and after ICU stays, per ICU subject and treatment given.

    A stay with no end day is treated as open-ended. Both collected arrays hold distinct days, so
    their size is bounded by the date range regardless of how many rows a subject has.
    """
    intervals = stays.select(
        "usubjid",
        F.col("hostdy").alias("first_day"),
        F.coalesce("hoendy", F.lit(float("inf"))).alias("last_day"),
    )
    merged_stays = (
        merge_intervals(intervals, ["usubjid"])
        .groupBy("usubjid")
        .agg(
            F.min("first_day").alias("entry_day"),
            F.collect_list(F.struct("first_day", "last_day")).alias("spells"),
        )
    )
    treatment_days = (
        treatments.where(F.col("inoccur"))
        .dropna(subset=["treatment", "indy"])
        .groupBy("usubjid", "treatment")
        .agg(F.collect_set(F.col("indy").cast("bigint")).alias("days"))
    )

    def is_during_stay(day: Column) -> Column:
        return F.exists(
            "spells", lambda stay: day.between(stay["first_day"], stay["last_day"])
        )

    merged_stays, treatment_days = run_concurrently(
        stays.sparkSession,
        [partial(materialise, merged_stays), partial(materialise, treatment_days)],
    )
    days_before = F.size(F.filter("days", lambda day: day < F.col("entry_day")))
    days_during = F.size(F.filter("days", is_during_stay))
    return (
        Lookup(merged_stays, ["usubjid"])
        .join_to(treatment_days, "inner", spread_by="treatment")
        .withColumns(
            {
                "days_before": days_before.cast("bigint"),
                "days_during": days_during.cast("bigint"),
            }
        )
        .withColumn(
            "days_after", F.size("days") - F.col("days_before") - F.col("days_during")
        )
        .select("usubjid", "treatment", "days_before", "days_during", "days_after")
    )


def get_last_readings_before_entry(
    vital_signs: DataFrame, icu_admissions: DataFrame
) -> DataFrame:
    """Return the latest plausible reading per subject and warning sign, up to the ICU entry day."""
    readings = vital_signs.where(F.col("vstestcd").isin(*WARNING_SIGNS))
    prior_readings = (
        Lookup(icu_admissions, ["usubjid"])
        .join_to(readings, "inner", spread_by="rec_id")
        .where(F.col("vsdy") <= F.col("hostdy"))
        .withColumn("days_before", (F.col("hostdy") - F.col("vsdy")).cast("bigint"))
    )
    return (
        filter_plausible_readings(prior_readings)
        .groupBy("usubjid", "vstestcd")
        .agg(
            F.min_by("reading", F.struct("days_before", "rec_id")).alias("reading"),
            F.min("days_before").alias("days_before"),
        )
    )


def icu_daily_census(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the subjects in intensive care on each calendar day, per country."""
    cohort = Cohort.open(spark, data_dir, settings)
    stays = get_reported_icu_stays(cohort.delivery["encounters"])
    return compute_daily_census(stays, cohort.subjects(), settings.pull_date)


def treatments_within_icu_stay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count treatment days before, during and after intensive care."""
    delivery = Delivery(spark, data_dir)
    return split_treatment_days_by_stay(
        load_harmonised_treatments(delivery, settings),
        get_reported_icu_stays(delivery["encounters"]),
    )


def vitals_before_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ICU subject's latest plausible vital signs on or before the day of entry."""
    cohort = Cohort.open(spark, data_dir)
    return get_last_readings_before_entry(
        cohort.delivery["vital_signs"], get_icu_admissions(cohort.icu())
    )
