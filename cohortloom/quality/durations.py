"""Detect durations that the import's digits-only parsing gets wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.durations import parse_duration_days
from cohortloom.functions.values import number_within
from cohortloom.operators.joins import union_all
from cohortloom.sources.delivery import Delivery

DURATION_COLUMNS = {
    "interventions": "indur",
    "symptom_history": "sadur",
    "encounters": "hodur",
}

TOLERANCE_DAYS = 0.001


def parse_durations(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate records with a duration and parse ``raw_text`` both with units and as digits only.

    ``misread`` is true if only one parser returns a number, or if the two results differ.
    """
    raw_text = F.col("raw_text")
    length_days = F.col("length_days")
    digits_only = F.col("digits_only")
    durations = df.select("rec_id", "usubjid", F.col(column).alias("raw_text")).where(
        raw_text != ""
    )
    is_match = length_days.eqNullSafe(digits_only) | (
        F.abs(length_days - digits_only) <= TOLERANCE_DAYS
    )
    return (
        durations.distinct()
        .withColumns(
            {
                "length_days": parse_duration_days(raw_text),
                "digits_only": number_within(raw_text),
            }
        )
        .withColumn("misread", ~F.coalesce(is_match, F.lit(False)))
    )


def recorded_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse treatment, symptom and stay durations with units, and flag digits-only mismatches."""
    delivery = Delivery(spark, data_dir)
    return union_all(
        parse_durations(delivery[table], column).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, column in DURATION_COLUMNS.items()
    )
