"""Pregnancy status, which the cohort treats as a comorbidity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.values import yes_no
from cohortloom.operators.flags import COMORBIDITY_PREFIX, flag_answers
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

PREGNANCY = "pregnancy"
PREGNANCY_FLAG = COMORBIDITY_PREFIX + PREGNANCY


def get_pregnancy_status(reproductive: DataFrame) -> DataFrame:
    """Return a flag per subject asked: true if any "yes", else false if any "no", else null."""
    return (
        reproductive.where(F.col("rptestcd") == "PREGIND")
        .groupBy("usubjid")
        .agg(F.max(yes_no(F.col("rpstresc"))).alias(PREGNANCY_FLAG))
    )


def get_pregnancy_answers(status: DataFrame) -> DataFrame:
    """Convert the pregnancy status to flag answers with no frequency threshold."""
    return flag_answers(
        status, COMORBIDITY_PREFIX, F.lit(PREGNANCY), F.col(PREGNANCY_FLAG), minimum=0
    )


def import_pregnancy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write each subject's pregnancy flag."""
    status = get_pregnancy_status(Delivery(spark, data_dir)["reproductive"])
    return TableStore.open(spark, data_dir, store_dir).write("import_pregnancy", status)
