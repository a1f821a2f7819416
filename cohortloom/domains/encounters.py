"""Encounters: ICU stays and hospitalisations reported at follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.values import YES, is_answered, yes_no
from cohortloom.operators.selection import first_per_key, latest_first
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

INTENSIVE_CARE = "INTENSIVE CARE UNIT"
FOLLOW_UP_QUESTION = (
    "Hospitalization with COVID-19 or Diagnosed with COVID19 during a hospital stay"
)


def get_icu_answers(encounters: DataFrame) -> DataFrame:
    """Return all yes/no ICU answers as ``ever_icu``, with the timing columns of the stay."""
    return encounters.where(
        (F.col("hodecod") == INTENSIVE_CARE) & is_answered(F.col("hooccur"))
    ).select(
        "rec_id",
        "usubjid",
        yes_no(F.col("hooccur")).alias("ever_icu"),
        "hody",
        "hostdy",
        "hoendy",
        "hodur",
        "hocdstdy",
    )


def get_latest_icu_answers(encounters: DataFrame) -> DataFrame:
    """Return the latest ICU answer per subject; a later "no" overrides an earlier "yes"."""
    return first_per_key(
        get_icu_answers(encounters), ["usubjid"], latest_first("hody")
    ).drop("rec_id")


def get_icu_admissions(latest_answers: DataFrame) -> DataFrame:
    """Return the ICU admission day (``hostdy``) for subjects whose latest answer is a dated stay."""
    is_dated_stay = F.col("ever_icu") & F.col("hostdy").isNotNull()
    return latest_answers.where(is_dated_stay).select("usubjid", "hostdy")


def get_reported_icu_stays(encounters: DataFrame) -> DataFrame:
    """Return all reported ICU stays that have a start day and do not end before it."""
    is_valid_interval = F.coalesce("hoendy", "hostdy") >= F.col("hostdy")
    stays = get_icu_answers(encounters).where(F.col("ever_icu") & is_valid_interval)
    return stays.select("usubjid", "hostdy", "hoendy")


def get_hospitalised_at_follow_up(encounters: DataFrame) -> DataFrame:
    """Return the distinct subjects who reported a COVID-19 hospitalisation at follow-up."""
    is_hospitalised = (F.col("hoterm") == FOLLOW_UP_QUESTION) & (
        F.col("hooccur") == YES
    )
    return encounters.where(is_hospitalised).select("usubjid").distinct()


def import_icu_stays(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the latest ICU answer per subject, with the timing columns of the stay."""
    answers = get_latest_icu_answers(Delivery(spark, data_dir)["encounters"])
    return TableStore.open(spark, data_dir, store_dir).write(
        "import_icu_stays", answers
    )
