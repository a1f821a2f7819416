"""Demographics: enrolled subjects and their countries of admission."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.age import age_in_years
from cohortloom.functions.text import slug
from cohortloom.functions.values import map_values
from cohortloom.operators.selection import drop_duplicated_keys
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

SEX_LABELS = {"M": "Male", "F": "Female"}
ETHNICITY_SEPARATORS = (" - ", "-", " / ", "/", " ", ",")
MISSING_ETHNICITY_VALUES = ("", "na", "n_a")


def build_country_lookup(
    country_names: DataFrame, indicators: DataFrame, short_names: Mapping[str, str]
) -> DataFrame:
    """Return the display name, income group and region for each country code.

    Aggregate indicator rows are excluded because they describe groups of economies, not countries.
    """
    economies = indicators.where(F.col("region") != "Aggregates").select(
        F.col("iso3c").alias("alpha_3"), "income", "region"
    )
    display_name = F.coalesce(
        "common_name", map_values(F.col("name"), short_names), "name"
    )
    return country_names.select("alpha_3", display_name.alias("country")).join(
        economies, "alpha_3", "left"
    )


def get_enrolled_subjects(demographics: DataFrame) -> DataFrame:
    """Return cleaned demographics and the country code for subjects with exactly one row.

    A duplicated subject ID may refer to different people, so all of its rows are dropped.
    """
    ethnic = slug(F.col("ethnic"), ETHNICITY_SEPARATORS)
    return drop_duplicated_keys(
        demographics.drop("rec_id", "entered_at"), "usubjid"
    ).select(
        "usubjid",
        "studyid",
        F.col("rfstdtc").alias("date_admit"),
        age_in_years(F.col("age"), F.col("ageu")).alias("age"),
        map_values(F.col("sex"), SEX_LABELS).alias("sex"),
        F.when(~ethnic.isin(*MISSING_ETHNICITY_VALUES), ethnic).alias("ethnic"),
        F.col("country").alias("alpha_3"),
    )


def with_country_details(subjects: DataFrame, countries: DataFrame) -> DataFrame:
    """Replace the country code with the country details, which are null for unknown codes."""
    # Safe to broadcast: the lookup has one row per country, regardless of cohort size.
    return subjects.join(F.broadcast(countries), "alpha_3", "left").drop("alpha_3")


def load_countries(delivery: Delivery, settings: Settings) -> DataFrame:
    """Load the country lookup table from a delivery."""
    return build_country_lookup(
        delivery["country_names"],
        delivery["country_indicators"],
        settings.short_country_names,
    )


def load_subjects(delivery: Delivery, settings: Settings) -> DataFrame:
    """Load the enrolled subjects from a delivery, enriched with country details."""
    subjects = get_enrolled_subjects(delivery["demographics"])
    return with_country_details(subjects, load_countries(delivery, settings))


def country_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each country code to its display name, income group and region."""
    return load_countries(Delivery(spark, data_dir), settings)


def import_demographics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the subject table with age in years, normalised sex and ethnicity, and country details."""
    subjects = load_subjects(Delivery(spark, data_dir), settings)
    return TableStore.open(spark, data_dir, store_dir).write(
        "import_demographics", subjects
    )
