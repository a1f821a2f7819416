"""Detect sites that report a laboratory test in a different unit.

The import divides every cell count above 100 by 1000, regardless of site. That misses low counts
reported per microlitre and corrupts very high counts already in the reference unit. This module
assumes one unit per site and test: it compares each site's median with the cross-site median and
applies one factor to all of that site's results. Medians are robust to individual entry errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.lab_results import LAB_LIMITS, is_per_microlitre
from cohortloom.functions.text import extract_site_code
from cohortloom.functions.values import numeral
from cohortloom.operators.joins import Lookup
from cohortloom.operators.quantiles import exact_quantiles, value_counts
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore

# Units differ by integer powers of this factor.
UNIT_SCALE_FACTOR = 1000.0

SITE_TEST_KEYS = ["site", "lbtestcd"]


def parse_lab_results(lab_results: DataFrame) -> DataFrame:
    """Return distinct records of the ten tests with a positive, finite ``value``, adding ``site``."""
    value = F.col("value")
    records = lab_results.where(F.col("lbtestcd").isin(*LAB_LIMITS)).select(
        "rec_id",
        "usubjid",
        "lbtestcd",
        "lbdy",
        numeral(F.col("lborres")).alias("value"),
    )
    valid_records = records.where((value > 0) & (value < float("inf"))).distinct()
    return valid_records.withColumn("site", extract_site_code(F.col("usubjid")))


def estimate_unit_factors(results: DataFrame, minimum: int) -> DataFrame:
    """Estimate the ``unit_factor`` between the site and reference medians per site and test.

    The reference (``usual_median``) is the median of site medians, so all sites carry equal weight.
    ``n_disagree`` counts the results that the import divides by a different factor. Both it and
    ``unit_factor`` are null for sites with fewer than ``minimum`` results.
    """
    counts = value_counts(results, SITE_TEST_KEYS)
    is_rescaled = is_per_microlitre(F.col("value"), F.col("lbtestcd"))
    rescaled_counts = counts.groupBy(*SITE_TEST_KEYS).agg(
        F.sum(F.when(is_rescaled, F.col("count")).otherwise(0)).alias("n_divided")
    )
    medians = exact_quantiles(counts, SITE_TEST_KEYS, {"site_median": 0.5})
    site_stats = materialise(medians.join(rescaled_counts, SITE_TEST_KEYS))
    median_counts = value_counts(
        site_stats.withColumn("value", F.col("site_median")), ["lbtestcd"]
    )
    reference_medians = exact_quantiles(
        median_counts, ["lbtestcd"], {"usual_median": 0.5}
    )

    n_values = F.col("n_values")
    n_divided = F.col("n_divided")
    exponent = F.round(
        F.log(UNIT_SCALE_FACTOR, "site_median")
        - F.log(UNIT_SCALE_FACTOR, "usual_median")
    )
    n_agree = (
        F.when(exponent == 0, n_values - n_divided)
        .when(exponent == 1, n_divided)
        .otherwise(0)
    )
    return site_stats.join(
        F.broadcast(reference_medians.select("lbtestcd", "usual_median")), "lbtestcd"
    ).select(
        *SITE_TEST_KEYS,
        "n_values",
        "site_median",
        "usual_median",
        F.when(n_values >= minimum, F.pow(UNIT_SCALE_FACTOR, exponent)).alias(
            "unit_factor"
        ),
        F.when(n_values >= minimum, n_values - n_agree).alias("n_disagree"),
    )


def apply_unit_factors(results: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the site's ``unit_factor`` and the ``converted`` value; both are null without a factor."""
    factor_lookup = Lookup(
        factors.select(*SITE_TEST_KEYS, "unit_factor"), SITE_TEST_KEYS
    )
    joined = factor_lookup.join_to(results, "left", spread_by="rec_id")
    converted = F.try_divide("value", "unit_factor").alias("converted")
    return joined.select(*results.columns, "unit_factor", converted)


@released_scratch()
def site_unit_factors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the unit factor per site and test, with mismatch counts against the import's threshold.

    Also writes every result's original and converted value to ``converted_lab_results``.
    """
    store = TableStore.open(spark, data_dir, store_dir)
    results = materialise(parse_lab_results(Delivery(spark, data_dir)["lab_results"]))
    factors = store.write(
        "site_unit_factors", estimate_unit_factors(results, settings.unit_minimum)
    )
    store.write("converted_lab_results", apply_unit_factors(results, factors))
    return factors
