"""Infer the unit of each laboratory result and detect sites that use multiple units.

``site_unit_factors`` assumes one unit per site and test. That fails when a site changed its
analyser, sends samples to two laboratories, or holds unlinked records from many other sites. This
module fits a mixture of units per site and assigns each result its most likely unit at that site,
without needing a threshold or a plausible range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.lab_results import is_per_microlitre
from cohortloom.models.unit_mixture import (
    UNIT_EXPONENTS,
    fit_curves,
    fit_shares,
    binned_log_magnitude,
    unit_probabilities,
)
from cohortloom.operators.joins import Lookup
from cohortloom.quality.units import (
    SITE_TEST_KEYS,
    UNIT_SCALE_FACTOR,
    parse_lab_results,
    estimate_unit_factors,
)
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore


def fit_mixtures(results: DataFrame) -> DataFrame:
    """Return the fitted test ``curve`` and the site's unit ``shares`` for each site and test.

    Expects the output of ``parse_lab_results``. The reference unit comes from the median site, so
    large and small sites carry equal weight.
    """
    magnitude_counts = materialise(
        results.groupBy(
            *SITE_TEST_KEYS, binned_log_magnitude(F.col("value")).alias("size")
        ).count()
    )
    centres = estimate_unit_factors(results, 1).select(
        "lbtestcd", F.log10("usual_median").alias("centre")
    )
    curves = materialise(fit_curves(magnitude_counts, centres.distinct(), "lbtestcd"))
    with_curves = Lookup(curves, ["lbtestcd"]).join_to(
        magnitude_counts, "inner", spread_by="site"
    )
    return materialise(fit_shares(with_curves, SITE_TEST_KEYS))


def with_inferred_units(results: DataFrame, mixtures: DataFrame) -> DataFrame:
    """Add the most likely ``unit_factor``, its ``probability`` and the ``converted`` value.

    If a result is more likely to be an outlier than to be in any unit, it gets the outlier
    probability, and its factor and converted value are null. All three columns are null if the
    site has no mixture for the test.
    """
    joined = Lookup(mixtures, SITE_TEST_KEYS).join_to(
        results, "left", spread_by="rec_id"
    )
    probabilities = unit_probabilities(F.col("value"), F.col("curve"), F.col("shares"))
    factor = _most_likely_factor(F.col("_chances"))
    return joined.withColumn("_chances", probabilities).select(
        *results.columns,
        factor.alias("unit_factor"),
        F.array_max("_chances").alias("probability"),
        (F.col("value") / factor).alias("converted"),
    )


def build_mixture_report(
    inferred_units: DataFrame, mixtures: DataFrame, settings: Settings
) -> DataFrame:
    """Report unit shares, the main unit and the count of results in other units per site and test.

    ``n_disagree`` counts results whose inferred factor differs from the import's divisor. For sites
    with fewer than ``unit_minimum`` results, ``main_factor`` and its dependent columns are null.
    """
    factor, n_values, n_other = map(F.col, ("unit_factor", "n_values", "n_other_unit"))
    divisor = F.when(
        is_per_microlitre(F.col("value"), F.col("lbtestcd")), UNIT_SCALE_FACTOR
    ).otherwise(1)
    counts = inferred_units.groupBy(*SITE_TEST_KEYS).agg(
        F.count("*").alias("n_values"),
        F.array(
            *(
                F.count_if(factor == 10.0**exponent)
                for exponent in UNIT_EXPONENTS.values()
            )
        ).alias("in_units"),
        F.count_if(factor.isNull()).alias("n_stray"),
        F.count_if(factor != divisor).alias("n_disagree"),
    )
    has_enough_results = n_values >= settings.unit_minimum
    n_main = F.get("in_units", _argmax(F.col("shares")))
    is_mixed = (n_other >= settings.unit_minimum) & (
        n_other >= settings.mixed_share * n_values
    )
    return (
        counts.join(mixtures, SITE_TEST_KEYS)
        .withColumn(
            "n_other_unit",
            F.when(has_enough_results, n_values - F.col("n_stray") - n_main),
        )
        .select(
            *SITE_TEST_KEYS,
            "n_values",
            F.pow(10, "curve.centre").alias("typical_value"),
            *(
                F.col("shares")[index].alias(f"share_{name}")
                for index, name in enumerate(UNIT_EXPONENTS)
            ),
            F.when(has_enough_results, _most_likely_factor(F.col("shares"))).alias(
                "main_factor"
            ),
            "n_other_unit",
            "n_stray",
            "n_disagree",
            is_mixed.alias("is_mixed"),
        )
    )


def _argmax(weights: Column) -> Column:
    return (F.array_position(weights, F.array_max(weights)) - 1).cast("int")


def _most_likely_factor(weights: Column) -> Column:
    return F.get(
        F.lit([10.0**exponent for exponent in UNIT_EXPONENTS.values()]),
        _argmax(weights),
    )


@released_scratch()
def site_unit_mixtures(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the unit mixture for each site and laboratory test, flagging those with mixed units.

    Also writes every result with its inferred unit to ``lab_result_units``.
    """
    store = TableStore.open(spark, data_dir, store_dir)
    results = materialise(parse_lab_results(Delivery(spark, data_dir)["lab_results"]))
    mixtures = fit_mixtures(results)
    inferred_units = store.write(
        "lab_result_units", with_inferred_units(results, mixtures)
    )
    return store.write(
        "site_unit_mixtures", build_mixture_report(inferred_units, mixtures, settings)
    )
