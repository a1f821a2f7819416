"""Mortality with and without each treatment, using inverse probability of treatment weighting.

Sicker subjects are treated more often, so crude risks make most treatments look harmful. Weighting
each subject by the inverse probability of their observed treatment removes the confounding
explained by the six admission covariates of the death risk model. Residual confounding remains, as
does immortal time bias from treatments that subjects must survive long enough to receive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.outcomes import DEATH, is_resolved
from cohortloom.models.death_risk import FEATURES, TERMS, with_feature_vector
from cohortloom.models.logistic import fit_logistic_models, with_log_odds
from cohortloom.operators.flags import COMORBIDITY_PREFIX, TREATMENT_PREFIX, Flags
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.sparse import filter_well_recorded_flags
from cohortloom.session import run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore

RISKS = "treatment_weighted_risks"
BALANCE = "treatment_balance"


def build_comparisons(subjects: DataFrame, flags: Flags) -> DataFrame:
    """Build one row per well-recorded treatment and resolved subject with a value for it.

    ``model`` names the treatment, ``label`` is whether it was given, ``x`` is the feature vector
    and ``died`` is the outcome. The preprocessed subjects are read more than once.
    """
    resolved = with_feature_vector(
        subjects.where(is_resolved() & ~F.col("embargo_length")), flags
    )
    treatments = filter_well_recorded_flags(
        subjects, flags.of_family(TREATMENT_PREFIX)
    ).values
    return treatments.join(resolved, "usubjid").select(
        F.col("flag").alias("model"),
        F.col("value").alias("label"),
        (F.col("outcome") == DEATH).alias("died"),
        "x",
    )


def summarise_weighted_groups(comparisons: DataFrame) -> DataFrame:
    """Summarise the ``treated`` and ``untreated`` groups of each ``variable`` that has both.

    All propensity models are fitted in the same passes over the data. Weights are not truncated.
    """
    scored = with_log_odds(
        comparisons, len(TERMS), fit_logistic_models(comparisons, len(TERMS))
    )
    odds_against = F.exp(
        F.when(F.col("label"), -F.col("log_odds")).otherwise(F.col("log_odds"))
    )
    weight = F.col("weight")
    died = F.col("died").cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def compute_moments(feature: str) -> Column:
        centre, scale = FEATURES[feature]
        value = F.col("x")[TERMS.index(feature)] * scale + centre
        return F.struct(
            F.avg(value).alias("before"),
            weighted_mean(value).alias("after"),
            F.var_pop(value).alias("variance"),
        ).alias(feature)

    summary = F.struct(
        F.count("*").alias("n"),
        (F.sum(weight) / weighted_mean(weight)).alias("effective_n"),
        F.avg(died).alias("crude_risk"),
        weighted_mean(died).alias("risk"),
        *map(compute_moments, FEATURES),
    )
    return (
        scored.withColumn("weight", 1 + odds_against)
        .groupBy(F.col("model").alias("variable"), "label")
        .agg(summary.alias("summary"))
        .groupBy("variable")
        .agg(
            F.max_by("summary", "label").alias("treated"),
            F.min_by("summary", "label").alias("untreated"),
        )
    )


def compute_weighted_risks(groups: DataFrame) -> DataFrame:
    """Return the weighted death risks and their ratio, which is null if no untreated subject died."""
    return groups.select(
        "variable",
        F.col("treated.n").alias("n_treated"),
        F.col("untreated.n").alias("n_untreated"),
        F.col("treated.risk").alias("risk_treated"),
        F.col("untreated.risk").alias("risk_untreated"),
        F.try_divide("treated.risk", "untreated.risk").alias("risk_ratio"),
        F.try_divide("treated.crude_risk", "untreated.crude_risk").alias(
            "crude_risk_ratio"
        ),
    )


def compute_covariate_balance(groups: DataFrame) -> DataFrame:
    """Compare group means before and after weighting, per treatment and feature.

    Both standardised mean differences use the unweighted pooled standard deviation, and are null if
    it is zero. Under 0.1 is commonly considered balanced. An effective sample size far below the
    actual group size indicates that a few subjects carry most of the weight.
    """

    def build_balance_struct(feature: str) -> Column:
        treated = F.col("treated")[feature]
        untreated = F.col("untreated")[feature]
        pooled_stddev = F.sqrt((treated["variance"] + untreated["variance"]) / 2)
        fields = [F.lit(feature).alias("feature")]
        for stage in ("before", "after"):
            fields += [
                treated[stage].alias(f"mean_treated_{stage}"),
                untreated[stage].alias(f"mean_untreated_{stage}"),
                F.try_divide(treated[stage] - untreated[stage], pooled_stddev).alias(
                    f"std_diff_{stage}"
                ),
            ]
        return F.struct(*fields)

    return groups.select(
        "variable",
        F.inline(F.array(*map(build_balance_struct, FEATURES))),
        F.col("treated.effective_n").alias("effective_n_treated"),
        F.col("untreated.effective_n").alias("effective_n_untreated"),
    )


@released_scratch()
def treatment_weighted_risks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare mortality with and without each common treatment, adjusted for admission covariates.

    Covariate balance diagnostics are stored as ``treatment_balance``.
    """
    cohort = Cohort.open(spark, data_dir, settings)

    def preprocess_subjects() -> DataFrame:
        return materialise(
            cohort.preprocessed(cohort.outcomes, cohort.vitals, cohort.labs)
        )

    load_flags = partial(cohort.flags, [COMORBIDITY_PREFIX, TREATMENT_PREFIX])
    subjects, flags = run_concurrently(spark, [preprocess_subjects, load_flags])
    groups = materialise(
        summarise_weighted_groups(materialise(build_comparisons(subjects, flags)))
    )

    store = TableStore.open(spark, data_dir, store_dir)
    store.write(BALANCE, compute_covariate_balance(groups))
    return store.write(RISKS, compute_weighted_risks(groups))
