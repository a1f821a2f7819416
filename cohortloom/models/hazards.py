"""Stratified Cox model for the effects of age, sex and comorbidities on the hazard of death.

The partial likelihood compares each death with its risk set in the same study, but requires no
self-join of subjects. With Breslow's method for ties, it needs only cumulative sums of aggregates
by study and day. Each Newton iteration therefore scans the subjects twice without sorting them,
and window partitions hold one row per day regardless of study size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.domains.outcomes import DEATH
from cohortloom.models.newton import LossEvaluation, minimise
from cohortloom.operators.flags import COMORBIDITY_PREFIX, Flags
from cohortloom.operators.joins import Lookup
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.sparse import filter_well_recorded_flags
from cohortloom.session import run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.literal import literal_array, literal_table
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.workers import ship_package

_Z_95 = 1.96
_RISK_SET_KEYS = ["stratum", "day"]
_HAZARD_RATIO_SCHEMA = "variable string, hazard_ratio double, std_error double, ci_low double, ci_high double"


def build_follow_up(subjects: DataFrame, flags: Flags) -> tuple[DataFrame, list[str]]:
    """Return the follow-up table and the names of its covariates.

    Each subject has a ``stratum``, last ``day`` at risk, event indicator ``died`` and covariates
    ``x``: age in decades, male sex, and each well-recorded comorbidity (absent unless flagged
    true). Stays that did not end in death are censored. Subjects are excluded if they are under
    embargo or lack age, sex or a last day on or after admission. Subjects with a null study ID
    form a separate stratum.
    """
    recorded_flags = filter_well_recorded_flags(
        subjects, flags.of_family(COMORBIDITY_PREFIX)
    )
    flag_names = sorted(row.flag for row in recorded_flags.names.collect())
    flags_by_subject = recorded_flags.values.where("value").groupBy("usubjid")
    positive_flags = flags_by_subject.agg(F.collect_list("flag").alias("affirmed"))
    eligible = subjects.where(~F.col("embargo_length") & (F.col("dsstdy") >= 1))
    demographics = F.array(
        F.col("age") / 10, (F.col("slider_sex") == "Male").cast("double")
    )
    indicators = F.transform(
        literal_array(flag_names, "string"),
        lambda name: F.when(F.array_contains("affirmed", name), 1.0).otherwise(0.0),
    )
    follow_up = (
        eligible.dropna(subset=["age", "slider_sex"])
        .join(positive_flags, "usubjid", "left")
        .select(
            "usubjid",
            F.struct("studyid").alias("stratum"),
            F.col("dsstdy").alias("day"),
            F.col("outcome").eqNullSafe(DEATH).alias("died"),
            F.concat(demographics, indicators).alias("x"),
        )
    )
    return follow_up, ["age", "male", *flag_names]


def estimate_hazard_ratios(
    follow_up: DataFrame, covariates: Sequence[str]
) -> DataFrame:
    """Estimate hazard ratios with 95% confidence intervals and coefficient standard errors.

    The coefficients minimise the negative log partial likelihood plus half their squared L2 norm,
    so a constant covariate gets a hazard ratio of 1 and a standard error of 1. The result is empty
    if there are no deaths. ``follow_up`` is scanned repeatedly and must not contain nulls.
    """
    spark = follow_up.sparkSession
    if follow_up.where("died").isEmpty():
        return literal_table(spark, [], _HAZARD_RATIO_SCHEMA)
    ship_package(spark)
    coefficients = minimise(
        partial(_evaluate_loss, follow_up), np.zeros(len(covariates))
    )
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(_evaluate_loss(follow_up, coefficients).curvature))
    )
    ratios, ci_low, ci_high = (
        np.exp(coefficients + z * std_errors) for z in (0, -_Z_95, _Z_95)
    )
    return literal_table(
        spark,
        zip(covariates, ratios, std_errors, ci_low, ci_high),
        _HAZARD_RATIO_SCHEMA,
    )


@released_scratch()
def _evaluate_loss(follow_up: DataFrame, coefficients: np.ndarray) -> LossEvaluation:
    """Compute the penalised loss, gradient and Hessian.

    The derivatives are weighted moments over subjects and risk sets.
    """
    n = len(coefficients)
    coef_array = literal_array(coefficients.tolist(), "double")
    products = F.zip_with("x", coef_array, lambda value, coef: value * coef)
    score = F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    scored = follow_up.withColumn("score", score).withColumn("risk", F.exp("score"))
    risk_sets = materialise(_aggregate_risk_sets(scored, n))

    died = F.col("died").cast("double")
    expected = F.col("risk") * F.col("baseline")
    baseline_hazards = Lookup(
        risk_sets.select(*_RISK_SET_KEYS, "baseline"), _RISK_SET_KEYS
    )
    subject_terms = baseline_hazards.join_to(
        scored, "inner", spread_by="usubjid"
    ).select(
        (-died * F.col("score")).alias("loss"),
        (expected - died).alias("slope"),
        expected.alias("curvature"),
        "x",
    )
    risk_set_terms = risk_sets.where("n_deaths > 0").selectExpr(
        "n_deaths * ln(at_risk) AS loss",
        "0D AS slope",
        "double(-n_deaths) AS curvature",
        "x",
    )
    totals = (
        subject_terms.unionByName(risk_set_terms)
        .mapInArrow(partial(_sum_partition_moments, n), "place bigint, total double")
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")
    )
    (loss,), gradient, hessian = np.split(totals["total"].to_numpy(), [1, 1 + n])
    return LossEvaluation(
        coefficients, loss, gradient, hessian.reshape(n, n)
    ).with_ridge(np.ones(n))


def _aggregate_risk_sets(scored: DataFrame, n: int) -> DataFrame:
    """Compute ``n_deaths``, total risk ``at_risk`` and risk-weighted mean ``x`` by stratum and day.

    ``baseline`` is the Breslow estimate of the cumulative baseline hazard. Risks that underflow
    produce NaN, which makes the optimiser backtrack.
    """
    stratum_window = Window.partitionBy("stratum")
    at_risk_window = stratum_window.orderBy(F.desc("day"))
    cumulative_window = stratum_window.orderBy("day")
    at_risk = F.coalesce(
        F.nullifzero(F.sum("risk").over(at_risk_window)), F.lit(math.nan)
    )
    weighted_sums = (F.expr(f"sum(risk * x[{i}]) AS sum{i}") for i in range(n))
    daily_totals = scored.groupBy(*_RISK_SET_KEYS).agg(
        F.count_if("died").alias("n_deaths"),
        F.sum("risk").alias("risk"),
        *weighted_sums,
    )
    risk_set_sums = F.array(*(F.sum(f"sum{i}").over(at_risk_window) for i in range(n)))
    return daily_totals.withColumns({"at_risk": at_risk, "sums": risk_set_sums}).select(
        *_RISK_SET_KEYS,
        "n_deaths",
        "at_risk",
        F.transform("sums", lambda total: total / F.col("at_risk")).alias("x"),
        F.sum(F.col("n_deaths") / F.col("at_risk"))
        .over(cumulative_window)
        .alias("baseline"),
    )


def _sum_partition_moments(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's loss, gradient and Hessian terms into one flattened vector."""
    loss = 0.0
    gradient = np.zeros(n)
    hessian = np.zeros((n, n))
    for batch in batches:
        x = batch["x"].flatten().to_numpy().reshape(-1, n)
        loss += batch["loss"].to_numpy().sum()
        gradient += batch["slope"].to_numpy() @ x
        hessian += x.T * batch["curvature"].to_numpy() @ x
    totals = np.concatenate([[loss], gradient, hessian.ravel()])
    yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})


@released_scratch()
def death_hazard_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Jointly estimate death hazard ratios for age, sex and comorbidities, stratified by study."""
    cohort = Cohort.open(spark, data_dir, settings)

    def load_subjects() -> DataFrame:
        return materialise(cohort.preprocessed(cohort.outcomes))

    subjects, flags = run_concurrently(
        spark, [load_subjects, partial(cohort.flags, [COMORBIDITY_PREFIX])]
    )
    follow_up, covariates = build_follow_up(subjects, flags)
    return estimate_hazard_ratios(materialise(follow_up), covariates)
