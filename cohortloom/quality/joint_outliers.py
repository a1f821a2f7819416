"""Detect multivariate outliers in admission vital signs that are individually within their limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.age import plausible_age
from cohortloom.functions.values import map_values
from cohortloom.models.robust_covariance import (
    fit_robust_covariances,
    with_mahalanobis_distances,
)
from cohortloom.operators.quantiles import exact_quantiles, value_counts
from cohortloom.plans.cohort import Cohort
from cohortloom.preparation.outliers import age_group
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.locations import materialise

VITAL_SIGN_COLUMNS = (
    "vs_temp",
    "vs_hr",
    "vs_resp",
    "vs_oxysat",
    "vs_sysbp",
    "vs_diabp",
)

SUPPORT_FRACTION = 0.75
MIN_COMPLETE_CASES = 30

# Chi-squared quantiles: the median for six vital signs, and the 99.9th percentile by number of signs.
EXPECTED_MEDIAN = 5.348
OUTLIER_THRESHOLDS = {2: 13.816, 3: 16.266, 4: 18.467, 5: 20.515, 6: 22.458}


def score_joint_outliers(subjects: DataFrame) -> DataFrame:
    """Score each subject with at least two vital signs.

    Returns ``age_group``, ``n_signs``, ``score`` and ``is_outlier`` per subject. The score is the
    squared Mahalanobis distance under a robust fit to the age group's complete cases, scaled so
    that their median matches that of normally distributed data. ``score`` and ``is_outlier`` are
    null for groups with too few complete cases or a singular covariance matrix.
    """
    vital_signs = F.array(*VITAL_SIGN_COLUMNS)
    points = materialise(
        subjects.withColumn("age", plausible_age(F.col("age")))
        .select(
            F.col("usubjid").alias("key"),
            age_group().alias("group"),
            vital_signs.alias("x"),
            F.size(F.array_compact(vital_signs)).alias("n_signs"),
        )
        .where(F.col("n_signs") >= min(OUTLIER_THRESHOLDS))
    )
    is_complete = F.col("n_signs") == len(VITAL_SIGN_COLUMNS)
    fits_by_group = fit_robust_covariances(
        points.where(is_complete),
        len(VITAL_SIGN_COLUMNS),
        SUPPORT_FRACTION,
        MIN_COMPLETE_CASES,
    )

    distances = with_mahalanobis_distances(
        points, fits_by_group, len(VITAL_SIGN_COLUMNS)
    ).withColumnRenamed("distance", "value")
    distance_counts = value_counts(distances.where(is_complete), ["group"])
    medians = exact_quantiles(distance_counts, ["group"], {"median": 0.5}).select(
        "group", "median"
    )
    score = EXPECTED_MEDIAN * F.try_divide("value", "median")
    return (
        distances.join(F.broadcast(medians), "group")
        .unionByName(
            points.where(~F.col("group").isin(*fits_by_group)), allowMissingColumns=True
        )
        .select(
            F.col("key").alias("usubjid"),
            F.col("group").alias("age_group"),
            "n_signs",
            score.alias("score"),
            (score > map_values(F.col("n_signs"), OUTLIER_THRESHOLDS)).alias(
                "is_outlier"
            ),
        )
    )


def joint_vital_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a multivariate outlier score for each subject's admission vital signs."""
    cohort = Cohort.open(spark, data_dir, settings)
    return score_joint_outliers(cohort.assembled(cohort.vitals))
