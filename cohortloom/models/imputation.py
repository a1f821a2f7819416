"""Multiple imputation of admission measurements.

Measurements, age, sex and outcome are modelled as jointly normal, with laboratory values on a log
scale (Schafer, "Analysis of Incomplete Multivariate Data", 1997). Each imputation uses a separate
model, fitted to its own Bayesian bootstrap of the subjects to capture parameter uncertainty
(Honaker and King, 2010). Missing values are sampled conditional on the subject's observed values.
Analyse the imputations separately and pool the results using Rubin's rules.

All models are fitted together by expectation-maximisation (EM). Each pass over the subjects
returns only sufficient statistics, and iteration continues until every model has converged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.lab_results import LAB_COLUMNS
from cohortloom.domains.outcomes import DEATH, DISCHARGE
from cohortloom.domains.vital_signs import OXYGEN_SOURCES, VITAL_COLUMNS
from cohortloom.functions.hashing import seeded_uniforms
from cohortloom.models.gaussian import MissingDataBlock, GaussianParams
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.locations import materialise
from cohortloom.workers import ship_package

log = logging.getLogger(__name__)

# Each oxygen saturation reading has one source, so nulls in the per-source columns are structural
# and are not imputed.
IMPUTED_COLUMNS = (*(c for c in VITAL_COLUMNS if c not in OXYGEN_SOURCES), *LAB_COLUMNS)

N_IMPUTATIONS = 5
# EM converges once every standardised mean and covariance changes by less than this per iteration.
TOLERANCE = 0.005
# Effective sample size of the independence prior. It regularises the model when there are few
# subjects or two variables are never observed together.
PRIOR_SUBJECTS = 10

SummaryFn = Callable[[MissingDataBlock, np.ndarray], np.ndarray]


def impute(
    subjects: DataFrame,
    columns: Sequence[str],
    predictors: Sequence[Column],
    n_imputations: int = N_IMPUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Impute missing values in ``columns``, returning one row per subject and ``imputation_no``.

    Observed values are unchanged, and imputed values are clipped to the observed range.
    ``n_imputed`` counts the imputed values in each row. All-null columns stay null. Sampling noise
    depends only on the seed and the subject, so task retries are deterministic.
    """
    measured = [
        *map(F.col, columns),
        *(predictor.cast("double") for predictor in predictors),
    ]
    modelled = [F.log1p(c) if c in LAB_COLUMNS else F.col(c) for c in columns]
    modelled += measured[len(columns) :]
    column_stats = subjects.agg(*map(_scaling_stats, measured, modelled)).first()
    z_scores = (
        F.coalesce((value - stats.mean) / (stats.deviation or 1.0), F.lit(float("nan")))
        for value, stats in zip(modelled, column_stats)
    )
    seeds = F.xxhash64("usubjid", F.lit(seed)).alias("seed")
    table = materialise(
        subjects.select("usubjid", *columns, seeds, F.array(*z_scores).alias("scores"))
    )
    ship_package(subjects.sparkSession)
    sampled = _with_imputed_scores(table, _fit_em(table, len(modelled), n_imputations))

    imputed_cols = {
        column: F.coalesce(
            column, _to_original_scale(F.col("scores")[i], column, column_stats[i])
        )
        for i, column in enumerate(columns)
        if column_stats[i].mean is not None
    }
    n_imputed = sum(
        (F.col(column).isNull().cast("int") for column in imputed_cols), F.lit(0)
    )
    return sampled.withColumns({"n_imputed": n_imputed, **imputed_cols}).select(
        "usubjid", "imputation_no", *columns, "n_imputed"
    )


def _scaling_stats(measured: Column, modelled: Column) -> Column:
    return F.struct(
        F.avg(modelled).alias("mean"),
        F.stddev_pop(modelled).alias("deviation"),
        F.min(measured).alias("lowest"),
        F.max(measured).alias("highest"),
    )


def _to_original_scale(score: Column, column: str, stats: Row) -> Column:
    modelled = score * stats.deviation + stats.mean
    measured = F.expm1(modelled) if column in LAB_COLUMNS else modelled
    return F.least(F.greatest(measured, F.lit(stats.lowest)), F.lit(stats.highest))


def _batch_to_block(batch: pa.RecordBatch, width: int) -> MissingDataBlock:
    return MissingDataBlock(batch["scores"].flatten().to_numpy().reshape(-1, width))


def _bootstrap_weights(
    batch: pa.RecordBatch, model_index: int, width: int
) -> np.ndarray:
    """Derive each subject's exponential bootstrap weight from the model's first uniform draw."""
    offset = model_index * (2 * width + 1)
    return -np.log(
        seeded_uniforms(batch["seed"].to_numpy(), range(offset, offset + 1))[:, 0]
    )


def _gaussian_noise(batch: pa.RecordBatch, model_index: int, width: int) -> np.ndarray:
    """Convert the model's remaining uniform draws to standard normal noise using Box-Muller."""
    offset = model_index * (2 * width + 1) + 1
    uniforms = seeded_uniforms(
        batch["seed"].to_numpy(), range(offset, offset + 2 * width)
    )
    return np.sqrt(-2 * np.log(uniforms[:, :width])) * np.cos(
        2 * np.pi * uniforms[:, width:]
    )


def _sum_over_blocks(
    table: DataFrame, summary_fns: Sequence[SummaryFn], width: int
) -> np.ndarray:
    """Sum each model's fixed-size, bootstrap-weighted statistics element-wise in Spark."""
    empty_block = MissingDataBlock(np.empty((0, width)))
    total = np.array([summarise(empty_block, np.empty(0)) for summarise in summary_fns])

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(total)
        for batch in batches:
            block = _batch_to_block(batch, width)
            for model_index, summarise in enumerate(summary_fns):
                sums[model_index] += summarise(
                    block, _bootstrap_weights(batch, model_index, width)
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = table.select("seed", "scores").mapInArrow(
        summarise_partition, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def _fit_em(table: DataFrame, width: int, n_models: int) -> list[GaussianParams]:
    """Fit the models by EM, initialised from pairwise moments.

    Each iteration improves the objective, so the updates converge.
    """
    pairwise = _sum_over_blocks(
        table, [MissingDataBlock.pairwise_moments] * n_models, width
    )
    models = [_initial_estimate(*moments) for moments in pairwise]
    for iteration in count(1):
        e_step_fns = [
            partial(MissingDataBlock.expected_moments, model=model) for model in models
        ]
        previous_models, models = models, [
            *map(_maximisation_step, _sum_over_blocks(table, e_step_fns, width))
        ]
        max_change = max(
            abs(np.vstack(new) - np.vstack(old)).max()
            for new, old in zip(models, previous_models)
        )
        if not np.isfinite(max_change):
            raise ValueError("infinite measurements cannot be modelled")
        if max_change < TOLERANCE:
            log.info(
                "the imputation models settled in %d passes, moving by %g",
                iteration,
                max_change,
            )
            return models


def _initial_estimate(
    weights: np.ndarray, sums: np.ndarray, products: np.ndarray
) -> GaussianParams:
    weights = weights + PRIOR_SUBJECTS
    means = sums / weights
    covariance = (
        products + PRIOR_SUBJECTS * np.eye(len(sums))
    ) / weights - means * means.T
    # Pairwise covariances use different subsets of subjects, so the matrix may not be positive
    # definite until its eigenvalues are clipped.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return (
        means.diagonal(),
        (eigenvectors * eigenvalues.clip(min=0.05)) @ eigenvectors.T,
    )


def _maximisation_step(moments: np.ndarray) -> GaussianParams:
    products = moments[:-1, :-1]
    sums = moments[-1, :-1]
    weight = moments[-1, -1] + PRIOR_SUBJECTS
    mean = sums / weight
    return mean, (products + PRIOR_SUBJECTS * np.eye(len(sums))) / weight - np.outer(
        mean, mean
    )


def _with_imputed_scores(
    table: DataFrame, models: Sequence[GaussianParams]
) -> DataFrame:
    """Return one copy of each row per model, with missing z-scores sampled from that model."""
    width = len(models[0][0])

    def impute_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _batch_to_block(batch, width)
            offsets = np.arange(0, block.values.size + 1, width, dtype=np.int32)
            for model_index, model in enumerate(models):
                z_scores = block.filled_by_draw(
                    model, _gaussian_noise(batch, model_index, width)
                )
                yield pa.record_batch(
                    dict(zip(batch.column_names, batch.columns))
                    | {"scores": pa.ListArray.from_arrays(offsets, z_scores.ravel())}
                    | {
                        "imputation_no": np.full(
                            batch.num_rows, model_index + 1, np.int32
                        )
                    }
                )

    return table.mapInArrow(
        impute_partition, table.withColumn("imputation_no", F.lit(0)).schema
    )


def impute_measurements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Generate five imputations of missing admission vital signs and laboratory values."""
    cohort = Cohort.open(spark, data_dir, settings)
    subjects = cohort.preprocessed(cohort.vitals, cohort.labs, cohort.outcomes)
    outcomes = (F.col("outcome") == outcome for outcome in (DEATH, DISCHARGE))
    predictors = [F.col("age"), F.col("slider_sex") == "Male", *outcomes]
    return impute(subjects, IMPUTED_COLUMNS, predictors)
