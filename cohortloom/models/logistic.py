"""Fit multiple low-dimensional ridge logistic regressions in shared passes over the data.

Newton's method converges to full precision in about seven iterations, each a single aggregation
with a few dozen sums per model. Spark ML fits one model at a time, and its quasi-Newton solver
needs more iterations and leaves errors of up to 1e-7 in the weights.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.models.newton import LossEvaluation, minimise_each
from cohortloom.sources.literal import literal_table


def dot(left: Column, right: Column, length: int) -> Column:
    """Return the dot product of two short arrays, unrolled to enable Spark code generation."""
    return sum(left[i] * right[i] for i in range(length))


def fit_logistic_models(examples: DataFrame, n_terms: int) -> dict[str, np.ndarray]:
    """Fit weights for each ``model`` to predict the boolean ``label`` from the features ``x``.

    The first term is the intercept. The objective is the total log loss plus half the squared L2
    norm of the other weights. Models whose examples do not contain both classes are skipped.
    """
    class_checks = examples.groupBy("model").agg(
        (F.min("label") < F.max("label")).alias("is_mixed")
    )
    initial_weights = {
        row.model: np.zeros(n_terms) for row in class_checks.where("is_mixed").collect()
    }
    return minimise_each(partial(_evaluate_losses, examples, n_terms), initial_weights)


def with_log_odds(
    examples: DataFrame, n_terms: int, weights: Mapping[str, np.ndarray]
) -> DataFrame:
    """Add the predicted ``log_odds``, dropping examples whose model has no weights."""
    rows = ((model, model_weights.tolist()) for model, model_weights in weights.items())
    models = literal_table(
        examples.sparkSession, rows, "model string, weights array<double>"
    )
    log_odds = dot(F.col("x"), F.col("weights"), n_terms)
    joined = examples.join(F.broadcast(models), "model")
    return joined.withColumn("log_odds", log_odds).drop("weights")


def _evaluate_losses(
    examples: DataFrame, n_terms: int, weights: Mapping[str, np.ndarray]
) -> dict[str, LossEvaluation]:
    """Compute each model's penalised loss, gradient and Hessian in a single pass."""
    gradient_exprs = (f"sum((chance - int(label)) * x[{i}])" for i in range(n_terms))
    pairs = combinations_with_replacement(range(n_terms), 2)
    hessian_exprs = (f"sum(chance * (1 - chance) * x[{i}] * x[{j}])" for i, j in pairs)
    sums = (
        with_log_odds(examples, n_terms, weights)
        .withColumn("chance", 1 / (1 + F.exp(-F.col("log_odds"))))
        .withColumn("miss", F.expr("IF(label, -log_odds, log_odds)"))
        .groupBy("model")
        .agg(
            F.expr("sum(greatest(miss, 0) + log1p(exp(-abs(miss))))"),
            F.expr(f"array({', '.join(gradient_exprs)})"),
            F.expr(f"array({', '.join(hessian_exprs)})"),
        )
    )
    evaluations = {}
    for model, loss, gradient, hessian_entries in sums.collect():
        upper = np.zeros((n_terms, n_terms))
        upper[np.triu_indices(n_terms)] = hessian_entries
        evaluation = LossEvaluation(
            weights[model], loss, np.array(gradient), upper + np.triu(upper, 1).T
        )
        evaluations[model] = evaluation.with_ridge(np.minimum(np.arange(n_terms), 1.0))
    return evaluations
