"""Predict in-hospital mortality with ridge logistic regression on admission features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.outcomes import DEATH, is_resolved
from cohortloom.models.logistic import dot, fit_logistic_models
from cohortloom.operators.flags import COMORBIDITY_PREFIX, Flags
from cohortloom.plans.cohort import Cohort
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.literal import literal_table
from cohortloom.sources.locations import materialise
from cohortloom.sources.store import TableStore

MODEL = "death_risk_weights"
REPORT = "death_risk_report"
TRAINING_CUTOFF = date(2022, 1, 1)

# (centre, scale) for each feature. Missing values are imputed with the centre, a typical value.
FEATURES = {
    "age": (60, 20),
    "male": (0, 1),
    "n_comorbidities": (0, 1),
    "vs_oxysat": (94, 4),
    "vs_resp": (22, 6),
    "lab_crp": (80, 80),
}
TERMS = ("intercept", *FEATURES)

Weights = dict[str, float]


def with_feature_vector(subjects: DataFrame, flags: Flags) -> DataFrame:
    """Add the feature vector ``x`` (intercept and scaled features) to preprocessed subjects."""
    positive_flags = flags.of_family(COMORBIDITY_PREFIX).values.where("value")
    comorbidity_counts = positive_flags.groupBy("usubjid").agg(
        F.count("*").alias("n_comorbidities")
    )
    is_male = (F.col("slider_sex") == "Male").cast("int")
    features = subjects.withColumn("male", is_male).join(
        comorbidity_counts, "usubjid", "left"
    )
    scaled = (
        F.zeroifnull((F.col(name) - centre) / scale)
        for name, (centre, scale) in FEATURES.items()
    )
    return features.withColumn("x", F.array(F.lit(1.0), *scaled))


def build_examples(
    subjects: DataFrame, flags: Flags, training_cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Build one example per preprocessed subject, with features ``x`` and label ``died``.

    Subjects with a resolved outcome are split into ``in_training`` and ``in_test`` by admission
    date.
    """
    before_cutoff = F.col("date_admit") < training_cutoff
    return with_feature_vector(subjects, flags).select(
        "usubjid",
        F.coalesce(is_resolved() & before_cutoff, F.lit(False)).alias("in_training"),
        F.coalesce(is_resolved() & ~before_cutoff, F.lit(False)).alias("in_test"),
        (F.col("outcome") == DEATH).cast("double").alias("died"),
        "x",
    )


def _has_both_outcomes(examples: DataFrame) -> bool:
    return bool(examples.agg(F.min("died") < F.max("died")).first()[0])


def fit(examples: DataFrame) -> Weights:
    """Fit on the training set, minimising total log loss plus half the squared feature weights.

    Returns an empty dict unless the training set contains both classes.
    """
    training = examples.where("in_training").select(
        F.lit(MODEL).alias("model"), (F.col("died") == 1).alias("label"), "x"
    )
    fitted = fit_logistic_models(training, len(TERMS))
    return dict(zip(TERMS, fitted[MODEL].tolist())) if fitted else {}


def load_weights(store: TableStore) -> Weights:
    """Load the most recently saved model weights."""
    return dict(store.read(MODEL).collect())


def score(examples: DataFrame, weights: Weights) -> DataFrame:
    """Add ``risk``, the predicted probability of death, or null if ``weights`` is empty."""
    if not weights:
        return examples.withColumn("risk", F.lit(None).cast("double"))
    log_odds = dot(F.col("x"), F.lit([weights[term] for term in TERMS]), len(TERMS))
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def build_model_report(scored: DataFrame, weights: Weights) -> DataFrame:
    """Build a report of the model weights and the ROC AUC on the test set."""
    test_set = scored.where("in_test")
    auc = None
    if weights and _has_both_outcomes(test_set):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", labelCol="died", numBins=0
        )
        auc = evaluator.evaluate(test_set)
    metrics = {f"weight_{term}": weight for term, weight in weights.items()} | {
        "later_auc": auc
    }
    return literal_table(
        scored.sparkSession, metrics.items(), "measure string, value double"
    )


def death_risk_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on admissions before 2022, store the model and its report, and score every subject."""
    cohort = Cohort.open(spark, data_dir, settings)
    subjects = cohort.preprocessed(cohort.outcomes, cohort.vitals, cohort.labs)
    examples = materialise(build_examples(subjects, cohort.flags([COMORBIDITY_PREFIX])))

    store = TableStore.open(spark, data_dir, store_dir)
    store.write(
        MODEL, literal_table(spark, fit(examples).items(), "term string, weight double")
    )
    weights = load_weights(store)
    scored = score(examples, weights)
    store.write(REPORT, build_model_report(scored, weights))
    return scored.select("usubjid", "in_training", "risk")
