"""Term dictionaries that map each distinct term in the data to its recoded label."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import union_all
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.literal import literal_table
from cohortloom.sources.store import TableStore
from cohortloom.vocabulary.loading import (
    Vocabularies,
    configure_vocabularies,
    builtin_vocabularies,
    load_vocabularies,
)
from cohortloom.vocabulary.rules import Vocabulary
from cohortloom.vocabulary.terms import TermField


def report_per_vocabulary(
    delivery: Delivery,
    settings: Settings,
    report_fn: Callable[[DataFrame, Vocabulary], DataFrame],
) -> DataFrame:
    """Run a report on each vocabulary and its term occurrences, and union the results."""
    return union_all(
        report_fn(field.occurrences(delivery[field.table]), vocabulary)
        for field, vocabulary in load_vocabularies(delivery, settings).items()
    )


def trace_terms(occurrences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``n_rows``, ``label`` and rule ``matches`` per distinct start term and category."""
    term_counts = occurrences.groupBy("vocabulary", "start_term", "category").agg(
        F.count("*").alias("n_rows")
    )
    # The inline generator evaluates the trace once, however often its fields are referenced.
    trace = vocabulary.trace(F.col("start_term"), F.col("category"))
    return term_counts.select("*", F.inline(F.array(trace)))


def _build_dictionary_entries(
    occurrences: DataFrame, field: TermField, vocabulary: Vocabulary
) -> DataFrame:
    return trace_terms(occurrences, vocabulary).select(
        "vocabulary",
        "start_term",
        "category",
        "label",
        field.slug(F.col("label")).alias("slug"),
        F.size("matches").alias("n_fired"),
        "n_rows",
    )


def build_term_dictionary(delivery: Delivery, vocabularies: Vocabularies) -> DataFrame:
    """Return the label, slug, number of rules fired and row count per start term and category."""
    return union_all(
        _build_dictionary_entries(
            field.occurrences(delivery[field.table]), field, vocabulary
        )
        for field, vocabulary in vocabularies.items()
    )


def settled_terms(occurrences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Find the fixed point or cycle that each start term reaches under repeated recoding.

    Recoding either leaves a term unchanged or maps it to a label, and labels only map to labels.
    The data is therefore recoded once and joined to the precomputed label paths. That lookup table
    has at most one row per rule.
    """
    spark = occurrences.sparkSession
    labels = literal_table(
        spark, ((label,) for label in vocabulary.labels), "label string"
    )
    successors = dict(
        labels.select("label", vocabulary.recode(F.col("label"))).collect()
    )
    label_paths = literal_table(
        spark,
        ((label, *_find_label_cycle(label, successors)) for label in successors),
        "first_label string, end_term string, steps int, loop int",
    )

    term = F.col("start_term")
    is_label = term.isin(*vocabulary.labels)
    return (
        occurrences.select("vocabulary", "start_term")
        .distinct()
        .withColumn(
            "first_label", F.when(is_label, term).otherwise(vocabulary.recode(term))
        )
        .join(F.broadcast(label_paths), "first_label", "left")
        .select(
            "vocabulary",
            "start_term",
            F.coalesce("end_term", term).alias("settled_term"),
            F.coalesce(F.col("steps") + (~is_label).cast("int"), F.lit(0)).alias(
                "rounds"
            ),
            F.coalesce("loop", F.lit(1)).alias("cycle_length"),
        )
    )


def _find_label_cycle(
    label: str, successors: Mapping[str, str]
) -> tuple[str, int, int]:
    """Return the first repeated term on a label's path, the steps to it, and the cycle length."""
    step_by_label: dict[str, int] = {}
    while label not in step_by_label:
        step_by_label[label] = len(step_by_label)
        label = successors[label]
    return label, step_by_label[label], len(step_by_label) - step_by_label[label]


def term_dictionary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the delivery's term dictionary and write it to the store for curators to review."""
    delivery = Delivery(spark, data_dir)
    dictionary = build_term_dictionary(delivery, load_vocabularies(delivery, settings))
    return TableStore.open(spark, data_dir, store_dir).write(
        "term_dictionary", dictionary
    )


def builtin_vocabulary_recode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Harmonise every symptom, history and treatment term with the built-in clinical vocabulary.

    All jobs fall back to this vocabulary when a delivery has no rule table of its own.
    """
    return build_term_dictionary(
        Delivery(spark, data_dir),
        configure_vocabularies(builtin_vocabularies(), settings),
    )


def settle_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which terms change or cycle when already harmonised data is re-imported."""
    return report_per_vocabulary(Delivery(spark, data_dir), settings, settled_terms)
