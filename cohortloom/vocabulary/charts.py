"""Typo-tolerant recoding of terms transcribed from ward charts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import union_all
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.vocabulary.indexed import IndexedVocabulary
from cohortloom.vocabulary.loading import (
    Vocabularies,
    configure_vocabularies,
    builtin_vocabularies,
)
from cohortloom.vocabulary.rules import Vocabulary
from cohortloom.vocabulary.slips import add_typo_rules


def recoded_chart_terms(charts: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add a typo-tolerant ``label``, and a ``strict_label`` that uses only the base rules.

    Each term is uppercased and recoded with the row's ``vocabulary``, with and without typo rules.
    ``is_forgiven`` flags rows whose labels differ. Rows with an unknown vocabulary get null labels.
    """

    def add_labels(name: str, base: Vocabulary) -> DataFrame:
        inputs = F.upper("term"), F.col("category")
        strict, lenient = (
            IndexedVocabulary(v.rules) for v in (base, add_typo_rules(base))
        )
        labels = {
            "strict_label": strict.recode(*inputs),
            "label": lenient.recode(*inputs),
        }
        return charts.where(F.col("vocabulary") == name).withColumns(labels)

    by_name = {
        field.vocabulary: vocabulary for field, vocabulary in vocabularies.items()
    }
    unmatched_df = charts.where(
        ~F.coalesce(F.col("vocabulary").isin(*by_name), F.lit(False))
    )
    null_labels = dict.fromkeys(("strict_label", "label"), F.lit(None).cast("string"))
    recoded_df = union_all(
        [
            *map(add_labels, by_name, by_name.values()),
            unmatched_df.withColumns(null_labels),
        ]
    )
    return recoded_df.withColumn(
        "is_forgiven", ~F.col("label").eqNullSafe(F.col("strict_label"))
    )


def recode_chart_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Harmonise every chart term with the built-in vocabulary and its generated typo rules."""
    base_vocabularies = configure_vocabularies(
        builtin_vocabularies(), replace(settings, forgive_slips=False)
    )
    return recoded_chart_terms(
        Delivery(spark, data_dir)["chart_terms"].drop("entered_at"), base_vocabularies
    )
