"""Reports of out-of-vocabulary terms for curators to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortloom.operators.spelling import find_nearest_words
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.vocabulary.dictionary import report_per_vocabulary
from cohortloom.vocabulary.rules import Vocabulary

WORK_LIST_LENGTH = 100
MAX_EDIT_DISTANCE = 2
# Shorter terms are within two edits of too many words for a suggestion to be useful.
MIN_CORRECTION_LENGTH = 5


def find_unknown_terms(occurrences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the non-empty start terms that match no label or rule, with their ``n_rows``."""
    term_counts_df = (
        occurrences.where(F.col("start_term") != "")
        .groupBy("vocabulary", "start_term")
        .agg(F.count("*").alias("n_rows"))
    )
    # Referencing the count prevents predicate pushdown below the aggregate, which would evaluate
    # the rules on every input row.
    unknown_count = F.when(~vocabulary.knows(F.col("start_term")), F.col("n_rows"))
    return term_counts_df.where(unknown_count > 0)


def most_frequent_unknown(
    occurrences: DataFrame, vocabulary: Vocabulary, length: int = WORK_LIST_LENGTH
) -> DataFrame:
    """Rank the top unknown terms by row count, counting subjects and studies only for those terms."""
    sort_order = (F.desc("n_rows"), "start_term")
    top_terms_df = (
        find_unknown_terms(occurrences, vocabulary).orderBy(*sort_order).limit(length)
    )
    rank = F.row_number().over(Window.partitionBy("vocabulary").orderBy(*sort_order))
    return (
        occurrences.join(F.broadcast(top_terms_df.select("start_term")), "start_term")
        .groupBy("vocabulary", "start_term")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("usubjid").alias("n_subjects"),
            F.count_distinct("studyid").alias("n_studies"),
        )
        .withColumn("place", rank)
        .select(
            "vocabulary", "place", "start_term", "n_rows", "n_subjects", "n_studies"
        )
    )


def spelling_suggestions(occurrences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the nearest known term for each unknown term, up to an edit distance of two."""
    known_terms = vocabulary.known_terms
    max_length = max(map(len, known_terms), default=0) + MAX_EDIT_DISTANCE
    candidates_df = occurrences.where(
        F.length("start_term").between(MIN_CORRECTION_LENGTH, max_length)
    )
    matches_df = find_nearest_words(
        find_unknown_terms(candidates_df, vocabulary),
        "start_term",
        known_terms,
        MAX_EDIT_DISTANCE,
    )
    return matches_df.select(
        "vocabulary", "start_term", "suggestion", "edits", "n_rows"
    )


def unmapped_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each vocabulary's 100 most frequent unknown terms, as a work list for curators."""
    return report_per_vocabulary(
        Delivery(spark, data_dir), settings, most_frequent_unknown
    )


def term_spelling_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a known term for each misspelt one, so that curators can add rules for typos."""
    return report_per_vocabulary(
        Delivery(spark, data_dir), settings, spelling_suggestions
    )
