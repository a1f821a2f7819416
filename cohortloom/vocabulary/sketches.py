"""Approximate term statistics from mergeable sketches, avoiding the shuffle cost of exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import Lookup, union_all
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore
from cohortloom.vocabulary.loading import load_vocabularies
from cohortloom.vocabulary.rules import Vocabulary
from cohortloom.vocabulary.terms import TERM_FIELDS, TermField

COMMON_TERM_MIN_ROWS = 100
# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14

# The frequent-items sketch's error is below 3.5 / MAX_TRACKED_TEXTS of all rows, here 0.035%. A
# threshold of 0.15% therefore gives no false negatives above 0.2% and no false positives below 0.1%.
MAX_TRACKED_TEXTS = 10_000
MIN_FREQUENT_SHARE = 0.0015
_MERGE_TASKS = 64


def build_subject_sketches(
    df: DataFrame, field: TermField, vocabulary: Vocabulary
) -> DataFrame:
    """Count "Y" answers and build a HyperLogLog sketch of their subjects per term and study."""
    positive_df = df.where(
        (F.col(field.answer) == "Y") & field.start_term().isNotNull()
    )
    return (
        field.with_harmonised(positive_df, "slug", vocabulary)
        .groupBy(F.lit(field.vocabulary).alias("vocabulary"), "slug", "studyid")
        .agg(
            F.count("*").alias("n_rows"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("usubjid"), HLL_PRECISION).alias("subjects"),
        )
    )


def estimate_subjects_per_term(
    sketches_df: DataFrame, minimum: int = COMMON_TERM_MIN_ROWS
) -> DataFrame:
    """Estimate distinct subjects from the sketches of each term with at least ``minimum`` rows.

    Each term gets one row per study and an overall row with a null ``studyid``. The input may
    combine sketches from separate batches.
    """
    term_keys = ["vocabulary", "slug"]
    totals_df = sketches_df.groupBy(*term_keys).agg(F.sum("n_rows").alias("total"))
    common_terms = Lookup(
        totals_df.where(F.col("total") >= minimum).select(*term_keys), term_keys
    )
    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("subjects")), F.sum("n_rows")
    )
    return (
        common_terms.join_to(sketches_df, "left_semi", spread_by="studyid")
        .withColumn("studyid", F.explode(F.array("studyid", F.lit(None))))
        .groupBy(*term_keys, "studyid")
        .agg(F.sum("n_rows").alias("n_rows"), estimate.alias("n_subjects"))
    )


def find_frequent_texts(df: DataFrame, column: str) -> DataFrame:
    """Return the uppercased texts that account for roughly 0.15% or more of the non-empty rows.

    Each task keeps one sketch of bounded size, so the long tail of rare texts is never shuffled.
    The sketches are merged in two stages, so that no single task receives all of them.
    """
    max_frequent_texts = int(1 / MIN_FREQUENT_SHARE) + 1
    sketches_df = (
        df.where(F.col(column) != "")
        .select(F.upper(column).alias("text"), F.spark_partition_id().alias("task"))
        .groupBy(F.pmod("task", _MERGE_TASKS))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(text, {MAX_TRACKED_TEXTS})").alias(
                "sketch"
            ),
        )
    )
    merged_df = sketches_df.groupBy(F.lit(column)).agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_TEXTS})").alias("sketch"),
    )
    return (
        merged_df.selectExpr(
            "n_rows", f"inline(approx_top_k_estimate(sketch, {2 * max_frequent_texts}))"
        )
        .where(F.col("count") >= MIN_FREQUENT_SHARE * F.col("n_rows"))
        .select(F.col("item").alias("raw_text"), F.col("count").alias("n_estimate"))
    )


def approx_subjects_per_term(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store sketches per term and study; estimate distinct subjects answering "Y" per common term."""
    delivery = Delivery(spark, data_dir)
    sketches_df = union_all(
        build_subject_sketches(delivery[field.table], field, vocabulary)
        for field, vocabulary in load_vocabularies(delivery, settings).items()
    )
    store = TableStore.open(spark, data_dir, store_dir)
    return estimate_subjects_per_term(store.write("term_subject_sketches", sketches_df))


def approx_frequent_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent verbatim symptom and treatment texts in bounded memory."""
    delivery = Delivery(spark, data_dir)
    return union_all(
        find_frequent_texts(delivery[field.table], field.typed).select(
            F.lit(field.table).alias("table_name"), "*"
        )
        for field in TERM_FIELDS
    )
