"""Identify and drop sparse flags, which are null for almost all subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.flags import ICU_TREATMENT_PREFIX, Flags, select_flags
from cohortloom.sources.locations import materialise

# The lowest null fraction that rounds to 0.90 at two decimal places.
SPARSITY_THRESHOLD = 0.895


def profile_flags(subjects: DataFrame, flags: Flags) -> DataFrame:
    """Count true, false and null values per flag for preprocessed subjects, and mark flags to drop.

    ICU flags are profiled over ICU subjects only. Scans ``subjects`` twice.
    """
    in_icu = F.col("slider_icu_ever")
    is_icu_flag = F.col("variable").startswith(ICU_TREATMENT_PREFIX)
    n_subjects, n_icu = subjects.agg(F.count("*"), F.count_if(in_icu)).first()
    n_measured = F.when(is_icu_flag, n_icu).otherwise(n_subjects).cast("bigint")
    denominators = flags.names.toDF("variable").withColumn("n_measured", n_measured)
    answer_counts = (
        flags.counts(subjects, by=["slider_icu_ever"])
        .where(in_icu | ~is_icu_flag)
        .groupBy("variable")
        .agg(F.sum("n_answered").alias("n_answered"), F.sum("n_true").alias("n_true"))
    )
    n_null = F.col("n_measured") - F.col("n_answered")
    null_fraction = F.try_divide(n_null, F.col("n_measured"))
    return (
        denominators.join(answer_counts, "variable", "left")
        .fillna(0, ["n_answered", "n_true"])
        .select(
            "variable",
            "n_true",
            (F.col("n_answered") - F.col("n_true")).alias("n_false"),
            n_null.alias("n_null"),
            null_fraction.alias("share_null"),
            F.coalesce(null_fraction >= SPARSITY_THRESHOLD, F.lit(False)).alias(
                "dropped"
            ),
        )
    )


def split_flags_by_sparsity(
    subjects: DataFrame, flags: Flags
) -> tuple[list[str], list[str]]:
    """Return the retained and dropped flag names for the analysis table."""
    profile_rows = sorted(
        profile_flags(subjects, flags).select("variable", "dropped").collect()
    )
    retained_flags = [name for name, is_dropped in profile_rows if not is_dropped]
    return retained_flags, [name for name, is_dropped in profile_rows if is_dropped]


def filter_well_recorded_flags(subjects: DataFrame, flags: Flags) -> Flags:
    """Return the non-ICU flags retained in the analysis table.

    Each is non-null for over 10% of subjects, so the number of flags is at most ten times the
    average number of non-null flags per subject, regardless of cohort size.
    """
    non_icu_flags = flags.where(~F.col("flag").startswith(ICU_TREATMENT_PREFIX))
    profile = profile_flags(
        subjects.withColumn("slider_icu_ever", F.lit(False)), non_icu_flags
    )
    retained_flags = profile.where(~F.col("dropped")).select(
        F.col("variable").alias("flag")
    )
    return flags.among(materialise(retained_flags))


def drop_sparse_flags(subjects: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop sparse flags from a stored preprocessed table; return the table and the dropped names."""
    retained_flags, sparse_flags = split_flags_by_sparsity(
        subjects, Flags.of_table(subjects)
    )
    return select_flags(subjects, retained_flags), sparse_flags
