"""Find unused, shadowed and overly broad rules by tracing their matches on the data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import union_all
from cohortloom.operators.memo import with_memoised_column
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.literal import literal_table
from cohortloom.vocabulary.dictionary import report_per_vocabulary, trace_terms
from cohortloom.vocabulary.loading import load_vocabularies
from cohortloom.vocabulary.rules import Vocabulary

_RECODE_INPUTS = ["start_term", "category"]


def count_hits_per_rule(occurrences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the rows and terms each rule fired on, and the rows where an earlier rule shadowed it."""
    fired = F.col("place") == 0
    hits = (
        trace_terms(occurrences, vocabulary)
        .select("start_term", "n_rows", F.explode("matches").alias("matched"))
        .select(
            "start_term", "n_rows", F.posexplode("matched").alias("place", "rule_id")
        )
        .groupBy("rule_id")
        .agg(
            F.sum(F.when(fired, F.col("n_rows"))).alias("n_fired"),
            F.count_distinct(F.when(fired, F.col("start_term"))).alias("n_terms"),
            F.sum(F.when(~fired, F.col("n_rows"))).alias("n_shadowed"),
        )
    )
    rules = literal_table(
        occurrences.sparkSession,
        ((rule.rule_id, rule.pass_no) for rule in vocabulary.rules),
        "rule_id bigint, pass_no int",
    )
    return rules.join(hits, "rule_id", "left").fillna(
        0, ["n_fired", "n_terms", "n_shadowed"]
    )


def _pair_consecutive_rules(matches: Column) -> Column:
    """Pair each rule that fired with the next rule that fired."""
    pairs = F.transform(
        matches,
        lambda rule_ids, idx: F.struct(
            rule_ids[0].alias("earlier_rule_id"),
            F.get(matches, idx + 1)[0].alias("later_rule_id"),
        ),
    )
    return F.filter(pairs, lambda pair: pair["later_rule_id"].isNotNull())


def overwritten_labels(occurrences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count rows and subjects per rule pair where the later rule overwrote the earlier's label."""

    def build_label_lookup(prefix: str) -> DataFrame:
        rows = ((rule.rule_id, rule.label) for rule in vocabulary.rules)
        schema = f"{prefix}_rule_id bigint, {prefix}_label string"
        return F.broadcast(literal_table(occurrences.sparkSession, rows, schema))

    matches = vocabulary.trace(F.col("start_term"), F.col("category"))["matches"]
    return (
        with_memoised_column(occurrences, "matches", matches, _RECODE_INPUTS)
        .select(
            "vocabulary", "usubjid", F.inline(_pair_consecutive_rules(F.col("matches")))
        )
        .join(build_label_lookup("earlier"), "earlier_rule_id")
        .join(build_label_lookup("later"), "later_rule_id")
        .where(F.col("earlier_label") != F.col("later_label"))
        .groupBy(
            "earlier_rule_id",
            "later_rule_id",
            "vocabulary",
            "earlier_label",
            "later_label",
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("usubjid").alias("n_subjects"),
        )
    )


def diff_labels(
    occurrences: DataFrame, current: Vocabulary, proposed: Vocabulary
) -> DataFrame:
    """Count the rows, subjects and terms whose label would change under a proposed vocabulary."""
    term = F.col("start_term")
    category = F.col("category")
    labels = F.struct(
        current.recode(term, category).alias("label_before"),
        proposed.recode(term, category).alias("label_after"),
    )
    change = F.filter(
        F.array(labels), lambda pair: pair["label_before"] != pair["label_after"]
    )
    return (
        with_memoised_column(occurrences, "change", change, _RECODE_INPUTS)
        .select("vocabulary", "usubjid", "start_term", F.inline("change"))
        .groupBy("vocabulary", "label_before", "label_after")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("usubjid").alias("n_subjects"),
            F.count_distinct("start_term").alias("n_terms"),
        )
    )


def rule_hit_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count how often each rule fires and how often it is shadowed, to find unused rules."""
    delivery = Delivery(spark, data_dir)
    return union_all(
        count_hits_per_rule(
            field.occurrences(delivery[field.table]), vocabulary
        ).withColumn("vocabulary", F.lit(field.vocabulary))
        for field, vocabulary in load_vocabularies(delivery, settings).items()
    ).select("rule_id", "vocabulary", "pass_no", "n_fired", "n_terms", "n_shadowed")


def rule_overwrites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the labels overwritten by a later pass, which may indicate an overly broad rule."""
    return report_per_vocabulary(
        Delivery(spark, data_dir), settings, overwritten_labels
    )


def vocabulary_correction_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the impact of enabling ``Settings.whole_words``."""
    return report_per_vocabulary(
        Delivery(spark, data_dir),
        replace(settings, whole_words=False),
        lambda occurrences, vocabulary: diff_labels(
            occurrences, vocabulary, vocabulary.with_whole_words()
        ),
    )
