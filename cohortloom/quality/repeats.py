"""Report the duplicate subjects and conflicting answers that deduplication hides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.symptoms import CATEGORIES, recode_answers
from cohortloom.functions.values import map_values
from cohortloom.operators.joins import union_all
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.vocabulary.loading import load_vocabularies
from cohortloom.vocabulary.terms import SYMPTOM_TERMS

SUBJECT_LEVEL_TABLES = ("demographics", "dispositions")


def find_duplicate_subjects(df: DataFrame) -> DataFrame:
    """Return subjects with multiple rows, marked recoverable if all rows have the same content."""
    content = F.struct(*df.drop("usubjid", "rec_id", "entered_at").columns)
    return (
        df.groupBy("usubjid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("rec_id").alias("n_records"),
            F.count_distinct(content).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("recoverable", F.col("n_versions") == 1)
    )


def find_conflicting_answers(answers: DataFrame) -> DataFrame:
    """Return subject-term pairs with conflicting answers or categories, and the retained category."""
    # Encode each category as a bit so the aggregation buffer is fixed-width and needs no sort.
    category_bits = {category: 1 << index for index, category in enumerate(CATEGORIES)}
    is_yes = F.col("saoccur")
    category_bit = map_values(F.col("sacat"), category_bits)
    retained_bit = F.coalesce(
        F.min_by("category", F.when(is_yes, F.col("rec_id"))),
        F.min_by("category", "rec_id"),
    )
    return (
        answers.select(
            "usubjid", "saterm", "rec_id", "saoccur", category_bit.alias("category")
        )
        .distinct()
        .groupBy("usubjid", "saterm")
        .agg(
            F.count_if(is_yes).alias("n_true"),
            F.count_if(~is_yes).alias("n_false"),
            F.bit_count(F.bit_or("category")).alias("n_categories"),
            map_values(
                retained_bit, {bit: name for name, bit in category_bits.items()}
            ).alias("kept_sacat"),
        )
        .where(F.col("saterm").isNotNull())
        .where((F.least("n_true", "n_false") > 0) | (F.col("n_categories") > 1))
    )


def repeated_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects dropped for having multiple demographics or disposition rows."""
    delivery = Delivery(spark, data_dir)
    return union_all(
        find_duplicate_subjects(delivery[table]).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in SUBJECT_LEVEL_TABLES
    )


def conflicting_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report where deduplicating by subject and term drops a conflicting answer or category."""
    delivery = Delivery(spark, data_dir)
    vocabulary = load_vocabularies(delivery, settings)[SYMPTOM_TERMS]
    return find_conflicting_answers(
        recode_answers(delivery["symptom_history"], vocabulary)
    )
