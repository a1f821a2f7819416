"""Detect duplicate registrations of a subject under ids that differ by a typo.

Candidate pairs are limited to registrations with similar ids (see ``variants``). Most of these are
different subjects with adjacent numbers, so pairs are scored on their other fields, using weights
learnt from the same pairs (see ``weights``). High-probability links are then clustered into persons
with connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.domains.demographics import SEX_LABELS
from cohortloom.functions.age import age_in_years, plausible_age
from cohortloom.linkage.variants import normalise_id, find_variant_pairs
from cohortloom.linkage.weights import LinkModel
from cohortloom.operators.components import connected_components
from cohortloom.operators.selection import first_per_key
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.store import TableStore

DATE_TOLERANCE_DAYS = 3
AGE_TOLERANCE_YEARS = 1

# Prior probability of each agreement level for two registrations of the same subject.
EXPECTED_AGREEMENT = {
    "id": {"equal": 0.4, "sign replaced": 0.3, "sign added, dropped or moved": 0.3},
    "admission": {"equal": 0.85, "close": 0.1, "different": 0.05},
    "age": {"equal": 0.85, "close": 0.1, "different": 0.05},
    "sex": {"equal": 0.97, "different": 0.03},
    "ethnic": {"equal": 0.9, "different": 0.1},
    "country": {"equal": 0.97, "different": 0.03},
}


@dataclass(frozen=True)
class LinkageResult:
    """The fitted model, scored pairs and person ids from linking registrations.

    Attributes:
        pairs: One row per compared pair, with ``usubjid`` less than ``other_id``. Includes each
            field's agreement level, the match ``weight`` and the match ``probability``.
        persons: One row per registered ``usubjid``, with its ``person_id`` (the minimum id in its
            connected component) and the best match among its ``n_compared`` pairs.
    """

    model: LinkModel
    pairs: DataFrame
    persons: DataFrame

    @classmethod
    def of(cls, demographics: DataFrame, min_probability: float) -> LinkageResult:
        """Link registrations, using only the first record for each exact id."""
        registrations = materialise(_get_comparison_fields(demographics))
        comparisons = materialise(compare_registrations(registrations))
        model = LinkModel.fit(comparisons, EXPECTED_AGREEMENT)
        pairs = comparisons.withColumn("weight", model.weight())
        pairs = pairs.withColumn("probability", model.probability(F.col("weight")))
        return cls(
            model,
            pairs,
            _assign_person_ids(registrations.select("usubjid"), pairs, min_probability),
        )


def compare_registrations(registrations: DataFrame) -> DataFrame:
    """Return per-field agreement levels for registration pairs with ids at most one typo apart."""
    ids = registrations.select("tidy").distinct()
    id_pairs = find_variant_pairs(ids, ids, swaps=True).where(
        F.col("typed") <= F.col("known")
    )
    record = F.struct(*registrations.columns)
    pairs = id_pairs.join(
        registrations.select(F.col("tidy").alias("typed"), record.alias("a")), "typed"
    )
    pairs = pairs.join(
        registrations.select(F.col("tidy").alias("known"), record.alias("b")), "known"
    )

    def agreement_level(difference: Column, tolerance: int) -> Column:
        return (difference != 0).cast("int") + (F.abs(difference) > tolerance).cast(
            "int"
        )

    is_substitution = (F.col("edits") == 1) & (F.length("typed") == F.length("known"))
    return pairs.where(
        (F.col("edits") > 0) | (F.col("a.usubjid") < F.col("b.usubjid"))
    ).select(
        F.least("a.usubjid", "b.usubjid").alias("usubjid"),
        F.greatest("a.usubjid", "b.usubjid").alias("other_id"),
        F.when(F.col("edits") == 0, 0)
        .when(is_substitution, 1)
        .otherwise(2)
        .alias("id"),
        agreement_level(
            F.datediff("a.rfstdtc", "b.rfstdtc"), DATE_TOLERANCE_DAYS
        ).alias("admission"),
        agreement_level(F.col("a.age") - F.col("b.age"), AGE_TOLERANCE_YEARS).alias(
            "age"
        ),
        *(
            (F.col(f"a.{field}") != F.col(f"b.{field}")).cast("int").alias(field)
            for field in ("sex", "ethnic", "country")
        ),
    )


def _get_comparison_fields(demographics: DataFrame) -> DataFrame:
    """Return the first registration per id, with blank or invalid values set to null."""
    return first_per_key(demographics, ["usubjid"], [F.col("rec_id")]).select(
        "usubjid",
        normalise_id(F.col("usubjid")).alias("tidy"),
        "rfstdtc",
        plausible_age(age_in_years(F.col("age"), F.col("ageu"))).alias("age"),
        F.when(F.upper("sex").isin(*SEX_LABELS), F.upper("sex")).alias("sex"),
        F.nullif(F.upper(F.trim("ethnic")), F.lit("")).alias("ethnic"),
        F.nullif("country", F.lit("")).alias("country"),
    )


def _assign_person_ids(
    ids: DataFrame, pairs: DataFrame, min_probability: float
) -> DataFrame:
    matches = pairs.where(F.col("probability") >= min_probability)
    persons = connected_components(matches, "usubjid", "other_id").toDF(
        "usubjid", "person_id"
    )
    score_cols = ("weight", "probability")
    symmetric_pairs = pairs.select("usubjid", "other_id", *score_cols).union(
        pairs.select("other_id", "usubjid", *score_cols)
    )
    best_matches = symmetric_pairs.groupBy("usubjid").agg(
        F.count("*").alias("n"), F.max(F.struct(*score_cols, "other_id")).alias("best")
    )
    return (
        ids.join(persons, "usubjid", "left")
        .join(best_matches, "usubjid", "left")
        .select(
            "usubjid",
            F.coalesce("person_id", "usubjid").alias("person_id"),
            F.coalesce("n", F.lit(0)).alias("n_compared"),
            F.col("best.other_id").alias("best_match"),
            "best.weight",
            "best.probability",
        )
    )


@released_scratch()
def link_registrations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign each registered id a person id shared by all ids of the same subject.

    Also writes every compared pair to the store as ``registration_pairs``, and the model as
    ``registration_weights``.
    """
    store = TableStore.open(spark, data_dir, store_dir)
    linkage = LinkageResult.of(
        Delivery(spark, data_dir)["demographics"], settings.link_probability
    )
    store.write("registration_weights", linkage.model.table(spark))
    store.write("registration_pairs", linkage.pairs)
    return store.write("link_registrations", linkage.persons)
