"""Outcomes: the harmonised disposition of each subject's hospital stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.selection import drop_duplicated_keys
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

DEATH, DISCHARGE = "death", "discharge"

# Exact-match terms for each outcome, in lower case.
OUTCOME_TERMS = {
    "ongoing care": ("in hospital", "transferred to another unit"),
    DEATH: ("died", "deceased", "died (non-covid)"),
    DISCHARGE: ("alive",),
    "transferred": ("palliative", "long term care facility", "quarantine center"),
    "unknown outcome": ("missing in database", "unknown", "not recorded"),
}

# Unanchored fallback regexes for terms with no exact match. The first matching pattern wins.
OUTCOME_PATTERNS = {
    "ongoing care": "hospitalis|hospitaliz|ongoing",
    DEATH: "death",
    DISCHARGE: "discharge",
    "transferred": "transfer",
}


def outcome_of(wording: Column) -> Column:
    """Map a disposition term to its outcome; unmatched terms pass through in lower case."""
    text = F.lower(wording)
    return F.coalesce(
        *(
            F.when(text.isin(*terms), outcome)
            for outcome, terms in OUTCOME_TERMS.items()
        ),
        *(
            F.when(text.rlike(pattern), outcome)
            for outcome, pattern in OUTCOME_PATTERNS.items()
        ),
        F.when(text != "", text),
    )


def is_resolved() -> Column:
    """Check whether a subject's outcome is death or discharge."""
    return F.col("outcome").isin(DEATH, DISCHARGE)


def get_subject_outcomes(dispositions: DataFrame) -> DataFrame:
    """Return the outcome for each subject with exactly one disposition record."""
    passthrough_columns = ("usubjid", "dscdstdy", "dsdecod", "dsdy", "dsstdy")
    return drop_duplicated_keys(
        dispositions.select(*passthrough_columns, "dsterm"), "usubjid"
    ).select(*passthrough_columns, outcome_of(F.col("dsterm")).alias("outcome"))


def import_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one harmonised outcome per subject."""
    outcomes = get_subject_outcomes(Delivery(spark, data_dir)["dispositions"])
    return TableStore.open(spark, data_dir, store_dir).write(
        "import_outcomes", outcomes
    )
