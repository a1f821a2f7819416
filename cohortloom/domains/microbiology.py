"""Microbiology: laboratory confirmation of each subject's infection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.values import map_values
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.store import TableStore

POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"

# Maps each detection test code to the organism name used in identification results.
ORGANISMS = {
    "CRONAVIR": "CORONAVIRIDAE",
    "SARSCOV2": "SEVERE ACUTE RESPIRATORY SYNDROME CORONAVIRUS 2",
}
DETECTION_RESULTS = {POSITIVE: True, NEGATIVE: False, "NO": False}


def get_infection_status(microbiology: DataFrame) -> DataFrame:
    """Aggregate the detection, identification and overall results for each tested subject.

    Any positive result takes precedence over negative results.
    """
    method = F.col("mbtstdtl")
    test_code = F.col("mbtestcd")
    result = F.col("mbstresc")
    is_detection = (method == "DETECTION") & test_code.isin(*ORGANISMS)
    is_identification = (method == "IDENTIFICATION") & result.isin(*ORGANISMS.values())
    is_detected = map_values(result, DETECTION_RESULTS)
    result_exprs = {
        f"cov_det_{code.lower()}": F.when(
            is_detection & (test_code == code), is_detected
        )
        for code in ORGANISMS
    } | {
        f"cov_id_{code.lower()}": F.when(is_identification & (result == organism), True)
        for code, organism in ORGANISMS.items()
    }
    status = (
        microbiology.where(is_detection | is_identification)
        .groupBy("usubjid")
        .agg(*(F.max(expr).alias(name) for name, expr in result_exprs.items()))
        .withColumn("cov_det_id", F.greatest(*result_exprs))
    )
    labels = {True: POSITIVE, False: NEGATIVE}
    return status.withColumns(
        {
            name: map_values(F.col(name), labels)
            for name in (*result_exprs, "cov_det_id")
        }
    )


def import_microbiology(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write one infection status per subject, derived from detection and identification tests."""
    status = get_infection_status(Delivery(spark, data_dir)["microbiology"])
    return TableStore.open(spark, data_dir, store_dir).write(
        "import_microbiology", status
    )
