"""Convert domain tables to nested per-subject documents and back.

A document is a VARIANT object with an array of records for each domain. It preserves value types,
supports path queries such as ``document:vital_signs[0].vstestcd``, and converts to JSON with
``to_json``. Subjects with very many records, such as the catch-all subject, get several documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import Lookup, union_all
from cohortloom.operators.ordering import storage_position
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise, released_scratch
from cohortloom.sources.schemas import DOMAINS, SCHEMAS
from cohortloom.sources.store import TableStore

RECORDS_PER_DOCUMENT = 1_000


def to_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Nest the tables into ``usubjid``, ``part`` and ``document``, including each input row once.

    A subject gets one part per ``RECORDS_PER_DOCUMENT`` rows. Rows, including exact duplicates, are
    hashed evenly across parts. Within a document, each domain is sorted by record id.
    """
    subject_ids = union_all(df.select("usubjid") for df in tables.values())
    part_counts = subject_ids.groupBy("usubjid").agg(
        F.ceil(F.count("*") / RECORDS_PER_DOCUMENT).alias("n_parts")
    )
    multipart_subjects = Lookup(
        materialise(part_counts.where(F.col("n_parts") > 1)), ["usubjid"]
    )

    def pack_records(name: str, df: DataFrame) -> DataFrame:
        salt = F.xxhash64(F.lit(name), storage_position(df)).alias("lot")
        return df.select(
            "usubjid", salt, F.struct(*_get_record_fields(name)).alias(name)
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    records = reduce(union_by_name, map(pack_records, tables, tables.values()))
    domain_arrays = (F.sort_array(F.collect_list(name)).alias(name) for name in tables)
    # Repartition first: map-side aggregation would not reduce the amount of data shuffled.
    return (
        multipart_subjects.join_to(records, "left", spread_by="lot")
        .withColumn("part", F.pmod("lot", F.coalesce("n_parts", F.lit(1))))
        .repartition("usubjid", "part")
        .groupBy("usubjid", "part")
        .agg(F.to_variant_object(F.struct(*domain_arrays)).alias("document"))
    )


def extract_table(documents: DataFrame, table: str) -> DataFrame:
    """Reconstruct the exact original rows of one domain table from the documents."""
    struct_fields = ", ".join(
        f"{field}: {dtype}" for field, dtype in _get_record_fields(table).items()
    )
    records = F.variant_get("document", f"$.{table}", f"array<struct<{struct_fields}>>")
    return documents.select("usubjid", F.inline(records)).select(*SCHEMAS[table])


def summarise_documents(documents: DataFrame) -> DataFrame:
    """Return each subject's ``n_documents`` and record count per domain."""

    def count_records(table: str) -> Column:
        # Casting to boolean turns each record into a null, so none is decoded or copied.
        return F.size(F.try_variant_get("document", f"$.{table}", "array<boolean>"))

    record_counts = (
        F.sum(count_records(table)).alias(f"n_{table}") for table in DOMAINS
    )
    return documents.groupBy("usubjid").agg(
        F.count("*").alias("n_documents"), *record_counts
    )


def _get_record_fields(table: str) -> dict[str, str]:
    return {
        field: dtype for field, dtype in SCHEMAS[table].items() if field != "usubjid"
    }


@released_scratch()
def subject_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all records as nested per-subject documents and return a summary of their contents."""
    delivery = Delivery(spark, data_dir)
    store = TableStore.open(spark, data_dir, store_dir)
    documents = to_documents({table: delivery[table] for table in DOMAINS})
    return summarise_documents(store.write("subject_documents", documents))
