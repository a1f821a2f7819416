"""Relink records that have a mistyped subject id.

An id is *registered* if it exactly matches a demographics row. Any other id is an *orphan*, and its
records are dropped during assembly. An orphan that matches exactly one registered id, ignoring case
and surrounding spaces, is linked automatically. Ids are sequential, so an edit distance of 1 is not
enough evidence: such matches are only flagged for review, and only if the admission date is
consistent with the orphan's first entry date.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.linkage.variants import normalise_id, find_variant_pairs
from cohortloom.operators.joins import Lookup, union_all
from cohortloom.session import run_concurrently
from cohortloom.settings import DEFAULT_SETTINGS, Settings
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import Location, materialise, released_scratch
from cohortloom.sources.schemas import DOMAINS, SCHEMAS
from cohortloom.sources.store import TableStore

LINKED = "linked"
REVIEW = "review"
UNKNOWN = "unknown"

RELINKED_TABLES = tuple(table for table in DOMAINS if table != "demographics")


def find_orphan_ids(
    tables: Mapping[str, DataFrame], demographics: DataFrame
) -> DataFrame:
    """Return each unregistered ``usubjid`` with its distinct ``n_records`` and ``first_entry``.

    The orphan ids are found first, so that only their records need to be deduplicated.
    """
    records = union_all(
        df.select("usubjid", F.lit(name).alias("table_name"), "rec_id", "entered_at")
        for name, df in tables.items()
    )
    record_ids, registered_ids = (
        df.select("usubjid").distinct() for df in (records, demographics)
    )
    orphan_lookup = Lookup(
        materialise(record_ids.join(registered_ids, "usubjid", "left_anti")),
        ["usubjid"],
    )
    return (
        orphan_lookup.join_to(records, "left_semi", spread_by="rec_id")
        .groupBy("usubjid")
        .agg(
            F.count_distinct("table_name", "rec_id").alias("n_records"),
            F.min("entered_at").cast("date").alias("first_entry"),
        )
    )


def find_candidate_ids(
    orphans: DataFrame, demographics: DataFrame, max_days: int
) -> DataFrame:
    """Pair each orphan ``usubjid`` with every registered ``candidate_id`` and their ``edits``."""
    registered = demographics.groupBy(F.col("usubjid").alias("candidate_id")).agg(
        F.sort_array(F.collect_set("rfstdtc")).alias("admissions")
    )
    registered = registered.withColumn("known", normalise_id(F.col("candidate_id")))
    orphans = orphans.withColumn("typed", normalise_id(F.col("usubjid")))
    typed_ids = orphans.select("typed").distinct()
    known_ids = registered.select("known").distinct()
    in_date_range = F.exists(
        "admissions", lambda day: F.datediff("first_entry", day).between(0, max_days)
    )
    return (
        orphans.join(find_variant_pairs(typed_ids, known_ids), "typed")
        .join(registered, "known")
        .where((F.col("edits") == 0) | in_date_range)
        .select("usubjid", "first_entry", "candidate_id", "edits", "admissions")
    )


def classify_orphans(orphans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``n_candidates``, the minimum ``edits``, ``best_id`` and ``status`` to each orphan."""
    by_distance = candidates.groupBy("usubjid", "edits").agg(
        F.count("*").alias("n"), F.min("candidate_id").alias("id")
    )
    nearest = by_distance.groupBy("usubjid").agg(
        F.sum("n").alias("n"), F.min(F.struct("edits", "n", "id")).alias("nearest")
    )
    edits = F.col("nearest.edits")
    is_unique = F.col("nearest.n") == 1
    status = (
        F.when(edits.isNull(), UNKNOWN)
        .when(is_unique & (edits == 0), LINKED)
        .otherwise(REVIEW)
    )
    return orphans.join(nearest, "usubjid", "left").select(
        *orphans.columns,
        F.coalesce("n", F.lit(0)).alias("n_candidates"),
        edits.alias("edits"),
        F.when(is_unique, F.col("nearest.id")).alias("best_id"),
        status.alias("status"),
    )


def get_confirmed_links(classified: DataFrame) -> Lookup:
    """Return a ``usubjid`` to ``best_id`` lookup of the orphans linked by ``classify_orphans``."""
    return Lookup(
        classified.where(F.col("status") == LINKED).select("usubjid", "best_id"),
        ["usubjid"],
    )


def relink_records(df: DataFrame, links: Lookup) -> DataFrame:
    """Replace ``usubjid`` with ``best_id`` where linked, and add ``original_usubjid`` to all rows."""
    joined = links.join_to(df, "left", spread_by="rec_id")
    id_columns = {
        "usubjid": F.coalesce("best_id", "usubjid"),
        "original_usubjid": F.col("usubjid"),
    }
    return joined.withColumns(id_columns).select(*df.columns, "original_usubjid")


@released_scratch()
def write_relinked_delivery(delivery: Delivery, folder: str) -> None:
    """Copy a delivery to a new folder, correcting the ids that have a confirmed link."""
    target = Location(delivery.spark, str(folder))
    target.claim_folder()
    tables = {t: delivery[t] for t in RELINKED_TABLES}
    demographics = delivery["demographics"]
    orphans = materialise(find_orphan_ids(tables, demographics))
    # Confirmed links do not depend on the date range, so max_days can be 0.
    links = get_confirmed_links(
        materialise(
            classify_orphans(orphans, find_candidate_ids(orphans, demographics, 0))
        )
    )

    def copy_table(table: str) -> None:
        df = (
            relink_records(tables[table], links) if table in tables else delivery[table]
        )
        df.write.parquet((target / f"{table}.parquet").path)

    run_concurrently(
        delivery.spark,
        (partial(copy_table, table) for table in SCHEMAS if table in delivery),
    )


@released_scratch()
def relink_subject_ids(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Relink mistyped subject ids that have a confirmed match, and flag uncertain ones for review.

    Writes each domain to the store in full as ``relinked/<table>``, and all candidates for the ids
    under review as ``relink_candidates``. The delivery itself is not modified.
    """
    delivery = Delivery(spark, data_dir)
    store = TableStore.open(spark, data_dir, store_dir)
    tables = {t: delivery[t] for t in RELINKED_TABLES}
    demographics = delivery["demographics"]
    orphans = materialise(find_orphan_ids(tables, demographics))
    candidates = materialise(
        find_candidate_ids(orphans, demographics, settings.relink_days)
    )
    result = store.write("relink_subject_ids", classify_orphans(orphans, candidates))

    links = get_confirmed_links(result)
    needs_review = result.where(F.col("status") == REVIEW)
    outputs = {
        f"relinked/{name}": relink_records(df, links) for name, df in tables.items()
    }
    outputs["relink_candidates"] = candidates.join(needs_review, "usubjid", "left_semi")
    run_concurrently(
        spark, (partial(store.write, *output) for output in outputs.items())
    )
    return result
