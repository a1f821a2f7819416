"""Synonym groups derived from coders' mappings of verbatim terms to coded terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.components import connected_components
from cohortloom.operators.joins import Lookup, union_all
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.locations import materialise
from cohortloom.vocabulary.terms import TERM_FIELDS, TermField

# When coders disagree on a text, a link needs a minimum record count and a minimum share
# (1 / LINK_SHARE_DENOMINATOR) of that text's records.
MIN_LINK_RECORDS = 5
LINK_SHARE_DENOMINATOR = 5


def get_coded_records(df: DataFrame, field: TermField) -> DataFrame:
    """Return the uppercased ``typed`` and ``coded`` texts of rows where both are non-empty."""
    return df.where((F.col(field.typed) != "") & (F.col(field.coded) != "")).select(
        F.lit(field.vocabulary).alias("vocabulary"),
        F.upper(field.typed).alias("typed"),
        F.upper(field.coded).alias("coded"),
        "rec_id",
    )


def get_trusted_links(records_df: DataFrame) -> DataFrame:
    """Return unanimous or frequent links, so that one coding error cannot merge two groups."""
    text_keys = ["vocabulary", "typed"]
    link_counts_df = materialise(
        records_df.distinct().groupBy(*text_keys, "coded").count()
    )
    totals = Lookup(
        link_counts_df.groupBy(*text_keys).agg(F.sum("count").alias("total")), text_keys
    )
    n, total = F.col("count"), F.col("total")
    return (
        totals.join_to(link_counts_df, "inner", spread_by="coded")
        .where(
            (n == total)
            | ((n >= MIN_LINK_RECORDS) & (n * LINK_SHARE_DENOMINATOR >= total))
        )
        .select(*text_keys, "coded")
    )


def find_synonym_groups(links_df: DataFrame) -> DataFrame:
    """Return each linked term with the first term and size of its connected component."""
    edges_df = links_df.select(
        *(
            F.struct("vocabulary", F.col(column).alias("term")).alias(column)
            for column in ("typed", "coded")
        )
    )
    components_df = materialise(connected_components(edges_df, "typed", "coded"))
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("group_size"))
    return (
        Lookup(sizes_df, ["component"])
        .join_to(components_df, "inner", spread_by="node")
        .select("node.*", F.col("component.term").alias("group_term"), "group_size")
    )


def synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms that coders have linked, directly or transitively, as candidates for new rules."""
    delivery = Delivery(spark, data_dir)
    records_df = union_all(
        get_coded_records(delivery[field.table], field) for field in TERM_FIELDS
    )
    return find_synonym_groups(get_trusted_links(records_df))
