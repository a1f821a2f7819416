"""Jobs that run the operators on the tables of a corpus folder, with production settings.

The folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
Each job returns a compact row per input row, with digests in place of large outputs, so that runs
can be audited and compared.
"""

from __future__ import annotations

import os
from pathlib import Path
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import nbsvm
from cohortloom.llm.decontamination import with_contamination
from cohortloom.llm.line_dedup import remove_shared_lines
from cohortloom.llm.manifest import Manifest
from cohortloom.llm.minhash import cluster_near_duplicates
from cohortloom.llm.mixing import report_mix, assign_round_robin_schedules
from cohortloom.llm.neighbours import find_nearest_neighbours
from cohortloom.llm.pseudonyms import pseudonymise
from cohortloom.llm.quality import train_classifier, with_quality
from cohortloom.llm.simhash import find_near_duplicate_groups
from cohortloom.llm.spelling_variants import MIN_LENGTH, group_variants, extract_words
from cohortloom.llm.substring_dedup import remove_repeated_spans
from cohortloom.llm.token_files import read_tokens, write_tokens
from cohortloom.llm.warc import read_archives, resolve_revisits, write_archives
from cohortloom.sources.locations import Location, create_scratch_folder

# Weights at the start, middle and end of training, with means of 5, 2 and 1. The highest-weighted
# sources dominate early, and the lowest-weighted ramp up towards the end.
CURRICULUM = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))

TOKENIZER = "byte_bpe_50k.json"

SECRET_CONF_KEY = "spark.cohortloom.pseudonym.secret"
SECRET_ENV_VAR = "COHORTLOOM_PSEUDONYM_SECRET"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(
        (Location(spark, str(data_dir)) / f"{table_name}.parquet").path
    )


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20+ words; return word counts and a digest of each cleaned text."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"), window=20)
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x09-\x0D]\s*| \s+", " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalised_text), 256).alias("kept_sha256"),
    )


def mix_to_curriculum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by the curriculum; return each document's sampling plan, by first position."""
    docs = read_table(spark, data_dir, "documents")
    plan = report_mix(
        docs, assign_round_robin_schedules(docs, CURRICULUM), budget=1.0, max_repeats=3
    )
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in ``folder`` or a scratch folder, and list their records."""
    folder = folder or create_scratch_folder(spark).path
    write_archives(read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    reference_columns = ["record_id", "refers_to_record", "offset"]
    records = read_archives(spark, folder).select(*columns, *reference_columns)
    return resolve_revisits(records).select(*columns, "refers_to")


def encode_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents' token ids in ascending ``doc_id`` order, and summarise the output."""
    return write_and_summarise_tokens(read_table(spark, data_dir, "documents"), folder)


def write_and_summarise_tokens(
    docs: DataFrame, folder: str | None = None, order: Literal["stored"] | None = None
) -> DataFrame:
    """Write token files and return each document's offset, token count and checksum.

    Files go to a scratch folder unless ``folder`` is given. The tokenizer is loaded from the folder
    set in the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or create_scratch_folder(docs.sparkSession).path
    write_tokens(
        docs,
        folder,
        Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER,
        end_id=0,
        order=order,
    )
    return read_tokens(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's overlap with 10-word benchmark windows and the items it matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return with_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group within Hamming distance 4."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag the 20% held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(
        docs, train_quality_classifier(spark, data_dir), threshold=0.3
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> nbsvm.Classifier:
    """Train the quality classifier on the labelled documents, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_classifier(read_table(spark, data_dir, "documents"), labels, "quality")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in earlier documents."""
    cleaned = remove_shared_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_lines", "text")


def pseudonymise_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Replace PII in each text with pseudonyms, using the given or configured secret key."""
    key = key or spark.conf.get(SECRET_CONF_KEY, None) or os.environ.get(SECRET_ENV_VAR)
    if not key:
        raise ValueError(
            f"pseudonyms need a key: set {SECRET_CONF_KEY} or {SECRET_ENV_VAR}"
        )
    masked = pseudonymise(read_table(spark, data_dir, "documents"), key)
    kinds = F.array_join("kinds", ",").alias("kinds")
    return masked.select("doc_id", "text", "n_pseudonyms", kinds)


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, recurring word to a much more frequent word that is one edit away."""
    return group_variants(
        extract_words(read_table(spark, data_dir, "documents"), MIN_LENGTH)
    )


def verify_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Verify every document against the manifest in ``folder``, writing it first if missing."""
    docs = read_table(spark, data_dir, "documents")
    if folder and Location(spark, str(folder)).names():
        return Manifest.open(spark, folder).verify(docs)
    return Manifest.write(docs, folder or create_scratch_folder(spark).path).verify(
        docs
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity of at least 0.8 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=4, similarity=0.8)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
