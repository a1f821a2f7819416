"""Near-duplicate detection with SimHash (Charikar, 2002).

Text is tokenised on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
consecutive words is joined with spaces and hashed with XXH64; a shorter text forms a single
shingle. A fingerprint bit is set if it is set in more than half of the shingle hashes. Documents
whose fingerprints are within Hamming distance ``max_distance`` are linked, and each connected
component is a duplicate group.

Fingerprints are deduplicated before the search, so exact copies add nothing to its cost.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortloom.llm.batches import with_kernel_column
from cohortloom.llm.corpus import Corpus, extract_doc_id
from cohortloom.llm.hamming import FINGERPRINT_BITS, find_connecting_links
from cohortloom.llm.leaders import keep_representatives
from cohortloom.operators.components import connected_components
from cohortloom.operators.joins import salted_join
from cohortloom.sources.locations import materialise, materialise_with_cleanup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its group's minimum id.

    Null or empty text has fingerprint zero, which is matched like any other. ``component_id`` is
    null only if no document in the group has an id.
    """
    return _with_group_representatives(
        Corpus(docs), shingle_words, max_distance
    ).select(
        extract_doc_id(F.col("doc")).alias("doc_id"),
        "fingerprint",
        extract_doc_id(F.col("leader")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the earliest document, even if that row is duplicated."""
    corpus = Corpus(docs)
    return keep_representatives(
        corpus, _with_group_representatives(corpus, shingle_words, max_distance)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprints of UTF-8 texts as signed integers."""
    bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for i, text in enumerate(texts.fill_null(b"").to_pylist()):
        words = text.lower().split()
        shifted_words = (
            words[offset:] for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            hash_bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += hash_bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        bits[i] = 2 * bit_counts > len(hashes)
    return np.packbits(bits).view(np.int64)


def _with_group_representatives(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and ``leader``, its group's earliest document."""
    kernel = partial(fingerprints, shingle_words=shingle_words)
    marked = materialise(
        with_kernel_column(corpus.rows, "fingerprint", kernel, "bigint").select(
            "doc", "fingerprint"
        )
    )
    groups_df = materialise_with_cleanup(
        marked.sparkSession, partial(_groups, marked, max_distance)
    )
    return salted_join(
        marked,
        groups_df.drop("count"),
        ["fingerprint"],
        "inner",
        counts=groups_df,
        spread_by="doc",
    )


def _groups(marked: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its row ``count`` and its group's ``leader``."""
    distinct_df = materialise(
        marked.groupBy("fingerprint").agg(
            F.count("*").alias("count"), F.min("doc").alias("first")
        )
    )
    links_df = materialise(find_connecting_links(distinct_df, max_distance))
    components_df = connected_components(links_df, "a", "b").withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialise(distinct_df.join(components_df, "fingerprint", "left"))
    is_linked = F.col("component").isNotNull()
    linked_df = members_df.where(is_linked)
    representatives_df = linked_df.groupBy("component").agg(
        F.count("*").alias("count"), F.min("first").alias("leader")
    )
    clustered_df = salted_join(
        linked_df,
        representatives_df.drop("count"),
        ["component"],
        "inner",
        counts=representatives_df,
        spread_by="first",
    )
    singletons_df = members_df.where(~is_linked).withColumn("leader", F.col("first"))
    return clustered_df.unionByName(singletons_df).select(
        "fingerprint", "count", "leader"
    )
