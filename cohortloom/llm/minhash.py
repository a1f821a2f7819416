"""Near-duplicate document detection with MinHash (Broder, 1997).

Text is split into words on ASCII whitespace, with A to Z lowercased. Its *shingle set* holds the
64-bit hashes of its distinct ``shingle_words``-word n-grams; a shorter text is a single shingle.
Two documents are linked if the Jaccard similarity of their sets reaches the threshold, and each
connected component forms a cluster.

Candidate pairs come from joining the signatures on their coordinates (see ``signature_join``).
Every link is verified on the full sets, so there are no false positives. The match threshold is low
enough that a pair at exactly the target similarity is missed with probability at most
``FALSE_NEGATIVE_RATE``, and a more similar pair far less often. Identical sets are deduplicated
before the search, so any number of copies costs the same as one.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cohortloom.functions.hashing import GOLDEN, mix64
from cohortloom.llm.batches import with_kernel_column
from cohortloom.llm.corpus import Corpus, extract_doc_id
from cohortloom.llm.inverted_lists import MatchCriteria
from cohortloom.llm.leaders import keep_representatives
from cohortloom.llm.signature_join import find_connected_components
from cohortloom.llm.words import WordSpans, compute_window_hashes
from cohortloom.operators.joins import Lookup, salted_join
from cohortloom.sources.locations import materialise, materialise_with_cleanup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
NUM_PERMUTATIONS = 128
FALSE_NEGATIVE_RATE = 1e-9

# A signature token is a MinHash value with its permutation index packed into the lowest byte.
_PERMUTATION_INDICES = np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
_MULTIPLIERS = mix64((_PERMUTATION_INDICES + 1) * GOLDEN) | 1

_SKETCH_TYPE = "struct<size: bigint, digest: binary, signature: array<bigint>>"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the row's cluster, and the document with that id is the
    one kept. Null text or text without words has an empty shingle set and matches nothing, not even
    other empty documents.
    """
    return _compute_clusters(Corpus(docs), shingle_words, similarity).select(
        extract_doc_id(F.col("doc")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        extract_doc_id(F.col("leader")).alias("component_id"),
        (F.col("doc") == F.col("leader")).alias("kept"),
    )


def drop_similar_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep exactly one row per cluster: the earliest document, once even if its row is duplicated.

    All columns are preserved. Each document without words forms its own cluster and is kept.
    """
    corpus = Corpus(docs)
    return keep_representatives(
        corpus, _compute_clusters(corpus, shingle_words, similarity)
    )


def compute_match_threshold(similarity: float) -> int:
    """Return the number of signature collisions that a candidate pair must have.

    This is the highest count that sets of the given similarity fail to reach with probability at
    most ``FALSE_NEGATIVE_RATE``.
    """
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, n)
        * similarity**n
        * (1 - similarity) ** (NUM_PERMUTATIONS - n)
        for n in range(NUM_PERMUTATIONS + 1)
    )
    threshold = sum(cdf <= FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))
    if not (0 < similarity <= 1 and threshold):
        raise ValueError(
            f"{NUM_PERMUTATIONS} coordinates cannot find a similarity of {similarity}"
        )
    return threshold


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each UTF-8 text."""
    words = WordSpans(
        pa.array([text.lower() for text in texts.fill_null(b"").to_pylist()])
    )
    window_hashes = compute_window_hashes(words.hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.firsts.tolist()):
        if end - start >= shingle_words:
            shingles = window_hashes[start : end - shingle_words + 1]
        else:
            shingles = compute_window_hashes(words.hashes[start:end], end - start)
        ordered = np.sort(shingles.view(np.int64))
        shingle_sets.append(
            np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
        )
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of MinHash tokens per shingle set. Rows for empty sets are meaningless."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets).view(np.uint64)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    permuted = np.empty_like(shingles)
    min_hashes = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), np.uint64)
    min_hashes[sizes > 0] = np.transpose(
        [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in _MULTIPLIERS
        ]
    )
    return (min_hashes << 8 | _PERMUTATION_INDICES).view(np.int64)


def _compute_clusters(
    corpus: Corpus, shingle_words: int, similarity: float
) -> DataFrame:
    criteria = MatchCriteria(
        compute_match_threshold(similarity), Fraction(similarity).limit_denominator()
    )
    return materialise_with_cleanup(
        corpus.rows.sparkSession,
        partial(_assign_representatives, corpus.rows, shingle_words, criteria),
    )


def _assign_representatives(
    rows: DataFrame, shingle_words: int, criteria: MatchCriteria
) -> DataFrame:
    """Return each row's ``doc``, shingle set ``size`` and its cluster's earliest document."""
    sketch_kernel = partial(_compute_sketches, shingle_words=shingle_words)
    sketches = materialise(
        with_kernel_column(rows, "s", sketch_kernel, _SKETCH_TYPE).select("doc", "s.*")
    )
    distinct_sets = materialise(
        sketches.where(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("doc").alias("doc"),
            F.first("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    def with_shingles(candidates: DataFrame) -> DataFrame:
        candidate_docs = Lookup(candidates.select("doc"), ["doc"])
        salted_rows = rows.select("doc", "text", F.spark_partition_id().alias("origin"))
        texts = (
            candidate_docs.join_to(salted_rows, "left_semi", spread_by="origin")
            .drop("origin")
            .distinct()
        )
        kernel = partial(_compute_shingle_arrays, shingle_words=shingle_words)
        shingled = with_kernel_column(
            candidates.join(texts, "doc"), "members", kernel, "array<bigint>"
        )
        return shingled.drop("text")

    components = find_connected_components(distinct_sets, with_shingles, criteria)
    set_counts = distinct_sets.select(
        "node", "digest", "doc", F.col("n_rows").alias("count")
    )
    clustered = materialise(set_counts.join(components, "node"))
    representatives = clustered.groupBy("component").agg(
        F.count("*").alias("count"), F.min("doc").alias("leader")
    )
    assigned_sets = salted_join(
        clustered,
        representatives.drop("count"),
        ["component"],
        "inner",
        counts=representatives,
        spread_by="node",
    )
    duplicate_sets = set_counts.where(F.col("count") > 1)
    assignments = assigned_sets.select("digest", "leader").union(
        duplicate_sets.select("digest", "doc")
    )
    representative_by_set = assignments.groupBy("digest").agg(
        F.min("leader").alias("leader")
    )

    doc_digests = sketches.select("doc", "size", "digest")
    non_empty = doc_digests.where(F.col("size") > 0)
    joined = salted_join(
        non_empty,
        representative_by_set,
        ["digest"],
        "left",
        counts=duplicate_sets,
        spread_by="doc",
    )
    all_docs = joined.unionByName(
        doc_digests.where(F.col("size") == 0), allowMissingColumns=True
    )
    return all_docs.select("doc", "size", F.coalesce("leader", "doc").alias("leader"))


def _compute_sketches(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    sizes = pa.array([len(shingles) for shingles in shingle_sets], pa.int64())
    digests = pa.array(
        [xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
    )
    columns = [sizes, digests, _to_list_array(list(compute_signatures(shingle_sets)))]
    return pa.StructArray.from_arrays(columns, ["size", "digest", "signature"])


def _compute_shingle_arrays(texts: pa.Array, shingle_words: int) -> pa.Array:
    return _to_list_array(compute_shingle_sets(texts, shingle_words))


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))
