"""Embedding table utilities and exact top-k inner product search.

Internally, each vector row has an ``id``, the ``vector`` itself, and a ``variant`` hash that
distinguishes different vectors with the same id.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import map_batches

# A query's top-k matches within one partition of the vectors, highest score first.
TOP_K_SCHEMA = (
    "id bigint, variant bigint, part bigint,"
    " found array<struct<loss: double, id: bigint, variant: bigint>>"
)
PARTS_MERGED_AT_ONCE = 256
MAX_SCORES_PER_BATCH = 1 << 21

# Matrix multiplication has no fixed summation order, so results may differ from the exact score by
# this much per component, relative to the vector norms.
_DOT_PRODUCT_TOLERANCE = 4 * np.finfo(np.float64).eps


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and a finite, non-zero ``embedding``."""
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < np.inf) & F.exists(
        vector, lambda x: x != 0
    )
    return embeddings.where(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.xxhash64(vector).alias("variant"),
        vector.alias("vector"),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


class VectorBlock:
    """A block of vectors held in memory within a task."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, width: int):
        self.ids = rows["id"].to_numpy()
        self.variants = rows["variant"].to_numpy()
        self.matrix = to_matrix(rows["vector"], width)
        self.lengths = np.linalg.norm(self.matrix, axis=1)


def top_k_candidate_mask(
    scores: np.ndarray, k: int, norm_bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the scores within rounding error of their row's top ``k``, excluding -inf.

    ``norm_bounds`` is a per-row upper bound on the product of the two vectors' norms.
    """
    kth_index = max(0, scores.shape[-1] - k)
    threshold = (
        np.partition(scores, kth_index)[..., kth_index]
        - _DOT_PRODUCT_TOLERANCE * width * norm_bounds
    )
    return (scores >= threshold[..., None]) & (scores > -np.inf)


def rescore_top_k(
    queries: VectorBlock,
    candidates: VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
    part: int,
) -> dict[str, Any]:
    """Rescore the candidate pairs and return each query's top ``k`` as ``TOP_K_SCHEMA``.

    The pairs must be sorted by ``rows``. Scores are summed in component order, so a pair gets the
    same score in every task and equal vectors tie exactly.
    """
    exact_scores = np.zeros(len(rows))
    for left, right in zip(queries.matrix.T, candidates.matrix.T):
        exact_scores += left[rows] * right[columns]

    order = np.lexsort(
        (candidates.variants[columns], candidates.ids[columns], -exact_scores, rows)
    )
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    matches = pa.StructArray.from_arrays(
        [
            -exact_scores[top_indices],
            candidates.ids[columns[top_indices]],
            candidates.variants[columns[top_indices]],
        ],
        ["loss", "id", "variant"],
    )
    offsets = np.searchsorted(
        rows[top_indices], np.arange(len(queries.ids) + 1)
    ).astype(np.int32)
    return {
        "id": queries.ids,
        "variant": queries.variants,
        "part": np.full(len(queries.ids), part),
        "found": pa.ListArray.from_arrays(offsets, matches),
    }


def merge_top_k(partial_results: DataFrame, k: int, n_parts: int) -> DataFrame:
    """Merge partial results into ``query_id``, ``rank``, ``vec_id``, ``score`` and both variants.

    Uses tree aggregation so that group size stays bounded as the number of vectors grows.
    """
    # A vector in several lists produces duplicate matches. Spark's array_distinct compares structs
    # pairwise, so deduplicate by comparing adjacent elements of the sorted array instead.
    matches = F.col("found")
    distinct_matches = F.filter(
        matches, lambda match, i: ~match.eqNullSafe(F.get(matches, i - 1))
    )
    while n_parts:
        partial_results = (
            partial_results.groupBy(
                "id", "variant", F.expr(f"part DIV {PARTS_MERGED_AT_ONCE} AS part")
            )
            .agg(F.sort_array(F.flatten(F.collect_list(matches))).alias("found"))
            .withColumn("found", F.slice(distinct_matches, 1, k))
        )
        n_parts //= PARTS_MERGED_AT_ONCE
    return partial_results.select(
        "id", "variant", F.posexplode(matches).alias("place", "find")
    ).select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("find.id").alias("vec_id"),
        (0 - F.col("find.loss")).alias("score"),
        F.col("variant").alias("query_variant"),
        "find.variant",
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, k: int, width: int
) -> DataFrame:
    """Rank the top ``k`` neighbours for a small set of queries by blockwise brute-force search."""
    block_size = max(1, MAX_SCORES_PER_BATCH // len(queries))
    n_parts = vectors.count() // block_size + 1

    def search_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        query_block = VectorBlock(queries, width)
        for batch in batches:
            for start in range(0, len(batch), block_size):
                block = VectorBlock(batch[start : start + block_size], width)
                scores = query_block.matrix @ block.matrix.T
                scores[query_block.ids[:, None] == block.ids] = -np.inf
                is_candidate = top_k_candidate_mask(
                    scores, k, query_block.lengths * block.lengths.max(), width
                )
                yield rescore_top_k(
                    query_block,
                    block,
                    *np.nonzero(is_candidate),
                    k,
                    block.variants[0] % n_parts,
                )

    return merge_top_k(
        map_batches(
            vectors.select("id", "variant", "vector"), search_partition, TOP_K_SCHEMA
        ),
        k,
        n_parts,
    )
