"""PartEnum similarity self-join for sparse binary vectors within a small Hamming distance.

This implements Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Dimensions
are hash-*partitioned* into parts. Vectors that differ in at most k dimensions differ in at most k
parts, so each vector *enumerates* every way to omit k parts and hashes the rest into a signature.
Close vectors always share a signature, so an equi-join on the signature finds every pair.

To avoid join skew, hot signatures are not used as join keys. Their vectors get refined signatures
from a new partitioning, which keeps every close pair together while separating the others.
"""

from __future__ import annotations

from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import Lookup, union_all
from cohortloom.sources.locations import materialise

PARTS_PER_DIFFERENCE = 4
MAX_VECTORS_PER_SIGNATURE = 256


def find_close_pairs(vectors: DataFrame, max_distance: int) -> DataFrame:
    """Return the distinct pairs of vectors within a Hamming distance of ``max_distance``.

    ``vectors`` has one row per distinct vector, with a sortable identifier ``item`` and an integer
    array ``ones`` of its non-zero dimensions. Each result row has the items ``a`` and ``b``, where
    ``a`` has at least as many ones, and the set differences ``only_in_a`` and ``only_in_b``.
    """
    signatures_df = _build_bounded_signatures(vectors, max_distance)
    a = signatures_df.alias("a")
    b = signatures_df.alias("b")
    n_a, n_b = F.size("a.ones"), F.size("b.ones")
    is_canonical_order = (n_a > n_b) | (
        (n_a == n_b) & (F.col("a.item") < F.col("b.item"))
    )
    n_common = F.size(F.array_intersect("a.ones", "b.ones"))
    return (
        a.join(b.hint("merge"), "signature")
        .where(is_canonical_order & (n_a - n_b <= max_distance))
        .where(n_a + n_b - 2 * n_common <= max_distance)
        .select(
            F.col("a.item").alias("a"),
            F.col("b.item").alias("b"),
            F.array_except("a.ones", "b.ones").alias("only_in_a"),
            F.array_except("b.ones", "a.ones").alias("only_in_b"),
        )
        .distinct()
    )


def _build_bounded_signatures(vectors: DataFrame, max_distance: int) -> DataFrame:
    """Generate signatures, refining until none has over ``MAX_VECTORS_PER_SIGNATURE`` vectors."""
    pending_df = vectors.select("item", "ones", F.lit(0).alias("signature"))
    bounded_dfs = []
    for seed in count():
        signatures_df = _enumerate_signatures(pending_df, max_distance, seed)
        counts_df = signatures_df.groupBy("signature").count()
        hot_keys_df = materialise(
            counts_df.where(F.col("count") > MAX_VECTORS_PER_SIGNATURE).drop("count")
        )
        if hot_keys_df.isEmpty():
            return union_all([*bounded_dfs, signatures_df])
        lookup = Lookup(hot_keys_df, ["signature"])
        bounded_dfs.append(lookup.join_to(signatures_df, "left_anti", spread_by="item"))
        pending_df = materialise(
            lookup.join_to(signatures_df, "left_semi", spread_by="item")
        )


def _enumerate_signatures(
    vectors: DataFrame, max_distance: int, seed: int
) -> DataFrame:
    """Refine each signature once per way to omit ``max_distance`` parts of a new partitioning."""
    parts = range(PARTS_PER_DIFFERENCE * max(max_distance, 1))

    def hash_part(part: int) -> Column:
        part_hashes = F.filter(
            "hashes", lambda value: F.pmod(value, len(parts)) == part
        )
        return F.xxhash64(F.sort_array(part_hashes)).alias(f"part{part}")

    signatures = (
        F.xxhash64("signature", F.lit(i), *(f"part{part}" for part in subset))
        for i, subset in enumerate(combinations(parts, len(parts) - max_distance))
    )
    return (
        vectors.withColumn(
            "hashes", F.transform("ones", lambda dim: F.xxhash64(F.lit(seed), dim))
        )
        .select("item", "ones", "signature", *map(hash_part, parts))
        .select(
            "item", "ones", F.explode_outer(F.array(*signatures)).alias("signature")
        )
    )
