"""Link 64-bit fingerprints within a small Hamming distance, using a meet-in-the-middle search.

Two fingerprints are within distance d if and only if some *variant* is within ceil(d / 2) of one
and floor(d / 2) of the other. Each fingerprint therefore emits its Hamming ball of radius
ceil(d / 2), which is 2,081 variants for a radius of two, and equal variants are grouped.

The shuffle key is the variant's low bits. All variants of a fingerprint that share those bits are
shuffled as a single row and expanded by the receiving task. A skewed bucket, such as one around a
large group of near-duplicates, is split on additional bits until it is small enough.
"""

from __future__ import annotations

import math
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.joins import Lookup, union_all
from cohortloom.sources.literal import literal_array
from cohortloom.sources.locations import materialise
from cohortloom.workers import ship_package

FINGERPRINT_BITS = 64
VARIANTS_PER_BUCKET = 1 << 20

_BITS_PER_SPLIT = 8


def find_connecting_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` that span the connected components at ``max_distance``.

    The input must be unique on ``fingerprint`` and is scanned several times. Each cluster yields a
    few edges per member rather than all pairs.
    """
    ship_package(fingerprints.sparkSession)
    radius = (max_distance + 1) // 2
    n_buckets = (
        2
        * fingerprints.count()
        * _hamming_ball_size(FINGERPRINT_BITS, radius)
        // VARIANTS_PER_BUCKET
    )
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("flips"))
    prev_width = 0
    width = max(_BITS_PER_SPLIT, n_buckets.bit_length())
    finalised = []
    while True:
        pending = _expand_bit_flips(pending, prev_width, width, radius)
        oversized = materialise(_find_oversized_buckets(pending, width, radius))
        if width == FINGERPRINT_BITS or oversized.isEmpty():
            break
        join_oversized = partial(
            Lookup(oversized, ["bucket"]).join_to, pending, spread_by="fingerprint"
        )
        finalised.append(join_oversized("left_anti"))
        pending = materialise(join_oversized("left_semi"))
        prev_width = width
        width = min(width + _BITS_PER_SPLIT, FINGERPRINT_BITS)

    def find_bucket_links(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        values = np.sort(group["fingerprint"].to_numpy()).view(np.uint64)
        bucket = np.int64(key[1].as_py()).view(np.uint64)
        a, b = _find_colliding_pairs(values, bucket, key[0].as_py(), radius)
        is_close = np.bitwise_count(values[a] ^ values[b]) <= max_distance
        roots = values[_connected_components(len(values), a[is_close], b[is_close])]
        endpoints = (nodes[roots != values].view(np.int64) for nodes in (values, roots))
        return pa.table(list(endpoints), ["a", "b"])

    buckets = union_all([*finalised, pending]).drop("flips").groupBy("width", "bucket")
    return buckets.applyInArrow(find_bucket_links, "a bigint, b bigint").distinct()


def _expand_bit_flips(
    df: DataFrame, prev_width: int, width: int, radius: int
) -> DataFrame:
    """Extend each row's ``flips`` over bits ``prev_width`` to ``width``, up to ``radius`` in total."""
    masks_by_count = [
        _generate_flip_masks(prev_width, width, radius - n_flips).view(np.int64)
        for n_flips in range(radius + 1)
    ]
    mask_lookup = literal_array(
        [masks.tolist() for masks in masks_by_count], "array<bigint>"
    )
    bucket_mask = (1 << width) - 1 if width < FINGERPRINT_BITS else -1
    return (
        df.withColumn("further", F.explode(mask_lookup[F.bit_count("flips")]))
        .select(
            "fingerprint", F.col("flips").bitwiseOR(F.col("further")).alias("flips")
        )
        .withColumn(
            "bucket",
            F.col("fingerprint").bitwiseXOR(F.col("flips")).bitwiseAND(bucket_mask),
        )
        .withColumn("width", F.lit(width))
    )


def _find_oversized_buckets(df: DataFrame, width: int, radius: int) -> DataFrame:
    n_variants = F.lit(
        [
            _hamming_ball_size(FINGERPRINT_BITS - width, radius - n_flips)
            for n_flips in range(radius + 1)
        ]
    )
    bucket_sizes = df.groupBy("bucket").agg(
        F.sum(n_variants[F.bit_count("flips")]).alias("load")
    )
    return bucket_sizes.where(F.col("load") > VARIANTS_PER_BUCKET).select("bucket")


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


@cache
def _generate_flip_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` bits set, within the bit range ``[low, high)``."""
    bit_combinations = (
        bits for n in range(radius + 1) for bits in combinations(range(low, high), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _find_colliding_pairs(
    values: np.ndarray, bucket: np.uint64, width: int, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each fingerprint sharing a variant with the fingerprint nearest to that variant.

    Returns distinct pairs of indices into ``values``, which are enough to connect every close pair:
    one of the two is within floor(d / 2) of a shared variant, so the nearest fingerprint is too,
    and is therefore within d of both.
    """
    flips = (values ^ bucket) & np.uint64((1 << width) - 1)
    base_variants = values ^ flips
    flip_counts = np.bitwise_count(flips)
    indices, variants = [], []
    for n_flips in range(radius + 1):
        members = np.flatnonzero(flip_counts == n_flips)
        masks = _generate_flip_masks(width, FINGERPRINT_BITS, radius - n_flips)
        indices.append(np.repeat(members, len(masks)))
        variants.append((base_variants[members, None] ^ masks).ravel())
    indices = np.concatenate(indices)
    variants = np.concatenate(variants)

    order = np.argsort(variants)
    equals_next = np.pad(np.diff(variants[order]) == 0, 1)
    collisions = order[equals_next[:-1] | equals_next[1:]]
    indices = indices[collisions]
    variants = variants[collisions]
    indices = indices[
        np.lexsort((indices, np.bitwise_count(values[indices] ^ variants), variants))
    ]
    nearest = indices[np.searchsorted(variants, variants)]
    return np.divmod(np.unique(indices * len(values) + nearest), len(values))


def _connected_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
