"""2x2 contingency tables for co-occurring flags, without enumerating each subject's flag pairs.

Flags are hashed into blocks of a few hundred, and a subject has one row per pair of blocks (a tile)
in which it has values. A task multiplies the indicator matrices of two blocks at a time, using only
the flags that its subjects have. Memory use is therefore independent of the number of flags, and
empty tiles cost nothing. Tasks emit only partial counts, which Spark then sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.flags import Flags
from cohortloom.workers import ship_package

CONTINGENCY_COLUMNS = ("n_both", "n_only_a", "n_only_b", "n_neither")
FLAGS_PER_BLOCK = 512

_SUBJECT_BATCH_SIZE = 4096


def count_flag_pairs(flags: Flags, subjects: DataFrame) -> DataFrame:
    """Return contingency counts for each pair ``flag_a < flag_b`` that a subject has values for."""
    spark = subjects.sparkSession
    ship_package(spark)
    n_blocks = max(1, math.ceil(flags.names.count() / FLAGS_PER_BLOCK))
    blocks = (
        flags.values.repartition("usubjid")
        .join(subjects.select("usubjid"), "usubjid", "left_semi")
        .groupBy("usubjid", F.pmod(F.xxhash64("flag"), n_blocks).alias("no"))
        .agg(F.collect_list(F.struct("flag", "value")).alias("values"))
        .groupBy("usubjid")
        .agg(F.collect_list(F.struct("no", "values")).alias("blocks"))
    )
    tiles = (
        blocks.select("blocks", F.explode("blocks").alias("a"))
        .select(
            "a",
            F.explode(F.filter("blocks", lambda b: b["no"] >= F.col("a.no"))).alias(
                "b"
            ),
        )
        .select(
            (F.col("a.no") * n_blocks + F.col("b.no")).alias("tile"),
            "a.values",
            "b.values",
        )
        .toDF("tile", "a", "b")
    )
    if n_blocks > 1:
        # Repartition to avoid skew: a subject with most of the flags would overload a single task.
        tiles = tiles.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = ", ".join(
        [
            "flag_a string",
            "flag_b string",
            *(f"{cell} bigint" for cell in CONTINGENCY_COLUMNS),
        ]
    )
    return (
        tiles.mapInArrow(_count_partition, schema)
        .groupBy("flag_a", "flag_b")
        .agg(*(F.sum(cell).alias(cell) for cell in CONTINGENCY_COLUMNS))
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _SUBJECT_BATCH_SIZE):
            rows = batch.slice(offset, _SUBJECT_BATCH_SIZE).sort_by("tile")
            _, starts, sizes = np.unique(
                rows["tile"], return_index=True, return_counts=True
            )
            yield from map(_count_tile, map(rows.slice, starts, sizes))


def _count_tile(rows: pa.RecordBatch) -> pa.RecordBatch:
    (names_a, matrix_a), (names_b, matrix_b) = map(
        _build_indicator_matrix, (rows["a"], rows["b"])
    )
    counts = (
        (matrix_a.T @ matrix_b)
        .astype(np.int64)
        .reshape(len(names_a), 2, len(names_b), 2)
    )
    is_observed = counts.any(axis=(1, 3))
    # Within a single block, keep only the upper triangle to drop duplicate pairs and self-pairs.
    a, b = np.nonzero(
        np.triu(is_observed, 1) if names_a[0] == names_b[0] else is_observed
    )
    (neither, only_b), (only_a, both) = counts[a, :, b].transpose(1, 2, 0)
    a, b = names_a[a], names_b[b]
    is_ordered = a < b
    flags, discordant_counts = (
        np.where(is_ordered, pair, pair[::-1]) for pair in ((a, b), (only_a, only_b))
    )
    names = (pa.array(column, pa.string()) for column in flags)
    return pa.record_batch(
        [*names, both, *discordant_counts, neither],
        ["flag_a", "flag_b", *CONTINGENCY_COLUMNS],
    )


def _build_indicator_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed flags and a matrix with a row per subject and false/true columns per flag."""
    flags, values = lists.flatten().flatten()
    encoded = flags.dictionary_encode()
    matrix = np.zeros((len(lists), 2 * len(encoded.dictionary)), np.float32)
    columns = 2 * encoded.indices.to_numpy() + values.to_numpy(zero_copy_only=False)
    matrix[np.repeat(np.arange(len(lists)), lists.value_lengths()), columns] = 1
    return encoded.dictionary.to_numpy(zero_copy_only=False), matrix
