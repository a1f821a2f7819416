"""Run vectorised functions over text in Spark tasks, in chunks of bounded size.

Per-word arrays use many times more memory than the text itself, so each Arrow batch is split into
chunks. Individual texts are never split, and are passed as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cohortloom.workers import ship_package

CHUNK_BYTES = 1 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return consecutive slices over a binary array, each covering about ``CHUNK_BYTES``."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
    return (
        slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(values)])
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the ``ddl`` columns by name."""
    _configure_session(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Mapping[str, Any]],
    ddl: str,
) -> DataFrame:
    """Apply ``func``, which returns columns by name, to each group. Group size must be bounded."""
    _configure_session(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), schema)

    return df.groupBy(*keys).applyInArrow(process_group, ddl)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each chunk of rows with a ``text`` column, producing any number of rows."""

    def process_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield kernel(batch[chunk])

    return map_batches(
        df.withColumn("text", F.col("text").cast("binary")), process_chunks, ddl
    )


def with_kernel_column(
    df: DataFrame,
    name: str,
    kernel: Callable[..., Any],
    ddl_type: str,
    *extra_cols: str,
) -> DataFrame:
    """Add a column computed by applying ``kernel`` to chunks of ``text`` and ``extra_cols``."""
    _configure_session(df.sparkSession)
    spark_type = DataType.fromDDL(ddl_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def kernel_udf(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(c[chunk] for c in columns))
            for chunk in iter_chunk_slices(columns[0])
        )
        return pa.chunked_array(list(results), arrow_type).combine_chunks()

    return df.withColumn(name, kernel_udf(F.col("text").cast("binary"), *extra_cols))


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size unless one is configured.

    Several copies of each batch are held off-heap, in both the JVM and the Python worker. Batch
    size does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)
