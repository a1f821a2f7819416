"""Global row indexes and prefix sums, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.functions.quoting import quoted
from cohortloom.sources.locations import materialise

# Each broadcast file offset takes about 50 bytes per executor.
BROADCAST_FILES = 2_000_000


def storage_position(df: DataFrame) -> Column:
    """Return a column that sorts in storage order and is unique per row, even for duplicates.

    For rows read directly from Parquet, this is the file path and row index, which are stable
    across tasks and retries. Other rows fall back to their position within their partition.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        fields = df.select(metadata).schema[0].dataType.names
    except AnalysisException:
        fields = []
    if "row_index" not in fields:
        return F.monotonically_increasing_id()
    path = metadata["file_path"]
    # Sort by path length first, since Spark only pads part-file numbers to five digits.
    return F.struct(
        F.length(path).alias("length"),
        path.alias("path"),
        metadata["row_index"].alias("row_index"),
    )


def with_sort_index(df: DataFrame, name: str, order: Column) -> DataFrame:
    """Sort the rows globally and add an increasing index, consecutive within each partition."""
    return df.orderBy(order).withColumn(name, F.monotonically_increasing_id())


def with_storage_index(df: DataFrame, name: str) -> DataFrame:
    """Add an index that increases with ``storage_position`` and is consecutive over long runs.

    Complete Parquet files are indexed without shuffling their rows, using the row count of the
    preceding files as an offset. Other inputs, such as filtered rows, fall back to a global sort.
    """
    position = storage_position(df)
    if not isinstance(df.select(position).schema[0].dataType, StructType):
        return with_sort_index(df, name, position)
    n_rows = F.col("n_rows")
    index = F.col("row_index")
    file_stats = materialise(
        df.select(position.alias("position"))
        .select("position.*")
        .groupBy("length", "path")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(index).alias("last"),
            F.sum(index).alias("sum"),
        )
    )
    is_complete = (F.col("last") == n_rows - 1) & (
        2 * F.col("sum") == n_rows * (n_rows - 1)
    )
    n_files, n_complete = file_stats.agg(F.count("*"), F.count_if(is_complete)).first()
    if n_complete < n_files or n_files > BROADCAST_FILES:
        return with_sort_index(df, name, position)
    offsets = with_exclusive_prefix_sum(
        file_stats, "offset", n_rows, ["length", "path"]
    ).select(F.xxhash64("path").alias("file"), "offset")
    joined = df.join(
        F.broadcast(offsets), F.xxhash64(position["path"]) == offsets["file"]
    )
    return joined.select(
        *(
            df[quoted(column)]
            for column in df.columns
            if column.lower() != name.lower()
        ),
        (offsets["offset"] + position["row_index"]).alias(name),
    )


def with_exclusive_prefix_sum(
    df: DataFrame, name: str, amount: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows as the column ``name``.

    Rows are range-partitioned by ``order`` and summed within each partition. Only the partition
    totals are combined in a single task.
    """
    partitioned = materialise(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_offset = F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(amount).alias("_total"))
        .select("_range", partition_offset.alias("_offset"))
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.sum(amount).over(window) - amount)
        .drop("_range", "_offset")
    )
