"""Validate every Parquet file of a table against the declared schema.

Spark infers a table's schema from one file and reads columns missing from other files as null. The
import steps would then silently drop those rows, so executors check each file's footer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cohortloom.sources.files import open_seekable
from cohortloom.sources.schemas import SCHEMAS, SchemaError, ddl, require_types
from cohortloom.workers import ship_package


def validate_files(files: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` naming the table, file and column if any listed file is invalid."""

    def report_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for error in _find_schema_errors(batches, table):
            yield pa.record_batch({"problem": [str(error)]})

    errors = _repartition_paths(files).mapInArrow(report_errors, "problem string")
    first_error, n_invalid = errors.agg(F.min("problem"), F.count("*")).first()
    if n_invalid:
        raise SchemaError(
            first_error
            if n_invalid == 1
            else f"{first_error} ({n_invalid} files are faulty)"
        )


def build_validation_stream(files: DataFrame, table: str) -> DataFrame:
    """Build an empty stream with the table's schema that fails when an invalid file arrives."""

    def raise_on_error(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if error := next(_find_schema_errors(batches, table), None):
            raise error
        return iter(())

    return _repartition_paths(files).mapInArrow(raise_on_error, ddl(table))


def _repartition_paths(files: DataFrame) -> DataFrame:
    """Coalesce the paths to one partition per core, since the work does not depend on file size."""
    ship_package(files.sparkSession)
    return files.select("path").coalesce(
        files.sparkSession.sparkContext.defaultParallelism
    )


def _find_schema_errors(
    batches: Iterator[pa.RecordBatch], table: str
) -> Iterator[SchemaError]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            require_types(table, _read_parquet_types(table, path), path)
        except SchemaError as error:
            yield error


def _read_parquet_types(table: str, path: str) -> dict[str, str]:
    declared_types = SCHEMAS[table]
    # Partition columns come from the folder names rather than the file footer.
    actual_types = {
        name: declared_types.get(name)
        for name in re.findall(r"/(\w+)=[^/]*(?=/)", path.lower())
    }
    with open_seekable(path) as file:
        for field in pq.read_schema(file):
            if field.name.lower() in declared_types:
                dtype = from_arrow_type(field.type, prefer_timestamp_ntz=True)
                actual_types[field.name.lower()] = dtype.simpleString()
    return actual_types
