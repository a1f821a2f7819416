"""Read and write CSV extracts, where ``NA`` is null and an empty field is an empty string.

The distinction matters: an empty coded term falls back to the free-text term, but a null one does
not. Extracts are therefore read as strings and cast afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.sources.csv_files import read_raw_fields, inspect_csv_files
from cohortloom.sources.schemas import SCHEMAS, require_columns

NULL_MARKER = "NA"
ROWS_PER_COMPRESSED_FILE = 500_000


def read_extract(
    spark: SparkSession,
    table: str,
    *paths: str,
    stand_ins: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Load CSV files, or folders of them, with the table's declared schema.

    Headers are case-insensitive and may be in any order, and undeclared columns are ignored. A file
    may omit a declared column only if ``stand_ins`` provides a default for it. Large files are read
    in parallel unless they are compressed.
    """
    stand_ins = stand_ins or {}
    files = inspect_csv_files(spark, paths)
    for file in files:
        require_columns(table, [*file.headers, *stand_ins], file.path)
    fields = read_raw_fields(spark, files, list(SCHEMAS[table]))
    filled_columns = {
        name: F.coalesce(name, value.cast("string"))
        for name, value in stand_ins.items()
    }
    return cast_extract(fields.withColumns(filled_columns), table)


def ingest_extract(
    spark: SparkSession, path: str, table: str, data_dir: str, pull_date: date
) -> None:
    """Convert a CSV extract of any name into a new Parquet table of the delivery in ``data_dir``.

    A plain CDISC export has neither ``rec_id`` nor ``entered_at``. When they are missing,
    ``rec_id`` is assigned in file order and ``entered_at`` defaults to the pull date.
    """
    defaults = {"rec_id": F.col("_position"), "entered_at": F.lit(pull_date)}
    records = read_extract(spark, table, path, stand_ins=defaults)
    records.write.parquet(f"{data_dir}/{table}.parquet")


def cast_extract(fields: DataFrame, table: str) -> DataFrame:
    """Cast the string fields of an extract to the table's declared schema."""
    return fields.select(
        *(
            _cast_field(table, column, dtype).alias(column)
            for column, dtype in SCHEMAS[table].items()
        )
    )


def _cast_field(table: str, column: str, kind: str) -> Column:
    field = F.col(column)
    if kind == "string":
        return F.when(field != NULL_MARKER, field)
    error_message = F.concat(
        F.lit(f"in the {table} extract, {column} is not a {kind}: "), field
    )
    return F.when(
        ~F.trim(field).isin("", NULL_MARKER),
        F.coalesce(field.try_cast(kind), F.raise_error(error_message)),
    )


def write_extract(df: DataFrame, path: str, *, compress: bool = False) -> None:
    """Write a DataFrame to a new folder of CSV files in the format ``read_extract`` expects.

    Uncompressed CSV takes over ten times the space of Parquet. With ``compress`` the files are
    gzipped and their row count is capped, since each gzip file is read by a single task.
    """
    compression_options = {
        "compression": "gzip",
        "maxRecordsPerFile": ROWS_PER_COMPRESSED_FILE,
    }
    df.toDF(*(column.upper() for column in df.columns)).write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        nullValue=NULL_MARKER,
        emptyValue="",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        **(compression_options if compress else {}),
    ).csv(path)
