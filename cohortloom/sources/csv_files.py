"""Read CSV files with differing headers and line endings using Spark's built-in CSV parser.

Files are grouped by layout (headers and line ending), and each group is read with Spark's CSV
source. That source reads a multiline file in a single task, so large files are first split into
records (see ``csv_records``) and parsed with ``from_csv``, as are files that start with mixed line
endings. Compressed files and files with CR-only line endings are not splittable.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import union_all
from cohortloom.sources import csv_records
from cohortloom.sources.files import open_file
from cohortloom.sources.literal import literal_table
from cohortloom.workers import ship_package

_COMPRESSED = (".gz", ".bz2", ".zst", ".lz4")
_HEADER_SAMPLE_BYTES = 1 << 16

# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_BITS = 33

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnNameOfCorruptRecord": "unsound",
    # With column pruning, records with too few fields would go undetected.
    "columnPruning": "false",
}


class CsvFile(NamedTuple):
    """A CSV file's listed path, URI, size, headers and detected line ending (None if mixed)."""

    path: str
    uri: str
    length: int
    headers: tuple[str, ...]
    ending: str | None

    @property
    def is_cut(self) -> bool:
        """Whether the file is split into records before Spark parses it."""
        needs_split = self.length > csv_records.RANGE_BYTES or self.ending is None
        return (
            needs_split and self.ending != "\r" and not self.path.endswith(_COMPRESSED)
        )


def inspect_csv_files(spark: SparkSession, paths: Sequence[str]) -> list[CsvFile]:
    """List the non-empty files under ``paths``, sorted. Executors sample the start of each file."""

    def detect_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers, line_endings = zip(*map(_detect_layout, batch["path"].to_pylist()))
            batch = batch.append_column(
                "headers", pa.array(headers, pa.list_(pa.string()))
            )
            yield batch.append_column("ending", pa.array(line_endings, pa.string()))

    ship_package(spark)
    listing = spark.read.load(list(paths), "binaryFile")
    files = listing.select("path", F.col("_metadata.file_path").alias("uri"), "length")
    # Use one task per core, since the work does not depend on file size.
    inspected = files.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        detect_layouts,
        "path string, uri string, length bigint, headers array<string>, ending string",
    )
    return sorted(
        CsvFile(*row[:3], tuple(row.headers), row.ending) for row in inspected.collect()
    )


def read_raw_fields(
    spark: SparkSession, files: Sequence[CsvFile], columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as strings, with a ``_position`` that increases in file and row order.

    A value is null only if its file lacks the column. A record with too few or too many fields
    fails the job with an error naming the file, as does a line ending change later in a file.
    """
    range_offsets = accumulate(
        (csv_records.count_byte_ranges(file.length) for file in files), initial=0
    )
    files_by_layout = defaultdict(list)
    for file, range_id in zip(files, range_offsets):
        files_by_layout[
            file.headers, None if file.is_cut else file.ending or "\n"
        ].append((file, range_id))

    def read_group(headers: tuple[str, ...], line_ending: str | None) -> DataFrame:
        group = files_by_layout[headers, line_ending]
        listing = literal_table(
            spark,
            ((*file[:3], range_id) for file, range_id in group),
            "path string, uri string, length bigint, piece bigint",
        )
        fields = [f"field{i}" for i in range(len(headers))]
        if line_ending:
            parsed = _read_whole_files(
                listing, [file.path for file, _ in group], fields, line_ending
            )
        else:
            n_ranges = sum(
                csv_records.count_byte_ranges(file.length) for file, _ in group
            )
            parsed = _read_split_files(listing, n_ranges, fields)

        def get_raw_column(column: str) -> Column:
            if column not in headers:
                return F.lit(None).cast("string").alias(column)
            return F.coalesce(fields[headers.index(column)], F.lit("")).alias(column)

        error_message = F.format_string(
            "%s is not sound CSV at: %.200s", "path", "unsound"
        )
        is_valid = F.when(F.col("unsound").isNull(), True).otherwise(
            F.raise_error(error_message)
        )
        row_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
        position = (F.shiftleft("piece", _ROW_BITS) + row_index).alias("_position")
        return parsed.where(is_valid).select(*map(get_raw_column, columns), position)

    ddl = ", ".join([*(f"{column} string" for column in columns), "_position bigint"])
    return union_all(
        [
            *(read_group(*layout) for layout in files_by_layout),
            literal_table(spark, [], ddl),
        ]
    )


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _detect_layout(path: str) -> tuple[list[str], str | None]:
    with open_file(path, decompress=True) as file:
        sample = file.read(_HEADER_SAMPLE_BYTES)
    reader = csv.reader(io.StringIO(sample.decode("utf-8-sig", "replace"), newline=""))
    line_endings = csv_records.detect_line_endings(sample) or {"\n"}
    headers = [header.lower() for header in next(filter(None, reader), [])]
    return headers, line_endings.pop() if len(line_endings) == 1 else None


def _build_ddl(fields: Sequence[str]) -> str:
    return ", ".join(f"{field} string" for field in (*fields, "unsound"))


def _read_whole_files(
    listing: DataFrame, paths: list[str], fields: list[str], line_ending: str
) -> DataFrame:
    reader = listing.sparkSession.read.options(
        **_CSV_OPTIONS, header=True, multiLine=True
    )
    records = reader.csv(
        [escape_glob_path(path) for path in paths],
        _build_ddl(fields),
        lineSep=line_ending,
    )
    # A line ending that differs from the file's first would remain in the record's last field.
    last_field = F.col(fields[-1])
    is_mixed = last_field.endswith("\r" if line_ending == "\n" else "\n")
    corrupt_record = F.coalesce(
        "unsound", F.when(is_mixed, F.concat(F.lit("the line ending of "), last_field))
    )
    with_uri = records.withColumns(
        {"unsound": corrupt_record, "uri": F.col("_metadata.file_path")}
    )
    # Safe to broadcast: the listing is no larger than Spark's own index of the same files.
    return with_uri.join(F.broadcast(listing), "uri", "left")


def _read_split_files(
    listing: DataFrame, n_ranges: int, fields: list[str]
) -> DataFrame:
    parsed = F.from_csv(
        F.make_valid_utf8(F.col("record").cast("string")),
        _build_ddl(fields),
        _CSV_OPTIONS,
    )
    records = csv_records.read_csv_records(listing, n_ranges)
    # A generator is evaluated once, regardless of how many of its fields are used.
    return records.select("path", "piece", F.inline(F.array(parsed)))
