"""Split large CSV files into records in parallel, with support for multiline fields.

Each file is split into byte ranges aligned to line starts. A range's first line either starts a
record or continues a quoted field, which depends on the preceding text. The first pass computes
each range's effect on the quote state, a window function accumulates those effects, and in the
second pass each task emits exactly the records that start in its range.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.sources.files import open_seekable
from cohortloom.sources.locations import materialise

RANGE_BYTES = 32 << 20

_FIELD_TERMINATORS = list(b",\r\n")
_RANGE_SCHEMA = "path string, piece bigint, start bigint, stop bigint"


def count_byte_ranges(length: int) -> int:
    """Return the number of byte ranges for a file of the given length."""
    return math.ceil(length / RANGE_BYTES)


def read_csv_records(files: DataFrame, n_partitions: int) -> DataFrame:
    """Read each ``record`` with its ``path`` and ``piece``, excluding headers and line endings.

    ``files`` holds each file's ``path``, its ``length``, and the id of its first range as
    ``piece``. Records from the same range stay contiguous and in order.
    """
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(RANGE_BYTES))
    ranges = files.select(
        "path", "piece", F.posexplode(start_offsets).alias("no", "start")
    ).selectExpr(
        "path", "piece + no AS piece", "start", f"start + {RANGE_BYTES} AS stop"
    )
    scan_schema = f"{_RANGE_SCHEMA}, forgets boolean, toggles boolean"
    scanned_ranges = ranges.repartition(n_partitions).mapInArrow(
        _scan_quotes_task, scan_schema
    )
    ranges = materialise(_with_initial_quote_state(scanned_ranges))
    sorted_ranges = ranges.repartitionByRange(
        n_partitions, "piece"
    ).sortWithinPartitions("piece")
    return sorted_ranges.mapInArrow(
        _read_records_task, "path string, piece bigint, record binary"
    )


def detect_line_endings(sample: bytes) -> set[str]:
    """Return the record terminators found in a sample from the start of a file."""
    end_offsets = _QuoteState(sample).record_ends(False)
    line_endings = {
        "\r\n" if sample.endswith(b"\r\n", 0, end) else "\n" for end in end_offsets
    }
    return line_endings or ({"\r"} if b"\r" in sample else set())


def _with_initial_quote_state(scanned_ranges: DataFrame) -> DataFrame:
    """Add ``is_inside``, which indicates whether each range starts inside a quoted field.

    A range ends inside quotes after an odd number of toggles since the last reset (``forgets``).
    """

    def running_count(condition: str, *partition_columns: str) -> Column:
        return F.count_if(condition).over(
            Window.partitionBy("path", *partition_columns).orderBy("start")
        )

    starts_in_quotes = F.lag("ends_inside", default=False).over(
        Window.partitionBy("path").orderBy("start")
    )
    return (
        scanned_ranges.withColumn("stretch", running_count("forgets"))
        .withColumn("ends_inside", running_count("toggles", "stretch") % 2 == 1)
        .select("path", "piece", "start", "stop", starts_in_quotes.alias("is_inside"))
    )


class _QuoteState:
    """Track which parts of a buffer of complete CSV lines are inside a quoted field.

    An even-length run of quotes leaves the state unchanged. An odd-length run closes an open field.
    If none is open, it opens one at the start of a field and is literal text elsewhere. An odd run
    in mid-field therefore always resets the state to unquoted.
    """

    def __init__(self, lines: bytes):
        self._bytes = np.frombuffer(b"\n" + lines, np.uint8)
        bounds = np.flatnonzero(np.diff(self._bytes == ord('"'), append=False))
        self._runs = bounds[0::2][(bounds[1::2] - bounds[0::2]) % 2 == 1]
        self._closes = ~np.isin(self._bytes[self._runs], _FIELD_TERMINATORS)
        self.forgets_start = bool(self._closes.any())

    def ends_inside(self, starts_in_quotes: bool) -> bool:
        return bool(self._states(starts_in_quotes)[-1])

    def record_ends(self, starts_in_quotes: bool) -> list[int]:
        """Return the byte offset of the end of each record."""
        newlines = np.flatnonzero(self._bytes == ord("\n"))[1:]
        return newlines[
            ~self._states(starts_in_quotes)[np.searchsorted(self._runs, newlines)]
        ].tolist()

    def end_of_open_record(self) -> int | None:
        """Return the first record's end offset, if any, assuming the buffer starts in quotes."""
        return next(iter(self.record_ends(True)), None)

    def _states(self, starts_in_quotes: bool) -> np.ndarray:
        """Return whether a quoted field is open at the start and after each odd-length run."""
        n_runs = np.arange(len(self._runs) + 1)
        reset_indices = np.where(
            np.append(False, self._closes), n_runs, -int(starts_in_quotes)
        )
        return (n_runs - np.maximum.accumulate(reset_indices)) % 2 == 1


def _read_lines_in_range(file: BinaryIO, start: int, stop: int) -> bytes:
    """Read the complete lines that start in a range, leaving the file at the next line."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    lines = file.read(max(stop - file.tell(), 0))
    return lines + file.readline() if lines and not lines.endswith(b"\n") else lines


def read_records_in_range(
    file: BinaryIO, start: int, stop: int, starts_in_quotes: bool
) -> bytes:
    """Read the records that start in a range, given the quote state at its first line."""
    lines = _read_lines_in_range(file, start, stop)
    if starts_in_quotes:
        lines = lines[_QuoteState(lines).end_of_open_record() or len(lines) :]
    chunks = [lines]
    in_quotes = _QuoteState(lines).ends_inside(False)
    while in_quotes and (chunk := file.read(1 << 16) + file.readline()):
        end = _QuoteState(chunk).end_of_open_record()
        chunks.append(chunk[:end])
        in_quotes = end is None
    return b"".join(chunks)


def _scan_quotes_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(open_seekable(byte_range["path"])) as file:
            quote_state = _QuoteState(
                _read_lines_in_range(file, byte_range["start"], byte_range["stop"])
            )
        transition = {
            "forgets": quote_state.forgets_start,
            "toggles": quote_state.ends_inside(False),
        }
        yield pa.RecordBatch.from_pylist([byte_range | transition])


def _read_records_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(open_seekable(byte_range["path"])) as file:
            content = read_records_in_range(
                file, byte_range["start"], byte_range["stop"], byte_range["is_inside"]
            )
        bounds = pairwise([0, *_QuoteState(content).record_ends(False), len(content)])
        lines = (content[start:end].rstrip(b"\r\n") for start, end in bounds)
        records = pa.array(filter(None, lines), pa.binary())[
            0 if byte_range["start"] else 1 :
        ]
        source_columns = {
            name: pa.repeat(byte_range[name], len(records))
            for name in ("path", "piece")
        }
        yield from pa.table(source_columns | {"record": records}).to_batches(10_000)
