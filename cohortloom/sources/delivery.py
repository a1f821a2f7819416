"""Access to a delivery: a folder containing the input tables of one data pull."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.session import once
from cohortloom.sources.extracts import read_extract
from cohortloom.sources.file_checks import validate_files, build_validation_stream
from cohortloom.sources.locations import Location, materialise
from cohortloom.sources.schemas import DOMAINS, SCHEMAS, conform_to_schema, ddl

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Delivery:
    """Input tables named ``<table>.parquet`` or ``<table>.csv``, each a file or a folder of files.

    Regardless of format, each table is returned with exactly its declared schema, and every file
    is validated against that schema. CSV tables are parsed once, on first access, and materialised
    to scratch storage.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self._tables = {table: once(partial(self._load, table)) for table in SCHEMAS}

    def __contains__(self, table: str) -> bool:
        return self._locate(table) is not None

    def __getitem__(self, table: str) -> DataFrame:
        return self._tables[table]()

    def is_csv(self, table: str) -> bool:
        """Return whether the table is stored as CSV rather than Parquet."""
        return _detect_format(self._require(table)) == "csv"

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table's existing and newly arriving files as a stream.

        Each file is validated in the micro-batch that discovers it; invalid files fail the stream.
        """
        records = self._arriving(
            table, "parquet", ddl(table), maxFilesPerTrigger=files_per_batch
        )
        validation_stream = build_validation_stream(
            self._arriving(table, "binaryFile", _BINARY_FILE_SCHEMA), table
        )
        return records.select(*SCHEMAS[table]).union(validation_stream)

    def arriving_files(self, table: str, files_per_batch: int) -> DataFrame:
        """Stream the ``path`` of each of a table's existing and newly arriving files."""
        options = {"maxFilesPerTrigger": files_per_batch}
        return self._arriving(
            table, "binaryFile", _BINARY_FILE_SCHEMA, **options
        ).select("path")

    def preview(self, table: str, n_files: int) -> DataFrame | None:
        """Sample a stream by reading the table's last ``n_files`` files, or return None if empty."""
        location = self._require(table)
        files = [
            location / name
            for name in location.names()
            if not name.startswith(("_", "."))
        ]
        return self._read(table, location, *files[-n_files:]) if files else None

    def restrict(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Delivery:
        """Return a view that applies ``filter_fn`` to domain tables but not to lookup tables."""
        return _FilteredDelivery(self, filter_fn)

    def fingerprint(self) -> int | None:
        """Hash the path, size and modification time of every table file without reading content."""
        paths = [location.path for location in map(self._locate, SCHEMAS) if location]
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def _arriving(
        self, table: str, file_format: str, schema: str, **options: int
    ) -> DataFrame:
        location = self._require(table)
        # The streaming source rejects a single file path unless it is given as a glob pattern.
        pattern = f"{location.path[:-1]}[{location.path[-1]}]"
        # Files may arrive in arbitrary subfolders, so recurse unless the table is partitioned.
        is_unpartitioned = not any("=" in name for name in location.names())
        reader = self.spark.readStream.options(
            recursiveFileLookup=is_unpartitioned, **options
        )
        return reader.load(pattern, file_format, schema)

    def _locate(self, table: str) -> Location | None:
        candidates = (
            self.folder / f"{table}.{suffix}" for suffix in ("parquet", "csv", "csv.gz")
        )
        return next((candidate for candidate in candidates if candidate.exists()), None)

    def _require(self, table: str) -> Location:
        location = self._locate(table)
        if location is None:
            raise FileNotFoundError(
                f"no {table}.parquet or {table}.csv in {self.folder.path}"
            )
        return location

    def _load(self, table: str) -> DataFrame:
        return self._read(table, self._require(table))

    def _read(self, table: str, location: Location, *files: Location) -> DataFrame:
        paths = [source.path for source in files or [location]]
        if _detect_format(location) == "csv":
            return materialise(read_extract(self.spark, table, *paths))
        if location.is_folder():
            validate_files(self.spark.read.load(paths, "binaryFile"), table)
        return conform_to_schema(self.spark.read.parquet(*paths), table, location.path)


def _detect_format(table: Location) -> str:
    return "parquet" if table.path.endswith(".parquet") else "csv"


class _FilteredDelivery(Delivery):
    def __init__(self, whole: Delivery, filter_fn: Callable[[DataFrame], DataFrame]):
        super().__init__(whole.spark, whole.folder.path)
        self._whole = whole
        self._keep = filter_fn

    def _load(self, table: str) -> DataFrame:
        return (
            self._keep(self._whole[table]) if table in DOMAINS else self._whole[table]
        )
