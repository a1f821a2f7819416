"""A folder-based store of versioned tables with atomic overwrites."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.sources.buckets import BucketSpec
from cohortloom.sources.locations import Location, get_shared_folder

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    """A committed table version, with its manifest metadata in ``notes``."""

    name: str
    folder: Location
    notes: dict[str, Any]

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec, or ``None`` if this version is not bucketed."""
        return BucketSpec(**self.notes["buckets"]) if "buckets" in self.notes else None

    def rows(self) -> DataFrame:
        """Read this version as a snapshot that is unaffected by later writes."""
        schema = StructType.fromJson(self.notes["schema"])
        if self.buckets:
            return self.buckets.read(self.folder, schema)
        return self.folder.read_parquet(schema)


class TableStore:
    """Versioned Parquet tables stored as ``<folder>/<table>/<version>/``.

    Each write creates a version folder and commits it by adding a manifest; readers use the latest
    committed version. Overwrites are therefore atomic, an interrupted write leaves the previous
    version intact, and a job can overwrite a table it is reading. Nothing is deleted:
    retention of superseded versions is left to the folder's owner.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> TableStore:
        """Open the store at ``store_dir``, defaulting to a shared one keyed by ``data_dir``."""
        if store_dir:
            return cls(Location(spark, str(store_dir)))
        digest = hashlib.sha256(str(data_dir).rstrip("/").encode()).hexdigest()
        return cls(get_shared_folder(spark) / "stores" / digest[:16])

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        return self.write_version(table, df, partition_by, **metadata).rows()

    def write_version(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: Any,
    ) -> Version:
        """Overwrite a table and return the new version."""
        write_fn = partial(df.write.parquet, partitionBy=list(partition_by))
        return self.publish(table, write_fn, schema=df.schema.jsonValue(), **metadata)

    def write_bucketed(
        self, table: str, df: DataFrame, buckets: BucketSpec, **metadata: Any
    ) -> DataFrame:
        """Overwrite a table with bucketed files and return a DataFrame backed by them."""
        layout = {"schema": df.schema.jsonValue(), "buckets": asdict(buckets)}
        return self.publish(
            table, partial(buckets.save, df), **layout, **metadata
        ).rows()

    def rebucket(self, table: str, buckets: BucketSpec) -> DataFrame:
        """Rewrite a table with a new bucket spec, preserving its rows and other metadata."""
        version = self.current(table)
        metadata = version.notes | {"buckets": asdict(buckets)}
        return self.publish(
            table, partial(buckets.save, version.rows()), **metadata
        ).rows()

    def publish(
        self, table: str, write_fn: Callable[[str], None], **metadata: Any
    ) -> Version:
        """Call ``write_fn`` with a new version's path, then commit by writing the manifest."""
        versions = self._version_names(table)
        next_version = int(versions[-1].partition("-")[0]) + 1 if versions else 1
        name = f"{next_version:08d}-{uuid.uuid4().hex[:8]}"
        folder = self.folder / table / name
        write_fn(folder.path)
        (folder / MANIFEST).write_text(json.dumps(metadata))
        return Version(name, folder, metadata)

    def read(self, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.current(table).rows()

    def current(self, table: str) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest(table)
        if version is None:
            raise FileNotFoundError(f"no complete table {table} in {self.folder.path}")
        return version

    def latest(self, table: str) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for name in reversed(self._version_names(table)):
            if (self.folder / table / name / MANIFEST).exists():
                return self.version(table, name)
        return None

    def version(self, table: str, name: str) -> Version:
        """Load a committed table version by name."""
        folder = self.folder / table / name
        return Version(name, folder, json.loads((folder / MANIFEST).read_text()))

    def tables(self, prefix: str = "") -> Iterator[str]:
        """Yield the names of all tables with a committed version. Names may contain slashes."""
        for name in (self.folder / prefix).names():
            if not self._version_names(prefix + name):
                yield from self.tables(f"{prefix}{name}/")
            elif self.latest(prefix + name):
                yield prefix + name

    def create_views(self) -> list[str]:
        """Register each table's current version as a temporary view and return the view names.

        Slashes in names are replaced with underscores. Bucketing is preserved.
        """
        views = {table.replace("/", "_"): table for table in self.tables()}
        for view, table in views.items():
            self.read(table).createOrReplaceTempView(view)
        return list(views)

    def _version_names(self, table: str) -> list[str]:
        return [name for name in (self.folder / table).names() if name[:8].isdigit()]
