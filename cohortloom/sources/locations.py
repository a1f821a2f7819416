"""Shared storage paths and helpers for materialising intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.functions.quoting import quoted

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[Location] | None] = ContextVar(
    "scratch", default=None
)
_active_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


@dataclass(frozen=True)
class Location:
    """A file or folder on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, with scheme and host, so it resolves the same on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is an existing folder."""
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this path is not a folder."""
        if not self.is_folder():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def claim_folder(self) -> None:
        """Create this folder, or verify that it is empty if it already exists."""
        if self.names() or not self._file_system.mkdirs(self._hadoop_path):
            raise FileExistsError(f"{self.path} is not an empty folder")

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read Parquet data with all columns, including partition columns, in schema order."""
        df = self.spark.read.schema(schema).parquet(self.path)
        return (
            df if df.columns == schema.names else df.select(*map(quoted, schema.names))
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Move this file to ``target``, which must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")


def get_shared_folder(spark: SparkSession) -> Location:
    """This library's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortloom-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / "cohortloom"


def create_application_folder(spark: SparkSession) -> Location:
    """Create an empty shared folder that is deleted when the Spark application exits."""
    folder = get_shared_folder(spark) / "scratch" / uuid.uuid4().hex
    folder.claim_folder()
    folder._file_system.deleteOnExit(folder._hadoop_path)
    return folder


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create a temporary shared folder, scoped to any enclosing ``released_scratch`` block."""
    folder = create_application_folder(spark)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def released_scratch() -> Iterator[None]:
    """On exit, delete only the scratch folders created within this block.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    scoped_folders: list[Location] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder._file_system.delete(folder._hadoop_path, True)
            folder._file_system.cancelDeleteOnExit(folder._hadoop_path)


def materialise(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute a DataFrame once for reuse and truncate its lineage.

    The result is written to shared storage as Parquet, so it survives executor loss and supports
    column and partition pruning. Upstream shuffle files are cleaned up.
    """
    return _written(
        rows, create_scratch_folder(rows.sparkSession) / "rows", partition_by
    )


def materialise_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df`` and delete its intermediate results."""
    folder = create_scratch_folder(spark) / "rows"
    with released_scratch():
        return _written(build_df(), folder)


def _written(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(folder.path, partitionBy=list(partition_by))
    return folder.read_parquet(rows.schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after a write, unless the session configures it explicitly.

    By default, shuffle files accumulate on executor disks until a later garbage collection.
    """
    with _writes_lock:
        owns_conf = (
            spark in _active_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_conf:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _writes_lock:
            if owns_conf:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
