"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cohortloom.sources.locations import create_application_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's sources to all current and future executors, once per application.

    Call this before running Python code in tasks. If the package was imported from an archive, it
    was submitted with ``--py-files`` and the executors already have it.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = (
            create_application_folder(spark) / f"{package_dir.name}-sources.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        sc.addPyFile(archive_path.qualified)
        _shipped_contexts.add(sc)
