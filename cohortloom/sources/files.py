"""File I/O on shared storage for Python code running in Spark tasks.

Tasks use Arrow file systems: local mounts, HDFS, S3, Google Cloud Storage and Azure. Paths must
include a scheme, as returned by Spark's file listings and ``Location.qualified``.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_BUFFER_BYTES = 1 << 20


def open_file(qualified_path: str, *, decompress: bool = False) -> pa.NativeFile:
    """Open a file for sequential reads, optionally decompressing it based on its extension."""
    filesystem, path = _resolve_filesystem(qualified_path)
    return filesystem.open_input_stream(
        path, "detect" if decompress else None, _BUFFER_BYTES
    )


def open_seekable(qualified_path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(qualified_path)
    return filesystem.open_input_file(path)


@contextmanager
def publish_file(qualified_path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to the target path on success.

    Each task attempt writes its own hidden temporary file, so executor loss never exposes a partial
    file, and a retry overwrites the earlier attempt's output instead of duplicating it.
    """
    filesystem, path = _resolve_filesystem(qualified_path)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = re.fullmatch(r"([^:]+):(//[^/]*)?(.*)", qualified_path).groups(
        "//"
    )
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{host}{quote(path)}"
    )
