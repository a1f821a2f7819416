"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails checksum validation."""


@dataclass(frozen=True)
class Record:
    """A parsed record: gzip member offset, headers keyed by lowercase name, and content block."""

    offset: int
    headers: Mapping[str, str]
    block: bytes

    @cached_property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return self.block
        separator = re.search(rb"\n\r?\n", self.block)
        return self.block[separator.end() :] if separator else b""

    def is_intact(self) -> bool:
        """Return whether the declared digests match the content.

        The payload digest is skipped for truncated records, and for revisit records, where it
        refers to another record.
        """
        checks = [("warc-block-digest", self.block)]
        if (
            self.headers.get("warc-type") != "revisit"
            and "warc-truncated" not in self.headers
        ):
            checks.append(("warc-payload-digest", self.payload))
        return all(
            _digest_matches(self.headers[name], data)
            for name, data in checks
            if name in self.headers
        )


def compute_labelled_digest(data: bytes) -> str:
    """Return the conventional WARC digest, formatted as ``sha1:<base32 hash>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialise a record as a gzip member, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
        )
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding only one in memory at a time."""
    for offset, chunks in groupby(_decompress_members(stream), itemgetter(0)):
        yield _parse_record(offset, (chunk for _, chunk in chunks))


def _decompress_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Decompress the stream incrementally, yielding (gzip member offset, chunk) pairs."""
    decompressor = None
    offset = 0
    bytes_consumed = 0
    pending = b""
    while compressed := pending or stream.read(_READ_CHUNK_BYTES):
        if decompressor is None:
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            offset = bytes_consumed
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error as exc:
            raise CorruptArchiveError(f"record at byte {offset}: {exc}") from exc
        yield offset, chunk
        pending = decompressor.unused_data
        bytes_consumed += len(compressed) - len(pending)
        if decompressor.eof:
            decompressor = None
    if decompressor is not None:
        raise CorruptArchiveError(f"record at byte {offset}: the file ends inside it")


def _parse_record(offset: int, chunks: Iterator[bytes]) -> Record:
    """Parse one gzip member as a record, validating its block size against Content-Length."""
    content = bytearray()
    for chunk in chunks:
        content += chunk
        if _HEADER_TERMINATOR in content or len(content) > _MAX_HEADER_BYTES:
            break
    header_bytes, terminator, content = content.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    declared_length = headers.get("content-length", "")
    if not (terminator and version.startswith("WARC/") and declared_length.isdecimal()):
        raise CorruptArchiveError(
            f"record at byte {offset}: no WARC header with a Content-Length"
        )

    length = int(declared_length)
    for chunk in chunks:
        content += chunk
        if len(content) > length + len(_HEADER_TERMINATOR):
            break
    if content[length:] != _HEADER_TERMINATOR:
        raise CorruptArchiveError(
            f"record at byte {offset}: its block is not {length} bytes long"
        )
    return Record(offset, headers, bytes(content[:length]))


def _digest_matches(labelled_digest: str, data: bytes) -> bool:
    label, _, expected = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
    return expected.upper().rstrip("=") in encoded_digests
