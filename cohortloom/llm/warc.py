"""Write web pages to WARC archives and read them back.

Each task writes one archive, and each archive is read sequentially by a single task. A payload
shared by several pages is stored once, in a *response* record; the other pages become *revisit*
records that refer to it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm.batches import CHUNK_BYTES, iter_chunk_slices, map_batches
from cohortloom.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_record,
    compute_labelled_digest,
    read_records,
)
from cohortloom.operators.joins import salted_join
from cohortloom.sources.files import open_file, publish_file
from cohortloom.sources.locations import Location, materialise, released_scratch

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps output columns to WARC headers. WARC-Page-ID is a custom header defined by this library.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Among identical payloads of
    at least ``min_revisit_bytes``, the page with the largest ``page_id`` becomes the response;
    smaller payloads are always written as responses. A null ``page_id`` sorts lowest, and duplicate
    rows are all written with the same record id. Whitespace and control characters in URLs are
    percent-encoded. Other columns are ignored, and an empty table leaves the folder empty.
    ``captured_at`` defaults to the current time.
    """
    target = Location(pages.sparkSession, folder)
    target.claim_folder()
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_archive,
        folder=target.qualified,
        date=captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"),
        level=compression_level,
    )
    with released_scratch():
        duplicate_payloads = materialise(
            hashed_pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.count("*").alias("count"), F.max("page_id").alias("response_id"))
            .where(F.col("count") > 1)
        )
        page_key = F.struct("page_id", "url")
        with_response_id = salted_join(
            hashed_pages,
            duplicate_payloads.drop("count"),
            ["content"],
            "left",
            counts=duplicate_payloads,
            spread_by=page_key,
        ).withColumn("response_id", F.coalesce("response_id", "page_id"))
        materialise(map_batches(with_response_id, write_partition, "file string"))


def read_archives(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files under a path, from any WARC writer, into one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``,
    ``captured_at``, ``page_id``, ``url``, ``payload_digest`` (without the algorithm prefix),
    ``payload``, ``payload_bytes`` and ``is_intact``; missing headers are null. A digest mismatch
    fails the job if ``strict`` is set, and otherwise only sets ``is_intact`` to false. Invalid
    record framing always fails the job.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    header_schema = ", ".join(f"{column} string" for column in _HEADER_COLUMNS)
    records = map_batches(
        files.select("path"),
        partial(_read_files, strict=strict),
        f"file string, offset bigint, {header_schema}, payload binary, is_intact boolean",
    )
    return records.withColumns(
        {
            "captured_at": F.col("captured_at").try_cast("timestamp"),
            "page_id": F.col("page_id").try_cast("bigint"),
            "url": F.nullif("url", F.lit(_PLACEHOLDER_URL)),
            "payload_digest": F.substring_index("payload_digest", ":", -1),
            "payload_bytes": F.length("payload").cast("bigint"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, filling each revisit's payload from the response it refers to.

    ``refers_to`` is that response's ``page_id``. The payload is null if the response is missing or
    its digest differs. Drop ``payload`` beforehand if only ``payload_bytes`` is needed.
    """
    records = materialise(records)
    payload_columns = [
        column for column in ("payload", "payload_bytes") if column in records.columns
    ]
    join_keys = ["refers_to_record", "payload_digest"]
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop(*payload_columns)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        "payload_digest",
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(join_keys)
    resolved = salted_join(
        revisits,
        originals,
        join_keys,
        "left",
        counts=revisits.groupBy(join_keys).count(),
        spread_by="offset",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[Mapping[str, Any]]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with publish_file(f"{folder}/{name}") as archive:
        archive.write(
            encode_record(warcinfo_headers, b"format: WARC File Format 1.1\r\n", level)
        )
        for page in chain([first_page], pages):
            archive.write(encode_record(*_build_page_record(page, date), level))
    yield {"file": [name]}


def _build_page_record(
    page: Mapping[str, Any], date: str
) -> tuple[dict[str, Any], bytes]:
    payload = page["payload"]
    content_hash = page["content"].hex()
    is_revisit = page["page_id"] != page["response_id"]
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or _PLACEHOLDER_URL,
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(content_hash, page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _make_record_id(content_hash, page["response_id"])
    return headers, _HTTP_HEADER_TEMPLATE % len(payload) + (
        b"" if is_revisit else payload
    )


def _make_record_id(scope: str, name: object) -> str:
    """Build a deterministic id, so any task can write a revisit without waiting for its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{scope}/{name}').urn}>"


def _read_files(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[Mapping[str, Any]]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            with open_file(path) as archive:
                for records in _chunk_records(read_records(archive)):
                    yield _records_to_columns(path, records, strict)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}, {error}") from error


def _chunk_records(records: Iterator[Record]) -> Iterator[list[Record]]:
    chunk, n_bytes = [], 0
    for record in records:
        chunk.append(record)
        n_bytes += len(record.block) + sum(map(len, record.headers.values()))
        if n_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def _records_to_columns(
    path: str, records: list[Record], strict: bool
) -> dict[str, list]:
    is_intact = [record.is_intact() for record in records]
    if strict and not all(is_intact):
        offset = records[is_intact.index(False)].offset
        raise CorruptArchiveError(
            f"record at byte {offset}: it does not match its digest"
        )
    return {
        "file": [path] * len(records),
        "offset": [record.offset for record in records],
        **{
            column: [record.headers.get(header) for record in records]
            for column, header in _HEADER_COLUMNS.items()
        },
        "payload": [record.payload for record in records],
        "is_intact": is_intact,
    }
