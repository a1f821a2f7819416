"""Tests for WARC archives: round trips, standard-library cross-checks and corruption detection.

All pages and URLs are synthetic, and some archives are deliberately corrupted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from cohortloom.llm import jobs
from cohortloom.llm.warc import read_archives, resolve_revisits, write_archives
from cohortloom.llm.warc_records import CorruptArchiveError, encode_record, read_records
from cohortloom.sources.files import publish_file
from tests.llm.made_up import make_documents_df, collect_row_counts, read_sample_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\x1f\x8b\r\n\r\n"
)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.usefixtures("as_if_huge")
def test_round_trip_with_revisits(spark, tmp_path):
    large_payload = random.Random(0).randbytes(1_500_000).hex()
    pages = [
        (page_id, f"http://example.org/{page_id}", "the same page")
        for page_id in range(50)
    ]
    pages += [
        (60, None, None),
        (61, "", ""),
        (62, "http://example.org/a b\r\nX: é", large_payload),
    ]
    pages += [(None, "u", RECORD_LIKE_PAYLOAD), (None, "v", "only mine")]
    pages += [(-1, "w", RECORD_LIKE_PAYLOAD)] * 2
    refers_to = {(page_id, "the same page"): 49 for page_id in range(49)}
    refers_to |= {(60, None): 61, (None, RECORD_LIKE_PAYLOAD): -1}

    archive_dir = tmp_path / "web archives %20"
    write_archives(make_documents_df(spark, pages, PAGES_SCHEMA), str(archive_dir))
    result_df = resolve_revisits(read_archives(spark, str(archive_dir)))
    columns = ("page_id", "payload", "payload_digest", "record_type", "refers_to")
    assert collect_row_counts(result_df, *columns) == Counter(
        (
            page_id,
            (html or "").encode(),
            digest(html),
            "revisit" if (page_id, html) in refers_to else "response",
            refers_to.get((page_id, html)),
        )
        for page_id, _, html in pages
    )
    urls = dict(result_df.select("page_id", "url").collect())
    assert (urls[60], urls[62]) == (None, "http://example.org/a%20b%0D%0AX:%20é")

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.iterdir()
    )
    assert (
        decompressed.count(b"the same page") == 1
        and decompressed.count(b"WARC-Type: revisit") == 51
    )
    with pytest.raises(FileExistsError):
        write_archives(make_documents_df(spark, pages, PAGES_SCHEMA), str(archive_dir))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = make_documents_df(
        spark,
        [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    revisits_df = read_archives(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert revisits_df.select("page_id").collect() == [(1,)]


def test_empty_input(spark, tmp_path):
    write_archives(make_documents_df(spark, [], PAGES_SCHEMA), str(tmp_path / "none"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "none"))).collect() == []
    )


def test_record_offsets_match_gzip_member_boundaries():
    rng = random.Random(1)
    blocks = [rng.randbytes(size) for size in (0, 1, 16_300, 16_384, 100_000, 5, 5)]
    members = [encode_record({"WARC-Type": "resource"}, block, 6) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.block for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:i])) for i in range(7)
    ]
    assert all(record.is_intact() for record in records)


def test_reads_record_from_third_party_writer():
    header = "WARC/1.0\r\nwarc-type: resource\r\nX-Note: two\r\n\tlines\r\ncontent-length: 2\r\n"
    header += (
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'hi').hexdigest()}\r\n\r\n"
    )
    (record,) = read_records(io.BytesIO(gzip.compress(header.encode() + b"hi\r\n\r\n")))
    assert (record.payload, record.headers["x-note"]) == (
        b"hi",
        "two lines",
    ) and record.is_intact()


VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"twelve bytes", 6)


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (VALID_RECORD[:-3], "ends inside"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"no gzip at all", "incorrect header check"),
        (make_modified_record(b"Length: 12", b"Length: 11"), "not 11 bytes"),
        (make_modified_record(b"Length: 12", b"Length: 13"), "not 13 bytes"),
        (make_modified_record(b"Content-Length", b"Size"), "no WARC header"),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "not 12 bytes"),
    ],
    ids=range(7),
)
def test_corrupt_record_error_includes_offset(damaged, complaint):
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(VALID_RECORD)}: .*{complaint}"
    ):
        list(read_records(io.BytesIO(VALID_RECORD + damaged)))


def test_digest_mismatch_raises_in_strict_mode_and_is_flagged_otherwise(
    spark, tmp_path
):
    (tmp_path / "bad.warc.gz").write_bytes(
        VALID_RECORD + make_modified_record(b"twelve", b"TWELVE")
    )
    integrity_df = read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "is_intact"
    )
    assert integrity_df.collect() == [(0, True), (len(VALID_RECORD), False)]
    with pytest.raises(PythonException, match="bad.warc.gz, record at byte .* digest"):
        read_archives(spark, str(tmp_path)).collect()


def test_publish_file_is_atomic_and_idempotent(tmp_path):
    target = f"file:{tmp_path}/one.warc.gz"
    with pytest.raises(InterruptedError), publish_file(target) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("*.warc.gz"))
    for _ in range(2):
        with publish_file(target) as file:
            file.write(VALID_RECORD)
    assert [file.read_bytes() for file in tmp_path.glob("*.warc.gz")] == [VALID_RECORD]


def test_job_lists_every_page(spark, sample_dir):
    pages = sorted(read_sample_rows(sample_dir, "pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in pages}
    assert sorted(jobs.archive_pages(spark, sample_dir).collect()) == [
        (page_id, len(html.encode()), digest(html))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    ]
