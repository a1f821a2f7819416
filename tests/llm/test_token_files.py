"""Round-trip tests for token files against the tokenizer. Some files are deliberately corrupted."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortloom.llm import jobs, piece_cache, stream_vbyte, tokenising
from cohortloom.llm.token_files import read_tokens, write_tokens
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sort_distinct_documents,
    prose,
    read_sample_rows,
)


def tokenizer_file(name=jobs.TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_ids(texts, name=jobs.TOKENIZER, end_id=0):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_stream_vbyte_encodes_expected_bytes():
    control, data = stream_vbyte.encode(np.array([255, 256, 65_536, 2**24, 7]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes.fromhex("ff 0001 000001 00000001 07")


@pytest.mark.parametrize("n_values", [0, 1, 3, 4, 5, 10_001])
def test_stream_vbyte_round_trip(n_values):
    rng = np.random.default_rng(n_values)
    values = rng.integers(2**32, size=n_values) >> rng.integers(33, size=n_values)
    assert np.array_equal(
        stream_vbyte.decode(*stream_vbyte.encode(values), n_values), values
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "word_bpe_49k.json"])
def test_piece_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(piece_cache, "SLOTS", 300)
    rng = random.Random(0)
    parts = [*"ab Z7.,'\n\n  \t\r\x00\x1f\x7f\x85\xa0\xad×÷éÿßµ   　山😷", "'s", "'ll"]
    parts += ["<|endoftext|>", " the", "é"]
    encoder = tokenising.TextEncoder(
        tokenizer_file(name).read_text(encoding="utf-8"), end_id=0
    )
    for _ in range(5):
        texts = [None, *("".join(rng.choices(parts, k=i % 25)) for i in range(800))]
        encoded = encoder.encode(pa.array(texts).cast(pa.binary()))
        actual = [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded]
        assert actual == reference_token_ids(texts, name)


def test_round_trip_in_doc_id_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i * 7, prose(rng, rng.randrange(50))) for i in range(200)]
    rows += [(3, prose(rng, 200_000)), *EDGE_CASE_DOCUMENTS]
    write_tokens(
        make_documents_df(spark, rows), str(tmp_path), tokenizer_file(), end_id=70_000
    )

    sorted_rows = [
        row for row in sort_distinct_documents(rows) for _ in range(rows.count(row))
    ]
    sequences = reference_token_ids([text for _, text in sorted_rows], end_id=70_000)
    starts = accumulate(map(len, sequences), initial=0)
    assert sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    ) == [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), start, token_ids in zip(sorted_rows, starts, sequences)
    ]

    counts = Counter(token for token_ids in sequences for token in token_ids)
    tokens_by_rank = np.fromfile(tmp_path / "ranks.u32", "<u4")[: len(counts)].tolist()
    assert tokens_by_rank == sorted(counts, key=lambda token: (-counts[token], token))
    encoded_bytes = 1.25 * counts.total() + sum(
        counts[token] for token in tokens_by_rank[256:]
    )
    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.tokens"))
    assert (
        encoded_bytes + 13 * len(rows) < stored_bytes < encoded_bytes + 14 * len(rows)
    )


def test_custom_sort_order_and_corruption_detection(spark, tmp_path):
    docs_df = make_documents_df(spark, [(i, "some words") for i in range(9)])
    write_tokens(docs_df, str(tmp_path), tokenizer_file(), order=-F.col("doc_id"))
    actual = read_tokens(spark, str(tmp_path)).select("start", "doc_id").collect()
    assert sorted(actual) == [(3 * i, 8 - i) for i in range(9)]

    file = min(tmp_path.glob("*.tokens"))
    for content, expected_error in (
        (file.read_bytes()[:-1], "checksum"),
        (b"", "should have"),
    ):
        file.write_bytes(content)
        with pytest.raises(PythonException, match=expected_error):
            read_tokens(spark, str(tmp_path)).collect()


def test_stored_order_with_column_name_collisions(spark, tmp_path):
    docs_df = make_documents_df(spark, [(i, "some words") for i in [*range(30), 7]])
    docs_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("place", "file", "offset", "ids")}
    )
    doc_id_desc = F.desc("doc_id")
    docs_dir = str(tmp_path / "docs")
    docs_df.repartitionByRange(4, doc_id_desc).sortWithinPartitions(
        doc_id_desc
    ).write.parquet(docs_dir)
    tokens_dir = str(tmp_path / "tokens")
    write_tokens(
        spark.read.parquet(docs_dir), tokens_dir, tokenizer_file(), order="stored"
    )
    actual = sorted(read_tokens(spark, tokens_dir).select("start", "doc_id").collect())
    assert actual == [
        (3 * i, doc_id) for i, doc_id in enumerate(sorted([*range(30), 7])[::-1])
    ]


def test_empty_input(spark, tmp_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_file())
    assert read_tokens(spark, str(tmp_path)).collect() == []


@pytest.mark.usefixtures("nothing_is_small")
def test_job_lists_every_document(spark, sample_dir, tmp_path):
    doc_ids, texts = zip(
        *sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    sequences = reference_token_ids(texts)
    assert sorted(jobs.encode_tokens(spark, sample_dir, str(tmp_path)).collect()) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, start, token_ids in zip(
            doc_ids, accumulate(map(len, sequences), initial=0), sequences
        )
    ]
    assert len(list(tmp_path.glob("*.tokens"))) > 1
