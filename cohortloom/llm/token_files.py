"""Store a corpus as a single sequence of token ids in compact binary files.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte each,
and the ranks are encoded with Stream VByte. All values are little-endian. A folder contains:

- ``ranks.u32``: the token id for each rank.
- ``<number>.tokens``: a shard of the sequence, ordered by number. Each file is a series of blocks.
  A block has a header (``TOK1``, then as uint32 the document count, token count, data byte count
  and CRC-32 of the body), then a ``doc_id`` (int64), null flag (byte) and token count (uint32) per
  document, then all control bytes, then all data bytes.
- ``index``: a Parquet table of each ``file``, its ``n_tokens`` and its ``start`` in the sequence.
  It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any, BinaryIO, Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.llm import stream_vbyte
from cohortloom.llm.batches import iter_chunk_slices, map_batches, with_kernel_column
from cohortloom.llm.corpus import document_key
from cohortloom.llm.tokenising import encoder_for
from cohortloom.operators.ordering import (
    with_sort_index,
    with_storage_index,
    with_exclusive_prefix_sum,
)
from cohortloom.sources.files import open_file, publish_file
from cohortloom.sources.locations import Location, materialise, released_scratch

_RANKS, _INDEX = "ranks.u32", "index"
_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    *,
    end_id: int = 0,
    order: Column | Literal["stored"] | None = None,
) -> None:
    """Tokenise each row's full text, append ``end_id``, and write the ids to a new or empty folder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. No other
    special tokens are added. Rows are sorted by ascending ``order``, which defaults to ``doc_id``
    with nulls last. For a table read directly from Parquet, "stored" preserves its order without
    shuffling the text. Null and empty texts produce only the end id, duplicate rows are all
    written, and an empty table produces an empty index.
    """
    target = Location(docs.sparkSession, folder)
    target.claim_folder()
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = encoder_for(definition, end_id)
    with released_scratch():
        indexed = _with_sort_index(docs, order).select(
            "place", F.col("doc_id").cast("bigint"), "text"
        )
        encoded = with_kernel_column(
            indexed,
            "ids",
            lambda texts: encoder_for(definition, end_id).encode(texts),
            "binary",
        )
        tokenised_docs = materialise(encoded.drop("text"))
        ids_by_rank = _rank_ids_by_frequency(
            tokenised_docs, encoder.id_type, encoder.n_ids
        )
        (target / _RANKS).write_bytes(ids_by_rank.tobytes())
        write_partition = partial(
            _write_files,
            folder=target.qualified,
            id_type=encoder.id_type,
            ranks=np.argsort(ids_by_rank).astype(np.uint32),
        )
        files = materialise(
            map_batches(tokenised_docs, write_partition, "file string, n_tokens bigint")
        )
        index = with_exclusive_prefix_sum(files, "start", F.col("n_tokens"), ["file"])
        index.write.parquet((target / _INDEX).path)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files into one row per document, verifying every block.

    The columns are ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens``
    and ``ids``: little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    source = Location(spark, folder)
    index = spark.read.parquet((source / _INDEX).path)
    return map_batches(
        index.repartition(max(1, index.count())),
        partial(_read_files, folder=source.qualified),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _with_sort_index(
    docs: DataFrame, order: Column | Literal["stored"] | None
) -> DataFrame:
    """Add an ascending sort index, ``place``. Each run of consecutive indices becomes a file."""
    if isinstance(order, str):
        if order != "stored":
            raise ValueError(f'order must be a column or "stored", not {order!r}')
        return with_storage_index(docs, "place")
    keyed = docs.select(
        (document_key() if order is None else order).alias("key"), "doc_id", "text"
    )
    return with_sort_index(keyed, "place", F.col("key"))


def _rank_ids_by_frequency(
    tokenised_docs: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return all vocabulary ids sorted by descending frequency, breaking ties by id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, Any]]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["ids"]):
                ids = np.frombuffer(b"".join(batch["ids"][chunk].to_pylist()), id_type)
                counts += np.bincount(ids, minlength=vocab_size)
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        tokenised_docs.select("ids"), count_ids, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, id_type: np.dtype, ranks: np.ndarray
) -> Iterator[Mapping[str, Any]]:
    for run_start, chunks in groupby(_iter_consecutive_chunks(batches), itemgetter(0)):
        name, n_tokens = f"{run_start:016x}.tokens", 0
        with publish_file(f"{folder}/{name}") as file:
            for _, chunk in chunks:
                id_buffers = chunk["ids"].to_pylist()
                ids = np.frombuffer(b"".join(id_buffers), id_type)
                lengths = [len(buffer) // id_type.itemsize for buffer in id_buffers]
                file.write(_encode_block(chunk["doc_id"], lengths, ranks.take(ids)))
                n_tokens += len(ids)
        yield {"file": [name], "n_tokens": [n_tokens]}


def _iter_consecutive_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield chunks of rows, each with the first sort index of its run of consecutive indices."""
    run_start = expected_index = None
    for batch in batches:
        sort_indices = batch["place"].to_numpy()
        boundaries = np.flatnonzero(np.diff(sort_indices, prepend=-2) != 1).tolist()
        for start, stop in pairwise([*boundaries, len(sort_indices)]):
            if sort_indices[start] != expected_index:
                run_start = int(sort_indices[start])
            expected_index = sort_indices[stop - 1] + 1
            run = batch[start:stop]
            for chunk in iter_chunk_slices(run["ids"]):
                yield run_start, run[chunk]


def _encode_block(doc_ids: pa.Array, lengths: list[int], ranks: np.ndarray) -> bytes:
    documents = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = lengths
    control, data = stream_vbyte.encode(ranks)
    body = documents.tobytes() + control + data
    return (
        _HEADER.pack(_MAGIC, len(documents), len(ranks), len(data), zlib.crc32(body))
        + body
    )


def _decode_blocks(
    file: BinaryIO, name: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Validate each block and yield its document metadata and token ranks."""
    while header := file.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise CorruptTokenFileError(f"{name} has a block without a header")
        _, n_documents, n_tokens, n_data_bytes, checksum = _HEADER.unpack(header)
        control_start = n_documents * _DOCUMENT_DTYPE.itemsize
        data_start = control_start + stream_vbyte.count_control_bytes(n_tokens)
        body = file.read(data_start + n_data_bytes)
        if zlib.crc32(body) != checksum:
            raise CorruptTokenFileError(
                f"{name} has a block that does not match its checksum"
            )
        ranks = stream_vbyte.decode(
            body[control_start:data_start], body[data_start:], n_tokens
        )
        yield np.frombuffer(body, _DOCUMENT_DTYPE, n_documents), ranks


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[Mapping[str, Any]]:
    with open_file(f"{folder}/{_RANKS}") as file:
        ids_by_rank = np.frombuffer(file.read(), "<u4")
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path = f"{folder}/{entry['file']}"
        position = entry["start"]
        with open_file(path) as file:
            for documents, ranks in _decode_blocks(file, path):
                lengths = documents["n_tokens"].astype(np.int64)
                starts = lengths.cumsum() - lengths
                yield {
                    "doc_id": pa.array(documents["doc_id"], mask=documents["is_null"]),
                    "start": position + starts,
                    "n_tokens": lengths,
                    "ids": [
                        ids.tobytes()
                        for ids in np.split(ids_by_rank.take(ranks), starts[1:])
                    ],
                }
                position += len(ranks)
        if position - entry["start"] != entry["n_tokens"]:
            raise CorruptTokenFileError(
                f"{path} should have {entry['n_tokens']} tokens"
            )
