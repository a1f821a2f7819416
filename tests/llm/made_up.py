"""Helpers for building small test corpora. All words and documents are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortloom.sources.literal import literal_table
from cohortloom.specifications import Specifications

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "doc",
    "others",
    "key",
    "count",
    "holder",
    "words",
    "no",
    "row",
    "block",
    "a.b `c`",
)

# Null and duplicate IDs, duplicate rows, and null, blank or very short texts.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9004, "one"),
    (9004, "another"),
    (None, "a text without an id"),
    (None, None),
    (-5, "İKK no break em\x85next\x1cfile \x00 山地 😷"),
]


def prose(chance: random.Random, n_words: int) -> str:
    """Generate random nonsense words, varied enough that separate calls do not share a phrase."""
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vé wü".split()
    words = (chance.choices(syllables, k=chance.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_signed_int64(value: int) -> int:
    """Reinterpret an unsigned 64-bit integer as signed."""
    return value - (value >> 63 << 64)


def sort_distinct_documents(rows: Iterable[Document]) -> list[Document]:
    """Return the distinct documents sorted by ID (nulls last), then by text hash."""

    def sort_key(row: Document) -> tuple:
        text_hash = (
            42
            if row[1] is None
            else to_signed_int64(xxh64_intdigest(row[1].encode(), 42))
        )
        return row[0] is None, row[0] or 0, text_hash

    return sorted(set(rows), key=sort_key)


def make_documents_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame in random row order, with ``CLASHING_COLUMNS`` added."""
    df = literal_table(
        spark, random.Random(0).sample(rows, len(rows)), ddl
    ).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count rows by the given columns, asserting that any ``CLASHING_COLUMNS`` are unchanged."""
    rows = df.collect()
    assert all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS if name in row
    )
    return Counter(
        tuple(_to_hashable(row[column]) for column in columns) for row in rows
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample corpus table as a list of row tuples."""
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_specification(name: str, data_dir: str):
    """Run a job's SQL specification against the sample corpus in DuckDB."""
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(Specifications().text(name))


def _to_hashable(value):
    return tuple(value) if isinstance(value, list) else value
