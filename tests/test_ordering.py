"""Tests for indexing rows in storage order."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortloom.operators import ordering
from cohortloom.operators.ordering import with_storage_index
from cohortloom.session import configured

N_ROWS = 3_000


@pytest.fixture
def stored(spark, tmp_path):
    """Yield ascending offsets read from multiple Parquet files and row groups, with one file empty."""
    folder = tmp_path / "a b%"
    folder.mkdir()
    parts = {
        "00000": (0, 5),
        "00001": (5, 5),
        "99999": (5, 2_000),
        "100000": (2_000, N_ROWS),
    }
    for name, bounds in parts.items():
        table = pa.table({"offset": pa.array(range(*bounds), pa.int64())})
        pq.write_table(table, folder / f"part-{name}.parquet", row_group_size=300)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        yield spark.read.parquet(str(folder))


def get_ordered_offsets(indexed_df):
    assert indexed_df.columns == ["offset", "place"]
    rows = sorted(indexed_df.collect(), key=lambda row: row.place)
    assert len({row.place for row in rows}) == len(rows)
    return [row.offset for row in rows]


@pytest.mark.usefixtures("nothing_is_small")
def test_full_file_scan_is_indexed_without_sorting(stored):
    # The sort fallback would restart the numbering in each range partition.
    assert sorted(with_storage_index(stored, "place").collect()) == [
        (n, n) for n in range(N_ROWS)
    ]


def test_falls_back_to_sort_for_filtered_and_computed_rows(spark, stored):
    filtered_df = with_storage_index(stored.where("offset % 3 = 1"), "place")
    assert get_ordered_offsets(filtered_df) == list(range(1, N_ROWS, 3))
    computed_df = with_storage_index(
        spark.range(50, numPartitions=4).toDF("offset"), "place"
    )
    assert get_ordered_offsets(computed_df) == list(range(50))


def test_falls_back_to_sort_above_broadcast_file_limit(stored, monkeypatch):
    monkeypatch.setattr(ordering, "BROADCAST_FILES", 2)
    assert get_ordered_offsets(with_storage_index(stored, "place")) == list(
        range(N_ROWS)
    )
