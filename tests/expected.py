"""Compute expected results from the SQL specifications and compare DataFrames against them."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cohortloom.sources.schemas import DOMAINS, SCHEMAS
from cohortloom.specifications import Specifications

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class DuckDbOracle:
    """Runs SQL specifications in DuckDB against one delivery, materialising each at most once."""

    def __init__(
        self,
        data_dir: str,
        specifications: Specifications | None = None,
        entered_before: datetime | None = None,
    ):
        self._specifications = specifications or Specifications()
        self._database = duckdb.connect()
        self._made: set[str] = set()
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            view_sql = f"SELECT * FROM '{files}'"
            if entered_before and table in DOMAINS:
                view_sql += f" WHERE entered_at < '{entered_before}'"
            self._database.execute(f"CREATE VIEW {table} AS {view_sql}")

    def table(self, name: str):
        """Return the result of the named specification."""
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *dependencies: str):
        """Run a query against the input tables and the specifications named in ``dependencies``."""
        for name in dependencies:
            for spec_name in (*self._specifications.prerequisites(name), name):
                if spec_name not in self._made:
                    spec_sql = self._specifications.text(spec_name)
                    self._database.execute(f"CREATE TABLE {spec_name} AS\n{spec_sql}")
                    self._made.add(spec_name)
        return self._database.sql(sql)

    def check(self, name: str, actual: DataFrame) -> None:
        """Assert that a DataFrame has the specification's columns, types and rows."""
        assert_matches(actual, self.table(name))


def assert_matches(actual: DataFrame, relation) -> None:
    """Assert that a DataFrame equals a DuckDB relation, ignoring row and column order."""
    types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    )
    expected_schema = dict(zip(relation.columns, types))
    assert (
        dict(actual.dtypes) == expected_schema
    ), f"{actual.dtypes} != {expected_schema}"
    assert_same_rows(actual.select(*relation.columns).collect(), relation.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: Sequence) -> tuple:
    exact_key = ["number" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
