"""Build small DataFrames and arrays from Python values, such as rules and model weights."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a local relation, so Spark knows its size and starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array from one JSON string, avoiding the per-element calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
