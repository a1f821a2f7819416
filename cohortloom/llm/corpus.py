"""Projection of an input documents DataFrame onto the fixed schema that operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.quoting import quoted

DOC_KEY_TYPE = "struct<id: bigint, variant: bigint>"

_MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Return a non-null key that identifies a row's document and sorts earlier documents first."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(F.col("text").cast("string")).alias("variant"),
    )


def extract_doc_id(key: Column) -> Column:
    """Return the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_MAX_ID))


class Corpus:
    """Packs the input columns into a struct to avoid name collisions with operator columns.

    ``rows`` contains the key ``doc``, the ``text``, any ``extra_columns`` computed from the input
    columns, and the passthrough struct ``others``, which only ``restore`` unpacks.
    """

    def __init__(self, docs: DataFrame, **extra_columns: Column):
        self._names = docs.columns
        passthrough_columns = (
            F.col(quoted(name)).alias(f"c{i}")
            for i, name in enumerate(self._names)
            if name.lower() != "text"
        )
        self.rows = docs.select(
            document_key().alias("doc"),
            F.col("text").cast("string").alias("text"),
            *(value.alias(name) for name, value in extra_columns.items()),
            F.struct(*passthrough_columns).alias("others"),
        )

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Restore the input columns; ``results`` replace same-named columns or are appended."""
        pending = {"text": F.col("text"), **results}
        columns = [
            pending.pop(name.lower(), F.col(f"others.c{i}")).alias(name)
            for i, name in enumerate(self._names)
        ]
        return df.select(
            *columns, *(value.alias(name) for name, value in pending.items())
        )
