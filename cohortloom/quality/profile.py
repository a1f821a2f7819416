"""Profile every column of a delivery to verify that the loaded data matches the source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.operators.joins import union_all
from cohortloom.operators.sieve import bit_mask
from cohortloom.session import run_concurrently
from cohortloom.sources.delivery import Delivery
from cohortloom.sources.literal import literal_table
from cohortloom.sources.schemas import DOMAINS

_METRICS = ("n_rows", "n_null", "n_blank", "n_distinct", "n_chars")
_MICROS_PER_SECOND = 1_000_000


def _encode_cell(column_index: int, column: str, data_type: str) -> Column:
    """Encode a value in one of three typed struct fields to avoid formatting it as a string.

    Timestamps use two fields: whole seconds and the remaining microseconds.
    """
    value = F.col(column)
    field_types = {"text": "string", "whole": "bigint", "fraction": "double"}
    values_by_type = {data_type: value}
    if data_type == "date":
        values_by_type = {"bigint": F.unix_date(value)}
    elif data_type == "timestamp_ntz":
        micros = F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01").cast(data_type), value
        )
        values_by_type = {
            "bigint": F.call_function("div", micros, F.lit(_MICROS_PER_SECOND)),
            "double": micros % _MICROS_PER_SECOND,
        }
    return F.struct(
        F.lit(column_index).alias("column_no"),
        *(
            values_by_type.get(field_type, F.lit(None)).cast(field_type).alias(field)
            for field, field_type in field_types.items()
        ),
    )


def profile_columns(delivery: Delivery) -> DataFrame:
    """Count rows, nulls, blanks, distinct values and characters per domain table and column.

    Each table is scanned once, and equal values are partially aggregated before the shuffle. Record
    IDs and timestamps rarely repeat, so each range of 64 integers or seconds is packed into one
    bitmap row, with a bit set for each value present.
    """
    columns = [
        (table, column) for table, schema in DOMAINS.items() for column in schema
    ]

    def unpivot_table(table: str) -> DataFrame:
        schema = DOMAINS[table].items()
        cells = (
            _encode_cell(columns.index((table, column)), column, data_type)
            for column, data_type in schema
        )
        return delivery[table].select(F.inline(F.array(*cells)))

    n = F.col("count")
    is_null = (
        F.col("text").isNull() & F.col("whole").isNull() & F.col("fraction").isNull()
    )
    metrics = (
        union_all(
            run_concurrently(
                delivery.spark, (partial(unpivot_table, table) for table in DOMAINS)
            )
        )
        .withColumns(
            {"bit": bit_mask(F.col("whole")), "whole": F.shiftright("whole", 6)}
        )
        .groupBy("column_no", "text", "whole", "fraction")
        .agg(
            F.count("*").alias("count"), F.bit_count(F.bit_or("bit")).alias("n_values")
        )
        .groupBy("column_no")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(is_null, n)).alias("n_null"),
            F.sum(F.when(F.col("text") == "", n)).alias("n_blank"),
            F.sum(F.when(~is_null, F.coalesce("n_values", F.lit(1)))).alias(
                "n_distinct"
            ),
            F.sum(F.char_length("text") * n).alias("n_chars"),
        )
    )
    column_names = literal_table(
        delivery.spark,
        ((column_index, *name) for column_index, name in enumerate(columns)),
        "column_no int, table_name string, column_name string",
    )
    return (
        column_names.join(metrics, "column_no", "left")
        .drop("column_no")
        .fillna(0, _METRICS)
    )


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine domain extracts with their declared schemas and profile every column."""
    return profile_columns(Delivery(spark, data_dir))
