"""Joins and unions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property, partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.quoting import quoted
from cohortloom.operators.ordering import storage_position
from cohortloom.sources.locations import materialise

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SLICE = 200_000
MAX_HOT_KEYS = 1_000
FILTER_WORDS = 1 << 21

_BYTES_PER_FIELD = 16
_FILTER_KEYS_PER_WORD = 2


class DuplicateKeyError(ValueError):
    """Raised when a table that should have one row per key contains a duplicate key."""


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name. All tables must have the same columns."""
    return reduce(DataFrame.unionByName, tables)


def join_all(
    base: DataFrame, others: Iterable[DataFrame], key: str, how: str = "left"
) -> DataFrame:
    """Join one-row-per-key tables to ``base``. By default, unmatched keys get nulls.

    All joins use the same key, so each table is shuffled at most once, and not at all if it was
    just aggregated by that key. A merge hint prevents broadcasts: flags compress so well that Spark
    would broadcast them based on file size, though they are a hundred times larger in memory. Each
    table is packed into a struct, which a join copies as a whole instead of column by column.
    """
    joined, struct_names = base, []
    for i, df in enumerate(others):
        payload = F.struct(*(quoted(column) for column in df.columns if column != key))
        joined = joined.join(
            df.select(key, payload.alias(f"_part{i}")).hint("merge"), key, how
        )
        struct_names.append(f"_part{i}")
    return joined.selectExpr("*", *(f"{name}.*" for name in struct_names)).drop(
        *struct_names
    )


def join_unique(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Left-join the other tables to the first, validating that the key is unique in each.

    Intended for tables that are not yet partitioned by the key, such as those read from storage.
    A single shuffle and sort both counts and combines each key's rows. Validation is lazy, so run
    the action on the result inside ``repeated_keys_named``.
    """
    parts = {f"_part{i}": df for i, df in enumerate(tables.values())}
    packed_dfs = (
        df.select(
            key, F.struct(*(quoted(c) for c in df.columns if c != key)).alias(part)
        )
        for part, df in parts.items()
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), packed_dfs
    )
    aggregated = (
        unioned.repartition(key)
        .groupBy(key)
        .agg(
            *(F.first(part, ignorenulls=True).alias(part) for part in parts),
            F.array(*map(F.count, parts)).alias("_counts"),
        )
    )
    max_count = F.array_max("_counts")
    table_name = F.element_at(
        F.lit(list(tables)), F.array_position("_counts", max_count).cast("int")
    )
    message = F.format_string(
        f"<repeat>%s holds {key} '%s' %d times</repeat>", table_name, key, max_count
    )
    row_filter = F.when(max_count > 1, F.raise_error(message)).otherwise(
        F.col("_part0").isNotNull()
    )
    return aggregated.where(row_filter).select(key, *(f"{part}.*" for part in parts))


def join_copartitioned(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Join tables bucketed identically by the key, like ``join_unique`` but without a shuffle.

    Uniqueness is validated eagerly, by reading only the keys and counting them within each bucket.
    """
    duplicates = union_all(
        df.groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .withColumn("title", F.lit(table_name))
        for table_name, df in tables.items()
    )
    if duplicate := duplicates.orderBy("title", key).first():
        value, count, table_name = duplicate
        raise DuplicateKeyError(f"{table_name} holds {key} '{value}' {count} times")
    base, *others = tables.values()
    return join_all(base, others, key)


@contextmanager
def repeated_keys_named() -> Iterator[None]:
    """Re-raise a job failure from the ``join_unique`` key check as a ``DuplicateKeyError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as exc:
        if match := re.search("<repeat>(.*?)</repeat>", str(exc), re.DOTALL):
            raise DuplicateKeyError(match[1]) from exc
        raise


class Lookup:
    """A lookup table with one row per key, for joining to data that may be skewed.

    Its size is estimated on first use, unless ``n_bytes`` is given. A small lookup is broadcast to
    avoid shuffling the other side; a large one uses a salted shuffle join. Either side may be read
    twice.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], n_bytes: int | None = None):
        self.rows = df
        self.keys = list(keys)
        self._n_bytes = n_bytes

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the lookup table is small enough to broadcast."""
        if self._n_bytes is not None:
            return self._n_bytes <= BROADCAST_BYTES
        variable_field_sizes = [
            F.coalesce(F.octet_length(F.col(column).cast("string")), F.lit(0))
            for column, dtype in self.rows.dtypes
            if dtype.startswith(("string", "array", "map", "struct"))
        ]
        row_bytes = sum(
            variable_field_sizes, F.lit(_BYTES_PER_FIELD * len(self.rows.columns))
        )
        return (self.rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES

    def join_to(self, df: DataFrame, how: str, *, spread_by: str | Column) -> DataFrame:
        """Perform an inner, left, semi or anti join with ``df`` on the left.

        ``spread_by`` is hashed to derive the salt. It must vary among the rows of a key and be
        deterministic across task retries.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.rows), self.keys, how)
        counts = df.groupBy(*self.keys).count()
        return salted_join(
            df, self.rows, self.keys, how, counts=counts, spread_by=spread_by
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    counts: DataFrame,
    spread_by: str | Column,
) -> DataFrame:
    """Join a one-row-per-key lookup table, salting the hottest keys to reduce skew.

    ``counts`` holds the keys and each key's row ``count`` in ``df``. Only the hot keys' lookup rows
    are replicated. Every other key gets a single salt value; none of them has over a thousandth of
    the rows.
    """
    keys = list(keys)
    hot_keys = (
        counts.where(F.col("count") > ROWS_PER_SLICE)
        .select(*keys, F.ceil(F.col("count") / ROWS_PER_SLICE).alias("_slices"))
        .orderBy(F.desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("_slices", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(hot_keys), keys, "left")
        return joined.withColumn("_slice", salt).drop("_slices")

    salted = with_salt(df, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated_lookup, [*keys, "_slice"], how).drop("_slice")


class KeyFilter:
    """Splits tables into rows that match a set of distinct keys and rows that do not.

    Up to a few million keys are stored as a bitmap of their hashes. It has at most ``FILTER_WORDS``
    rows, so it can always be broadcast. This avoids a shuffle at the cost of false positives: up to
    3% of the other keys also match, with all their rows. Larger key sets would saturate the bitmap,
    so they use an exact join.
    """

    def __init__(self, keys: DataFrame, key: str):
        self._key = key
        self._keys = materialise(keys.select(key))
        self._n_keys = self._keys.count()
        bit_pos = F.pmod(F.xxhash64(key), FILTER_WORDS * 64)
        self._word = F.shiftright(bit_pos, 6)
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_pos % 64).cast("int")
        )
        self._words = None
        if self._n_keys <= FILTER_WORDS * _FILTER_KEYS_PER_WORD:
            by_word = self._keys.groupBy(self._word.alias("_word"))
            self._words = materialise(by_word.agg(F.bit_or(self._bit).alias("_bits")))

    def is_empty(self) -> bool:
        """Return whether the key set is empty."""
        return not self._n_keys

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the key set, possibly with false positives."""
        return self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``inside``."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._words is None:
            return self._exact_join(df, how)
        is_set = (F.col("_word") == self._word) & (
            F.col("_bits").bitwiseAND(self._bit) != 0
        )
        return df.join(F.broadcast(self._words), is_set, how)

    def _exact_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join on the exact key, wrapped in a struct to make the join null-safe.

        The salt comes from the storage position, since duplicate rows differ in nothing else.
        """
        key = F.struct(self._key).alias("_key")
        keyed = df.select("*", key, F.xxhash64(storage_position(df)).alias("_position"))
        joined = Lookup(self._keys.select(key), ["_key"]).join_to(
            keyed, how, spread_by="_position"
        )
        return joined.drop("_key", "_position")
