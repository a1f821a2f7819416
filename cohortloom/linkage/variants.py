"""Find pairs of ids at most one typo apart, using an equi-join on blocking keys.

Each id gets one key for the full string and one for each single-character deletion. Keys include
the deleted position, so all ids that share a key are variants of one another, and block size is
bounded by the size of the alphabet. No other pairs are generated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel position for the key of the full id, with no character deleted.
_FULL_ID_POSITION = 0


def normalise_id(usubjid: Column) -> Column:
    """Trim and uppercase an id."""
    return F.upper(F.trim(usubjid))


def find_variant_pairs(
    typed_ids: DataFrame, known_ids: DataFrame, swaps: bool = False
) -> DataFrame:
    """Return the ``typed`` and ``known`` id pairs at most one edit apart, with their ``edits``.

    Each input must be a single column of distinct ids. An edit inserts, deletes or substitutes one
    code point. With ``swaps``, adjacent transpositions also match and count as two edits.
    """
    id_col = F.col("id")

    def hash_key(position: Column | int, text: Column) -> Column:
        return F.xxhash64(F.lit(position), text)

    def map_positions(
        last_position: Column, key_func: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(last_position, F.lit(1))), key_func
        )

    def delete_at(position: Column) -> Column:
        return F.overlay(id_col, F.lit(""), position, 1)

    def transpose_at(position: Column) -> Column:
        return F.overlay(id_col, F.reverse(F.substring(id_col, position, 2)), position)

    def explode_keys(ids: DataFrame, name: str, keys: list[Column]) -> DataFrame:
        return (
            ids.toDF("id")
            .select(id_col, F.explode_outer(F.concat(*keys)))
            .toDF(name, "key")
        )

    length = F.length(id_col)
    shared_keys = [
        F.array(hash_key(_FULL_ID_POSITION, id_col)),
        map_positions(length, lambda pos: hash_key(pos, delete_at(pos))),
    ]
    probe_keys = [
        map_positions(length, lambda pos: hash_key(_FULL_ID_POSITION, delete_at(pos))),
        map_positions(length + 1, lambda pos: hash_key(pos, id_col)),
        *(
            [
                map_positions(
                    length - 1,
                    lambda pos: hash_key(_FULL_ID_POSITION, transpose_at(pos)),
                )
            ]
            if swaps
            else []
        ),
    ]
    return (
        explode_keys(typed_ids, "typed", shared_keys + probe_keys)
        .join(explode_keys(known_ids, "known", shared_keys).hint("merge"), "key")
        .select("typed", "known")
        .distinct()
        .withColumn("edits", F.levenshtein("typed", "known"))
        .where(F.col("edits") <= (2 if swaps else 1))
    )
