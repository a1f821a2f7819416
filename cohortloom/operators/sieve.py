"""Bitmap pre-filtering of a large table by a small set of keys, without shuffling it.

Each key is represented by its bit position (``place``), a 64-bit hash. The low six bits select a
bit within a word, and the remaining bits select the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.sources.locations import materialise

SIEVE_WORDS = 1 << 20


def integer_bit_position(column: str) -> Column:
    """Hash integers to bit positions so each block of 64 shares a word and aggregates to one row."""
    value = F.coalesce(column, F.lit(0))
    return F.xxhash64(F.shiftright(value, 6)).bitwiseXOR(value.bitwiseAND(63))


def bit_mask(bit_pos: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the low six bits of ``bit_pos``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_pos.bitwiseAND(63).cast("int")
    )


class BitmapFilter:
    """A bitmap of key hashes, capped at ``SIEVE_WORDS`` rows so that it can always be broadcast.

    It has no false negatives, but also matches all rows of some other keys. The false positive rate
    is about 1.5% per million keys stored, so matches still need an exact check.
    """

    def __init__(self, words: DataFrame, place: Column):
        self._place = place
        by_word = words.groupBy(F.pmod("word", SIEVE_WORDS).alias("_word"))
        self._words = materialise(by_word.agg(F.bit_or("bits").alias("_bits")))

    @classmethod
    def of(cls, df: DataFrame, place: Column) -> BitmapFilter:
        """Build a filter for all keys in ``df``."""
        return cls(
            df.select(F.shiftright(place, 6), bit_mask(place)).toDF("word", "bits"),
            place,
        )

    @classmethod
    def of_repeated(cls, df: DataFrame, place: Column) -> BitmapFilter:
        """Build a filter for the keys that occur more than once in ``df``.

        Keys that occur an even number of times cancel out in a word's XOR. If the word's row count
        equals its distinct keys plus its cancelled keys, only the cancelled keys are duplicates.
        Otherwise some key occurs more than twice, and all keys in that word are kept.
        """
        seen_bits = F.bit_or("bit")
        cancelled_bits = seen_bits.bitwiseXOR(F.bit_xor("bit"))
        count_matches = F.count("*") == F.bit_count(seen_bits) + F.bit_count(
            cancelled_bits
        )
        words = (
            df.select(
                F.shiftright(place, 6).alias("word"), bit_mask(place).alias("bit")
            )
            .groupBy("word")
            .agg(
                F.when(count_matches, cancelled_bits).otherwise(seen_bits).alias("bits")
            )
        )
        return cls(words.where(F.col("bits") != 0), place)

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column ``name`` that is true for the rows that match the filter."""
        word_index = F.pmod(F.shiftright(self._place, 6), SIEVE_WORDS)
        return (
            df.join(F.broadcast(self._words), F.col("_word") == word_index, "left")
            .withColumn(name, F.col("_bits").bitwiseAND(bit_mask(self._place)) != 0)
            .drop("_word", "_bits")
        )
