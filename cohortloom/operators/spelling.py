"""Fuzzy matching against a small vocabulary by Levenshtein distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.selection import first_per_key
from cohortloom.sources.literal import literal_table


def find_nearest_words(
    df: DataFrame, column: str, vocabulary: Sequence[str], max_edits: int
) -> DataFrame:
    """Return distinct strings within ``max_edits`` of a word, with ``suggestion`` and ``edits``.

    Two cheap filters prune candidates without false negatives before the distance is computed. The
    lengths must differ by at most ``max_edits``, and when the word is split into ``max_edits + 1``
    segments, at least one must appear unchanged in the string. Ties go to the word that is first in
    code point order.
    """
    index = literal_table(
        df.sparkSession,
        (
            (len(word) + length_diff, word, _split_into_segments(word, max_edits + 1))
            for word in vocabulary
            for length_diff in range(-max_edits, max_edits + 1)
        ),
        "_length int, suggestion string, _pieces array<string>",
    )
    text = F.col(column)
    contains_segment = F.greatest(
        F.lit(False),
        *(text.contains(F.col("_pieces")[i]) for i in range(max_edits + 1)),
    )
    matches = (
        df.join(
            F.broadcast(index), (F.length(text) == F.col("_length")) & contains_segment
        )
        .withColumn("edits", F.levenshtein(text, "suggestion"))
        .where(F.col("edits") <= max_edits)
        .drop("_length", "_pieces")
    )
    return first_per_key(matches, [column], [F.col("edits"), F.col("suggestion")])


def _split_into_segments(word: str, count: int) -> list[str]:
    return [
        word[len(word) * i // count : len(word) * (i + 1) // count]
        for i in range(count)
    ]
