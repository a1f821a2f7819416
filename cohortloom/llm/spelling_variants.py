"""Group rare spelling variants in a corpus under the common words they are misspellings of.

Two words are *similar* if their edit distance is 1: one code point inserted, deleted or replaced.
Each word's letters are encoded as a binary vector, with a dimension for "has a first e", "has a
second e" and so on, so the vectors of similar words differ in at most two dimensions. ``partenum``
finds these vector pairs. Their difference gives the letter to remove and the letter to insert, and
that candidate edit is then verified against the actual words.

Anagrams share a vector, so they are searched as a single item.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.alphabets import from_code_point
from cohortloom.llm.partenum import find_close_pairs
from cohortloom.operators.joins import Lookup, salted_join
from cohortloom.sources.locations import materialise, materialise_with_cleanup

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5

# A dimension packs a letter's code point into these low bits and its occurrence number above them.
_CODE_BITS = 21


def extract_words(
    docs: DataFrame, min_length: int = 1, letter: str = LETTER_PATTERN
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of letters, lowercasing A to Z.

    Null texts produce no rows. Duplicate input rows are not deduplicated.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letter}{{{min_length},}}"), 0)
    raw_word = F.col("run")
    lowercased = F.when(
        F.octet_length(raw_word) == F.length(raw_word), F.lower(raw_word)
    ).otherwise(F.translate(raw_word, ascii_uppercase, ascii_lowercase))
    # With a plain explode, Spark would run the regex twice per text just to filter out empty arrays.
    exploded = docs.select("doc_id", F.explode_outer(matches).alias("run"))
    return exploded.where(raw_word.isNotNull()).select(
        "doc_id", lowercased.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
) -> DataFrame:
    """Return one row per distinct non-null ``word`` that meets ``min_length`` and ``min_count``.

    ``n`` is the word's frequency and ``n_near`` its number of similar words. Its preferred ``form``
    is the most frequent similar word, with ties broken by code point order, provided that word is
    at least ``min_ratio`` times as frequent; ``form_n`` is the form's frequency. Both are null if
    no word qualifies. ``root`` is the end of the word's chain of forms, possibly the word itself.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    long_words = occurrences.select("word").where(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    words = materialise(word_counts.where(F.col("n") >= min_count))
    word_forms = materialise_with_cleanup(
        words.sparkSession, partial(_with_preferred_forms, words, min_ratio)
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_similar_word_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of similar words once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` has one row per distinct ``word`` with its count ``n``. For each vector pair, a word
    of the first vector is either compared with the words of the second, or edited at each position
    of the removed letter and looked up, whichever gives fewer candidates. This avoids quadratic
    cost for both large anagram groups and very long words.
    """
    word_vectors = words.withColumn("ones", _letter_vector(F.col("word")))
    vector_hash = F.unhex(F.substring(F.sha2(F.col("ones").cast("string"), 256), 1, 32))
    word_vectors = materialise(word_vectors.withColumn("letters", vector_hash))
    anagrams = materialise(word_vectors.groupBy("letters", "ones").count())
    word_vectors = word_vectors.drop("ones")

    edits = materialise(_find_candidate_edits(anagrams))
    candidates = salted_join(
        word_vectors, edits, ["letters"], "inner", counts=anagrams, spread_by="word"
    )
    candidates = candidates.select("word", "n", F.inline("edits"))
    other_words = word_vectors.toDF("other", "other_n", "target")
    comparison_matches = candidates.join(other_words, "target").where(
        _is_one_edit_apart(F.col("word"), F.col("other"))
    )
    lookup_matches = _apply_edits(candidates.where(F.col("target").isNull())).join(
        other_words, "other"
    )
    columns = ("word", "n", "other", "other_n")
    return comparison_matches.select(*columns).union(lookup_matches.select(*columns))


def _letter_vector(word: Column) -> Column:
    def encode_letter(letter: Column) -> Column:
        letter_count = F.length(word) - F.length(F.replace(word, letter))
        occurrence_numbers = F.sequence(F.lit(1).cast("bigint"), letter_count)
        return F.transform(
            occurrence_numbers, lambda i: F.shiftleft(i, _CODE_BITS) + F.ascii(letter)
        )

    return F.sort_array(
        F.flatten(F.transform(F.array_distinct(F.split(word, "")), encode_letter))
    )


def _find_candidate_edits(anagrams: DataFrame) -> DataFrame:
    """Return, for each vector key ``letters``, the ``edits`` that lead to close vectors.

    An edit holds the removed letter (``goes``) and its replacement (``comes``, empty for a
    deletion). ``target`` is set only if that vector has no more words than the edit has positions.
    """

    def decode_letter(column_name: str) -> Column:
        return from_code_point(F.get(column_name, 0) % (1 << _CODE_BITS))

    # For vectors of equal length, the one with fewer words sorts first and is the one edited.
    vectors = anagrams.select(F.struct("count", "letters").alias("item"), "ones")
    pairs = find_close_pairs(vectors, max_distance=2).where(F.size("only_in_a") == 1)
    n_positions = F.shiftright(F.get("only_in_a", 0), _CODE_BITS)
    edit = F.struct(
        decode_letter("only_in_a").alias("goes"),
        F.coalesce(decode_letter("only_in_b"), F.lit("")).alias("comes"),
        F.when(F.col("b.count") <= n_positions, F.col("b.letters")).alias("target"),
    )
    return pairs.groupBy("a.letters").agg(F.collect_list(edit).alias("edits"))


def _apply_edits(candidates: DataFrame) -> DataFrame:
    """Return each distinct string that the edit can produce from ``word``, as ``other``."""
    word = F.col("word")
    removed_letter = F.col("goes")
    position = F.col("place")
    last_position = F.length(word) - F.length(
        F.call_function("substring_index", word, removed_letter, F.lit(-1))
    )
    is_duplicate_deletion = (F.col("comes") == "") & (
        F.substring(word, position + 1, 1) == removed_letter
    )
    return (
        candidates.withColumn(
            "place",
            F.explode_outer(F.sequence(F.instr(word, removed_letter), last_position)),
        )
        .where(
            (F.substring(word, position, 1) == removed_letter) & ~is_duplicate_deletion
        )
        .select("word", "n", F.overlay(word, "comes", position, 1).alias("other"))
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether the suffixes after the first mismatch are equal.

    Assumes ``other`` is the same length as ``word`` or one character shorter.
    """
    char_matches = F.zip_with(
        F.split(word, ""), F.split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    suffix_length = F.length(word) - F.array_position(char_matches, False).cast("int")
    return F.right(word, suffix_length) == F.right(other, suffix_length)


def _with_preferred_forms(words: DataFrame, min_ratio: float) -> DataFrame:
    def build_directed_pair(
        word_col: str, count_col: str, other_col: str, other_count_col: str
    ) -> Column:
        candidate = F.struct(
            (-F.col(other_count_col)).alias("rank"), F.col(other_col).alias("word")
        )
        return F.struct(
            F.col(word_col).alias("word"),
            F.col(count_col).alias("n"),
            candidate.alias("rival"),
        )

    directed_pairs = F.array(
        build_directed_pair("word", "n", "other", "other_n"),
        build_directed_pair("other", "other_n", "word", "n"),
    )
    best_count = -F.col("best.rank")
    has_form = best_count >= min_ratio * F.col("n")
    return (
        find_similar_word_pairs(words)
        .select(F.inline(directed_pairs))
        .unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("rival").alias("n_near"), F.min("rival").alias("best"))
        .withColumn("form", F.when(has_form, F.col("best.word")))
        .withColumn("form_n", F.when(has_form, best_count))
        .drop("best")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form.

    Uses pointer jumping: each iteration doubles the distance followed along the chains.
    """
    roots = word_forms.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hop = Lookup(roots.toDF("root", "further"), ["root"])
        joined = materialise(next_hop.join_to(roots, "left", spread_by="word"))
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
