"""Line-level deduplication: remove blocks of lines that a document shares with an earlier one.

Text is split on line feeds, and lines are compared with surrounding whitespace stripped. Shared
line hashes pair a document with earlier ones. Each pair is aligned by patience diff, and the
matching blocks are removed from the later document. Nothing else is removed.

The first pass pairs a document with the earliest document containing each of its lines or, if an
earlier document has exactly the same lines, with that one only. Alignment preserves line order, so
some shared lines may remain unmatched. Each of those adds pairs for a second pass: the earliest
document in which the line was also unmatched and, if the line is *rare* enough to indicate real
overlap, every other earlier document that contains it.

The task that aligns a pair receives the positions of all lines common to both documents, regardless
of which line paired them. This gives the same alignment as the full texts would, without shuffling
a long document to each of the thousands that it may overlap.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from functools import partial
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.batches import map_batches, with_kernel_column
from cohortloom.llm.corpus import DOC_KEY_TYPE, Corpus
from cohortloom.llm.patience import find_common_blocks
from cohortloom.operators.joins import salted_join
from cohortloom.sources.locations import materialise, materialise_with_cleanup

MAX_DOCUMENTS = 32

Link = Mapping[str, list[int]]

_PAIR_KEYS = ["doc", "partner"]

# An 8-byte hash would produce collisions across the lines of a large corpus.
_HASH_BYTES = 16
_LETTER_OR_DIGIT = re.compile(r"[^\W_]")

# Each distinct line with its indices among all lines (places) and among alphanumeric lines (ranks).
_LINES_TYPE = "array<struct<line: binary, places: array<int>, ranks: array<int>>>"
# An extra entry with no places is the document *fingerprint*: a hash of all ranked lines in order.
_OUTLINE_TYPE = f"struct<n_ranks: int, lines: {_LINES_TYPE}>"


def remove_shared_lines(
    docs: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Remove blocks of lines that each document shares with an earlier one.

    Returns every row with its updated ``text``, its original ``n_lines``, ``n_removed`` and
    ``removed_lines``.

    A line with no letter or digit, such as a blank line or a lone bracket, neither pairs documents
    nor interrupts a block, and is removed only from inside a block. If two documents share lines in
    a different order, only the longest in-order subsequence is removed. Lines repeated only within
    one document are kept. Comparisons use the original texts, and every line with a letter or digit
    is kept in the earliest document that contains it. A line is rare if it occurs in at most
    ``max_documents`` documents.

    Null or empty text has no lines and is unchanged. Duplicate rows count as the same document.
    """
    corpus = Corpus(docs)
    removals = materialise_with_cleanup(
        docs.sparkSession, partial(_find_lines_to_remove, corpus, max_documents)
    )
    text = F.col("text")
    lines = F.col("lines")
    removed = F.col("removed")
    rows = corpus.rows.join(removals, "doc", "left").withColumns(
        {
            "lines": F.when(text != "", F.split(text, "\n")).otherwise(F.array()),
            "removed": F.coalesce(removed, F.array()),
        }
    )
    kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    # Bind the lines to a lambda variable, or a later filter on the text re-splits it for each line.
    kept_lines = F.transform(
        F.array(lines), lambda arr: F.transform(kept_positions, lambda pos: arr[pos])
    )
    deduplicated_text = F.array_join(kept_lines[0], "\n")
    return corpus.restore(
        rows,
        text=F.when(F.size(removed) > 0, deduplicated_text).otherwise(text),
        n_lines=F.size(lines).cast("bigint"),
        n_removed=F.size(removed).cast("bigint"),
        removed_lines=removed,
    )


def _find_lines_to_remove(corpus: Corpus, max_documents: int) -> DataFrame:
    """Return each ``doc`` that has lines to remove, with their sorted positions as ``removed``."""
    spark = corpus.rows.sparkSession
    shared = materialise_with_cleanup(spark, partial(_find_shared_lines, corpus))
    is_fingerprint = F.size("places") == 0
    earlier_doc = F.when(F.col("first") < F.col("doc"), F.col("first"))
    lines = shared.where(~is_fingerprint)
    docs = materialise(
        shared.groupBy("doc").agg(
            F.count("*").alias("n_shared"),
            F.collect_set(earlier_doc).alias("holders"),
            F.collect_set(F.when(is_fingerprint, earlier_doc)).alias("original"),
        )
    )
    partners = F.when(F.size("original") > 0, F.col("original")).otherwise(
        F.col("holders")
    )
    pairs = docs.select("doc", F.explode(partners).alias("partner"), "n_shared")
    removed = materialise_with_cleanup(
        spark, partial(_aligned_places, pairs, lines, docs)
    )

    extra_pairs = _find_additional_pairs(lines, removed, max_documents).join(
        pairs, _PAIR_KEYS, "left_anti"
    )
    extra_pairs = materialise(extra_pairs.join(docs.select("doc", "n_shared"), "doc"))
    if not extra_pairs.isEmpty():
        removed = removed.union(_aligned_places(extra_pairs, lines, docs))
    merged_positions = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("places")))
    )
    return removed.groupBy("doc").agg(merged_positions.alias("removed"))


def _find_shared_lines(corpus: Corpus) -> DataFrame:
    """Return each document's lines and fingerprint that also occur in other documents.

    Each row includes the document frequency (``count``) and the earliest document (``first``).
    """
    with_outlines = with_kernel_column(
        corpus.rows, "outline", _build_outlines, _OUTLINE_TYPE
    )
    outlines = (
        with_outlines.select("doc", "outline").distinct().select("doc", "outline.*")
    )
    # With a plain inline, Spark would compute every outline twice just to filter out empty ones.
    doc_lines = materialise(
        outlines.select("doc", "n_ranks", F.inline_outer("lines")).dropna()
    )
    shared = materialise(
        doc_lines.groupBy("line")
        .agg(F.count("*").alias("count"), F.min("doc").alias("first"))
        .where(F.col("count") > 1)
    )
    return salted_join(
        doc_lines, shared, ["line"], "inner", counts=shared, spread_by="doc"
    )


def _find_additional_pairs(
    lines: DataFrame, removed: DataFrame, max_documents: int
) -> DataFrame:
    """Return candidate document pairs for the shared lines that the first pass left unmatched."""
    position = F.explode("places").alias("place")
    duplicates = lines.where(F.col("first") < F.col("doc")).select(
        "doc", "line", "count", position
    )
    unmatched = duplicates.join(
        removed.select("doc", position), ["doc", "place"], "left_anti"
    )
    unmatched = materialise(unmatched.drop("place").distinct())

    first_docs = unmatched.groupBy("line").agg(
        F.count("*").alias("count"), F.min("doc").alias("partner")
    )
    first_doc_pairs = salted_join(
        unmatched, first_docs, ["line"], "inner", counts=first_docs, spread_by="doc"
    )
    is_rare = F.col("count") <= max_documents
    rare_line_docs = lines.where(is_rare).select("line", F.col("doc").alias("partner"))
    rare_line_pairs = unmatched.where(is_rare).join(rare_line_docs, "line")
    pairs = first_doc_pairs.select(*_PAIR_KEYS).union(
        rare_line_pairs.select(*_PAIR_KEYS)
    )
    return pairs.where(F.col("partner") < F.col("doc")).distinct()


def _aligned_places(pairs: DataFrame, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return, for each pair, the later ``doc``'s line positions (``places``) in common blocks.

    The document with fewer shared lines is used to probe the other. The earliest document with a
    frequent line is paired with many others, so all joins on ``partner`` are salted against skew.
    """
    partner_counts = materialise(pairs.groupBy("partner").count())

    def join_on_partner(
        rows: DataFrame, partner_rows: DataFrame, *extra_keys: str
    ) -> DataFrame:
        keys = ["partner", *extra_keys]
        counts = (
            partner_rows.join(partner_counts, "partner")
            if extra_keys
            else partner_counts
        )
        return salted_join(
            rows, partner_rows, keys, "inner", counts=counts, spread_by="doc"
        )

    def alias_as_partner(*columns: str) -> list[Column]:
        renamed = (F.col(column).alias(f"partner_{column}") for column in columns)
        return [F.col("doc").alias("partner"), *renamed]

    doc_lines = lines.select("doc", "line", "n_ranks", "ranks", "places")
    partner_lines = lines.select("line", *alias_as_partner("n_ranks", "ranks"))
    partner_lines = materialise(
        partner_lines.join(partner_counts, "partner", "left_semi")
    )
    sized_pairs = materialise(
        join_on_partner(pairs, docs.select(*alias_as_partner("n_shared")))
    )
    has_fewer = F.col("n_shared") <= F.col("partner_n_shared")
    doc_smaller, doc_larger = (
        sized_pairs.where(cond).select(*_PAIR_KEYS) for cond in (has_fewer, ~has_fewer)
    )
    matches = join_on_partner(
        doc_smaller.join(doc_lines, "doc"), partner_lines, "line"
    ).unionByName(
        join_on_partner(doc_larger, partner_lines).join(doc_lines, ["doc", "line"])
    )
    matches_by_pair = matches.groupBy(*_PAIR_KEYS, "n_ranks", "partner_n_ranks").agg(
        F.collect_list(F.struct("places", "ranks", "partner_ranks")).alias("links")
    )
    return map_batches(
        matches_by_pair, _align_pairs, f"doc {DOC_KEY_TYPE}, places array<int>"
    )


def _build_outlines(texts: pa.Array) -> list[tuple]:
    return [_build_outline(text or b"") for text in texts.to_pylist()]


def _build_outline(text: bytes) -> tuple:
    lines = enumerate(map(bytes.strip, text.split(b"\n")))
    alnum_lines = [
        pair
        for pair in lines
        if _LETTER_OR_DIGIT.search(pair[1].decode(errors="ignore"))
    ]
    occurrences_by_line = defaultdict(list)
    for rank, (position, line) in enumerate(alnum_lines):
        occurrences_by_line[line].append((position, rank))
    entries = [
        (_digest(line), *zip(*occurrences))
        for line, occurrences in occurrences_by_line.items()
    ]
    fingerprint = _digest(b"".join(line + b"\n" for _, line in alnum_lines))
    return len(alnum_lines), [*entries, (fingerprint, [], [])] if entries else []


def _digest(content: bytes) -> bytes:
    return sha256(content).digest()[:_HASH_BYTES]


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping[str, Any]]:
    for batch in batches:
        pairs = zip(batch["links"], batch["partner_n_ranks"], batch["n_ranks"])
        positions = [
            _find_common_block_positions(*(value.as_py() for value in pair))
            for pair in pairs
        ]
        yield {"doc": batch["doc"], "places": positions}


def _find_common_block_positions(
    links: Sequence[Link], n_old: int, n_new: int
) -> list[int]:
    """Align a document pair and return the later document's line positions in the common blocks."""
    old = _build_alignment_sequence(links, "partner_ranks", n_old)
    new = _build_alignment_sequence(links, "ranks", n_new)
    position_by_rank = {
        rank: pos for link in links for rank, pos in zip(link["ranks"], link["places"])
    }
    ranks = list(new)
    blocks = find_common_blocks(list(old.values()), list(new.values()))
    bounds = (
        (position_by_rank[ranks[block[0]]], position_by_rank[ranks[block[-1]]])
        for block in blocks
    )
    return [pos for first, last in bounds for pos in range(first, last + 1)]


def _build_alignment_sequence(
    links: Sequence[Link], side: str, n_ranks: int
) -> dict[int, Hashable]:
    """Return one document's common lines by rank, with unique sentinels for adjacent other lines.

    No sentinel is added beyond either end, as the diff matches common prefixes and suffixes first.
    """
    common = {rank: index for index, link in enumerate(links) for rank in link[side]}
    adjacent_ranks = (rank + step for rank in common for step in (-1, 1))
    sentinels = {rank: object() for rank in adjacent_ranks if 0 <= rank < n_ranks}
    return dict(sorted((sentinels | common).items()))
