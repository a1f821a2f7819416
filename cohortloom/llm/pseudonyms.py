"""Format-preserving pseudonymisation of PII using only built-in Spark functions.

The symbols of each valid value are passed through a keyed mixed-radix Feistel network (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002) with SHA-256 as the round function. This is
a permutation of all values of the format, so equal values get equal pseudonyms across documents
and notations, distinct values never collide, and no lookup table or shuffle is needed.

Anyone with the key can reverse the mapping. A digest of the key, which is as sensitive as the key
itself, appears in the query plan. Restrict access to event logs, or redact it with
``spark.sql.redaction.string.regex=secret:[0-9a-f]+``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.corpus import Corpus
from cohortloom.llm.pii_formats import FORMATS, PiiFormat, bind_once

FEISTEL_ROUNDS = 10

# A match must not be part of a longer word or dotted number, but a time of day may follow directly.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z])(?!\.\d)|(?=T\d\d:))"

# Characters captured past the first format's match; enough for any other match at that position.
_LOOKAHEAD_CHARS = 64


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text``, adding ``n_pseudonyms`` and the replaced ``kinds`` in text order.

    The default formats are email addresses, IBANs, payment cards, Social Security numbers, IPv4
    addresses, phone numbers and dates; see ``pii_formats``. Every candidate start position is
    checked, so a match that fails validation cannot mask a valid one. If valid matches overlap, the
    first is used. All other text is unchanged. Dates with slashes or hyphens before the year are
    parsed month-first where possible. Null text stays null, and each row's result depends only on
    its own text.
    """
    return _substitute_pii(docs, key, formats, direction=1)


def reidentify(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise`` using the same key.

    This can fail only when a number directly precedes a value written in digit groups and happens
    to form a valid value with the leading groups of its pseudonym.
    """
    return _substitute_pii(docs, key, formats, direction=-1)


def _substitute_pii(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], direction: int
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    secret = f"secret:{sha256(key.encode()).hexdigest()}"
    candidate_pattern = (
        f"(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    )
    start_pattern = (
        f"{_LEFT_BOUNDARY}(?=({candidate_pattern}.{{0,{_LOOKAHEAD_CHARS}}}+))"
    )

    def dispatch_by_format(
        match: Column, func: Callable[[PiiFormat], Column]
    ) -> Column:
        return F.coalesce(
            *(F.when(match["format"] == i, func(fmt)) for i, fmt in enumerate(formats))
        )

    def detect_match(candidate: Column) -> Column:
        """Return the valid ``value`` at the start of ``candidate`` and its ``format``, or null."""

        def try_format(index: int, fmt: PiiFormat) -> Column:
            extracted = F.regexp_extract_all(
                candidate, F.lit(f"^(?:{fmt.pattern}){_RIGHT_BOUNDARY}"), 0
            )
            valid = F.filter(extracted, fmt.is_valid)
            format_id = F.lit(index).alias("format")
            return F.get(
                F.transform(
                    valid, lambda text: F.struct(text.alias("value"), format_id)
                ),
                0,
            )

        return F.coalesce(
            *(try_format(*indexed_fmt) for indexed_fmt in enumerate(formats))
        )

    def encode_match(match: Column) -> Column:
        kind = dispatch_by_format(match, lambda fmt: F.lit(fmt.kind))
        parts = dispatch_by_format(match, lambda fmt: fmt.symbols(match["value"]))
        return match.withField("kind", kind).withField("parts", parts)

    def permute_match(match: Column) -> Column:
        permuted = _feistel_permute(match["parts"], secret, match["kind"], direction)
        return match.withField("permuted", F.when(match["kind"].isNotNull(), permuted))

    def render_match(match: Column) -> Column:
        rendered = dispatch_by_format(
            match, lambda fmt: fmt.render(match["value"], match["permuted"])
        )
        return F.concat_ws("", rendered, match["after"])

    # Every format contains a digit or an @, so prefilter on those to skip the expensive patterns.
    # Prepend a space so there is a leading segment even when the text starts with a match.
    padded = F.when(F.col("text").rlike("[0-9@]"), F.concat(F.lit(" "), "text"))
    segments = F.col("pieces")
    candidates = F.regexp_extract_all("text", F.lit(start_pattern), 1)
    matches = _resolve_overlaps(
        segments, F.transform(F.array_prepend(candidates, ""), detect_match)
    )
    for step in (encode_match, permute_match):
        matches = F.transform(matches, step)

    corpus = Corpus(docs)
    split_df = corpus.rows.withColumn("pieces", F.split(padded, start_pattern))
    kinds = F.coalesce(F.array_compact(F.col("matches.kind")), F.array())
    rewritten = F.substr(
        F.array_join(F.transform("matches", render_match), ""), F.lit(2)
    )
    return corpus.restore(
        split_df.withColumn("matches", F.when(F.size(segments) > 1, matches)),
        text=F.when(F.size(kinds) > 0, rewritten).otherwise(F.col("text")),
        n_pseudonyms=F.size(kinds).cast("bigint"),
        kinds=kinds,
    )


def _resolve_overlaps(segments: Column, matches: Column) -> Column:
    """Return each segment's matched ``value``, its ``format`` and the text ``after`` it.

    ``segments`` is the text split at every candidate start position. A segment that starts inside
    an earlier match gets a null ``format``. The fold tracks how far an earlier match extends into
    each segment, accumulating the offsets in a string because that is far cheaper to append to
    than an array.
    """

    def match_end(covered: Column, entry: Column) -> Column:
        match_length = F.coalesce(F.length(entry["found"]["value"]), F.lit(0))
        return F.when(covered > 0, covered).otherwise(match_length)

    def make_state(covered: Column, offsets: Column) -> Column:
        return F.struct(covered.alias("covered"), offsets.alias("notes"))

    def update_state(acc: Column, entry: Column) -> Column:
        overflow = F.greatest(
            match_end(acc["covered"], entry) - F.length(entry["piece"]), F.lit(0)
        )
        return make_state(overflow, F.concat_ws(",", acc["notes"], overflow))

    def select_matches(entries: Column) -> Column:
        offsets = F.aggregate(entries, make_state(F.lit(0), F.lit("0")), update_state)[
            "notes"
        ]
        return F.zip_with(
            entries,
            F.split(offsets, ",").cast("array<int>"),
            lambda entry, covered: F.struct(
                entry["found"]["value"].alias("value"),
                F.when(covered == 0, entry["found"]["format"]).alias("format"),
                F.substr(entry["piece"], match_end(covered, entry) + 1).alias("after"),
            ),
        )

    entries = F.zip_with(
        segments, matches, lambda a, b: F.struct(a.alias("piece"), b.alias("found"))
    )
    return bind_once(entries, select_matches)


def _feistel_permute(
    parts: Column, secret: str, tweak: Column, direction: int
) -> Column:
    """Permute the symbols. Each round shifts the even or odd positions by a hash of the others."""
    radices = parts["radix"]

    def apply_round(symbols: Column, round_index: Column) -> Column:
        other_half = F.filter(symbols, lambda _, index: index % 2 != round_index % 2)

        def shift_symbol(symbol: Column, index: Column) -> Column:
            hash_inputs = F.concat(
                F.array(round_index, index), radices, other_half
            ).cast("array<string>")
            digest = F.sha2(F.concat_ws(" ", F.lit(secret), tweak, hash_inputs), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = F.pmod(symbol + direction * shift, radices[index]).cast("int")
            return F.when(index % 2 == round_index % 2, shifted).otherwise(symbol)

        return F.transform(symbols, shift_symbol)

    return F.aggregate(
        F.lit(list(range(FEISTEL_ROUNDS))[::direction]), parts["symbol"], apply_round
    )
