"""Normalise free text into identifiers."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

STUDY_CODE_LENGTH = 7
SITE_CODE_LENGTH = 11


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map characters to their ASCII base under NFD."""
    characters = map(chr, range(0x80, 0x10000))
    bases = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    ascii_bases = {
        character: base for character, base in bases.items() if base.isascii()
    }
    return "".join(ascii_bases), "".join(ascii_bases.values())


def ascii_fold(text: Column) -> Column:
    """Fold text to ASCII by NFD decomposition: e-acute becomes ``e``, and o-slash is dropped."""
    return F.regexp_replace(
        F.translate(text, *_build_ascii_folding_table()), r"[^\x00-\x7F]", ""
    )


def slug(text: Column, separators: Sequence[str]) -> Column:
    """Fold to lowercase ASCII, drop parenthesised text and replace separators in order with ``_``."""
    normalised = F.regexp_replace(F.lower(ascii_fold(text)), r"\s*\([^)]*\)", "")
    for separator in separators:
        normalised = F.replace(normalised, F.lit(separator), F.lit("_"))
    return normalised


def is_blank(text: Column) -> Column:
    """Return whether the text is null or empty."""
    return text.isNull() | (text == "")


def extract_study_code(usubjid: Column) -> Column:
    """Extract the study code prefix of a subject id."""
    return F.substring(usubjid, 1, STUDY_CODE_LENGTH)


def extract_site_code(usubjid: Column) -> Column:
    """Extract the combined study and site code prefix of a subject id."""
    return F.substring(usubjid, 1, SITE_CODE_LENGTH)
