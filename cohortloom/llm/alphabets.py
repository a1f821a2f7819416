"""Column expressions that map characters to and from their index in an alphabet.

An alphabet is the set of characters with the same Unicode script and category. Uppercase and
lowercase counterparts have the same index in two parallel alphabets. The tables use Unicode 3.2,
which Python keeps frozen, so upgrades cannot change a pseudonym. Characters added in later versions
do not belong to any alphabet.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase, digits
from unicodedata import ucd_3_2_0 as unicode

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.sources.literal import literal_array

# All Unicode 3.2 letters are below this code point.
_CODE_POINT_LIMIT = 0x30000
_RANGE_TYPE = "struct<first: int, size: int, alphabet: int, place: int, radix: int>"


def from_code_point(code_point: Column) -> Column:
    """Convert any Unicode code point to its character."""
    return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")


def locate_in_alphabet(char: Column) -> Column:
    """Return a struct of a character's ``alphabet``, index (``symbol``) and alphabet size (``radix``).

    A character outside all alphabets is treated as its own alphabet of size 1.
    """
    code_point = F.ascii(char)
    ranges = F.filter(
        _runs(), lambda r: (code_point - r["first"]).between(0, r["size"] - 1)
    )

    def locate_in_range(r: Column) -> Column:
        return _place(r["alphabet"], r["place"] + code_point - r["first"], r["radix"])

    return F.coalesce(
        F.get(F.transform(ranges, locate_in_range), 0),
        _place(F.lit(-1), F.lit(0), F.lit(1)),
    )


def substitute_char(char: Column, symbol: Column) -> Column:
    """Return the character at index ``symbol`` in the same alphabet as ``char``."""

    def look_up_char(alphabet: Column) -> Column:
        def contains_symbol(r: Column) -> Column:
            in_range = (symbol - r["place"]).between(0, r["size"] - 1)
            return (r["alphabet"] == alphabet) & in_range

        ranges = F.filter(_runs(), contains_symbol)
        code_points = F.transform(ranges, lambda r: r["first"] + symbol - r["place"])
        return F.coalesce(from_code_point(F.get(code_points, 0)), char)

    return F.transform(F.array(locate_in_alphabet(char)["alphabet"]), look_up_char)[0]


@cache
def alphabets() -> list[str]:
    """Return all alphabets, each as a string of its characters in index order."""
    chars = (chr(code_point) for code_point in range(0x80, _CODE_POINT_LIMIT))
    letters = [char for char in chars if unicode.category(char)[0] in "LM"]
    letter_set = set(letters)
    lower_to_upper = {
        c: c.upper()
        for c in letters
        if c != c.upper() in letter_set and c.upper().lower() == c
    }
    uppercase = set(lower_to_upper.values())
    groups = defaultdict(list)
    for letter in letters:
        script = unicode.name(letter, "").partition(" ")[0]
        if letter in lower_to_upper:
            groups[script, "small"].append(letter)
            groups[script, "capital"].append(lower_to_upper[letter])
        elif letter not in uppercase:
            groups[script, unicode.category(letter), ord(letter) >> 16].append(letter)
    return [digits, ascii_lowercase, ascii_uppercase, *map("".join, groups.values())]


def _place(alphabet: Column, symbol: Column, radix: Column) -> Column:
    return F.struct(
        alphabet.alias("alphabet"), symbol.alias("symbol"), radix.alias("radix")
    )


def _runs() -> Column:
    return literal_array(_build_code_point_ranges(), _RANGE_TYPE)


@cache
def _build_code_point_ranges() -> list[dict[str, int]]:
    ranges = []
    for alphabet_id, alphabet in enumerate(alphabets()):
        for _, entries in groupby(
            enumerate(alphabet), lambda entry: ord(entry[1]) - entry[0]
        ):
            (start_index, first_char), *rest = entries
            range_fields = {
                "first": ord(first_char),
                "size": 1 + len(rest),
                "place": start_index,
            }
            ranges.append(
                range_fields | {"alphabet": alphabet_id, "radix": len(alphabet)}
            )
    return ranges
