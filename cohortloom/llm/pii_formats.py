"""PII formats: how each type of value is detected, validated, encoded and rendered.

A value is encoded as mixed-radix *symbols*, each an integer below its own radix, such that any
combination of symbols renders to a valid value in the same notation. All logic is implemented as
column expressions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortloom.llm import alphabets
from cohortloom.sources.literal import literal_array

# English month names as they appear in dates.
MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Country codes keyed by IBAN length in characters.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

# Calling code prefixes keyed by the minimum digit count of a typical number, including the code.
CALLING_CODES = {
    11: "1|7|27|31|33|34|40|41|48|49|61|63|81|84|94",
    12: (
        "30|39|44|52|54|55|57|58|86|90|91|92|98|212|221|224|233|237|243|244|250|251|254|255|256|"
        "260|261|351|375|380|420|421|966|992|994|995|996|998"
    ),
    13: "225|229|234|880",
}
# Minimum digit count for all other calling codes.
MIN_PHONE_DIGITS = 10

# Scripts written without spaces, where the preceding word may run into an email address.
_UNSPACED_SCRIPTS_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"


class PiiFormat(ABC):
    """Base class for PII formats. Every method expects a string that fully matches ``pattern``."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Check that the match is a valid value rather than a false positive."""
        return F.lit(True)

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Encode the identifying part of the value as an array of ``(symbol, radix)`` structs."""

    @abstractmethod
    def render(self, value: Column, symbols: Column) -> Column:
        """Decode ``symbols`` into a string formatted like ``value``."""


class Email(PiiFormat):
    """Email address. Letters and digits before the ``@`` are replaced within their script and case.

    Other characters and the domain are preserved.
    """

    kind = "email"
    pattern = (
        r"[\p{L}\d][\p{L}\p{M}\d._%+-]{0,63}+"
        r"@(?:[\p{L}\p{M}\d-]{1,63}+\.){1,8}(?:[A-Za-z]{2,24}|[\p{L}\p{M}]{2,24})"
    )

    _SIGN = "[^._%+-]"

    def is_valid(self, value: Column) -> Column:
        includes_preceding_word = value.rlike(
            f"^[^@]*{_UNSPACED_SCRIPTS_PATTERN}[0-9A-Za-z]"
        )
        return ~includes_preceding_word & F.exists(
            self.symbols(value), lambda x: x["radix"] > 1
        )

    def symbols(self, value: Column) -> Column:
        def encode_char(char: Column) -> Column:
            base = self._first_in_ascii(char)
            ascii_symbol = _make_symbol(
                F.ascii(char) - base, F.when(base == ord("0"), 10).otherwise(26)
            )
            unicode_symbol = alphabets.locate_in_alphabet(char).dropFields("alphabet")
            return F.when(base.isNotNull(), ascii_symbol).otherwise(unicode_symbol)

        return F.transform(self._signs(value), encode_char)

    def render(self, value: Column, symbols: Column) -> Column:
        def decode_char(original: Column, symbol: Column) -> Column:
            ascii_char = F.char(self._first_in_ascii(original) + symbol)
            return F.coalesce(ascii_char, alphabets.substitute_char(original, symbol))

        separators = F.split(value, self._SIGN, F.size(symbols) + 1)
        return interleave(
            separators, F.zip_with(self._signs(value), symbols, decode_char)
        )

    def _signs(self, value: Column) -> Column:
        return F.regexp_extract_all(
            F.substring_index(value, "@", 1), F.lit(self._SIGN), 0
        )

    @staticmethod
    def _first_in_ascii(char: Column) -> Column:
        """Return the first code point of an ASCII character's alphabet, avoiding a table lookup."""
        return (
            F.when(char <= "9", ord("0"))
            .when(char <= "Z", ord("A"))
            .when(char <= "z", ord("a"))
        )


class Iban(PiiFormat):
    """IBAN, validated mod 97. Country code and letters are preserved; check digits are recomputed.

    A space-separated IBAN ends at its country's length, regardless of what follows.
    """

    kind = "iban"
    _GROUPED = "|".join(
        rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{n - 4}}}"
        for n, countries in IBAN_LENGTHS.items()
    )
    pattern = rf"(?=[A-Z]{{2}}\d\d)(?:[A-Z\d]{{15,34}}|{_GROUPED})"

    def is_valid(self, value: Column) -> Column:
        return F.substring(value, 3, 2) == self._check_digits(value)

    def symbols(self, value: Column) -> Column:
        return _decimal_symbols(F.substring(value, 5, 50))

    def render(self, value: Column, symbols: Column) -> Column:
        replaced = _replace_digits(value, symbols, n_kept=2)
        return F.overlay(replaced, self._check_digits(replaced), 3)

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rotated = F.concat(
            F.substring(value, 5, 50), F.substring(value, 1, 2), F.lit("00")
        )
        chars = F.regexp_extract_all(rotated, F.lit(r"\w"), 0)
        remainder = F.aggregate(
            F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int")),
            F.lit(0),
            lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
        )
        return F.format_string("%02d", 98 - remainder)


class PaymentCard(PiiFormat):
    """Payment card number, validated with the Luhn checksum.

    The first two digits are preserved to keep the card network, and the check digit is recomputed.
    A year followed by four digit groups is not matched as the first group.
    """

    kind = "card"
    pattern = (
        r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        r"|(?!(?:19|20)\d\d(?:[ -]\d{4}){4})\d{4}(?:[ -]\d{4}){3}"
    )

    def is_valid(self, value: Column) -> Column:
        return self._luhn_sum(_extract_digits(value)) % 10 == 0

    def symbols(self, value: Column) -> Column:
        return _decimal_symbols(F.substring(value, 3, F.length(value) - 3))

    def render(self, value: Column, symbols: Column) -> Column:
        payload = F.concat(F.slice(_extract_digits(value), 1, 2), symbols)
        check_digit = F.pmod(-self._luhn_sum(F.array_append(payload, 0)), 10)
        return _replace_digits(value, F.array_append(payload, check_digit))

    @staticmethod
    def _luhn_sum(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            doubled = F.when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
            return F.when(index % 2 == 1, doubled).otherwise(digit)

        return F.aggregate(
            F.transform(F.reverse(digits), luhn_term), F.lit(0), lambda acc, x: acc + x
        )


class SocialSecurityNumber(PiiFormat):
    """US Social Security number. No part may be zero, and the area may not be 666 or 900+."""

    kind = "ssn"
    pattern = r"\d{3}-\d{2}-\d{4}"

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000")

    def symbols(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] for i in range(3))
        area_index = F.when(area > 666, area - 2).otherwise(area - 1)
        return F.array(
            _make_symbol(area_index, 898),
            _make_symbol(serial - 1, 9999),
            _make_symbol(group - 1, 99),
        )

    def render(self, value: Column, symbols: Column) -> Column:
        area = F.when(symbols[0] >= 665, symbols[0] + 2).otherwise(symbols[0] + 1)
        return F.format_string("%03d-%02d-%04d", area, symbols[2] + 1, symbols[1] + 1)


class IpAddress(PiiFormat):
    """IPv4 address: four octets up to 255 without leading zeros. Each keeps its digit count."""

    kind = "ip"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}"

    def is_valid(self, value: Column) -> Column:
        return (F.array_max(_extract_numbers(value)) <= 255) & ~value.rlike(r"\b0\d")

    def symbols(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            radix = F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
            return _make_symbol(octet - self._least_as_long(octet), radix)

        return F.transform(_extract_numbers(value), encode_octet)

    def render(self, value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            _extract_numbers(value),
            symbols,
            lambda old, offset: self._least_as_long(old) + offset,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _least_as_long(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _build_international_pattern(codes: str, min_digits: int) -> str:
    """Build a phone number regex that stops at the first digit group reaching ``min_digits``."""
    remaining_digits = rf"(?:(?:[ .-]| ?\(|\) ?)?\d){{{min_digits - 1},14}}?"
    return rf"\+(?={codes})\d{remaining_digits}(?!/\d\d?/\d{{4}})"


class Phone(PiiFormat):
    """Phone number: North American, or ``+`` followed by 8 to 15 digits.

    The leading digits of the calling code are preserved. A match ends at the typical length for
    its calling code, even if more digit groups follow.
    """

    kind = "phone"
    pattern = "|".join(
        [
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            *(
                _build_international_pattern(codes, min_digits)
                for min_digits, codes in CALLING_CODES.items()
            ),
            *(
                _build_international_pattern("[1-9]", min_digits)
                for min_digits in (MIN_PHONE_DIGITS, 8)
            ),
        ]
    )

    def symbols(self, value: Column) -> Column:
        return F.slice(_decimal_symbols(value), self._n_kept(value) + 1, 15)

    def render(self, value: Column, symbols: Column) -> Column:
        return _replace_digits(value, symbols, self._n_kept(value))

    @staticmethod
    def _n_kept(value: Column) -> Column:
        without_plus = F.size(_extract_digits(value)) - 10
        with_plus = F.when(value.rlike(r"^\+[17]"), 1).otherwise(2)
        return F.when(value.startswith("+"), with_plus).otherwise(without_plus)


def _group_days_by_format() -> list[list[int]]:
    """Group the days of a non-leap year, encoded as 100 * month + day, into format classes."""
    classes = defaultdict(list)
    for day in (date(2001, 1, 1) + timedelta(offset) for offset in range(365)):
        format_key = day.month > 9, day.month == 5, day.day > 9, day.day > 12
        classes[format_key].append(100 * day.month + day.day)
    return list(classes.values())


class Date(PiiFormat):
    """Calendar date from 1900 to 2100, in notations that share one field order.

    ``order`` maps the numeric fields in the text to day, month and year. If it omits the month,
    the month is written by name.

    A date is permuted only within its format class. The day and month keep their digit counts, so
    padding is unchanged. Days after the 12th stay after the 12th, so an unambiguously day-first
    date remains unambiguous. May has no abbreviation, so it always maps to May.
    """

    kind = "date"

    _FIRST_YEAR, _N_YEARS = 1900, 201
    _CLASSES = _group_days_by_format()
    # The 49 leap days are indexed last in their class, bringing its size to 5 * 5,879.
    _LEAP_DAY, _N_LEAP_DAYS, _LEAP_COLUMNS = 229, 49, 5

    def __init__(self, order: str, *patterns: str):
        self.pattern = "|".join(patterns)
        self._order = order

    def is_valid(self, value: Column) -> Column:
        return (F.year(self._day(value)) - self._FIRST_YEAR).between(
            0, self._N_YEARS - 1
        )

    def symbols(self, value: Column) -> Column:
        def encode_date(day: Column, class_days: Column) -> Column:
            year_offset = F.year(day) - self._FIRST_YEAR
            class_size = F.size(class_days)
            position = F.array_position(class_days, 100 * F.month(day) + F.day(day))
            leap_position = self._N_YEARS * class_size + F.floor(year_offset / 4)
            index = (
                F.when(position > 0, year_offset * class_size + position).otherwise(
                    leap_position
                )
                - 1
            )
            n_rows, n_cols = self._factors(class_days)
            return F.array(
                _make_symbol(F.floor(index / n_cols), n_rows),
                _make_symbol(index % n_cols, n_cols),
            )

        return self._with_class(value, encode_date)

    def render(self, value: Column, symbols: Column) -> Column:
        def decode_date(_: Column, class_days: Column) -> Column:
            index = symbols[0] * self._factors(class_days)[1] + symbols[1]
            class_size = F.size(class_days)
            leap_ordinal = index - self._N_YEARS * class_size + 1
            year_offset = F.when(leap_ordinal > 0, 4 * leap_ordinal).otherwise(
                F.floor(index / class_size)
            )
            month_day = F.when(leap_ordinal > 0, self._LEAP_DAY).otherwise(
                class_days[index % class_size]
            )
            return F.make_date(
                self._FIRST_YEAR + year_offset,
                F.floor(month_day / 100),
                month_day % 100,
            )

        return bind_once(
            self._with_class(value, decode_date), lambda day: self._written(day, value)
        )

    def _with_class(
        self, value: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        """Parse ``value`` and apply ``func`` to the date and the days in its format class."""

        def apply_to_date(day: Column) -> Column:
            month_day = 100 * F.month(day) + F.least(F.day(day), F.lit(28))
            classes = literal_array(self._CLASSES, "array<int>")
            matching_class = F.filter(
                classes, lambda class_days: F.array_contains(class_days, month_day)
            )[0]
            return bind_once(matching_class, lambda class_days: func(day, class_days))

        return bind_once(self._day(value), apply_to_date)

    def _factors(self, class_days: Column) -> tuple[Column, Column]:
        """Return two radices whose product is the number of dates in the class across all years."""
        has_leap_days = F.array_contains(class_days, self._LEAP_DAY - 1)
        class_size = F.size(class_days)
        leap_rows = (
            self._N_YEARS * class_size + self._N_LEAP_DAYS
        ) / self._LEAP_COLUMNS
        return (
            F.when(has_leap_days, leap_rows.cast("int")).otherwise(self._N_YEARS),
            F.when(has_leap_days, self._LEAP_COLUMNS).otherwise(class_size),
        )

    def _written(self, day: Column, value: Column) -> Column:
        """Format ``day`` in exactly the same notation as ``value``."""
        fields = {"y": F.year(day), "m": F.month(day), "d": F.day(day)}
        numbers = F.zip_with(
            F.regexp_extract_all(value, F.lit(r"\d+"), 0),
            F.array(*(fields[field] for field in self._order)),
            lambda old, new: F.lpad(new.cast("string"), F.length(old), "0"),
        )
        text = interleave(F.split(value, r"\d+"), numbers)
        if "m" in self._order:
            return text
        month_name = F.element_at(literal_array(MONTHS, "string"), fields["m"])
        month_name = F.when(value.rlike(_LONG_MONTH_PATTERN), month_name).otherwise(
            F.substring(month_name, 1, 3)
        )
        suffixes = literal_array(["th", "st", "nd", "rd"], "string")
        suffix = F.when(~fields["d"].between(11, 13), F.get(suffixes, fields["d"] % 10))
        text = F.regexp_replace(text, F.lit("[A-Z][a-z]+"), month_name)
        return F.regexp_replace(
            text, F.lit(r"(?<=\d)[a-z]+"), F.coalesce(suffix, F.lit("th"))
        )

    def _day(self, value: Column) -> Column:
        month_abbrs = literal_array((month[:3] for month in MONTHS), "string")
        fields = {
            "m": F.array_position(
                month_abbrs, F.regexp_extract(value, "[A-Z][a-z]{2}", 0)
            )
        }
        fields |= {
            field: _extract_numbers(value)[i] for i, field in enumerate(self._order)
        }
        return F.format_string(
            "%04d-%d-%d", *(fields[field] for field in "ymd")
        ).try_cast("date")


_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_LONG_MONTH_PATTERN = "|".join(MONTHS)
_MONTH_PATTERN = f"(?:{_LONG_MONTH_PATTERN}|{'|'.join(month[:3] for month in MONTHS)})"
_AMBIGUOUS_DATE_PATTERNS = r"\d\d?/\d\d?/\d{4}", r"\d\d-\d\d-\d{4}"

# In priority order: a value gets the first format whose pattern and validation it passes.
FORMATS = (
    Email(),
    Iban(),
    PaymentCard(),
    SocialSecurityNumber(),
    IpAddress(),
    Phone(),
    Date("ymd", r"\d{4}-\d\d-\d\d", r"\d{4}/\d\d/\d\d"),
    Date("mdy", *_AMBIGUOUS_DATE_PATTERNS),
    Date("dmy", *_AMBIGUOUS_DATE_PATTERNS, r"\d\d?\.\d\d?\.\d{4}"),
    Date(
        "dy",
        rf"{_MONTH_PATTERN} {_DAY_PATTERN}, \d{{4}}",
        rf"{_DAY_PATTERN} {_MONTH_PATTERN} \d{{4}}",
    ),
)


def interleave(separators: Column, values: Column) -> Column:
    """Join two arrays into one string, alternating elements and starting with a separator."""
    return F.array_join(
        F.zip_with(separators, values, lambda a, b: F.concat_ws("", a, b)), ""
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _make_symbol(symbol: Column, radix: Column | int) -> Column:
    return F.struct(symbol.cast("int").alias("symbol"), F.lit(radix).alias("radix"))


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<int>")


def _decimal_symbols(value: Column) -> Column:
    return F.transform(_extract_digits(value), lambda digit: _make_symbol(digit, 10))


def _replace_digits(value: Column, digits: Column, n_kept: Column | int = 0) -> Column:
    """Replace all but the first ``n_kept`` digits of ``value`` with ``digits``."""
    all_digits = F.concat(F.slice(_extract_digits(value), 1, n_kept), digits)
    return interleave(F.split(value, r"\d"), all_digits.cast("array<string>"))
