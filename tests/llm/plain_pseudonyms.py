"""Pure-Python reference implementation that pseudonymises text with a character-by-character scan.

It supports the formats used in the tests and shares no code with the Spark operator.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date, timedelta
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits

# Total digits in a phone number, for each country calling code used in the tests.
PHONE_DIGITS = {"33": 11, "44": 12, "47": 10}


def reference_pseudonymise(text: str, key: str) -> tuple[str, tuple[str, ...]]:
    """Return the pseudonymised text and the PII type of each replaced value."""
    output_parts, pii_types, pos = [], [], 0
    while pos < len(text):
        original = replacement = text[pos]
        if not re.search(r"([0-9A-Za-z]|\d\.)\Z", text[max(pos - 2, 0) : pos]):
            for pii_type, pattern, replace in PII_PATTERNS:
                match = re.compile(f"(?:{pattern})(?![0-9A-Za-z]|[.][0-9])").match(
                    text, pos
                )
                if match and (
                    pseudonym := replace(
                        match[0], make_feistel_permutation(key, pii_type)
                    )
                ):
                    original, replacement = match[0], pseudonym
                    pii_types.append(pii_type)
                    break
        output_parts.append(replacement)
        pos += len(original)
    return "".join(output_parts), tuple(pii_types)


def make_feistel_permutation(key, pii_type):
    secret = hashlib.sha256(key.encode()).hexdigest()

    def permute(symbols, radices=None):
        symbols, radices = list(map(int, symbols)), radices or [10] * len(symbols)
        for round_index in range(10):
            fixed_half = symbols[1 - round_index % 2 :: 2]
            for pos in range(round_index % 2, len(symbols), 2):
                round_input = " ".join(
                    map(str, [round_index, pos, *radices, *fixed_half])
                )
                digest = hashlib.sha256(
                    f"secret:{secret} {pii_type} {round_input}".encode()
                ).hexdigest()
                symbols[pos] = (symbols[pos] + int(digest[:15], 16)) % radices[pos]
        return symbols

    return permute


def passes_luhn(number):
    reversed_digits = [int(digit) for digit in reversed(number)]
    return (
        sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed_digits))
        % 10
        == 0
    )


def replace_digits(value, new_digits):
    replacements = iter(new_digits)
    return re.sub(r"\d", lambda _: str(next(replacements)), value)


def email(value, permute):
    local_part, domain = value.split("@")
    chars = re.findall("[0-9A-Za-z]", local_part)
    alphabets = [
        a
        for char in chars
        for a in (digits, ascii_lowercase, ascii_uppercase)
        if char in a
    ]
    permuted = permute([*map(str.index, alphabets, chars)], [*map(len, alphabets)])
    replacements = (alphabet[i] for alphabet, i in zip(alphabets, permuted))
    return (
        re.sub("[0-9A-Za-z]", lambda _: next(replacements), local_part) + "@" + domain
    )


def iban(value, permute):
    def is_valid(text):
        compact = text.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )

    bban_digits = permute(re.findall(r"\d", value[4:]))
    candidates = (
        replace_digits(value, [*f"{checksum:02d}", *bban_digits])
        for checksum in range(2, 99)
    )
    return is_valid(value) and next(filter(is_valid, candidates))


def card(value, permute):
    card_digits = re.findall(r"\d", value)
    candidates = (
        [*card_digits[:2], *permute(card_digits[2:-1]), check_digit]
        for check_digit in range(10)
    )
    return passes_luhn(card_digits) and replace_digits(
        value, next(filter(passes_luhn, candidates))
    )


def social_security_number(value, permute):
    areas = [area for area in range(1, 900) if area != 666]
    area, group, serial = map(int, value.split("-"))
    if area in areas and group and serial:
        area_index, serial, group = permute(
            [areas.index(area), serial - 1, group - 1], [898, 9999, 99]
        )
        return f"{areas[area_index]:03d}-{group + 1:02d}-{serial + 1:04d}"
    return None


def address(value, permute):
    octets = value.split(".")
    candidates = [
        [str(n) for n in range(256) if len(str(n)) == len(octet)] for octet in octets
    ]
    if all(map(list.__contains__, candidates, octets)):
        permuted = permute(
            [*map(list.index, candidates, octets)], [*map(len, candidates)]
        )
        return ".".join(map(list.__getitem__, candidates, permuted))
    return None


def phone(value, permute):
    old_digits = re.findall(r"\d", value)
    prefix_length = (
        2 if value[1:3] in PHONE_DIGITS and value[0] == "+" else len(old_digits) - 10
    )
    return replace_digits(
        value, old_digits[:prefix_length] + permute(old_digits[prefix_length:])
    )


@cache
def days_like(look):
    days = (date(1900, 1, 1) + timedelta(offset) for offset in range(73_414))
    matching_days = (day for day in days if get_date_shape(day) == look)
    return sorted(matching_days, key=lambda day: (day.month, day.day) == (2, 29))


def get_date_shape(day):
    return len(str(day.month)), len(str(day.day)), day.month == 5, day.day > 12


def make_date_replacer(order):
    def replace(value, permute):
        parts = dict(zip(order, re.findall(r"\d+", value)))
        try:
            day = date(*(int(parts[part]) for part in "ymd"))
            candidates = days_like(get_date_shape(day))
            n_columns = 5 if len(candidates) % 201 else len(candidates) // 201
            grid_position = divmod(candidates.index(day), n_columns)
        except ValueError:
            return None
        row, column = permute(grid_position, [len(candidates) // n_columns, n_columns])
        new_parts = dict(zip("ymd", candidates[row * n_columns + column].timetuple()))
        return replace_digits(
            value,
            "".join(str(new_parts[part]).zfill(len(parts[part])) for part in order),
        )

    return replace


PII_PATTERNS = [
    ("email", r"[0-9A-Za-z][0-9A-Za-z._+-]*@([a-z]+\.)+[a-z]{2,}", email),
    ("iban", r"BE\d\d( \d{4}){3}|GB\d\d[A-Z]{4}\d{14}", iban),
    ("card", r"\d{13,19}|(?!(19|20)\d\d([ -]\d{4}){4})\d{4}([ -]\d{4}){3}", card),
    ("ssn", r"\d{3}-\d\d-\d{4}", social_security_number),
    ("ip", r"\d{1,3}(\.\d{1,3}){3}", address),
    ("phone", r"(\+?1 ?)?(\(\d{3}\) |\d{3}[ .-])\d{3}[ .-]\d{4}", phone),
    *(
        ("phone", rf"\+{code}( ?\d){{{n - 2}}}", phone)
        for code, n in PHONE_DIGITS.items()
    ),
    ("date", r"\d{4}-\d\d-\d\d", make_date_replacer("ymd")),
    ("date", r"\d\d?/\d\d?/\d{4}", make_date_replacer("mdy")),
    ("date", r"\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}", make_date_replacer("dmy")),
]
