"""Tests for pseudonymisation: format preservation, validity, consistency and reversibility.

All keys, addresses, numbers and dates are synthetic or taken from published examples.
"""

from __future__ import annotations

import hashlib
import ipaddress
import random
import re
import unicodedata
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from cohortloom.llm import jobs
from cohortloom.llm.pseudonyms import pseudonymise, reidentify
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    collect_row_counts,
    read_sample_rows,
)
from tests.llm.plain_pseudonyms import passes_luhn, reference_pseudonymise

KEY = "a key for tests"

# One value per PII type, written in equivalent formats.
PII_VALUES = {
    "email": ["jo.doe42@mail.example.com", "Jo.Doe42@mail.example.com"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "ssn": ["667-05-1120"],
    "ip": ["192.0.2.77"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "1 202.555.0143", "+12025550143"],
    "date": [
        "2020-02-29",
        "02/29/2020",
        "29.02.2020",
        "February 29, 2020",
        "29 Feb 2020",
    ],
}
DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %b %Y"]
NON_PII_LOOKALIKES = (
    "4111111111111112 0.4111111111111111 id4111111111111111 GB83WEST12345698765432 666-05-1120 "
    "900-05-1120 123-00-1120 256.1.1.1 1.2.3.4.5 01.2.3.4 2021-02-29 13/13/2020 1850-01-01 "
    "+1 23, version 4.0. at 12:30, a@b"
)


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def pseudonymise_texts(spark, texts, key=KEY):
    result_df = pseudonymise(make_documents_df(spark, list(enumerate(texts))), key)
    return [
        row[1:]
        for row in sorted(collect_row_counts(result_df, "doc_id", "text", "kinds"))
    ]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    texts = [value for values in PII_VALUES.values() for value in values]
    results = dict(zip(texts, pseudonymise_texts(spark, texts)))
    assert all(
        results[value][1] == (kind,)
        for kind, values in PII_VALUES.items()
        for value in values
    )
    return {
        kind: [results[value][0] for value in values]
        for kind, values in PII_VALUES.items()
    }


@pytest.mark.parametrize("kind", sorted(PII_VALUES.keys() - {"date"}))
def test_preserves_format_and_maps_equivalent_values_consistently(pseudonyms, kind):
    assert set(pseudonyms[kind]).isdisjoint(PII_VALUES[kind])
    assert [*map(shape, pseudonyms[kind])] == [*map(shape, PII_VALUES[kind])]
    normalised = (re.sub(r"\W", "", value.lower()) for value in pseudonyms[kind])
    assert len({value[-10:] if kind == "phone" else value for value in normalised}) == 1


def test_pseudonyms_are_valid_values(pseudonyms):
    card, iban, address = (pseudonyms[kind][0] for kind in ("card", "iban", "ip"))
    assert card.startswith("41") and passes_luhn(card)
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.IPv4Address(address) and pseudonyms["email"][0].endswith(
        "@mail.example.com"
    )
    (parsed_date,) = set(map(datetime.strptime, pseudonyms["date"], DATE_FORMATS))
    assert parsed_date != datetime(2020, 2, 29)


def test_feistel_network_matches_manual_calculation(pseudonyms):
    secret = hashlib.sha256(KEY.encode()).hexdigest()
    digits = [2, 0, 2, 5, 5, 5, 0, 1, 4, 3]
    for round_index in range(10):
        other_half = digits[1 - round_index % 2 :: 2]
        for position in range(round_index % 2, 10, 2):
            round_input = " ".join(
                map(str, [round_index, position, *[10] * 10, *other_half])
            )
            message = f"secret:{secret} phone {round_input}"
            shift = int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
            digits[position] = (digits[position] + shift) % 10
    assert pseudonyms["phone"][-1] == "+1" + "".join(map(str, digits))


def test_small_domain_maps_to_key_dependent_permutation(spark):
    addresses = [f"{i:03d}@example.org" for i in range(1_000)]
    text_a, text_b = (
        pseudonymise_texts(spark, [" ".join(addresses)], key)[0][0]
        for key in (KEY, "another")
    )
    assert sorted(text_a.split()) == sorted(text_b.split()) == addresses
    assert sum(a == b for a, b in zip(text_a.split(), text_b.split())) < 10


def test_permutes_full_date_range_in_ambiguous_day_month_format(spark):
    dates = [f"{date(1900, 1, 1) + timedelta(i):%d/%m/%Y}" for i in range(73_414)]
    texts = [
        " ".join(dates[start : start + 1_000]) for start in range(0, len(dates), 1_000)
    ]
    pseudonymised = " ".join(
        text for text, _ in pseudonymise_texts(spark, texts)
    ).split()
    assert dates[-1] == "31/12/2100" and sorted(pseudonymised) == sorted(dates)
    assert sum(old == new for old, new in zip(dates, pseudonymised)) < 10


def test_numeric_dates_map_consistently_and_round_trip(spark):
    formats = ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y"]
    texts = [
        " ".join(map(date(2020, 3, day).strftime, formats)) for day in range(13, 32)
    ]
    pseudonymised = [text for text, _ in pseudonymise_texts(spark, texts)]
    assert set(pseudonymised).isdisjoint(texts)
    assert all(
        len(set(map(datetime.strptime, text.split(), formats))) == 1
        for text in pseudonymised
    )
    restored_df = reidentify(
        make_documents_df(spark, list(enumerate(pseudonymised))), KEY
    )
    assert collect_row_counts(restored_df, "doc_id", "text") == Counter(
        enumerate(texts)
    )


def test_ordinal_days_map_consistently_with_correct_suffix(spark):
    def format_date_variants(day):
        suffixes = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
        ordinal = f"{day.day}{suffixes.get(day.day, 'th')}"
        return f"{day}; {day:%B} {ordinal}, {day.year}; {ordinal} {day:%B %Y}"

    texts = [format_date_variants(date(1980, 1, 1) + timedelta(i)) for i in range(366)]
    for text, kinds in pseudonymise_texts(spark, texts):
        assert (
            text == format_date_variants(date.fromisoformat(text[:10]))
            and kinds == ("date",) * 3
        )


def test_detects_grouped_values_next_to_words_and_numbers(spark):
    cases = [
        ("IBAN {} BIC GEBABEBB", "BE68 5390 0754 7034"),
        ("{} 1500 EUR", "ES91 2100 0418 4502 0005 1332"),
        ("{} EUR", "PL61 1090 1014 0000 0712 1981 2874"),
        ("{} BIC", "GB82 WEST 1234 5698 7654 32"),
        ("since 2020 {}", "4111 1111 1111 1111"),
        ("{} 1225 123", "4111 1111 1111 1111"),
        ("order 1234 {}", "4111 1111 1111 1111"),
        ("AB12 {}", "4111 1111 1111 1111"),
        ("{} 12 times", "+44 20 7946 0958"),
        ("请联系{}谢谢", "jo@example.cn"),
    ]
    standalone = pseudonymise_texts(spark, [value for _, value in cases])
    embedded = pseudonymise_texts(
        spark, [template.format(value) for template, value in cases]
    )
    for (template, value), (pseudonym, _), (text, _) in zip(
        cases, standalone, embedded
    ):
        assert pseudonym != value and text == template.format(pseudonym)


def test_phone_match_does_not_consume_next_value(spark):
    pairs = [("+33 1 42 68 53 00", "12/03/1985"), ("+44 20 7946 0958", "123-45-6789")]
    pairs += [("+299 32 10 00", "12/03/1985")]
    results = pseudonymise_texts(
        spark, [separator.join(pair) for pair in pairs for separator in (" ", "; ")]
    )
    for (with_space, kinds), (with_semicolon, _) in zip(results[::2], results[1::2]):
        assert (
            with_space == with_semicolon.replace(";", "")
            and kinds[0] == "phone"
            and len(kinds) == 2
        )


def test_fully_replaces_long_phone_numbers_with_short_digit_groups(spark):
    grouped = ["+380 44 123 45 67", "+212 6 12 34 56 78", "+225 01 23 45 67 89"]
    results = [
        text
        for text, _ in pseudonymise_texts(
            spark, grouped + [n.replace(" ", "") for n in grouped]
        )
    ]
    assert [text.replace(" ", "") for text in results[:3]] == results[3:]
    assert set(results).isdisjoint(grouped)


def test_unicode_emails_preserve_script_and_round_trip(spark):
    names = [
        "иван.петров",
        "Иван.Петров",
        "山田",
        "राम",
        "ΝΊΚΟΣ",
        "łukasz9",
        "𠮷田",
        "\U00010450",
    ]
    texts = [f"{name}@example.org" for name in names]
    *pseudonymised, unsupported = pseudonymise_texts(spark, texts)
    assert (
        unsupported == (texts[-1], ())
        and pseudonymised[0][0] == pseudonymised[1][0].lower()
    )
    for old, (new, kinds) in zip(texts, pseudonymised):
        scripts = (
            [(unicodedata.name(c).split()[0], c.isupper()) for c in t]
            for t in (old, new)
        )
        assert kinds == ("email",) and next(scripts) == next(scripts)
        assert sum(a != b for a, b in zip(old, new)) > old.index("@") / 2
    restored_df = reidentify(
        make_documents_df(spark, [(0, text) for text, _ in pseudonymised]), KEY
    )
    assert collect_row_counts(restored_df, "text") == Counter(zip(texts[:-1]))


def test_dates_round_trip_in_original_format(spark):
    dates = [date(2020, 1, 1) + timedelta(i) for i in range(366)]
    template = (
        "{0.month}/{0.day}/2020, {0.day}.{0:%m.%Y}, {0:%d %b %Y}, {0:%B} {0.day}, 2020"
    )
    texts = [*map(template.format, dates)]
    pseudonymised = [text for text, _ in pseudonymise_texts(spark, texts)]
    assert [shape(text[:18]) for text in pseudonymised] == [
        shape(text[:18]) for text in texts
    ]
    restored_df = reidentify(
        make_documents_df(spark, list(enumerate(pseudonymised))), KEY
    )
    assert collect_row_counts(restored_df, "doc_id", "text") == Counter(
        enumerate(texts)
    )


def test_adjacent_values_match_reference_implementation(spark):
    rng = random.Random(0)
    templates = [
        "#### #### #### ####",
        "4111 1111 1111 1111",
        "#" * 16,
        "####",
        "##",
        "AB12",
        "and",
    ]
    templates += [
        "###-##-####",
        "1##.#.##.2##",
        "+44 ## #### ####",
        "+33 # ## ## ## ##",
    ]
    templates += [
        "+1 (###) ###-####",
        "###-###-####",
        "19##-0#-2#",
        "#/#/20##",
        "1#/0#/19##",
    ]
    templates += ["2#.#.20##", "2020-02-29", "Jo.##@example.org", "BE68 5390 0754 7034"]
    templates += ["GB82WEST12345698765432", "BE## #### #### ####", "+47########"]

    def generate_text():
        parts = (rng.choice(templates) + rng.choice("    ,\n") for _ in range(8))
        return re.sub("#", lambda _: rng.choice("0123456789"), "".join(parts))

    texts = [generate_text() for _ in range(400)]
    assert pseudonymise_texts(spark, texts) == [
        reference_pseudonymise(text, KEY) for text in texts
    ]


def test_round_trip_with_edge_cases(spark):
    all_pii = "; ".join(value for values in PII_VALUES.values() for value in values)
    dates = (date(1900, 1, 1) + timedelta(i) for i in range(0, 73_049, 184))
    rows = [
        (1, f"é({all_pii})."),
        (2, NON_PII_LOOKALIKES),
        (3, "word " * 300_000 + "10.0.0.255"),
    ]
    cards = "4111111111111111 378282246310005"
    rows += [(4, f"+1 (843) 555-0172 198.51.100.9 {cards} +44 20 7946 0958")]
    rows += [
        (5, " ".join(f"{day}T10:00" for day in dates)),
        (6, "josé.x@example.org, 001-01-0001"),
    ]
    rows += [(7, "7" * 100_000 + " " + "a." * 100_000), *EDGE_CASE_DOCUMENTS]
    results = collect_row_counts(
        pseudonymise(make_documents_df(spark, rows), KEY),
        "doc_id",
        "text",
        "n_pseudonyms",
    )
    counts = {doc_id: n for doc_id, _, n in results if n}
    assert counts == {1: 18, 3: 1, 4: 5, 5: 398, 6: 2}
    pseudonymised = [row[:2] for row in results.elements()]
    assert {doc_id for doc_id, _ in set(pseudonymised) - set(rows)} == counts.keys()
    assert collect_row_counts(
        reidentify(make_documents_df(spark, pseudonymised), KEY), "doc_id", "text"
    ) == Counter(rows)


def test_accepts_empty_input_and_rejects_missing_key(spark, sample_dir, monkeypatch):
    monkeypatch.delenv(jobs.SECRET_ENV_VAR, raising=False)
    assert pseudonymise(make_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="need a key"):
        pseudonymise(make_documents_df(spark, []), "")
    with pytest.raises(ValueError, match=jobs.SECRET_CONF_KEY):
        jobs.pseudonymise_documents(spark, sample_dir)


def test_job_replaces_only_pii_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d+(?:\.\d+){3}\b"
    )
    result_df = jobs.pseudonymise_documents(spark, sample_dir, KEY)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    texts = dict(result_df.select("doc_id", "text").collect())
    replacements = set()
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        assert pii_pattern.split(texts[doc_id]) == pii_pattern.split(text)
        replacements.update(
            zip(pii_pattern.findall(text), pii_pattern.findall(texts[doc_id]))
        )
    assert (
        len(replacements)
        == len(dict(replacements))
        == len(set(dict(replacements).values()))
        > 20
    )
    assert all(
        (old == new) == (old.isdigit() and not passes_luhn(old))
        for old, new in replacements
    )
