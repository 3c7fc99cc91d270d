"""Tests for format-preserving pseudonymization. All keys and personal data are synthetic."""

import datetime as dt
import ipaddress
import random
import re

import pytest

from feedmill.llm import plans
from feedmill.llm.dates import parse_date
from feedmill.llm.feistel import Feistel
from feedmill.llm.pseudonyms import pseudonymize, depseudonymize
from feedmill.session import settings
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, read_table_rows
from tests.support import sort_rows, rows_of

KEY = b"made-up key"


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def passes_mod_97(value):
    iban = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


VALID_IDENTIFIERS = {
    "4111111111111111": passes_luhn,
    "4111 1111 1111 1111": passes_luhn,
    "3782-822463-10005": passes_luhn,
    "3056 930902 5904": passes_luhn,
    "DE89370400440532013000": passes_mod_97,
    "GB82 WEST 1234 5698 7654 32": passes_mod_97,
    "+1 (202) 555-0143": lambda value: value.startswith("+1 "),
    "202.555.0143": bool,
    "+44 20 7946 0958": lambda value: value.startswith("+44 "),
    "123-45-6789": re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
    "192.0.2.17": ipaddress.ip_address,
    "2001:db8::8a2e:370:7334": ipaddress.ip_address,
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": ipaddress.ip_address,
    "Jo.Doé+7@mail3.example.com": lambda value: value.endswith(".com"),
    "2024-02-29": dt.date.fromisoformat,
    "29.02.2024": lambda value: dt.datetime.strptime(value, "%d.%m.%Y"),
    "02/29/2024": lambda value: dt.datetime.strptime(value, "%m/%d/%Y"),
    "29/02/2024": lambda value: dt.datetime.strptime(value, "%d/%m/%Y"),
    "3/7/2021": lambda value: dt.datetime.strptime(value, "%m/%d/%Y"),
    "2021/03/07": lambda value: dt.datetime.strptime(value, "%Y/%m/%d"),
}
INVALID_IDENTIFIERS = (
    "4111111111111112, DE88370400440532013000, 000-12-3456, 666-12-3456, 300.1.2.3, 1.2.3.4.5, "
    "2023-02-29, 1850-01-01, version 2.0, 12345, x4111111111111111, a@b, @handle, +1 2, ٤١١١, "
    "13/13/2020, February 30, 2021, 31. April 2021, May 2021, 12:30:45, x[2000::2], 2001:db8:1:2"
)


def pseudonymize_values(spark, values, key=KEY):
    pseudonymized_df = pseudonymize(
        create_documents_df(spark, list(enumerate(values))), key
    )
    return dict(
        zip(values, (text for _, text in rows_of(pseudonymized_df, "doc_id", "text")))
    )


def shape(text):
    return [
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in text
    ]


@pytest.mark.parametrize("size", [2, 3, 10, 17, 100, 1000])
def test_feistel_is_invertible_permutation_without_fixed_points(size):
    cipher = Feistel(KEY, "test", size)
    numbers = list(range(size))
    permuted = [cipher.neighbour(number) for number in numbers]
    assert sorted(permuted) == numbers and all(
        a != b for a, b in zip(permuted, numbers)
    )
    assert [cipher.neighbour(number, -1) for number in permuted] == numbers


def test_pseudonyms_are_valid_format_preserving_and_key_dependent(spark):
    pseudonyms = pseudonymize_values(spark, list(VALID_IDENTIFIERS))
    other_key_pseudonyms = pseudonymize_values(spark, list(VALID_IDENTIFIERS), b"other")
    for value, is_valid in VALID_IDENTIFIERS.items():
        assert value != pseudonyms[value] != other_key_pseudonyms[value]
        assert is_valid(pseudonyms[value]) and shape(pseudonyms[value]) == shape(value)


def test_pseudonyms_are_consistent_across_formats(spark):
    emails = "Jo.Doé+7@mail3.example.com", "jo.doé+7@MAIL3.example.com"
    pseudonyms = pseudonymize_values(
        spark, [*VALID_IDENTIFIERS, emails[1], "2024-02-29T10:30:00"]
    )
    digits = {
        value: re.sub(r"\D", "", pseudonym) for value, pseudonym in pseudonyms.items()
    }
    assert digits["4111111111111111"] == digits["4111 1111 1111 1111"]
    assert digits["+1 (202) 555-0143"] == "1" + digits["202.555.0143"]
    assert (
        pseudonyms["2024-02-29"].split("-") == pseudonyms["29.02.2024"].split(".")[::-1]
    )
    assert pseudonyms["2024-02-29T10:30:00"] == pseudonyms["2024-02-29"] + "T10:30:00"
    assert len({pseudonyms[email].lower() for email in emails}) == 1


def test_compressed_and_expanded_ipv6_map_to_same_address(spark):
    ipv6_forms = [value for value in VALID_IDENTIFIERS if value.startswith("2001:")]
    assert (
        len(
            set(
                map(
                    ipaddress.ip_address,
                    pseudonymize_values(spark, ipv6_forms).values(),
                )
            )
        )
        == 1
    )


def test_each_date_maps_to_one_unique_pseudonym_across_formats(spark):
    def get_date_formats(day):
        swapped_formats = ["%d/%m/%Y", "%m-%d-%Y"] if day.day > 12 else []
        return [
            "%Y-%m-%d",
            "%m/%d/%Y",
            "%d-%m-%Y",
            "%B %d, %Y",
            "%d-%b-%Y",
            *swapped_formats,
        ]

    days = [dt.datetime(2024, 1, 1) + dt.timedelta(offset) for offset in range(366)]
    rows = list(
        enumerate("; ".join(map(day.strftime, get_date_formats(day))) for day in days)
    )
    pseudonymized_df = pseudonymize(create_documents_df(spark, rows), KEY)
    pseudonyms = set()
    for day, (_, text) in zip(
        days, rows_of(pseudonymized_df, "doc_id", "text"), strict=True
    ):
        [pseudonym] = set(
            map(dt.datetime.strptime, text.split("; "), get_date_formats(day))
        )
        assert pseudonym != day
        pseudonyms.add(pseudonym)
    assert len(pseudonyms) == len(days)
    assert rows_of(depseudonymize(pseudonymized_df, KEY), "doc_id", "text") == rows


@pytest.mark.parametrize(
    "written, respelt",
    [
        ("March 3rd, 2021", "August 1st, 1950"),
        ("Mar. 3 2021", "Aug. 1 1950"),
        ("3rd of March 2021", "1st of August 1950"),
        ("03. März 2021", "01. August 1950"),
        ("3 mars 2021", "1 août 1950"),
        ("3 de marzo de 2021", "1 de agosto de 1950"),
    ],
)
def test_textual_dates_preserve_locale_and_format(spark, written, respelt):
    assert parse_date(written).spell(dt.date(1950, 8, 1)) == respelt
    pseudonyms = pseudonymize_values(spark, [written, "2021-03-03"])
    assert parse_date(pseudonyms[written]).date.isoformat() == pseudonyms["2021-03-03"]


def test_detects_identifiers_adjacent_to_similar_tokens(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    pseudonyms = pseudonymize_values(
        spark, [card, iban, f"2024 {card}", f"{iban} PAID 12"]
    )
    assert pseudonyms[f"2024 {card}"] == f"2024 {pseudonyms[card]}"
    assert (
        pseudonyms[f"{iban} PAID 12"]
        == f"{pseudonyms[iban]} PAID 12"
        != f"{iban} PAID 12"
    )


def test_invalid_identifiers_and_other_columns_are_unchanged(spark):
    documents_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, (200, INVALID_IDENTIFIERS)]
    )
    pseudonymized_df = pseudonymize(documents_df, KEY)
    assert rows_of(pseudonymized_df.drop("n_pseudonyms")) == rows_of(
        documents_df.drop("n_pseudonyms")
    )
    assert set(rows_of(pseudonymized_df, "n_pseudonyms")) == {(0,)}
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize(documents_df, b"")


def test_round_trip_restores_identifiers_embedded_in_text(spark):
    rng = random.Random(2)
    values = list(VALID_IDENTIFIERS)
    separators = [" ", ", ", "\n", ".\n", "### ", " (née ", "; ", " " + "word " * 400]
    texts = (
        "".join(rng.choice(values) + rng.choice(separators) for _ in range(6))
        for _ in range(300)
    )
    rows = list(enumerate(texts))
    pseudonymized_df = pseudonymize(create_documents_df(spark, rows), KEY)
    for text, count in rows_of(pseudonymized_df, "text", "n_pseudonyms"):
        assert count == 6 and not any(value in text for value in VALID_IDENTIFIERS)
    assert rows_of(depseudonymize(pseudonymized_df, KEY), "doc_id", "text") == rows


def test_replaces_all_pii_in_sample_corpus(spark, sample_dir):
    with settings(spark, {plans.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        pseudonymized_df = plans.pseudonymized_documents(spark, sample_dir)
    rows = sort_rows(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    pii_pattern = re.compile(
        r"\S+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    total = 0
    pseudonymized_rows = rows_of(pseudonymized_df, "doc_id", "text", "n_pseudonyms")
    for (_, before), (_, after, count) in zip(rows, pseudonymized_rows):
        pii_values = [
            v for v in pii_pattern.findall(before) if not v.isdigit() or passes_luhn(v)
        ]
        assert count == len(pii_values) and not any(
            value in after for value in pii_values
        )
        total += count
    assert total > 50
    assert rows_of(depseudonymize(pseudonymized_df, KEY), "doc_id", "text") == rows


def test_default_key_emits_warning(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        plans.get_pseudonym_key(spark)
