"""Format-preserving pseudonymization of personally identifiable information (PII).

A value that passes validation is ranked among all valid values of its format and mapped to another
by a keyed Feistel permutation. Card numbers therefore still pass the Luhn check and dates remain
valid. Equal values get the same pseudonym in every document, regardless of punctuation, and
distinct values never collide. No lookup table is stored.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from feedmill.llm.batches import apply_text_udf
from feedmill.llm.dates import DATE_PATTERN, date_shape, parse_date
from feedmill.llm.feistel import Feistel

_FIRST_DAY = dt.date(1900, 1, 1)
_LAST_DAY = dt.date(2099, 12, 31)
_OCTETS_BY_WIDTH = {
    width: [str(n) for n in range(256) if len(str(n)) == width] for width in (1, 2, 3)
}
# Valid area, group and serial numbers of a US Social Security number.
_SSN_PARTS = (
    [f"{area:03d}" for area in range(1, 900) if area != 666],
    [f"{group:02d}" for group in range(1, 100)],
    [f"{serial:04d}" for serial in range(1, 10_000)],
)
_LATIN_1_LETTERS = [chr(code) for code in range(0xC0, 0x100) if chr(code).isalpha()]
_ALPHABET_BY_CHAR = {
    character: alphabet
    for alphabet in (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "".join(filter(str.islower, _LATIN_1_LETTERS)),
        "".join(filter(str.isupper, _LATIN_1_LETTERS)),
    )
    for character in alphabet
}

# Prefilter: every PII format contains a digit or "@", and none spans multiple lines.
_PII_HINT_PATTERN = re.compile(rb"[0-9@]")
_NON_HINT_BYTES = bytes(
    value for value in range(256) if not _PII_HINT_PATTERN.match(bytes([value]))
)


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add the replacement count as ``n_pseudonyms``.

    Detects card numbers, IBANs, phone and Social Security numbers, IP and email addresses, and
    dates from 1900 to 2099, either numeric or with English, German, French or Spanish month names.
    Invalid values and null texts are left unchanged. Only month names can change a text's length
    in characters. Other columns pass through, and no shuffle is required.
    """
    return _rewrite(documents, _FormatPreservingCipher(key, step=1))


def depseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key.

    The round trip is exact unless a pseudonym and its adjacent digits form another valid value.
    An abbreviated month that was mapped to May can be restored as the full month name.
    """
    return _rewrite(documents, _FormatPreservingCipher(key, step=-1))


@dataclass(frozen=True)
class _FormatPreservingCipher:
    key: bytes
    step: int

    def number(self, tweak: str, value: int, domain_size: int) -> int:
        return Feistel(self.key, tweak, domain_size).neighbour(value, self.step)

    def symbols(
        self, tweak: str, symbols: Sequence[str], alphabets: Sequence[Sequence[str]]
    ) -> list[str]:
        """Permute the symbols as a single mixed-radix number with one alphabet per position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(tweak, value, math.prod(map(len, alphabets)))
        permuted = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            permuted.append(alphabet[digit])
        return permuted[::-1]

    def text(self, tweak: str, text: str) -> str:
        """Map digits to digits and letters to same-case letters; keep all other characters."""
        alphabets = [_ALPHABET_BY_CHAR.get(character, character) for character in text]
        return "".join(self.symbols(tweak, text, alphabets))


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, stripped: str) -> str:
    replacements = iter(stripped)
    return "".join(
        next(replacements) if character.isalnum() else character for character in value
    )


def _luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _rewrite_card(value: str, cipher: _FormatPreservingCipher) -> str | None:
    """Rewrite a card number, preserving the first digit (the major industry identifier)."""
    digits = _strip_separators(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + cipher.text(f"card {digits[0]}", digits[1:-1])
    return _restore_separators(value, payload + _luhn_check_digit(payload))


def _rewrite_iban(value: str, cipher: _FormatPreservingCipher) -> str | None:
    stripped = _strip_separators(value)
    country = stripped[:2]
    check_digits = stripped[2:4]
    account = stripped[4:]
    if len(account) < 11 or _iban_check_digits(country, account) != check_digits:
        # A trailing word or number can match as an extra group, so retry without it.
        prefix, separator, suffix = value.rpartition(" ")
        pseudonym = _rewrite_iban(prefix, cipher) if separator else None
        return pseudonym and f"{pseudonym} {suffix}"
    account = cipher.text(f"iban {country}", account)
    return _restore_separators(
        value, country + _iban_check_digits(country, account) + account
    )


def _rewrite_phone(value: str, cipher: _FormatPreservingCipher) -> str | None:
    """Rewrite the last ten digits, so a number maps consistently with or without a country code."""
    digits = _strip_separators(value)
    if not 8 <= len(digits) <= 15:
        return None
    offset = max(len(digits) - 10, value.startswith("+"))
    return _restore_separators(
        value, digits[:offset] + cipher.text("phone", digits[offset:])
    )


def _rewrite_ssn(value: str, cipher: _FormatPreservingCipher) -> str | None:
    parts = value.split("-")
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "-".join(cipher.symbols("ssn", parts, _SSN_PARTS))


def _rewrite_ipv4(value: str, cipher: _FormatPreservingCipher) -> str | None:
    octets = value.split(".")
    alphabets = [_OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    if not all(octet in allowed for octet, allowed in zip(octets, alphabets)):
        return None
    return ".".join(cipher.symbols("ipv4", octets, alphabets))


def _rewrite_ipv6(value: str, cipher: _FormatPreservingCipher) -> str | None:
    """Rewrite all but the first group and optional zeros, so compressed and full forms agree."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    group_spans = [match.span(1) for match in re.finditer(r":0*([^0:][^:]*)", value)]
    if len(group_spans) < 2:
        return None
    alphabets = list(value)
    group_starts = {start for start, _ in group_spans}
    for index in (index for span in group_spans for index in range(*span)):
        charsets = (
            "123456789" if index in group_starts else string.digits,
            "abcdef",
            "ABCDEF",
        )
        alphabets[index] = next(
            charset for charset in charsets if value[index] in charset
        )
    return "".join(cipher.symbols("ipv6", value, alphabets))


def _rewrite_email(value: str, cipher: _FormatPreservingCipher) -> str:
    """Rewrite an email address, preserving the top-level domain."""
    address, dot, tld = value.rpartition(".")
    return cipher.text("email", address) + dot + tld


def _rewrite_date(value: str, cipher: _FormatPreservingCipher) -> str | None:
    """Cycle-walk the permutation to the next date that is compatible with the same formats."""
    parsed = parse_date(value)
    if not parsed or not _FIRST_DAY <= parsed.date <= _LAST_DAY:
        return None
    day_offset = (parsed.date - _FIRST_DAY).days
    while True:
        day_offset = cipher.number(
            "date", day_offset, (_LAST_DAY - _FIRST_DAY).days + 1
        )
        if date_shape(new_date := _FIRST_DAY + dt.timedelta(day_offset)) == date_shape(
            parsed.date
        ):
            return parsed.spell(new_date)


def _with_token_boundaries(pattern: str) -> str:
    return rf"(?<![0-9A-Za-z])(?<!\d[-./])(?:{pattern})(?![0-9A-Za-z]|[-./]\d)"


_EMAIL_CHARS = r"0-9A-Za-zÀ-ÖØ-öø-ɏ"
# (pattern, handler) pairs in order of precedence. Each handler validates and rewrites a match.
_PII_FORMATS: tuple[
    tuple[str, Callable[[str, _FormatPreservingCipher], str | None]], ...
] = (
    (
        rf"(?<![{_EMAIL_CHARS}])[{_EMAIL_CHARS}][{_EMAIL_CHARS}._%+-]{{0,63}}"
        rf"@(?:[{_EMAIL_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        _rewrite_email,
    ),
    (
        _with_token_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        _rewrite_iban,
    ),
    (
        _with_token_boundaries(
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        ),
        _rewrite_phone,
    ),
    (
        _with_token_boundaries(r"\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){6,12}"),
        _rewrite_phone,
    ),
    (
        _with_token_boundaries(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _rewrite_card,
    ),
    (_with_token_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    (_with_token_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _rewrite_ipv4),
    (
        _with_token_boundaries(
            r"(?i:(?:[23][0-9a-f]{3}|fe80)(?:::?[0-9a-f]{1,4}){2,7})"
        ),
        _rewrite_ipv6,
    ),
    (_with_token_boundaries(DATE_PATTERN), _rewrite_date),
    (r"(?<![0-9A-Za-z])\d{4}-\d\d-\d\d(?=T\d\d:)", _rewrite_date),
)
_PII_PATTERN = re.compile(
    "|".join(f"({pattern})" for pattern, _ in _PII_FORMATS), re.ASCII
)


def _rewrite(documents: DataFrame, cipher: _FormatPreservingCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")

    def rewrite_texts(texts: pa.Array) -> Sequence:
        return list(zip(*(_rewrite_text(text, cipher) for text in texts.to_pylist())))

    udf_result = apply_text_udf(
        documents.sparkSession, rewrite_texts, "text binary, count long"
    )
    new_text = coalesce(col("n_pseudonyms.text").cast("string"), "text")
    output_columns = {"text": new_text, "n_pseudonyms": col("n_pseudonyms.count")}
    return documents.withColumn("n_pseudonyms", udf_result).withColumns(output_columns)


def _rewrite_text(
    text: bytes, cipher: _FormatPreservingCipher
) -> tuple[bytes | None, int]:
    """Return the rewritten text (None if unchanged) and the number of values replaced."""
    if not text.translate(None, _NON_HINT_BYTES):
        return None, 0
    lines, n_replaced = text.split(b"\n"), 0
    for index, line in enumerate(lines):
        if _PII_HINT_PATTERN.search(line):
            segments = _rewrite_line(line.decode(errors="surrogateescape"), cipher)
            lines[index] = "".join(segments).encode(errors="surrogateescape")
            n_replaced += len(segments) // 2
    return b"\n".join(lines) if n_replaced else None, n_replaced


def _rewrite_line(line: str, cipher: _FormatPreservingCipher) -> list[str]:
    """Return the line as alternating unchanged segments and pseudonyms."""
    segments, copy_pos, search_pos = [], 0, 0
    while match := _PII_PATTERN.search(line, search_pos):
        if pseudonym := _PII_FORMATS[match.lastindex - 1][1](match[0], cipher):
            segments += line[copy_pos : match.start()], pseudonym
            copy_pos = search_pos = match.end()
        else:
            # A valid value may start inside a match that failed validation.
            search_pos = match.start() + 1
    return [*segments, line[copy_pos:]]
